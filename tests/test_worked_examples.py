"""Jobs on tables small enough to work out every expected value by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from fieldfill.operators.cascade import CascadeSpec, FittedCascades, Level, fit_cascades, predict_many
from fieldfill.plans import (
    badges, catalog, drift, legacy, papers, profiling, sales_reports, tuning)
from fieldfill.plans import sales_specs as S
from fieldfill.sources import tables
from fieldfill.sources.order_items import ORDER_ITEMS_SCHEMA

FIT, VALIDATE, LATER = dt.datetime(2021, 3, 1), dt.datetime(2021, 8, 1), dt.datetime(2022, 2, 1)


def write_items(spark, folder, groups):
    """Write order items from (count, creation time, customer, document type, other columns)."""
    rows = []
    for count, created, customer, doc_type, values in groups:
        for _ in range(count):
            row = dict.fromkeys(ORDER_ITEMS_SCHEMA.names)
            row |= {"SALESDOCUMENT": f"{len(rows):05d}", "SALESDOCUMENTITEM": "10", "CREATIONTIMESTAMP": created,
                    "LOADED_AT": created, "SOLDTOPARTY": customer, "SALESDOCUMENTTYPE": doc_type,
                    "SALESORGANIZATION": "1", "DISTRIBUTIONCHANNEL": "1", "TRANSACTIONCURRENCY": "EUR"} | values
            rows.append(tuple(row[c] for c in ORDER_ITEMS_SCHEMA.names))
    spark.createDataFrame(rows, ORDER_ITEMS_SCHEMA).write.parquet(f"{folder}/order_items.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def habits(spark, tmp_path_factory):
    """Customer A orders X on type T1 and Y on T2, B once W; later N, who is new, orders X and the unseen Z."""
    def same(v):
        return {S.SALES_GROUP: v, S.HEADER_TERMS: v, S.SC: "01"}

    return write_items(spark, tmp_path_factory.mktemp("habits"), [
        (5, FIT, "A", "T1", same("X")), (6, FIT, "A", "T2", same("Y")), (1, FIT, "B", "T1", same("W")),
        (1, LATER, "A", "T1", same("X")), (1, LATER, "A", "T2", same("Y")), (1, LATER, "B", "T1", same("W")),
        (1, LATER, "N", "T1", same("X")), (1, LATER, "N", "T2", same("Z"))])


@pytest.fixture(scope="module")
def search(spark, tmp_path_factory):
    """Payment terms that follow the document type, with a validation period."""
    def pay(v):
        return {S.PAYMENT_TERMS: v}

    return write_items(spark, tmp_path_factory.mktemp("search"), [
        (3, FIT, "A", "T1", pay("X")), (4, FIT, "A", "T2", pay("Y")),
        (2, VALIDATE, "A", "T1", pay("X")), (2, VALIDATE, "A", "T2", pay("Y")), (1, LATER, "A", "T1", pay("X"))])


def test_support_sweep(spark, habits):
    got = {r.min_support: tuple(r)[1:] for r in tuning.support_sweep(spark, habits).collect()}
    # B's only item is lost from support 2 on; from 10 on just the default is left.
    assert got[1] == pytest.approx((1.0, 0.8, 0.2, 18, 0.2))
    for support in (2, 3, 5):
        assert got[support] == pytest.approx((11 / 12, 0.6, 11 / 12 - 0.6, 14, 0.0))
    for support in (10, 20, 50):
        assert got[support] == pytest.approx((0.5, 0.2, 0.3, 0, -0.4))


def test_support_grid(spark, habits):
    rows = sorted(tuning.support_grid(spark, habits).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 28))
    assert tuple(rows[0])[:3] == (1, 1, 1) and tuple(rows[19])[:3] == (2, 2, 2)
    assert tuple(rows[0])[3:6] == pytest.approx((0.8, 1.0, 0.5))
    assert tuple(rows[19])[3:6] == pytest.approx((0.6, 2 / 3, 0.5))


def test_level_ablation(spark, habits):
    got = {r.removed_level: (r.accuracy, r.delta) for r in tuning.level_ablation(spark, habits).collect()}
    # Without level 3 the new customer falls to the ship-to lookup, which answers Y.
    for level in range(10):
        assert got[level] == pytest.approx((0.4, -0.2) if level == 3 else (0.6, 0.0))


def test_compare_cascade_designs(spark, habits):
    got = {(r.target, r.design): tuple(r)[2:] for r in tuning.compare_cascade_designs(spark, habits).collect()}
    assert got[S.SALES_GROUP, "first"] == pytest.approx((0.6, 2 / 3, 0.5, 0.0))
    assert got[S.SALES_GROUP, "current"] == pytest.approx((0.8, 1.0, 0.5, 0.2))
    assert got[S.SC, "first"] == got[S.SC, "current"] == pytest.approx((1.0, 1.0, 1.0, 0.0))


def test_segment_accuracy_and_remapping(spark, habits):
    got = {r.segment: tuple(r)[1:] for r in sales_reports.segment_accuracy(spark, habits).collect()}
    # A's habit was Y and is X later, the smaller of two equally frequent groups.
    assert got == {"new": (2, 0.4, 0.5), "seen_changed": (2, 0.4, 1.0), "seen_stable": (1, 0.2, 1.0)}
    assert tuple(sales_reports.remap_diagnostic(spark, habits).first()) == (3, 1.0, 1.0, 0, 0)


def test_items_without_a_customer_count_in_segments(spark, tmp_path):
    group = {S.SALES_GROUP: "X"}
    items = write_items(spark, tmp_path, [
        (3, FIT, "A", "T1", group), (1, LATER, "A", "T1", group), (3, LATER, None, "T1", group)])
    got = {r.segment: (r.rows, r.share) for r in sales_reports.segment_accuracy(spark, items).collect()}
    assert got == {"new": (3, 0.75), "seen_stable": (1, 0.25)}


def test_key_stability(spark, habits):
    got = {r.level: tuple(r)[1:] for r in drift.key_stability(spark, habits).collect()}
    assert got == {1: (3, 0, 0.0, 3, 0.0), 2: (3, 0, 0.0, 3, 0.0), 3: (3, 2, 2 / 3, 1, 0.0),
                   4: (5, 0, 0.0, 0, None), 5: (5, 5, 1.0, 0, None), 6: (5, 5, 1.0, 0, None)}


def test_stratified_sample(spark, habits):
    rows = sorted(sales_reports.stratified_sample(spark, habits).collect(), key=lambda r: r.sample_pos)
    assert [r[S.SALES_GROUP] for r in rows] == ["Y"] * 6 + ["X"] * 5 + ["W"]
    assert [int(r.SALESDOCUMENT) for r in rows] == [*range(5, 11), *range(5), 11]


def test_co_drift_matrix(spark, habits):
    got = {(r.field_a, r.field_b): r.pct for r in drift.co_drift_matrix(spark, habits).collect()}
    moved = {S.SALES_GROUP, S.HEADER_TERMS}
    assert got == {(a, b): 100.0 if {a, b} <= moved else 0.0 for a in S.TARGETS for b in S.TARGETS}


def test_compare_strategies(spark, tmp_path):
    folder = write_items(spark, tmp_path / "points", [
        (3, FIT, "A", "T1", {S.SP: "P1", S.SC: "01"}), (4, FIT, "A", "T2", {S.SP: "P1", S.SC: "02"}),
        (1, LATER, "A", "T1", {S.SP: "P1", S.SC: "01"}), (1, LATER, "A", "T2", {S.SP: "P1", S.SC: "02"}),
        (1, LATER, "N", "T1", {S.SP: "P2", S.SC: "01"})])
    got = {r.strategy: tuple(r)[1:] for r in tuning.compare_strategies(spark, folder).collect()}
    for name in ("standard", "customer_first", "by_specificity"):
        assert got[name] == pytest.approx((2 / 3, 2 / 3, 0.0))
    assert got["point_only"] == pytest.approx((1 / 3, 2 / 3, -1 / 3))
    assert got["mode_only"] == pytest.approx((1 / 3, 0.0, -1 / 3))


def test_searches(spark, search):
    assert [tuple(r) for r in tuning.discover_cascade(spark, search).collect()] == [
        (0, [], 0.5), (1, [S.DT], 1.0)]
    assert [(r.round, r.val_accuracy) for r in tuning.improve_cascade(spark, search).collect()] == [(0, 1.0)]
    assert [tuple(r) for r in tuning.improve_from_candidates(spark, search).collect()] == [
        (0, "start", 0.5, "start"), (1, "organisation", 0.5, "rejected"), (2, "region", None, "failed"),
        (3, "document_type", 1.0, "accepted")]


def test_improve_cascade_accepts_an_edit(spark, tmp_path):
    """Type T1 of customer A used to mean X, and now means Y like the rest: without the first level all are right."""
    folder = write_items(spark, tmp_path, [
        (count, when, "A", doc_type, {S.PAYMENT_TERMS: v})
        for count, when, doc_type, v in ((3, FIT, "T1", "X"), (4, FIT, "T2", "Y"), (2, VALIDATE, "T1", "Y"), (2, VALIDATE, "T2", "Y"))])
    start, improved = [(r.round, r.levels, r.val_accuracy) for r in tuning.improve_cascade(spark, folder).collect()]
    assert start[::2] == (0, 0.5) and len(start[1]) == 4
    assert improved == (1, start[1][1:], 1.0)


def test_author_categories_of_all_three_levels(spark, tmp_path):
    """Author 1 wrote before the cutoff, 2 only without a category but beside 1, and 3 and 4 later or never."""
    cutoff, before, after = dt.datetime(2021, 1, 1), dt.datetime(2020, 5, 1), dt.datetime(2021, 5, 1)
    tables_of = {
        "categories": ([(70, 7, "seven"), (80, 8, "eight")], "Category_ID long, Category int, Category_Name string"),
        "papers": ([(1, before, 70, "a"), (2, before, None, "b"), (3, after, 80, "c"), (4, before, 80, "d"), (5, before, 80, "e")],
                   "Paper_ID long, Submission_Date timestamp_ntz, Primary_Category_ID long, Title string"),
        "paper_authors": ([(1, 1), (2, 1), (2, 2), (3, 3), (3, 1), (4, 9), (5, 9)], "Paper_ID long, Author_ID long"),
        "author_tasks": ([(a, cutoff, 7) for a in (1, 2, 3, 4)], "Author_ID long, date timestamp_ntz, Category int"),
    }
    for name, (rows, schema) in tables_of.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    cold = {r.Author_ID: r.has_coauthor for r in papers.cold_start_entities(spark, str(tmp_path)).collect()}
    assert cold == {2: True, 3: False, 4: False}
    got = {r.Author_ID: (r.prediction, r.hit_level) for r in papers.predict_author_category(spark, str(tmp_path)).collect()}
    # Before the cutoff there is one authorship in category 7 and two in 8.
    assert got == {1: (7, 1), 2: (7, 2), 3: (8, 3), 4: (8, 3)}


def test_named_tables_and_queries(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "three"))
    spark.range(5).write.parquet(str(tmp_path / "five"))
    tables.load_parquet(spark, "numbers", str(tmp_path / "three"))
    tables.load_parquet(spark, "numbers", str(tmp_path / "five"))
    assert tables.run_sql(spark, "SELECT count(*) FROM numbers").first()[0] == 5
    tables.register_tables(spark, {"numbers": spark.range(2), "names": pd.DataFrame({"name": ["x"]})})
    assert tables.run_sql(spark, "SELECT count(*), max(name) FROM numbers, names").first() == (2, "x")
    for wrong in ("SELECT missing FROM numbers", "SELECT raise_error('late') FROM numbers"):
        failed = tables.run_sql(spark, wrong)
        assert failed.columns == ["error", "query"] and failed.first().query == wrong


def test_candidates_after_a_good_one_are_skipped(spark, search):
    rows = spark.read.parquet(f"{search}/order_items.parquet")
    chosen, log = tuning.try_candidates(rows, rows, tuning.START_CASCADE,
                                        [("good", S.payment_terms), ("never", tuning.START_CASCADE)])
    assert chosen == S.payment_terms
    assert [(r[1], r[3]) for r in log] == [("start", "start"), ("good", "accepted"), ("never", "skipped")]


def test_score_legacy_lookups(spark, tmp_path):
    folder = write_items(spark, tmp_path / "old", [
        (1, LATER, "A", "T1", {S.SP: "S1", S.PLANT: "P1", S.SC: "18"}),
        (1, LATER, "A", "T1", {S.SP: "S2", S.PLANT: "P2", S.SC: "01"}),
        (1, LATER, "A", "T1", {S.SP: "S3", S.PLANT: None, S.SC: "19", "SALESORGANIZATION": "9"})])
    files = {
        "plant": {"LOOKUP1": {"S1|1": "P1", "S2": "no"}, "LOOKUP2": {"1|": ""}, "mode": "P2",
                  "key1": "SHIPPINGPOINT|SALESORGANIZATION", "key2": "SALESORGANIZATION|REGION"},
        # The same layout without a mode: the item of organisation 9 gets no answer.
        "plant_too": {"LOOKUP1": {}, "LOOKUP2": {"1|": "P2"}, "key1": "SHIPPINGPOINT|SALESORGANIZATION", "key2": "SALESORGANIZATION|REGION"},
        "point": {"sc18": {"P1": "S1"}, "composite": {"P2|1": "S2", "P2|0": ""}, "variant": {"": "S9"}, "mode": "S3"},
        "other": {"L0_direct": {"a": "b"}, "global_mode": "c"}}
    texts = [(k, json.dumps(v)) for k, v in files.items()] + [("broken", '{"LOOKUP1": ')]
    spark.createDataFrame(texts, "path string, content string").write.parquet(f"{folder}/lookup_files.parquet")
    got = {tuple(r) for r in legacy.score_legacy_lookups(spark, folder).collect()}
    assert got == {("plant", S.PLANT, "LOOKUP1", 1, 1), ("plant", S.PLANT, "LOOKUP2", 1, 0),
                   ("plant", S.PLANT, "mode", 1, 0), ("plant_too", S.PLANT, "LOOKUP2", 2, 1), ("point", S.SP, "sc18", 1, 1), ("point", S.SP, "composite", 1, 1),
                   ("point", S.SP, "variant", 1, 0), ("other", None, "none", 0, 0), ("broken", None, "none", 0, 0)}


def test_describe_from_view(spark):
    small = {"fields": [{"fieldName": "Plant", "fieldDescription": "elsewhere"}]}
    large = {"fields": [{"fieldName": "a"}, {"fieldName": "B", "fieldDescription": "second", "target_column": "B"}]}
    docs = spark.createDataFrame([("1.json", json.dumps({"small": small})), ("2.json", json.dumps({"v": small, "w": large})),
                                  ("3.json", json.dumps({"w": large}))], "path string, content string")
    fields, _ = catalog.field_catalog_table(docs)
    got = {r.column_name: tuple(r)[1:7] for r in catalog.describe_from_view(["A", "b", "PLANT"], fields).collect()}
    assert got == {"A": ("2.json", "w", True, "", "", False), "b": ("2.json", "w", True, "second", "", True),
                   "PLANT": ("2.json", "w", False, None, None, None)}
    assert [tuple(r)[:4] for r in catalog.describe_from_view(["x"], fields).collect()] == [("x", None, None, False)]


def test_fill_categories(spark):
    day = dt.datetime(2020, 5, 1, 12)
    hist = spark.createDataFrame([
        (1, 10, 7, day), (2, 11, 7, day), (3, 12, 5, day), (4, 13, 5, dt.datetime(2021, 1, 1)), (4, 14, 5, dt.datetime(2021, 1, 1))],
        "Author_ID long, Paper_ID long, Category int, Submission_Date timestamp_ntz")
    asked = spark.createDataFrame([(100, dt.datetime(2020, 6, 1)), (101, dt.datetime(2020, 6, 1)), (102, day),
                                   (103, dt.datetime(2022, 1, 1))], "Paper_ID long, date timestamp_ntz")
    authors = spark.createDataFrame([(1, 100), (2, 100), (3, 100), (4, 101), (1, 102)], "Author_ID long, Paper_ID long")
    got = {r.Paper_ID: tuple(r)[1:] for r in papers.fill_categories(asked, authors, hist).collect()}
    # History at the very moment of paper 102 is too late for it; author 4 wrote nothing before paper 101.
    assert got == {100: (7, 2, 3, "authors"), 101: (7, 0, 0, "default"), 102: (None, 0, 0, "default"),
                   103: (5, 0, 0, "default")}


@pytest.fixture
def small_partitions(spark):
    """Make a hot key of a small table count as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_user_with_half_of_all_badges_is_split(spark, tmp_path, small_partitions):
    n = 40_000
    ids = spark.range(0, n, 1, 16)
    ids.selectExpr("id AS Id", "IF(id % 2 = 0, 0, id) AS UserId", "timestamp_ntz'2020-01-01 00:00:00' AS Date") \
        .write.parquet(f"{tmp_path}/badges.parquet")
    ids.selectExpr("id AS Id", "CAST(1 + id % 3 AS INT) AS Class", "IF(id % 4 < 2, 'train', 'test') AS split") \
        .write.parquet(f"{tmp_path}/badge_tasks.parquet")
    scored = badges.predict_badge_class(spark, str(tmp_path))
    assert "skew=true" in executed_plan(scored)
    assert scored.count() == n // 2


def test_pairs_of_a_paper_with_very_many_authors(spark, tmp_path):
    n = 3000
    spark.range(0, 2 * n, 1, 16).selectExpr("id AS Author_ID", "IF(id < 600, 0, id - id % 2) AS Paper_ID") \
        .write.parquet(f"{tmp_path}/paper_authors.parquet")
    spark.range(0, 2 * n, 1, 16).selectExpr("id AS Paper_ID", "timestamp_ntz'2020-01-01 00:00:00' AS Submission_Date") \
        .write.parquet(f"{tmp_path}/papers.parquet")
    pairs = papers.cooccurrence_pairs(spark, str(tmp_path))
    assert pairs.count() == 600 * 599 + (2 * n - 600)


def test_lookups_that_share_a_hot_customer_are_split(spark, small_partitions):
    n = 60_000
    rows = spark.range(0, n, 1, 16).selectExpr("CAST(IF(id % 2 = 0, 0, id) AS STRING) AS customer",
                                               "CAST(id % 3 AS STRING) AS a", "CAST(id % 5 AS STRING) AS b", "id")
    specs = [CascadeSpec(t, (Level(("customer",)),)) for t in ("a", "b")]
    fitted = FittedCascades.of(fit_cascades(rows, specs), broadcast_entries=0)
    filled = predict_many(rows, fitted, specs, keys=("id",))
    assert "skew=true" in executed_plan(filled)
    assert filled.where("prediction is null").count() == 0


def test_target_summary(spark):
    rows = [("1", "X")] * 3 + [("1", None)] * 5 + [("2", "Y")] * 3 + [("2", "X")] + [(None, "Z")] * 2 + [("3", None)]
    table = spark.createDataFrame(rows, "org string, grp string")
    got = [tuple(r) for r in profiling.target_summary(table, "grp", "org", n_segments=2, n_values=2).collect()]
    assert sorted(got, key=str) == sorted([
        ("overall", None, "X", 4, 4 / 15), ("segment", "1", "X", 3, 3 / 8), ("segment", "2", "Y", 3, 3 / 4),
        ("top_value", "1", "X", 4, 4 / 15), ("top_value", "2", "Y", 3, 3 / 15)], key=str)


def test_describe_tables_and_probes(spark):
    tables_ = {"one": spark.createDataFrame([(1, "a"), (1, "a")], "Id long, name string"),
               "none": spark.createDataFrame([], "day date")}
    assert {tuple(r) for r in tables.describe_tables(tables_).collect()} == {
        ("one", "Id", 1, "bigint", 2), ("one", "name", 2, "string", 2), ("none", "day", 1, "date", 0)}
    log = tables.run_probes(spark, ["SELECT * FROM range(9)", "SELECT nothing", "SELECT * FROM range(3)"], max_rows=5).collect()
    assert [(r.probe, r.success, r.row_count) for r in log] == [(1, True, 5), (2, False, None), (3, True, 3)]
    assert "nothing" in log[1].error and log[0].error is None


def test_annotations_and_view_summary(spark, tmp_path):
    folder = write_items(spark, tmp_path, [(2, FIT, "A", "T1", {S.PLANT: "P"}), (1, FIT, "B", "T1", {})])
    second = {"fields": [{"fieldName": "plant", "fieldDescription": "later"}, {"fieldName": "SoldToParty", "target_column": "x"}]}
    first = {"description": "about", "fields": [
        {"fieldName": "Plant", "fieldDescription": "site", "target_column": "PLANT"}, {"fieldName": "B", "target_column": "b"},
        {"fieldName": "PLANT", "fieldDescription": "the site", "target_column": "PLANT"}, {"fieldName": "c"}]}
    spark.createDataFrame([("2.json", json.dumps({"z": first, "a": second})), ("9.json", json.dumps({"y": {}, "x": second}))],
                          "path string, content string").write.parquet(f"{folder}/catalog_docs.parquet")
    got = {r.column_name: tuple(r)[1:4] + tuple(r)[5:] for r in catalog.annotate_fields(spark, folder).collect()}
    assert got["PLANT"] == ("z", "the site", True, 1, 1)
    assert got["SOLDTOPARTY"] == ("a", "", True, 2, 0)
    assert got["SALESGROUP"] == (None, None, None, 0, 3)
    assert {tuple(map(str, r)) for r in catalog.catalog_summary(spark, folder).collect()} == {
        ("2.json", "z", "about", "3", "['B', 'PLANT']"), ("2.json", "a", "", "2", "['SOLDTOPARTY']"),
        ("9.json", "y", "", "0", "[]"), ("9.json", "x", "", "2", "['SOLDTOPARTY']")}
