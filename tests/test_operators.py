"""Hand-worked cases for the operators, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldfill.functions.text import key_array, normalize_key, recency_weight, safe_int, safe_numeric
from fieldfill.operators import evaluation as E
from fieldfill.operators.cascade import CascadeSpec, FittedCascades, Level, fit_cascade, predict
from fieldfill.operators.modes import mode_table
from fieldfill.operators.row_functions import apply_row_function, row_function_diagnostics, validate_row_function
from fieldfill.plans import sales_specs as S
from fieldfill.plans.catalog import rule_text
from fieldfill.plans.drift import drift_flags, drift_rate_of
from fieldfill.plans.profiling import rank_lookup_keys, top_counts
from fieldfill.plans.sales_reports import next_event_dates


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def one_level(min_support=1, support_on="winner"):
    return CascadeSpec("t", (Level(("k",), min_support),), support_on=support_on)


def model_of(spark, data, spec):
    train = rows(spark, data, "k string, t string")
    return fit_cascade(train, spec).where("level = 1").collect()


def test_mode_ties_go_to_smallest_text(spark):
    got = model_of(spark, [("x", "b"), ("x", "b"), ("x", "a"), ("x", "a")], one_level())
    assert [(r.value, r.support, r.total) for r in got] == [("a", 2, 4)]


def test_mode_compares_as_text(spark):
    train = rows(spark, [("x", 9), ("x", 10)], "k string, t int")
    got = fit_cascade(train, one_level()).where("level = 1").collect()
    assert got[0].value == "10"


def test_support_on_winner_or_group(spark):
    data = [("x", "a"), ("x", "a"), ("x", "b")]
    assert model_of(spark, data, one_level(3)) == []
    got = model_of(spark, data, one_level(3, "group"))
    assert [(r.value, r.support, r.total) for r in got] == [("a", 2, 3)]


def test_null_target_counts_and_sorts_last(spark):
    got = model_of(spark, [("x", None), ("x", None), ("x", "a"), ("x", "a")], one_level())
    assert got[0].value == "a"


def test_null_winner_is_still_a_hit(spark):
    spec = one_level()
    train = rows(spark, [("x", None)] * 3 + [("x", "a")], "k string, t string")
    fitted = FittedCascades.of(fit_cascade(train, spec))
    out = predict(rows(spark, [("x", "q")], "k string, t string"), fitted, spec).collect()
    assert (out[0].prediction, out[0].hit_level, out[0].support) == (None, 1, 3)


def test_no_training_rows_keeps_every_row(spark):
    spec = one_level()
    train = rows(spark, [], "k string, t string")
    fitted = FittedCascades.of(fit_cascade(train, spec))
    out = predict(rows(spark, [("x", "a"), ("y", None)], "k string, t string"), fitted, spec).collect()
    assert len(out) == 2 and all(r.prediction is None for r in out)


def test_normalize_key(spark):
    df = rows(spark, [(" 007 ",), ("\ta",), (None,), (" x　",)], "v string")
    assert [r.k for r in df.select(normalize_key("v").alias("k")).collect()] == ["007", "a", "", "x"]


def test_composite_keys_do_not_collide(spark):
    train = rows(spark, [("a|b", "c", "1"), ("a", "b|c", "2")], "p string, q string, t string")
    spec = CascadeSpec("t", (Level(("p", "q")),))
    assert fit_cascade(train, spec).where("level = 1").count() == 2


def test_safe_int_and_numeric(spark):
    df = rows(spark, [("018",), ("-5",), ("1.0",), ("",), ("A1",), (None,), (" 18",)], "v string")
    assert [r.n for r in df.select(safe_int("v").alias("n")).collect()] == [18, 0, 0, 0, 0, 0, 18]
    amounts = rows(spark, [("12.50",), ("-3",), ("1,5",), ("n/a",), ("",), (None,), (".5",)], "v string")
    got = [r.a for r in amounts.select(safe_numeric("v").alias("a")).collect()]
    assert got == [12.5, -3.0, 0.0, 0.0, 0.0, 0.0, 0.5]


def test_recency_weights_and_cutoff(spark):
    cutoff = dt.datetime(2022, 1, 1)
    dates = [dt.datetime(2021, 1, 1), dt.datetime(2020, 12, 31), dt.datetime(2019, 1, 1),
             dt.datetime(2018, 12, 31), dt.datetime(2022, 1, 1)]
    df = rows(spark, [(d,) for d in dates], "ts timestamp_ntz").where(F.col("ts") < F.lit(cutoff))
    assert [r.w for r in df.select(recency_weight("ts", cutoff).alias("w")).collect()] == [4, 3, 2, 1]


def test_weighted_mode_equals_repeated_rows(spark):
    df = rows(spark, [("u", "a", 1)] * 3 + [("u", "b", 4)], "e string, v string, w long")
    got = mode_table(df, ["e"], "v", weight="w").collect()
    assert (got[0].value, got[0].support) == ("b", 4)
    repeated = df.select("e", "v", F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))).alias("_"))
    assert mode_table(repeated, ["e"], "v").collect()[0].value == "b"


def test_guarded_cascade_reprobes_with_constant_flag(spark):
    schema = ("SALESDOCUMENT string, SALESDOCUMENTITEM string, PLANT string, SHIPPINGCONDITION string, "
              "SALESDOCUMENTTYPE string, SHIPPINGPOINT string")
    # Made-up rows: plant p fits '' under flag 0 and 'x' under flag 1 (condition 95).
    train = rows(spark, [("1", "10", "p", "01", "ZOR", ""), ("2", "10", "p", "95", "ZOR", "x")], schema)
    fitted = FittedCascades.of(fit_cascade(train, S.shipping_point))
    test = rows(spark, [("3", "10", "p", "01", "ZOR", None)], schema)
    out = predict(test, fitted, S.shipping_point).collect()[0]
    assert (out.prediction, out.hit_level) == ("x", 4)


def test_guarded_special_condition_wins(spark):
    schema = ("SALESDOCUMENT string, SALESDOCUMENTITEM string, PLANT string, SHIPPINGCONDITION string, "
              "SALESDOCUMENTTYPE string, SHIPPINGPOINT string")
    train = rows(spark, [("1", "10", "p", "18", "ZOR", "s18"), ("2", "10", "p", "01", "ZOR", "gen"),
                         ("3", "10", "p", "01", "ZOR", "gen"), ("4", "10", "p", "19", "ZOR", "r19")], schema)
    fitted = FittedCascades.of(fit_cascade(train, S.shipping_point))
    test = rows(spark, [("5", "10", "p", "18", "ZOR", None), ("6", "10", "p", "19", "ZOR", None)], schema)
    got = {r.SALESDOCUMENT: (r.prediction, r.hit_level) for r in predict(test, fitted, S.shipping_point).collect()}
    assert got["5"] == ("s18", 1)
    assert got["6"][1] == 2


def test_value_distribution_shares_before_cut(spark):
    df = rows(spark, [("a",), ("a",), ("b",), (None,)], "v string")
    got = top_counts(df, "v", 1).collect()
    assert [(r.rank, r.value, r["count"], r.pct) for r in got] == [(1, "a", 2, 50.0)]


def test_rank_lookup_keys_leaves_out_null_keys(spark):
    df = rows(spark, [("k", "a"), ("k", "a"), ("k", "b"), (None, "b")], "c string, t string")
    r = rank_lookup_keys(df, "t", ["c"]).collect()[0]
    assert (r.unique_keys, r.correct_predictions, r.total_rows) == (1, 2, 3)
    assert r.accuracy_pct == pytest.approx(66.6667, abs=1e-3)


def test_evaluate_counts_null_as_wrong(spark):
    df = rows(spark, [("t", "a", "a"), ("t", "a", "b"), ("t", None, "a"), ("t", None, None)],
              "target string, prediction string, actual string")
    r = E.evaluate(df).collect()[0]
    assert (r.accuracy, r.predicted_count, r.null_count, r.unique_predictions) == (0.25, 2, 2, 1)


def test_reciprocal_rank(spark):
    df = rows(spark, [(["a", "b"], "a"), (["b", "a"], "a"), (["b", "c"], "a")], "c array<string>, a string")
    assert df.agg(F.avg(E.reciprocal_rank(F.col("c"), F.col("a")))).first()[0] == 0.5


def test_drift_counts_entities_in_both_periods(spark):
    train = rows(spark, [("1", "a"), ("2", "a"), ("3", None)], "SOLDTOPARTY string, f string")
    test = rows(spark, [("1", "b"), ("2", "a"), ("3", "a"), ("4", "z")], "SOLDTOPARTY string, f string")
    r = drift_rate_of(drift_flags(train, test, ["f"])).collect()[0]
    assert (r.total, r.n_drifted) == (3, 1)


def test_next_event_date(spark):
    train = rows(spark, [("c", dt.datetime(2021, 1, d)) for d in (1, 11, 31)], "e string, ts timestamp_ntz")
    got = next_event_dates(train, train.limit(0), "e", "ts").collect()[0]
    assert got.next_date == dt.date(2021, 2, 15)


def test_rule_sections_order(spark):
    df = rows(spark, [("### Use u ### Definition d",), ("no headings",)], "data_element_description string")
    assert [r.r for r in df.select(rule_text().alias("r")).collect()] == ["Definition: d\nUse: u", "no headings"]


def fails_on_b(row):
    if row["v"] == "b":
        raise ValueError("bad row")
    return row["v"].upper()


def test_row_function_failures_become_null_and_fail_validation(spark):
    df = rows(spark, [(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    out = {r.id: r.value for r in apply_row_function(df, fails_on_b, ["v"], ["id"]).collect()}
    assert out == {1: "A", 2: None, 3: "C"}
    diag = row_function_diagnostics(df, fails_on_b, ["v"], ["id"])
    assert validate_row_function(diag).first().valid is False


def test_scores_do_not_depend_on_partitioning(spark):
    spec = CascadeSpec("t", (Level(("k", "j")), Level(("k",))))
    data = [(f"k{i % 7}", f"j{i % 3}", f"v{(i * 5) % 4}") for i in range(200)]
    train = rows(spark, data, "k string, j string, t string")
    a = fit_cascade(train, spec).collect()
    b = fit_cascade(train.repartition(13), spec).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_raising_a_threshold_only_removes_rows(spark):
    data = [(f"k{i % 9}", f"v{(i * 7) % 5}") for i in range(120)]
    train = rows(spark, data, "k string, t string")
    low = {(r.key[0], r.value) for r in fit_cascade(train, one_level(1)).where("level = 1").collect()}
    high = {(r.key[0], r.value) for r in fit_cascade(train, one_level(6)).where("level = 1").collect()}
    assert high <= low


def test_key_array_reads_null_as_empty(spark):
    df = rows(spark, [(None, " x ")], "a string, b string")
    assert df.select(key_array(["a", "b"]).alias("k")).first().k == ["", "x"]
