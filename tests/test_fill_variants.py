"""Blended filling, automatic fills, blank items and exported lookup files against plain Python versions."""

from __future__ import annotations

import glob
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldfill.operators.cascade import CascadeSpec, Level, fit_cascades
from fieldfill.plans import  lookup_export, review
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import sales_splits
from fieldfill.sources.order_items import ITEM_KEYS


@pytest.fixture(scope="module")
def splits(spark, sf0001):
    return sales_splits(spark, sf0001, materialized=True)


def key_of(row, columns):
    return tuple("" if row[c] is None else row[c].strip() for c in columns)


def blended_by_hand(train, test, spec):
    """Every value's probability for every row, level by level."""
    fitted = [r for r in train if r[spec.target] is not None]
    overall = Counter(r[spec.target] for r in fitted)
    lookups = []
    for level in spec.levels:
        lookup = defaultdict(Counter)
        for r in fitted:
            lookup[key_of(r, level.keys)][r[spec.target]] += 1
        lookups.append((level.keys, lookup))
    for row in test:
        p = {v: c / len(fitted) for v, c in overall.items()}
        for columns, lookup in reversed(lookups):
            counts = lookup.get(key_of(row, columns))
            if counts:
                n, d = sum(counts.values()), len(counts)
                p = {v: (counts[v] + d * old) / (n + d) for v, old in p.items()}
        assert abs(sum(p.values()) - 1) < 1e-9
        best = max(p.values())
        value = min(v for v in p if p[v] >= best - 1e-9)
        yield (*[row[k] for k in ITEM_KEYS], value, p[value])


def test_limits_equal_a_search_of_all_confidences(spark):
    draw = random.Random(3)
    scored = [(t, "x", draw.choice(["x", "x", "x", "y", None]) if draw.random() > c else "x", c)
              for t in ("good", "poor") for c in [draw.randint(1, 400) / 400 for _ in range(600)]]
    scored = [r if r[0] == "good" else (r[0], None, *r[2:]) for r in scored]  # a NULL value makes every prediction wrong
    made = spark.createDataFrame(scored, "target string, actual string, prediction string, confidence double")
    for percent in (70, 95, 100):
        want = {}
        for target in ("good", "poor"):
            rows = [r for r in scored if r[0] == target and r[2] is not None]
            fine = [c for c in {r[3] for r in rows}
                    if 100 * sum(r[1] == r[2] for r in rows if r[3] >= c) >= percent * sum(r[3] >= c for r in rows)]
            if fine:
                want[target] = min(fine)
        assert {r.target: r.limit for r in review.confidence_limits(made, percent).collect()} == want


def test_only_reliable_predictions_are_filled(spark):
    scored = spark.createDataFrame([("a", "x", 0.9), ("a", "x", 0.8), ("a", None, 1.0), ("b", "x", 1.0)],
                                   "target string, prediction string, confidence double")
    limits = spark.createDataFrame([("a", 0.9)], "target string, limit double")
    got = {tuple(r) for r in review.decide(scored, limits).collect()}
    assert got == {("a", "x", 0.9, "fill"), ("a", "x", 0.8, "review"), ("a", None, 1.0, "review"), ("b", "x", 1.0, "review")}


def test_exported_files_are_json_and_read_back(spark, tmp_path):
    """Keys and values with quotes, line ends, bars and braces, a NULL value and a level without entries."""
    rows = [('a"b', "x\ny", "v}"), ("a|b", "c", None), ("a", "b|c", "w"), ("a", "b|c", "w"), ("mode", "{", 'é":{')]
    train = spark.createDataFrame(rows, f"{S.SOLD} string, {S.DT} string, {S.SC} string")
    spec = CascadeSpec(S.SC, (Level((S.SOLD, S.DT)), Level((S.SOLD,), 9), Level((S.DT,))))
    model = fit_cascades(train, [lookup_export.with_joined_keys(spec)])
    lookup_export.write_lookup_files(model, [spec], str(tmp_path / "files"))
    [file] = glob.glob(f"{tmp_path}/files/target={S.SC}/part-*")
    with open(file, encoding="utf-8") as f:
        written = json.load(f)
    assert written == {
        "L0_SOLDTO_DT": {'a"b|x\ny': "v}", "a|b|c": "w", "mode|{": 'é":{'}, "L1_SOLDTO": {},
        "L2_DT": {"x\ny": "v}", "c": None, "b|c": "w", "{": 'é":{'}, "mode": "w"}
    back = lookup_export.read_lookup_files(spark, str(tmp_path / "files"), [spec]).select("target", "level", "key", "value")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, model.select(*back.columns).collect()))


def test_exported_files_answer_like_their_dictionaries(spark, sf0001, splits, tmp_path):
    train, test = splits
    spec = S.payment_terms
    lookup_export.write_lookup_files(fit_cascades(train, [lookup_export.with_joined_keys(spec)]), [spec], str(tmp_path / "files"))
    [file] = glob.glob(f"{tmp_path}/files/target=*/part-*")
    with open(file, encoding="utf-8") as f:
        lookups = json.load(f)
    names, want = lookup_export.member_names(spec), Counter()
    for row in test.collect():
        member = next((names[i] for i, lv in enumerate(spec.levels, 1) if "|".join(key_of(row, lv.keys)) in lookups[names[i]]), "mode")
        answer = lookups["mode"] if member == "mode" else lookups[member]["|".join(key_of(row, spec.levels[int(member[1])].keys))]
        want[member, "rows"] += 1
        want[member, "correct"] += answer is not None and answer == row[spec.target]
    got = lookup_export.export_lookup_files(spark, sf0001).where(F.col("target") == spec.target).collect()
    assert {r.member: (r.entries, r.rows, r.correct) for r in got} == {
        m: (len(lookups[m]) if m != "mode" else 1, want[m, "rows"], want[m, "correct"]) for m in names.values()}
