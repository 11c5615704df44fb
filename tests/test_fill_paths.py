"""Filling all sales fields in one pass equals filling each field on its own, whichever joins are used."""

from __future__ import annotations

import pytest

from fieldfill.operators import cascade
from fieldfill.operators.cascade import CascadeSpec, FittedCascades, Level, fit_cascades, predict_many, shared_large_probes
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import sales_splits
from fieldfill.sources.order_items import ITEM_KEYS
from fieldfill.sources.workspace import materialize


@pytest.mark.parametrize("budget", [0, 300_000])
def test_one_pass_equals_per_target(spark, sf001, budget):
    train, test = sales_splits(spark, sf001, materialized=True)
    fitted = FittedCascades.of(fit_cascades(train, S.ALL_SPECS), broadcast_entries=budget)
    if budget == 0:
        # Every lookup with more than one entry is a shuffle join; the customer
        # and ship-to shapes are shared across targets.
        assert shared_large_probes(fitted, S.ALL_SPECS) >= 10
    one = predict_many(test, fitted, S.ALL_SPECS, ITEM_KEYS, with_support=True, one_pass=True)
    per = predict_many(test, fitted, S.ALL_SPECS, ITEM_KEYS, with_support=True, one_pass=False)
    assert one.columns == per.columns
    a, b = sorted(map(tuple, one.collect()), key=repr), sorted(map(tuple, per.collect()), key=repr)
    assert len(a) == 8 * test.count()
    assert a == b


def test_small_levels_are_settled_once_per_combination_of_their_own_keys(spark, monkeypatch):
    # Made-up rows: many customers, two document types.
    items = spark.range(200).selectExpr("CAST(id AS STRING) AS customer", "CAST(id % 2 AS STRING) AS type", "CAST(id % 2 AS STRING) AS terms")
    spec = CascadeSpec("terms", (Level(("customer",)), Level(("type",))))
    fitted = FittedCascades.of(fit_cascades(items, [spec]), broadcast_entries=10)
    written = {}

    def record(table, name="materialized"):
        written[name] = materialize(table, name)
        return written[name]

    monkeypatch.setattr(cascade, "materialize_table", record)
    scored = predict_many(items, fitted, [spec], ["customer"], one_pass=True)
    assert scored.where("prediction = actual AND hit_level = 1").count() == 200
    assert written["combinations"].count() == 200
    assert written["first_hits"].count() == 2
    assert written["small_levels"].count() == 3
