"""Tables of many files, and lookups too large to broadcast. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest

from fieldfill.operators import cascade
from fieldfill.operators.cascade import FittedCascades, fit_cascades, predict_many
from fieldfill.plans import sales_specs as S
from fieldfill.sources.order_items import ITEM_KEYS, ORDER_ITEMS_SCHEMA


def _items(spark, n=120):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        row = dict.fromkeys(ORDER_ITEMS_SCHEMA.names) | {
            "SALESDOCUMENT": str(i // 2), "SALESDOCUMENTITEM": str(i % 2), "CREATIONTIMESTAMP": dt.datetime(2021 + i % 2, 1, 1),
            "LOADED_AT": dt.datetime(2022, 1, 1, 0, 0, i % 60), "TRANSACTIONCURRENCY": "EUR"}
        row |= {c: rng.choice(["A", "B", " B", None]) for c in (S.SHIP, S.DT, S.ORG, S.DIVISION, *S.TARGETS)}
        row |= {S.SOLD: rng.choice("UVWXYZ"), S.CHANNEL: "1"}
        rows.append(tuple(row[c] for c in ORDER_ITEMS_SCHEMA.names))
    return spark.createDataFrame(rows, ORDER_ITEMS_SCHEMA)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_large_lookups_join_the_rows_once(spark):
    items = _items(spark)
    model = fit_cascades(items, S.ALL_SPECS)
    large = predict_many(items, FittedCascades.of(model, broadcast_entries=0), S.ALL_SPECS, ITEM_KEYS, with_support=True)
    assert large._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert _rows(large) == _rows(predict_many(items, FittedCascades.of(model), S.ALL_SPECS, ITEM_KEYS, True, one_pass=False))


def test_customer_levels_share_one_shuffle(spark, monkeypatch):
    items, spec = _items(spark), S.sales_group
    fitted = FittedCascades.of(fit_cascades(items, [spec]))
    expected = _rows(predict_many(items, fitted, [spec], ITEM_KEYS, with_support=True))
    joins, write = {}, cascade.materialize_table

    def counted(df, name="materialized"):
        joins[name] = df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        return write(df, name)

    monkeypatch.setattr(cascade, "materialize_table", counted)
    codes = frozenset(lookup for lookup in fitted.sizes if lookup[1] > 3)
    assert _rows(predict_many(items, replace(fitted, small=codes), [spec], ITEM_KEYS, with_support=True)) == expected
    assert joins["answers"] == 2  # three levels with a customer, and the codes
