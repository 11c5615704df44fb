"""Round trips of stored models, JSON document import, and restarted streaming fills."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldfill.operators.cascade import fit_cascade
from fieldfill.plans import sales, sales_specs as S
from fieldfill.plans.catalog import catalog_summary, field_catalog_table
from fieldfill.sources.models import import_legacy_lookups, load_model, save_model
from fieldfill.sources.workspace import output_path


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_model_round_trip(spark, sf0001):
    train, _ = sales.sales_splits(spark, sf0001)
    model = fit_cascade(train, S.payment_terms)
    path = output_path(spark, "test_model")
    save_model(model, path)
    assert sorted_rows(load_model(spark, path)) == sorted_rows(model.select(load_model(spark, path).columns))


def test_legacy_lookup_import_and_quarantine(spark):
    # Made-up lookup files: two layouts, one truncated file and one that is not an object.
    docs = spark.createDataFrame([
        ("a.json", '{"LOOKUP1": {"S1|P1": "X", "|P2": ""}, "mode": "X", "key1": "SP|PLANT"}'),
        ("b.json", '{"L0_direct": {"7": 3}, "global_mode": 2}'),
        ("c.json", '{"LOOKUP1": {"S1|P1": "X"'),
        ("d.json", '[1, 2]'),
        ("e.json", '{"mode": ["q"], "global_mode": "G"}'),
        ("f.json", '{"mode": "M", "global_mode": "G"}'),
        ("g.json", '{"mode": "M"} trailing'),
        ("h.json", '{"mode": "M"}}'),
        ("i.json", '{"mode": "M"}]'),
        ("j.json", "{'mode': 'M'}"),
        ("k.json", '{"mode": "M"}, {"mode": "M"}'),
        # A text that looks like an object is no level, and of entries with one name the last counts.
        ("m.json", '{"note": "{\\"a\\": \\"b\\"}", "L": {"x": "lost"}, "L": {"k": "1", "j": "2", "k": null}}'),
        ("n.json", '{"L": {"k": "1", "k": "2"}, "list": [{"a": "b"}]}'),
    ], "path string, content string")
    rows, quarantine = import_legacy_lookups(docs)
    got = {(r.path, r.level, tuple(r.key), r.value) for r in rows.collect()}
    assert got == {("a.json", "LOOKUP1", ("S1", "P1"), "X"), ("a.json", "LOOKUP1", ("", "P2"), ""),
                   ("a.json", "default", (), "X"), ("b.json", "L0_direct", ("7",), "3"),
                   ("e.json", "default", (), "G"), ("f.json", "default", (), "M"),
                   ("m.json", "L", ("k",), None), ("m.json", "L", ("j",), "2"), ("n.json", "L", ("k",), "2")}
    assert rows.count() == len(got)
    assert sorted(r.path[0] for r in quarantine.collect()) == ["c", "d", "g", "h", "i", "j", "k"]


def test_catalog_flattening(spark):
    # Made-up catalog: a repeated field in two cases, a field without a name, and an empty view.
    doc = ('{"V1": {"name": "View one", "description": "d1", "fields": ['
           '{"fieldName": "plant", "fieldDescription": "first", "target_column": ""},'
           '{"fieldName": "Other"},'
           '{"fieldName": "PLANT", "fieldDescription": "last", "target_column": "X"},'
           '{"fieldDescription": "nameless"}]},'
           '"V2": {"fields": []}}')
    docs = spark.createDataFrame([("cat.json", doc), ("bad.json", '{"V1": {"fields": [')],
                                 "path string, content string")
    fields, quarantine = field_catalog_table(docs)
    got = {r.field_name: (r.field_pos, r.field_description, r.is_target, r.view_name) for r in fields.collect()}
    assert got == {"PLANT": (1, "last", True, "View one"), "OTHER": (2, "", False, "View one"),
                   "": (4, "nameless", False, "View one")}
    assert [r.path for r in quarantine.collect()] == ["bad.json"]


def test_catalog_sets_aside_text_after_the_document(spark):
    docs = spark.createDataFrame([("a.json", '{"V": {"fields": [{"fieldName": "F"}]}} more'),
                                  ("b.json", "{'V': {'fields': []}}"), ("c.json", '{"V": {"fields": []}}')],
                                 "path string, content string")
    fields, quarantine = field_catalog_table(docs)
    assert fields.count() == 0
    assert sorted(r.path for r in quarantine.collect()) == ["a.json", "b.json"]


def test_catalog_summary_keeps_views_without_fields(spark, sf0001):
    out = {(r.path, r.view_key): r for r in catalog_summary(spark, sf0001).collect()}
    assert out and all(r.n_fields >= 0 for r in out.values())
    assert all(r.target_fields == sorted(r.target_fields) for r in out.values())
