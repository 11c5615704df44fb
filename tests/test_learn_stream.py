"""A model that learns from a stream equals one fitted on all items at once. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from fieldfill.operators.cascade import fit_cascades
from fieldfill.plans import sales_specs as S
from fieldfill.sources.order_items import ORDER_ITEMS_SCHEMA, clean_order_items
from fieldfill.streaming.learn_stream import learned_model, start_learning_stream

COLUMNS = (S.SOLD, S.DT, *S.AREA, S.SALES_GROUP)


def _rows(model):
    return sorted((r.target, r.level, tuple(r.key), r.value or "", r.support, r.total) for r in model.collect())


def test_equals_a_batch_fit_after_every_file_and_after_a_stop(spark, tmp_path):
    rng = random.Random(2)
    files = []
    for _ in range(4):
        rows = []
        for _ in range(60):
            row = dict.fromkeys(ORDER_ITEMS_SCHEMA.names) | {
                "SALESDOCUMENT": str(rng.randrange(40)), "SALESDOCUMENTITEM": "10", "CREATIONTIMESTAMP": dt.datetime(2020, 1, 1),
                "LOADED_AT": dt.datetime(2020, 1, 1, 0, 0, 0, rng.randrange(10**6)), "SOLDTOPARTY": rng.choice(["A", " A", "B"]),
                "SALESDOCUMENTTYPE": "T", "SALESORGANIZATION": rng.choice(["1", None]), "SALESGROUP": rng.choice(["X", "Y", "Z", None])}
            rows += [tuple(row[c] for c in ORDER_ITEMS_SCHEMA.names)] * rng.choice([1, 1, 2])
        files.append(rows)
    source = tmp_path / "items"
    seen = []
    for number, rows in enumerate([*files, files[0]]):  # the first file arrives again at the end
        spark.createDataFrame(rows, ORDER_ITEMS_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        seen += rows
        # Every call starts a new query, which goes on from where the last one stopped.
        start_learning_stream(spark, str(source), [S.sales_group], COLUMNS, str(tmp_path / "counts"),
                              str(tmp_path / "checkpoint")).awaitTermination()
        whole = clean_order_items(spark.createDataFrame(seen, ORDER_ITEMS_SCHEMA))
        assert _rows(learned_model(spark, str(tmp_path / "counts"), [S.sales_group])) == _rows(fit_cascades(whole, [S.sales_group]))

    # An attempt that was cut off after it had written is replaced by the next one.
    first = str(tmp_path / "counts" / "batch=0")
    spark.read.parquet(f"{first}/attempt=*").write.parquet(f"{first}/attempt=1")
    assert _rows(learned_model(spark, str(tmp_path / "counts"), [S.sales_group])) == _rows(fit_cascades(whole, [S.sales_group]))
