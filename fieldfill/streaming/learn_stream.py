"""Let a cascade learn from order items as they arrive.

The stream keeps the latest version of every item in Spark's keyed state. An arrival that is newer than the
known version gives one row to count and, if there was an earlier one, one to take back; repeats and older versions give
nothing. Each micro-batch stores the sums of these changes, and a model at any time follows from the sums of all batches, so it
can be read while the stream runs. Spark restores the state after a stop and replays an unfinished batch, whose
last attempt alone counts.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldfill.operators.cascade import CascadeSpec, fit_counts, model_from_counts
from fieldfill.sources.order_items import ITEM_KEYS, ORDER_ITEMS_SCHEMA, VERSION_COL, strip_codes

# States that the documents are dealt out to.
STATES = 16_384
COUNTS = "target string, level int, key array<string>, value string, _n long, batch long, attempt long"


def version_changes(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of a stream of items: their ``columns`` with ``_sign`` 1 for versions that became current, -1 for those they replace.

    A state holds the items of many documents, since each state costs one Python call for every batch.
    """
    document, item = ITEM_KEYS

    def track(_, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}
        changes = []
        for rows in arrivals:
            for name, number, version, *values in zip(*(rows[c].tolist() for c in (document, item, "_version", *columns))):
                numbers = known.setdefault(name, {})
                before = numbers.get(number)
                if before is None or version > before[0]:
                    numbers[number] = [version, *values]
                    changes.append((*values, 1))
                    if before is not None:
                        changes.append((*before[1:], -1))
        if changes:
            state.update((json.dumps(known),))
            yield pd.DataFrame(changes, columns=[*columns, "_sign"])

    # As text, load times sort as they do in time.
    return (items.select(F.pmod(F.xxhash64(document), F.lit(STATES)).alias("_state"), document, item,
                         F.col(VERSION_COL).cast("string").alias("_version"), *columns).groupBy("_state")
            .applyInPandasWithState(track, f"{', '.join(f'{c} string' for c in columns)}, _sign long", "known string", "append",
                                    GroupStateTimeout.NoTimeout))


def start_learning_stream(spark: SparkSession, source: str, specs: Sequence[CascadeSpec], columns: Sequence[str], counts_path: str,
                          checkpoint_path: str, available_now: bool = True, files_per_batch: int = 1,
                          file_glob: str | None = None) -> StreamingQuery:
    """Learn from Parquet files of order items arriving in the folder ``source``.

    ``columns`` are all text columns that the cascades read. Counts go to ``counts_path``, for :func:`learned_model`.
    """
    def store(changes: DataFrame, batch: int) -> None:
        changes.persist()
        counts = fit_counts(changes.where("_sign = 1"), specs).unionByName(
            fit_counts(changes.where("_sign = -1"), specs).withColumn("_n", -F.col("_n")))
        (counts.groupBy("target", "level", "key", "value").agg(F.sum("_n").alias("_n")).where("_n != 0")
         .write.parquet(f"{counts_path}/batch={batch}/attempt={time.time_ns()}"))
        changes.unpersist()

    reader = spark.readStream.schema(ORDER_ITEMS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (version_changes(strip_codes(reader.parquet(source)), columns).writeStream
              .foreachBatch(store).option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def learned_model(spark: SparkSession, counts_path: str, specs: Sequence[CascadeSpec]) -> DataFrame:
    """The model of all items that have arrived so far, one row per target, level and key as a batch fit gives."""
    stored = spark.read.schema(COUNTS).parquet(counts_path)
    # Small: one row for each batch, whose last attempt counts.
    attempts = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    counts = (stored.join(F.broadcast(attempts), ["batch", "attempt"], "left_semi")
              .groupBy("target", "level", "key", "value").agg(F.sum("_n").alias("_n")).where("_n > 0"))
    return model_from_counts(counts, specs)
