"""Deal documents out to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, without a table of ring positions. When
a shard is appended, it takes its even part of the documents from all others, and no other
document moves.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldfill.sources.workspace import materialize

SHARDS = 24
# Bytes that a document takes in a shard besides its text: its key.
KEY_BYTES = 8
# Rows of a file in a written shard, about.
FILE_ROWS = 1_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: it jumps ahead at ever rarer shard counts, and stays where the next jump would leave them."""
    keys = keys.view(np.uint64).copy()
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        shard[left] = ahead[left]
        keys[left] = keys[left] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[left] = ((shard[left] + 1) * (float(1 << 31) / ((keys[left] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        left = left[ahead[left] < shards]
    return shard


def shard_of(shards: int, *key: str) -> Column:
    """The shard, from 0 on, of each row by a hash of its key columns. Null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be one shard at least")
    jump = F.arrow_udf(lambda hashes: pa.array(jump_hash(hashes.to_numpy(), shards).astype(np.int32)), "int")
    return jump(F.xxhash64(*key))


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with a gapless number ``slot`` from 0 on within each ``shard``, which is not null.

    Tasks number the rows they read and then learn how many came before them, so that no task gets a whole shard.
    """
    def number(batches):
        lane, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            order = np.argsort(shards, kind="stable")
            values, first, counts = np.unique(shards[order], return_index=True, return_counts=True)
            slots = np.empty(len(shards), np.int64)
            slots[order] = np.arange(len(shards)) - np.repeat(first - [seen[v] for v in values.tolist()], counts)
            seen.update(dict(zip(values.tolist(), counts.tolist())))
            yield batch.append_column("slot", pa.array(slots)).append_column("lane", pa.array(np.full(len(shards), lane)))

    plain = rows.drop("slot", "lane")
    schema = StructType([*plain.schema, *StructType.fromDDL("slot long, lane long")])
    numbered = materialize(plain.mapInArrow(number, schema), "slots")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("lane")) - F.col("rows")
    lanes = numbered.groupBy("shard", "lane").agg(F.count("*").alias("rows")).withColumn("before", before)
    return (numbered.join(materialize(lanes.drop("rows"), "lanes"), ["shard", "lane"])
            .select(*plain.columns, (F.col("slot") + F.col("before")).alias("slot")))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` of every document.

    The shard depends on ``doc_id`` only; ``grown_shard`` is the one among ``shards + 1``. ``size`` counts
    the UTF-8 bytes of the text and ``KEY_BYTES``; a null text is empty. Repeated rows share a shard and have slots of their own,
    and equal texts with different ids may part. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    return with_slots(docs.select("doc_id", (F.octet_length(text) + F.lit(KEY_BYTES).cast("long")).alias("size"),
                                  F.crc32(text).alias("text_crc32"), shard_of(shards, "doc_id").alias("shard"),
                                  shard_of(shards + 1, "doc_id").alias("grown_shard")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write all documents with their columns under ``path``, one folder ``shard=N`` for each shard.

    A shard is dealt out to files of about ``FILE_ROWS`` rows by the order of reading, so that neither a large shard
    nor a frequent key fills one task. An earlier ``shard`` column is replaced.
    """
    files = -(-docs.count() // (FILE_ROWS * shards))
    (docs.withColumn("shard", shard_of(shards, key))
     .withColumn("_file", F.monotonically_increasing_id() % max(1, files))
     .repartition("shard", "_file").drop("_file").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place and checksum of every document, for 24 shards and for one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
