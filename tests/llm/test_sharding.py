"""Shards against the published form of jump consistent hashing, and the promises that users rely on."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fieldfill.llm import sharding


def jump(key, shards):
    """One key at a time, with plain integers."""
    last, ahead = -1, 0
    while ahead < shards:
        last = ahead
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        ahead = int((last + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return last


def test_equals_the_plain_form():
    rng = random.Random(1)
    keys = [0, 1, (1 << 64) - 1, 1 << 63, *(rng.getrandbits(64) for _ in range(500))]
    for shards in (1, 2, 24, 25, 5000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [jump(k, shards) for k in keys]


def test_assigns_every_row_and_grows_into_the_new_shard(spark):
    texts = [None, "", "é" * 5, "same", "same", "x" * 2_000_000, *(f"text {i}" for i in range(4000))]
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(7, "again", -1)] * 900 + [(None, "no id", -1)] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    got = sharding.assign_shards(docs).collect()
    key = lambda i, size, crc: (i is not None, i or 0, size, crc)
    expected = [key(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    assert sorted(key(r.doc_id, r.size, r.text_crc32) for r in got) == sorted(expected)
    slots, of_id, grown = defaultdict(list), defaultdict(set), [0] * 25
    for r in got:
        slots[r.shard].append(r.slot)
        of_id[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 24)
    for ids in of_id.values():
        (_, shard), = ids
        grown[shard] += 1
    assert slots.keys() == set(range(24))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert min(grown) > len(of_id) / 25 * 0.6 and max(grown) < len(of_id) / 25 * 1.4


def test_written_shards_hold_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_ROWS", 10)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    sharding.write_shards(docs, str(tmp_path / "out"), 5)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("doc_id").distinct().count() == back.count() == 1000
    wrong = back.where(F.col("shard") != sharding.shard_of(5, "doc_id"))
    assert wrong.count() == 0 and back.select("shard").distinct().count() == 5


def test_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
