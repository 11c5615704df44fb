"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits. To find all pairs within a few differing bits, the
bits are split into as many parts as leave one part with at most one differing bit. Each part
has a tree: every level measures the Hamming distance of two of the part's bits to
a vantage point, and the distances along the way name the leaf. One differing bit
changes one distance by exactly one, so by the triangle bound only the leaf itself
and its direct neighbours can hold partners; all other branches are pruned. Each
fingerprint is filed in its own leaf and in its upper neighbours, so every
pair within the bound meets in some leaf, where the full distance is checked.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.components import connected_components
from fieldfill.llm.text_features import python_rows
from fieldfill.sources.workspace import materialize

# The vantage point of all levels: any fixed bit pattern does.
VANTAGE = 0x5A3C96E10F7BD248
# Fingerprints of a leaf that one task compares with each other; fuller leaves are dealt out as pairs of blocks.
LEAF_BLOCK = 4096
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed number.

    A-Z count as lower case and words end at ASCII white space. A bit is set if it is
    set in over half of the shingles' hashes. A text of fewer words is one
    shingle; one without words, or null, has the fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(_HASH, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a long column ``simhash`` of the whole text; other columns pass unchanged."""
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in python_rows(texts)], pa.int64())

    return docs.withColumn("simhash", F.arrow_udf(prints, "long")("text"))


def leaves(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every fingerprint's leaves: its own and the upper neighbours in each part's tree.

    Returns positions in ``prints`` and leaf numbers.
    """
    parts = max_bits // 2 + 1
    apart = prints.view(np.uint64) ^ np.uint64(VANTAGE)
    distance = np.stack([((apart >> np.uint64(s)) & np.uint64(1)) + ((apart >> np.uint64(s + 1)) & np.uint64(1))
                         for s in range(0, 64, 2)])
    at, leaf = [], []
    for part, levels in enumerate(np.array_split(np.arange(32), parts)):
        steps = np.uint64(3) ** np.arange(len(levels), dtype=np.uint64)
        own = (distance[levels] * steps[:, None]).sum(axis=0, dtype=np.uint64) * np.uint64(parts) + np.uint64(part)
        at.append(np.arange(len(prints)))
        leaf.append(own)
        for level, step in zip(levels, steps):
            below = np.flatnonzero(distance[level] < 2)
            at.append(below)
            leaf.append(own[below] + step * np.uint64(parts))
    return np.concatenate(at), np.concatenate(leaf).view(np.int64)


def spanning_links(leaf: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a leaf that are connected within ``max_bits``.

    Rows are sorted by leaf. Every pair of a leaf is compared, yet each fingerprint
    gets one link at most, to the first of its group, so a leaf of many near copies gives few.
    """
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lag = 1
    first = np.arange(len(prints) - 1) if len(prints) else np.arange(0)
    while True:
        first = first[first + lag < len(prints)]
        first = first[leaf[first] == leaf[first + lag]]
        if not len(first):
            break
        apart = (prints[first] ^ prints[first + lag]).view(np.uint64)  # of signed numbers, the absolute value's bits count
        near = first[np.bitwise_count(apart) <= max_bits]
        near = near[parent[near] != parent[near + lag]]
        for i in near.tolist():
            a, b = root(i), root(i + lag)
            parent[max(a, b)] = min(a, b)
        while len(near) and (parent[parent] != parent).any():
            parent[:] = parent[parent]
        lag += 1
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[linked], prints[parent[linked]]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct ``simhash`` values that connect all within ``max_bits`` bits.

    Leaves fuller than a block are split: each pair of blocks is compared in its own group, so no
    leaf is gathered whole.
    """
    def file(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            at, leaf = leaves(values, max_bits)
            yield pa.RecordBatch.from_pydict({"simhash": values[at], "leaf": leaf})

    filed = prints.select("simhash").mapInArrow(file, "simhash long, leaf long")
    full = (filed.groupBy("leaf").count().where(F.col("count") > LEAF_BLOCK)
            .select("leaf", F.ceil(F.col("count") / LEAF_BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = (filed.join(full, "leaf", "left")
             .select("simhash", "leaf", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("int")))
                                                  .otherwise(pairs)).alias("pair")))

    def compare(batches):
        # Rows come sorted; the last group of a batch waits for its next rows.
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            last = (rows[:2] == rows[:2, -1:]).all(axis=0)
            yield found(rows[:, ~last])
            rest = rows[:, last]
        if rest is not None:
            yield found(rest)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.any(np.diff(rows[:2], axis=1, prepend=rows[:2, :1]) != 0, axis=0))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spanning_links(group, rows[2], max_bits)],
                                          ["a", "b"])

    return (dealt.select("leaf", F.col("pair").cast("long").alias("pair"), "simhash")
            .repartition("leaf", "pair").sortWithinPartitions("leaf", "pair")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, simhash, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over such links, the
    document's own included. Exact copies share a fingerprint and are
    compared once. Rows without an id get a component, but never name one unless
    all its rows lack ids (then it is null). Repeated rows come back as often as they came in.
    """
    prints = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "simhash")
    groups = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("least_id")), "simhash-groups")
    roots = connected_components(near_links(groups, max_bits)).withColumnRenamed("node", "simhash")
    rooted = groups.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    named = materialize(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "simhash-components")
    classes = materialize(rooted.join(named, "root").select("simhash", "component_id"), "simhash-classes")
    return prints.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def deduplicate(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every group of near duplicates, the one with the smallest ``doc_id``, with all its columns.

    Repeated rows of that id count as one document. Rows without an id are kept only where their
    whole group lacks ids, and then once.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = with_fingerprints(docs.where("doc_id is null").select("text", F.struct("*").alias("doc")), shingle_words)
    orphans = found.where("component_id is null").select("simhash").distinct()
    return named.unionByName(
        nameless.join(orphans, "simhash", "left_semi").dropDuplicates(["simhash"]).select("doc.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three differing bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, 3, 3).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                                              "component_id")
