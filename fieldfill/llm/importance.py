"""Choose documents that resemble good text, by importance resampling of hashed n-grams.

Two generative models count hashed words and word pairs: one over texts known to be good, the
target, one over the whole corpus. The log ratio of the two probabilities of a document is its importance
weight. Adding Gumbel noise to the logarithms and keeping the largest sums draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import bounded_sample, python_rows, word_hashes
from fieldfill.sources.workspace import materialize

BITS = 14
# Values among which each step of the search for the smallest kept sum chooses.
STEPS = 1024


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket numbers of all word tokens and pairs of neighbours of a text, and of the parts of runs of many words.

    Words are taken between white space with their punctuation, since noise often sits there.
    """
    words, parts = word_hashes(text, marks=True)
    pairs = words[:-1] * np.uint32(0x9E3779B1) ^ words[1:]
    return np.concatenate([words, pairs * np.uint32(0x85EBCA6B), parts]) >> np.uint32(32 - BITS)


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Per bucket, log of its share in the target documents over its share in all; both smoothed by one count.

    Every document is counted. ``target_ids`` (``doc_id``) is small, as ``bounded_sample`` gives it.
    """
    def count(batches):
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, target in python_rows(*batch.columns):
                found = np.bincount(ngram_buckets(text), minlength=1 << BITS)
                counts[0] += found
                if target:
                    counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "raw": counts[0, used], "target": counts[1, used]})

    marked = docs.join(F.broadcast(target_ids.select("doc_id", F.lit(True).alias("target")).distinct()), "doc_id", "left")
    totals = np.ones((2, 1 << BITS))
    for r in (marked.select("text", "target").mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toLocalIterator()):
        totals[:, r.bucket] += r.raw, r.target
    shares = totals / totals.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def gumbel(seed: int, *keys: str) -> Column:
    """Gumbel noise drawn from a hash of the keys, so that a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column without nulls, by counting in ever finer ranges.

    No step sorts or gathers the rows: each counts them in ``STEPS`` ranges.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / STEPS
        part = F.least(F.lit(STEPS - 1), F.floor((F.col(column) - low) / width)).cast("int")
        parts = (rows.where(F.col(column).between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for r in sorted(parts, key=lambda r: -r.part):
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
    return low


def resample(docs: DataFrame, target_ids: DataFrame, keep: float = 0.8, seed: int = 7) -> DataFrame:
    """``doc_id, log_weight, draw, selected`` of every document; ``keep`` is the share to select.

    ``log_weight`` is the sum of the log ratios of the document's n-grams. Documents with equal draws at the
    border are all selected, repeated rows of an id included. Null and empty texts weigh 0.
    """
    ratios = log_ratios(docs, target_ids)

    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in python_rows(texts):
            rows.append(float(ratios[ngram_buckets(text)].sum()))
        return pa.array(rows, pa.float64())

    weighed = materialize(docs.select("doc_id", F.arrow_udf(weigh, "double")("text").alias("log_weight"))
                          .withColumn("draw", F.col("log_weight") + gumbel(seed, "doc_id")), "draws")
    n = weighed.count()
    if not n:
        return weighed.withColumn("selected", F.lit(True))
    least = kth_largest(weighed, "draw", max(1, round(keep * n)))
    return weighed.withColumn("selected", F.col("draw") >= least)


def select_documents(spark: SparkSession, data_dir: str, fit_rows: int = 20_000) -> DataFrame:
    """Draw four fifths of all documents by their likeness to documents labelled as good.

    At most ``fit_rows`` good documents form the target.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return resample(docs, bounded_sample(good, "doc_id", "quality", fit_rows))
