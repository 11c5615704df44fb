"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine also learns how terms act
together: every term has a short vector, and each pair of terms in a text adds the product of
theirs, so an insult weighs more beside the mention of a group than by itself. Terms are words and
their beginnings, since many insults share a stem.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import bounded_sample, is_held_out, python_rows, word_hashes


@dataclass(frozen=True)
class FactorizationMachine:
    """Sorted hashes of the known terms, their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def known(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of those terms of a text that the model knows, and their shares.

        Shares grow with the logarithm of a term's count; their squares add up to 1, so long texts don't
        outweigh short ones.
        """
        if not len(self.terms) or not len(terms):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[at] == terms
        at, x = at[found], np.log1p(counts[found])
        return at, x / max(np.sqrt(x @ x), 1e-9)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; without known terms, the share of toxic examples decides."""
        at, x = self.known(*terms_of(text))
        return _sigmoid(_raw(self.bias, self.weights[at] * x, self.vectors[at] * x[:, None]))


def terms_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text and of their first 4 to 9 bytes, each once, and how often they occur."""
    return np.unique(np.concatenate(word_hashes(text, range(4, 10))), return_counts=True)


def _raw(bias: float, weights: np.ndarray, vectors: np.ndarray) -> float:
    together = vectors.sum(axis=0)
    return bias + weights.sum() + (together @ together - (vectors ** 2).sum()) / 2


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-min(30.0, max(-30.0, x)))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], *, factors: int = 4, epochs: int = 10, rate: float = 0.5,
          decay: float = 1e-4, inertia: float = 3.0, seed: int = 0) -> FactorizationMachine:
    """Fit by stochastic gradient descent with a learning rate per coordinate.

    An example is (terms of a text, their counts, 0 or 1). Both classes weigh the same in total. All
    terms take part, since some tell only together; ``inertia`` is the squared gradient that each weight starts with,
    so that terms of few texts stay near 0. Without examples every score is about 0; with one class only, it is about
    that class.
    """
    labels = np.array([y for *_, y in examples], np.int64)
    if len(set(labels.tolist())) < 2:
        return FactorizationMachine(np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, factors)),
                                    30.0 if labels.any() else -30.0)
    toxic = labels.sum()
    terms = np.unique(np.concatenate([t for t, _, _ in examples]))
    random = np.random.default_rng(seed)
    model = FactorizationMachine(terms, np.zeros(len(terms)), random.normal(0, 0.1, (len(terms), factors)), 0.0)
    w, v = model.weights, model.vectors
    w_sum, v_sum, bias, bias_sum = np.full(w.shape, inertia), np.full(v.shape, inertia), 0.0, inertia
    rows = [(*model.known(t, n), y) for t, n, y in examples]
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at, x, y = rows[i]
            wi, vi = w[at], v[at] * x[:, None]
            error = (_sigmoid(_raw(bias, wi * x, vi)) - y) * len(rows) / 2 / (toxic if y else len(rows) - toxic)
            gradient = error * x + decay * wi
            w_sum[at] += gradient ** 2
            w[at] -= rate * gradient / np.sqrt(w_sum[at])
            gradient = error * x[:, None] * (vi.sum(axis=0) - vi) + decay * v[at]
            v_sum[at] += gradient ** 2
            v[at] -= rate * gradient / np.sqrt(v_sum[at])
            bias_sum += error ** 2
            bias -= rate * error / np.sqrt(bias_sum)
    return FactorizationMachine(terms, w, v, float(bias))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 4000) -> FactorizationMachine:
    """Learn ``toxic`` of ``labels`` from the texts of ``docs``, joined on ``doc_id``.

    At most ``fit_rows`` labelled documents are read, evenly from both classes as far as they
    last. Labels that are null or other than 0 and 1, and documents without text, are left out.
    """
    chosen = bounded_sample(labels.where("toxic in (0, 1)"), "doc_id", "toxic", fit_rows).dropDuplicates(["doc_id"])
    # Each term goes to the driver once per text, with its count: a long text that repeats itself takes little room.
    hashed = F.arrow_udf(lambda texts: pa.array([np.stack(terms_of(t)).astype(np.uint32).tobytes() for t in python_rows(texts)],
                                                pa.binary()), "binary")
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", hashed("text").alias("terms")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.terms))
    return train([(*np.frombuffer(r.terms, np.uint32).reshape(2, -1), r.toxic) for r in rows])


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 for the whole text; null and empty texts have a score too."""
    scores = F.arrow_udf(lambda texts: pa.array([model.score(t) for t in python_rows(texts)], pa.float64()), "double")
    return docs.withColumn("toxicity", scores("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four documents in five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs, labels.where(~is_held_out()))
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
