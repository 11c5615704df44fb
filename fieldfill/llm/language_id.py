"""Language identification with sparse logistic regression on character n-grams.

Every text becomes TF-IDF weights of its hashed character n-grams. A
multinomial logistic regression is trained with follow-the-regularised-leader
updates, whose L1 part leaves most weights at zero, and one temperature then
calibrates the probabilities on rows that training left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import bounded_sample, character_buckets, free_name, is_held_out, python_rows

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BITS = 16
# Brings term frequencies times IDF to about unit length.
SCALE = 10.0
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per n-gram bucket and language a weight that already holds IDF and temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for buckets in character_buckets(text.lower(), SIZES, BITS):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        p = _softmax(total / n + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each n-gram bucket occurs; covers every row of ``text``."""
    def count(batches):
        found, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in python_rows(batch.column(0)):
                seen = np.zeros(1 << BITS, bool)
                for buckets in character_buckets(text.lower(), SIZES, BITS):
                    seen[buckets] = True
                found += seen
                rows += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(used, -1), "texts": np.append(found[used], rows)})

    counts = np.zeros((1 << BITS) + 1, np.int64)
    for row in (texts.select("text").where("text is not null").mapInArrow(count, "bucket long, texts long")
                .groupBy("bucket").agg(F.sum("texts").alias("texts")).toLocalIterator()):
        counts[row.bucket] = row.texts
    return int(counts[-1]), counts[:-1]


def _term_frequencies(texts: pa.Array) -> pa.Array:
    # Packed numbers, since lists of Python objects would fill the driver.
    rows = []
    for text in python_rows(texts):
        counts = np.zeros(1 << BITS, np.int64)
        for buckets in character_buckets((text or "").lower(), SIZES, BITS):
            counts += np.bincount(buckets, minlength=1 << BITS)
        used = np.flatnonzero(counts)
        rows.append({"buckets": used.astype(np.int32).tobytes(),
                     "shares": (counts[used] / max(1, counts.sum())).astype(np.float32).tobytes()})
    return pa.array(rows, pa.struct([("buckets", pa.binary()), ("shares", pa.binary())]))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int, *, epochs: int = 4,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) of a multinomial regression after per-coordinate leader updates.

    An example is (feature numbers, values, class). A weight stays exactly
    zero until its accumulated gradient exceeds ``l1``.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for index, values, label in examples:
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = ni + gradient ** 2
            z[index] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[index] = grown
    return weights(z, n)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores with the least log loss on rows that training did not see."""
    candidates = np.geomspace(0.02, 20, 121)
    losses = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
              for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def fit(labelled: DataFrame, fit_rows: int = 4000) -> LanguageModel:
    """Learn from ``doc_id, text, lang``. IDF covers all rows; the weights see at most ``fit_rows``.

    The sample is spread evenly over the languages, and every fifth row of it
    serves calibration only. Rows without text or language are ignored. Without any
    usable row the model answers ``und`` for every text.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and text != '' and lang is not null")
    chosen = bounded_sample(usable, "doc_id", "lang", fit_rows)
    rows = (usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
            .select("doc_id", "lang", F.arrow_udf(_term_frequencies, "buckets binary, shares binary")("text")
                    .alias("terms")).collect())
    if not rows:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    n_texts, seen_in = document_frequencies(usable)
    idf = np.log((1 + n_texts) / (1 + seen_in)) + 1
    languages = tuple(sorted({r.lang for r in rows}))
    examples = []
    rows.sort(key=lambda r: (r.doc_id, r.lang))
    for r in (rows[i] for i in np.random.default_rng(0).permutation(len(rows))):
        index = np.frombuffer(r.terms.buckets, np.int32)
        values = np.frombuffer(r.terms.shares, np.float32) * idf[index] * SCALE
        examples.append((np.append(index, np.int32(1 << BITS)), np.append(values, 1.0).astype(np.float32),
                         languages.index(r.lang)))
    left_out = examples[::5] if len(examples) >= 50 else examples
    training = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    weights = train_ftrl(training, (1 << BITS) + 1, len(languages))
    t = best_temperature(np.array([v @ weights[i] for i, v, _ in left_out]), np.array([c for _, _, c in left_out]))
    return LanguageModel(languages, (weights[:-1] * (idf * SCALE / t)[:, None]).astype(np.float32), weights[-1] / t)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``lang_pred`` and ``score``, read from whole texts.

    Empty, null and letterless texts give ``und`` with score 0. Other columns
    pass unchanged; an earlier ``language`` column is replaced.
    """
    return docs.withColumn("language", _language(model))


def _language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in python_rows(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()("text")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and probability of every document, learned from the labels of four documents in five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~is_held_out()))
    return (identify(docs.drop("lang"), model)
            .select("doc_id", is_held_out().alias("held_out"), "language.lang_pred", "language.score"))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told with at least ``least_score``, with their columns as they were.

    The model learns from the documents' own non-null ``lang``. Texts without letters go.
    """
    name = free_name(docs)
    found = docs.withColumn(name, _language(fit(docs)))
    return found.where((F.col(name)["lang_pred"] != UNDETERMINED) & (F.col(name)["score"] >= least_score)).drop(name)
