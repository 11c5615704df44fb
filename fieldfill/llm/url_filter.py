"""Judge URLs by host rules, and by a classifier where no rule fits.

The URLs that rules decide are the labelled examples: a logistic regression on hashed character
n-grams of host and path learns from a small table of them what blocked addresses look like.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import bounded_sample
from fieldfill.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: the host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``.

    A-Z of the host are lower-cased. Both are empty for null and where ``://`` is missing.
    """
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    def chosen(field: str) -> Column:
        fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                       getattr(r, field)) for r in sorted(rules, key=lambda r: -len(r.name))]
        return F.coalesce(*fits, F.lit(None).cast("string"))
    return urls.select("*", chosen("name").alias("rule"), chosen("verdict").alias("rule_verdict"))


def fit(labelled: DataFrame, features: int = 1 << 13) -> PipelineModel | None:
    """Learn ``blocked`` (0 or 1) from ``host`` and ``path``; None if the table has no rows or one class only."""
    if labelled.select("blocked").distinct().count() < 2:
        return None
    stages, vectors = [SQLTransformer(statement="""
        SELECT *, split(concat('^', host, '$'), '') AS host_letters, split(concat('^', path, '$'), '') AS path_letters
        FROM __THIS__""")], []
    for part in ("host", "path"):
        stages += [NGram(n=3, inputCol=f"{part}_letters", outputCol=f"{part}_ngrams"),
                   HashingTF(numFeatures=features, binary=True, inputCol=f"{part}_ngrams", outputCol=f"{part}_vector")]
        vectors.append(f"{part}_vector")
    stages += [VectorAssembler(inputCols=vectors, outputCol="features"),
               LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=30)]
    return Pipeline(stages=stages).fit(labelled)


def judge(urls: DataFrame, key: str, rules: Sequence[Rule] = RULES, fit_rows: int = 4000) -> DataFrame:
    """``key, host, path, rule, verdict, block_score`` of every row of ``urls`` (column ``url``).

    A fitting rule decides. Other URLs are blocked from a score of 0.5, by a model that
    learned from at most ``fit_rows`` distinct URLs the rules decided. Without blocked and allowed
    examples, and for URLs without a host, the score is 0 and the verdict ``allow``.
    """
    host, path = url_parts(F.col("url"))
    parts = with_rule(urls.select(F.col(key), host.alias("host"), path.alias("path")), rules)
    decided = (parts.where("rule is not null")
               .select(F.concat("host", "path").alias("address"), "host", "path",
                       (F.col("rule_verdict") == "block").cast("double").alias("blocked")).distinct())
    chosen = bounded_sample(decided, "address", "blocked", fit_rows).select("address")
    # Training passes over its rows many times, so the small table is written first.
    model = fit(materialize(decided.join(F.broadcast(chosen), "address", "left_semi").coalesce(1), "labelled-urls"))
    if model is None:
        scored = parts.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(parts).withColumn("block_score", vector_to_array("probability")[1])
    score = F.when(F.col("host") == "", 0.0).otherwise(F.col("block_score"))
    verdict = F.coalesce("rule_verdict", F.when(score >= 0.5, "block").otherwise("allow"))
    return scored.select(key, "host", "path", "rule", verdict.alias("verdict"), score.alias("block_score"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")
