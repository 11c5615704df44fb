"""Accuracy, coverage and error analysis of filled fields.

A prediction is right only when it equals the actual value and both are
non-NULL; a NULL never matches and stays in the denominator. Every metric is
one grouped aggregate over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfill.operators.modes import winner


def is_right(prediction: str | Column = "prediction", actual: str | Column = "actual") -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    a = F.col(actual) if isinstance(actual, str) else actual
    return F.coalesce(p == a, F.lit(False))


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def evaluate(scored: DataFrame, by: Sequence[str] = ("target",),
             prediction: str = "prediction", actual: str | None = "actual") -> DataFrame:
    """Per group: rows, predicted and NULL counts, accuracy, distinct predictions, coverage.

    Accuracy is NULL when no actual column is given.
    """
    p = F.col(prediction)
    n = F.count(F.lit(1))
    acc = (ratio(F.count_if(is_right(prediction, actual)), n) if actual
           else F.lit(None).cast("double"))
    return (scored.groupBy(*by).agg(
        n.alias("total_rows"),
        F.count(p).alias("predicted_count"),
        F.count_if(p.isNull()).alias("null_count"),
        acc.alias("accuracy"),
        F.count_distinct(p).alias("unique_predictions"))
        .withColumn("coverage", ratio(F.col("predicted_count"), F.col("total_rows"))))


def level_hit_shares(scored: DataFrame, by: Sequence[str] = ("target",)) -> DataFrame:
    """Rows, share and right rows answered by each level (and the default) per group.

    The rows are counted once; the shares come from those counts, one row per group and level.
    """
    per_level = scored.groupBy(*by, "hit_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_right()).alias("correct"))
    return per_level.select(*by, F.col("hit_level").cast("int"), "rows",
                            ratio(F.col("rows"), F.sum("rows").over(Window.partitionBy(*by))).alias("share"), "correct")


def compare_predictions(scored: DataFrame, first: str, second: str, actual: str = "actual") -> DataFrame:
    """Two predictors on the same rows: both accuracies, rows only one gets right, coverage, agreement."""
    r1, r2 = is_right(first, actual), is_right(second, actual)
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("rows"),
        ratio(F.count_if(r1), n).alias("first_accuracy"),
        ratio(F.count_if(r2), n).alias("second_accuracy"),
        F.count_if(r1 & ~r2).alias("first_only"),
        F.count_if(r2 & ~r1).alias("second_only"),
        ratio(F.count(F.col(first)), n).alias("first_coverage"),
        ratio(F.count_if(is_right(first, second)), n).alias("agreement"))


def confusion_pairs(scored: DataFrame, prediction: str = "prediction", actual: str = "actual") -> DataFrame:
    """Errors per unordered pair of values and each pair's share of all errors.

    The total is summed over the pairs, whose number depends on the codes and not on the rows.
    """
    p, a = F.col(prediction), F.col(actual)
    errors = scored.where(p.isNotNull() & a.isNotNull() & (p != a))
    pairs = errors.groupBy(F.least(p, a).alias("value_a"), F.greatest(p, a).alias("value_b")) \
        .agg(F.count(F.lit(1)).alias("errors"))
    total = F.sum("errors").over(Window.partitionBy())
    return pairs.select("value_a", "value_b", "errors", ratio(F.col("errors"), total).alias("share"))


def reciprocal_rank(candidates: Column, actual: Column) -> Column:
    """1 / position of the actual value in the candidate array; 0 if absent or NULL."""
    pos = F.array_position(candidates, actual)
    return F.when(actual.isNotNull() & (pos > 0), F.lit(1.0) / pos).otherwise(F.lit(0.0))


def outcome_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scored rows counted per (by..., prediction, actual) in ``_n``.

    Reports that join the rows with facts about a customer join these counts instead, so a customer
    with very many rows weighs no more than one with few.
    """
    return scored.groupBy(*by, "prediction", "actual").agg(F.count(F.lit(1)).alias("_n"))


def remap_diagnostic(counts: DataFrame) -> DataFrame:
    """Accuracy before and after mapping each predicted value to its most frequent actual value.

    ``counts`` are :func:`outcome_counts`. The mapping is learnt from the same rows' labels, so this is a
    diagnostic of systematic code swaps, never a predictor.
    """
    per_pair = (counts.where(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
                .groupBy("prediction", "actual").agg(F.sum("_n").alias("_n")))
    # A remapped code is right on exactly the rows of its most frequent actual value.
    codes = per_pair.groupBy("prediction").agg(
        F.min(winner(F.col("actual"), F.col("_n"))).alias("_w"), F.sum("_n").alias("_rows"),
        F.sum(F.when(is_right(), F.col("_n")).otherwise(0)).alias("_right"))
    changed = F.col("_w.v") != F.col("prediction")
    n = F.coalesce(F.sum("_rows"), F.lit(0))
    return codes.agg(
        n.alias("rows"), ratio(F.sum("_right"), n).alias("accuracy_before"),
        ratio(F.sum(-F.col("_w.neg")), n).alias("accuracy_after"), F.count_if(changed).alias("codes_changed"),
        F.coalesce(F.sum(F.when(changed, F.col("_rows"))), F.lit(0)).alias("rows_changed"))


def segment_accuracy(counts: DataFrame, segment: str = "segment") -> DataFrame:
    """Rows, share of all rows and accuracy per segment, from :func:`outcome_counts` with a segment column."""
    per = counts.groupBy(segment).agg(
        F.sum("_n").alias("rows"), F.sum(F.when(is_right(), F.col("_n")).otherwise(0)).alias("_right"))
    return per.select(
        F.col(segment), "rows", ratio(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("share"),
        ratio(F.col("_right"), F.col("rows")).alias("accuracy"))


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The first n rows in an explicit total order (a top-n report)."""
    return df.orderBy(*order_by).limit(n)


def rank_window(partition: Sequence[str], *order: Column):
    return Window.partitionBy(*partition).orderBy(*order)
