"""Fill fields automatically where predictions have proved reliable, and leave the rest to people.

The confidence of a prediction is the share of its lookup entry's rows that had the predicted value. How much
confidence is enough is learned per field, from history that the validated predictors have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfill.operators.cascade import CascadeSpec, FittedCascades, fit_cascades, predict_many
from fieldfill.operators.evaluation import is_right
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import sales_splits
from fieldfill.plans.tuning import VALIDATION_START
from fieldfill.sources.order_items import CREATED_COL, ITEM_KEYS
from fieldfill.sources.workspace import materialize, output_path

# Percent of automatic fills that must have been right on the validation rows.
RELIABLE_PERCENT = 95
# Confidences are added up in this many steps, so that no task holds all confidences of a field.
STEPS = 1000


def with_confidence(rows: DataFrame, fitted: FittedCascades, specs: Sequence[CascadeSpec]) -> DataFrame:
    """One row per (row, target) with actual, prediction and confidence."""
    return predict_many(rows, fitted, specs, ITEM_KEYS, with_support=True).select(
        *ITEM_KEYS, "target", "actual", "prediction",
        F.try_divide(F.col("support").cast("double"), F.col("total").cast("double")).alias("confidence"))


def confidence_limits(scored: DataFrame, percent: int = RELIABLE_PERCENT) -> DataFrame:
    """Per target, the lowest confidence from which on at least ``percent`` of the predictions are right.

    ``scored`` has target, actual, prediction and confidence. NULL predictions don't count. A target that never
    reaches the percentage has no row. Predictions are first counted per distinct confidence. Running sums
    over steps of confidence, then within each step, give the counts from every confidence upwards.
    """
    counts = (scored.where("prediction is not null").groupBy("target", "confidence")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_right()).alias("right"))
              .withColumn("step", F.floor(F.col("confidence") * STEPS)))
    higher = Window.partitionBy("target").orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = (counts.groupBy("target", "step").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
             .select("target", "step", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("n", "right")]))
    within = Window.partitionBy("target", "step").orderBy(F.col("confidence").desc())
    reached = counts.join(F.broadcast(steps), ["target", "step"]).select(
        "target", "confidence", *[(F.sum(c).over(within) + F.col(f"{c}_above")).alias(c) for c in ("n", "right")])
    return (reached.where(F.col("right") * 100 >= F.col("n") * percent)
            .groupBy("target").agg(F.min("confidence").alias("limit")))


def decide(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """``scored`` with the decision on each row: 'fill' from the target's limit on, else 'review'."""
    reliable = F.col("prediction").isNotNull() & (F.col("confidence") >= F.col("limit"))
    return scored.join(F.broadcast(limits), "target", "left").select(
        *scored.columns, F.when(reliable, "fill").otherwise("review").alias("decision"))


def fill_or_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the predicted fields of later items into automatic fills and a review list; write both and the limits."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    out = output_path(spark, "fill_or_review")
    known = FittedCascades.of(fit_cascades(train.where(F.col(CREATED_COL) < F.lit(VALIDATION_START)), S.ALL_SPECS))
    unseen = train.where(F.col(CREATED_COL) >= F.lit(VALIDATION_START))
    confidence_limits(with_confidence(unseen, known, S.ALL_SPECS)).write.parquet(f"{out}/limits")
    fitted = FittedCascades.of(fit_cascades(train, S.ALL_SPECS))
    decided = materialize(decide(with_confidence(test, fitted, S.ALL_SPECS), spark.read.parquet(f"{out}/limits")), "decided")
    for decision, name in (("fill", "fills"), ("review", "review_list")):
        decided.where(F.col("decision") == decision).write.parquet(f"{out}/{name}")
    return decided.select(*ITEM_KEYS, "target", "actual", "prediction", "confidence", "decision")
