"""Badge class prediction from the class history of each badge's user.

Labels live in a task table keyed by badge id; the user comes from the badge
table. Fitting joins the two, takes each user's most frequent class, and
falls back to the overall training mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.operators.modes import mode_table
from fieldfill.sources.tables import read_table
from fieldfill.sources.workspace import materialize


def distinct_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badges once each (rows with the same id are copies)."""
    return read_table(spark, data_dir, "badges").dropDuplicates(["Id"]).select("Id", "UserId")


def split_tasks(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return read_table(spark, data_dir, "badge_tasks").where(F.col("split") == split).select("Id", "Class")


def labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    badges = distinct_badges(spark, data_dir).where(F.col("UserId").isNotNull())
    return split_tasks(spark, data_dir, "train").join(badges, "Id")


def user_modes(spark: SparkSession, data_dir: str, min_rows: int = 1) -> DataFrame:
    """(UserId, Class, rows, class_count): each user's most frequent training class."""
    modes = mode_table(labelled_users(spark, data_dir), ["UserId"], "Class",
                       min_support=min_rows, support_on="group")
    return modes.select("UserId", F.col("value").cast("int").alias("Class"),
                        F.col("total").alias("rows"), F.col("support").alias("class_count"))


def default_class(spark: SparkSession, data_dir: str):
    """The most frequent class over all training task rows (ties to the smallest), as a scalar subquery."""
    train = split_tasks(spark, data_dir, "train").withColumn("_g", F.lit(1))
    return mode_table(train, ["_g"], "Class").select(F.col("value").cast("int")).scalar()


def entity_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent training class, for users with at least two labelled badges."""
    return user_modes(spark, data_dir, min_rows=2)


def score_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    rows = split_tasks(spark, data_dir, split)
    users = distinct_badges(spark, data_dir)
    # Stored, so that adaptive execution can split a user with very many badges.
    lookup = materialize(user_modes(spark, data_dir).select("UserId", F.col("Class").alias("_user_class")), "user_classes")
    default = default_class(spark, data_dir)
    scored = rows.join(users, "Id", "left").join(lookup, "UserId", "left")
    return scored.select("Id", "Class", "UserId", F.coalesce(F.col("_user_class"), default).alias("prediction"),
                         F.col("_user_class").isNotNull().alias("matched"))


def predict_badge_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of test badges from their user's training labels, else the overall training mode."""
    return score_split(spark, data_dir, "test").select(
        "Id", F.col("Class").alias("actual"), "prediction",
        F.when(F.col("matched"), 1).otherwise(2).cast("int").alias("hit_level"))


def enrich_and_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation badges with their user attached and looked up in the class lookup."""
    return score_split(spark, data_dir, "val").select("Id", "UserId", "prediction", "matched")
