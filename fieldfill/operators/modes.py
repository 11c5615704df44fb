"""Most-frequent-value aggregates: the counting step every lookup is built from.

A mode is found in two aggregations. The first counts (group, value) pairs
with map-side combining; the second keeps, per group, the pair that sorts
first on (count descending, value ascending, NULL last) together with the
group's total. Both are ordinary aggregates, so a group holding a third of
all rows is combined inside every map task before any shuffle, and no window
ever has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def winner(value: Column, count: Column) -> Column:
    """Struct whose minimum is the mode: largest count, then smallest value, NULL last."""
    return F.struct((-count).alias("neg"), value.isNull().alias("is_null"), value.alias("v"))


def pair_counts(df: DataFrame, groups: Sequence[str], value: str,
                weight: str | Column | None = None, ignore_null: bool = False) -> DataFrame:
    """Rows (or weight sums) per (group..., value)."""
    src = df.where(F.col(value).isNotNull()) if ignore_null else df
    n = F.sum(weight).cast("long") if weight is not None else F.count(F.lit(1))
    return src.groupBy(*groups, value).agg(n.alias("_n"))


def modes_from_counts(counts: DataFrame, groups: Sequence[str], value: str,
                      count: str = "_n") -> DataFrame:
    """Per group: the winning value, its count (support) and the group's total."""
    best = counts.groupBy(*groups).agg(
        F.min(winner(F.col(value), F.col(count))).alias("_w"),
        F.sum(count).cast("long").alias("total"))
    return (best.where(F.col("_w").isNotNull())
            .select(*groups, F.col("_w.v").alias("value"),
                    (-F.col("_w.neg")).cast("long").alias("support"), "total"))


def mode_table(df: DataFrame, groups: Sequence[str], value: str, *,
               weight: str | Column | None = None, ignore_null: bool = False,
               min_support: int = 1, support_on: str = "winner") -> DataFrame:
    """Most frequent ``value`` per group, kept when it has enough support.

    ``support_on='winner'`` compares the winner's count with ``min_support``;
    ``'group'`` compares the group's total. NULL is counted as a value unless
    ``ignore_null``. With no groups the result is the overall mode, one row,
    or no row at all when there is no input.
    """
    out = modes_from_counts(pair_counts(df, groups, value, weight, ignore_null), groups, value)
    if min_support > 1:
        out = out.where(F.col("support" if support_on == "winner" else "total") >= min_support)
    return out


def top_values(counts: DataFrame, groups: Sequence[str], value: str, k: int,
                count: str = "_n") -> DataFrame:
    """The k most frequent values of each group as an ordered array (ties to the smallest value).

    A rank filter keeps at most k rows per group (Spark applies it partially
    before the shuffle), so only those k rows are gathered into the array.
    """
    order = Window.partitionBy(*groups).orderBy(
        F.col(count).desc(), F.col(value).asc_nulls_last())
    ranked = (counts.withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= k))
    gathered = ranked.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct("_rank", F.col(value).alias("v")))).alias("_top"))
    return gathered.select(*groups, F.transform("_top", lambda s: s["v"]).alias("top"))
