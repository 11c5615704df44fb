"""Customers' habits: when they changed for good, and which single items break them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.operators.modes import modes_from_counts, pair_counts
from fieldfill.plans import sales_specs as S
from fieldfill.plans.profiling import unpivot
from fieldfill.plans.sales import curated_items
from fieldfill.sources.order_items import CREATED_COL, ITEM_KEYS, UNSTRIPPED
from fieldfill.sources.workspace import materialize, output_path

# What a change of habit costs, in days that keep to the habit otherwise.
CHANGE_COST = 5
HABIT = "habit int, from_date date, value string, days long, kept long"


def habit_of_each_day(values: Sequence[str], change_cost: int = CHANGE_COST) -> list[str]:
    """The habit of each day, given each day's value: the fewest exceptions, where a change costs as much as ``change_cost`` of them.

    Among equally good cuts the one with the fewest changes wins, then the one with the smallest habit on the first day where
    they differ. Works from the last day back, with the best cost of the rest for every habit, and then reads the habits forward.
    """
    names, day = np.unique(np.array(values, object), return_inverse=True)
    # One number orders cuts by cost, then by changes; there are fewer changes than days.
    unit = len(values) + 1
    change = change_cost * unit + 1
    rest = np.zeros((len(values) + 1, len(names)), np.int64)
    for d in range(len(values) - 1, -1, -1):
        rest[d] = np.minimum(rest[d + 1], rest[d + 1].min() + change) if d < len(values) - 1 else 0
        rest[d] += unit
        rest[d, day[d]] -= unit
    habits = [int(rest[0].argmin())]
    for d in range(1, len(values)):
        ways = rest[d] + change
        ways[habits[-1]] -= change
        habits.append(int(ways.argmin()))
    return [names[h] for h in habits]


def _habits(customers: pa.Array) -> pa.Array:
    rows = []
    for days in customers.to_pylist():
        habits = habit_of_each_day([d["value"] for d in days])
        starts = [i for i in range(len(days)) if not i or habits[i] != habits[i - 1]]
        rows.append([{"habit": n, "from_date": days[a]["day"], "value": habits[a], "days": b - a,
                      "kept": sum(d["value"] == habits[a] for d in days[a:b])}
                     for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(days)]), 1)])
    return pa.array(rows, pa.list_(pa.struct([("habit", pa.int32()), ("from_date", pa.date32()), ("value", pa.string()),
                                              ("days", pa.int64()), ("kept", pa.int64())])))


def habit_changes(items: DataFrame, targets: Sequence[str] = S.TARGETS, customer: str = S.SOLD) -> DataFrame:
    """``customer, target, habit, from_date, value, days, kept``: the lasting habits of each customer, in time.

    A day counts once, with its most frequent value; NULL is no value. However many items a customer has, only its days are
    brought together, and the calendar bounds their number.
    """
    dated = unpivot(items.withColumn("day", F.to_date(CREATED_COL)), targets, "target", "value", (customer, "day"))
    groups = [customer, "target"]
    daily = modes_from_counts(pair_counts(dated, [*groups, "day"], "value", ignore_null=True), [*groups, "day"], "value")
    history = daily.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("_days"))
    found = F.arrow_udf(_habits, f"array<struct<{HABIT.replace(' ', ':').replace(',:', ',')}>>")
    return history.select(*groups, F.inline(found("_days")))


def suspect_items(items: DataFrame, targets: Sequence[str] = S.TARGETS, customer: str = S.SOLD,
                  least_others: int = 20, least_percent: int = 95) -> DataFrame:
    """Recorded values that break a habit: ``SALESDOCUMENT, SALESDOCUMENTITEM, target, value, expected, support, total``.

    An item is suspect if its customer has at least ``least_others`` other values of the target and ``least_percent`` percent of them
    are one same other value. Habits are found from counts, and each customer's are joined to its items in one row.
    """
    modes = modes_from_counts(pair_counts(unpivot(items, targets, "target", "value", (customer,)), [customer, "target"], "value",
                                          ignore_null=True), [customer, "target"], "value")
    # All values but one other than the habit's make up the others of a suspect item.
    broken = modes.where((F.col("support") < F.col("total")) & (F.col("total") - 1 >= least_others)
                         & (F.col("support") * 100 >= (F.col("total") - 1) * least_percent))
    habits = [F.max(F.when(F.col("target") == t, F.struct("value", "support", "total"))).alias(f"_{t}") for t in targets]
    # Both sides are stored, so that Spark can split the items of a very frequent customer.
    by_customer = materialize(broken.groupBy(F.col(customer).alias("_customer")).agg(*habits), "broken_habits")
    found = F.array(*[F.when(F.col(t).cast("string") != F.col(f"_{t}.value"), F.struct(
        F.lit(t).alias("target"), F.col(t).cast("string").alias("value"), F.col(f"_{t}.value").alias("expected"),
        F.col(f"_{t}.support").alias("support"), (F.col(f"_{t}.total") - 1).alias("total"))) for t in targets])
    return (items.join(by_customer, F.col(customer) == F.col("_customer"))
            .select(*ITEM_KEYS, F.explode(F.array_compact(found)).alias("_s")).select(*ITEM_KEYS, "_s.*"))


def stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(curated_items(spark, data_dir).drop(*UNSTRIPPED), "curated_order_items")


def habit_change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each customer has kept which habit in every sales field."""
    return habit_changes(curated_items(spark, data_dir))


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the recorded values that are probably mistakes, for correction, and return it."""
    out = output_path(spark, "suspect_values")
    suspect_items(stored_items(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)
