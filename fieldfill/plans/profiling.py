"""Profiling jobs: what the columns hold and which ones predict a target.

Several columns are profiled in one pass by unpivoting them into
(column, value) pairs and counting the pairs once with map-side combining;
every statistic is then an aggregate over those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfill.operators.evaluation import ratio
from fieldfill.operators.modes import mode_table, pair_counts, winner
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import curated_items, sales_splits
from fieldfill.sources.order_items import read_order_items
from fieldfill.sources.tables import WORKLOAD_TABLES, describe_tables as _describe
from fieldfill.sources.tables import read_table, run_probes as _run_probes, table_path

# Candidate key columns for ranking single-column lookups.
LOOKUP_CANDIDATES = (
    "SOLDTOPARTY", "SHIPTOPARTY", "SALESDOCUMENTTYPE", "SALESORGANIZATION", "DISTRIBUTIONCHANNEL",
    "ORGANIZATIONDIVISION", "SHIPPINGCONDITION", "SHIPPINGPOINT", "PLANT", "SALESOFFICE", "COUNTRY",
    "CUSTOMERGROUP", "TOTALCREDITCHECKSTATUS", "TRANSACTIONCURRENCY",
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def unpivot(df: DataFrame, columns: Sequence[str], name: str = "column_name",
            value: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column name, value as text) rows, one per input row and column."""
    recs = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(*keep, F.explode(F.array(*recs)).alias("_r")).select(*keep, f"_r.{name}", f"_r.{value}")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, distinct non-NULL values, NULL rows, most frequent non-NULL value."""
    counts = pair_counts(unpivot(df, columns), ["column_name"], "v")
    best = F.min(F.when(F.col("v").isNotNull(), winner(F.col("v"), F.col("_n"))))
    return counts.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("total"),
        F.count("v").alias("unique_values"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        best["v"].alias("mode_value"))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct values, NULLs and most frequent value of each text column of the clean items."""
    clean = curated_items(spark, data_dir)
    return column_profile(clean, string_columns(clean))


def approx_profile(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14,
                   exact_below: int = 100) -> DataFrame:
    """Rows and NULLs exactly, distinct values approximately, in one scan plus a small exact pass.

    Distinct values are estimated with mergeable HyperLogLog sketches
    (``hll_sketch_agg``, 2^lg_config_k buckets; relative standard error about
    1.04 / 2^(lg_config_k / 2), 0.8% at the default), which every map task
    builds and the final task merges, so the scan stays one pass however
    large the table. Columns whose estimate is small (so that their true
    count may be at most ``exact_below``) are counted exactly in a second
    pass over just those columns, whose distinct values are few by
    construction.
    """
    n = F.count(F.lit(1))
    first = df.agg(n.alias("_rows"), *[F.struct(
        F.count_if(F.col(c).isNull()).alias("nulls"),
        F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias("approx")).alias(c) for c in columns])
    # One row with one small struct per column: read it once, so the scan is not repeated.
    row = first.collect()[0]
    spark = df.sparkSession
    stats = spark.createDataFrame(
        [(row["_rows"], c, row[c]["nulls"], row[c]["approx"]) for c in columns],
        "_rows long, column_name string, nulls long, approx long")
    small = [c for c in columns if row[c]["approx"] <= 3 * exact_below]
    if small:
        exact = (pair_counts(unpivot(df, small), ["column_name"], "v")
                 .groupBy("column_name").agg(F.count("v").alias("_exact")))
        stats = stats.join(exact, "column_name", "left")
    else:
        stats = stats.withColumn("_exact", F.lit(None).cast("long"))
    return stats.select("column_name", F.col("_rows").alias("rows"), F.col("nulls").alias("null_count"),
                        F.coalesce(F.col("_exact"), F.col("approx")).cast("double").alias("approx_distinct"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast profile of every text column over all raw item rows."""
    raw = read_order_items(spark, table_path(data_dir, "order_items"))
    return approx_profile(raw, string_columns(raw))


def top_counts(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent values (NULL counted, ties to the smallest, NULL last) with 100 * share."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("count").desc(), F.col(column).asc_nulls_last()).limit(k)
    by_rank = Window.orderBy(F.col("count").desc(), F.col(column).asc_nulls_last())
    return top.select(F.row_number().over(by_rank).cast("int").alias("rank"), F.col(column).alias("value"),
                      "count", (F.lit(100.0) * F.col("count") / total).alias("pct"))


def value_distribution(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent sales groups of the history with counts and shares."""
    train, _ = sales_splits(spark, data_dir, materialized=True)
    return top_counts(train, S.SALES_GROUP, k)


def conditional_distribution(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Most frequent shipping condition of each of the largest sales organisations."""
    train, _ = sales_splits(spark, data_dir)
    modes = mode_table(train, [S.ORG], S.SC)
    return (modes.orderBy(F.col("total").desc(), F.col(S.ORG).asc_nulls_last()).limit(k)
            .select(F.col(S.ORG).alias("group_val"), F.col("value").alias("mode_target"),
                    F.col("support").alias("mode_count"), "total",
                    (F.lit(100.0) * F.col("support") / F.col("total")).alias("mode_pct")))


def rank_lookup_keys(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """In-sample accuracy of a single-column lookup for each candidate; NULL keys left out.

    One unpivot and three aggregations rank every candidate in a single plan.
    """
    cands = [c for c in candidates if c != target]
    pairs = unpivot(df, cands, name="lookup_column", value="k", keep=[target]).where(F.col("k").isNotNull())
    counts = pairs.groupBy("lookup_column", "k", target).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counts.groupBy("lookup_column", "k").agg(F.max("_n").alias("_best"), F.sum("_n").alias("_rows"))
    out = per_key.groupBy("lookup_column").agg(
        F.count(F.lit(1)).alias("unique_keys"), F.sum("_best").cast("long").alias("correct_predictions"),
        F.sum("_rows").cast("long").alias("total_rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in cands], "lookup_column string")
    return (names.join(out, "lookup_column", "left").select(
        "lookup_column", F.coalesce("unique_keys", F.lit(0)).alias("unique_keys"),
        F.coalesce("correct_predictions", F.lit(0)).alias("correct_predictions"),
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        (F.lit(100.0) * ratio(F.col("correct_predictions"), F.col("total_rows"))).alias("accuracy_pct"))
        .orderBy(F.col("accuracy_pct").desc_nulls_last(), "lookup_column"))


def rank_lookup_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate columns by how well a single-column lookup predicts payment terms."""
    train, _ = sales_splits(spark, data_dir)
    return rank_lookup_keys(train, S.PAYMENT_TERMS, LOOKUP_CANDIDATES)


def target_summary(df: DataFrame, target: str, segment: str, n_segments: int = 30,
                   n_values: int = 10) -> DataFrame:
    """Overall mode, modes of the largest segments and the most frequent values, as one table.

    NULL targets are never a value but count in every denominator.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    overall = (mode_table(df.withColumn("_g", F.lit(1)), ["_g"], target, ignore_null=True)
               .select(F.lit("overall").alias("section"), F.lit(None).cast("string").alias("item"),
                       "value", F.col("support").alias("count"), ratio(F.col("support"), total).alias("share")))
    seg_rows = (df.where(F.col(segment).isNotNull()).groupBy(segment).agg(F.count(F.lit(1)).alias("_rows"))
                .orderBy(F.col("_rows").desc(), F.col(segment).asc()).limit(n_segments))
    seg_modes = mode_table(df.where(F.col(segment).isNotNull()), [segment], target, ignore_null=True)
    segments = (seg_rows.join(seg_modes, segment, "left")
                .select(F.lit("segment").alias("section"), F.col(segment).cast("string").alias("item"),
                        "value", F.coalesce("support", F.lit(0)).cast("long").alias("count"),
                        ratio(F.coalesce("support", F.lit(0)), F.col("_rows")).alias("share")))
    tops = (top_counts(df.where(F.col(target).isNotNull()), target, n_values)
            .select(F.lit("top_value").alias("section"), F.col("rank").cast("string").alias("item"),
                    "value", "count", ratio(F.col("count"), total).alias("share")))
    return overall.unionByName(segments).unionByName(tops)


def target_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review summary of the sales group, segmented by sales organisation."""
    train, _ = sales_splits(spark, data_dir, materialized=True)
    return target_summary(train, S.SALES_GROUP, S.ORG)


def key_determinism(df: DataFrame, key: str, targets: Sequence[str]) -> DataFrame:
    """Per target: share of rows whose key always had a single value (NULL is a value)."""
    long = unpivot(df, targets, name="target", value="v", keep=[key])
    counts = long.groupBy("target", key, "v").agg(F.count(F.lit(1)).alias("_n"))
    per_key = counts.groupBy("target", key).agg(F.count(F.lit(1)).alias("_values"), F.sum("_n").alias("_rows"))
    det = F.col("_values") == 1
    return per_key.groupBy("target").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(det).alias("determined_keys"),
        F.coalesce(F.sum(F.when(det, F.col("_rows"))), F.lit(0)).cast("long").alias("determined_rows"),
        F.sum("_rows").alias("_all")).select(
        "target", "keys", "determined_keys", "determined_rows",
        ratio(F.col("determined_rows"), F.col("_all")).alias("share"))


def key_determinism_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of history rows whose customer always had one value, per sales target."""
    train, _ = sales_splits(spark, data_dir)
    return key_determinism(train, S.SOLD, S.TARGETS)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every workload table with its type and the table's row count."""
    return _describe({n: read_table(spark, data_dir, n) for n in WORKLOAD_TABLES})


# Exploratory questions asked of the order items before choosing cascade keys.
EXPLORATORY_PROBES = (
    "SELECT SALESORGANIZATION, count(*) AS n FROM order_items GROUP BY SALESORGANIZATION ORDER BY n DESC",
    "SELECT SOLDTOPARTY, count(DISTINCT CUSTOMERPAYMENTTERMS) AS terms FROM order_items "
    "GROUP BY SOLDTOPARTY HAVING count(DISTINCT CUSTOMERPAYMENTTERMS) > 1",
    "SELECT SALESDOCUMENTTYPE, SHIPPINGCONDITION, count(*) AS n FROM order_items "
    "GROUP BY SALESDOCUMENTTYPE, SHIPPINGCONDITION",
    "SELECT PLANT, SHIPPINGPOINT, count(*) AS n FROM order_items WHERE SHIPPINGPOINT <> '' "
    "GROUP BY PLANT, SHIPPINGPOINT",
    "SELECT * FROM order_items WHERE NETAMOUNT NOT RLIKE '^-?[0-9]+(\\\\.[0-9]+)?$'",
)


def run_probes(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """Run the exploratory probes over the order items, logging success and capped row count."""
    spark.read.parquet(table_path(data_dir, "order_items")).createOrReplaceTempView("order_items")
    return _run_probes(spark, EXPLORATORY_PROBES, max_rows)

