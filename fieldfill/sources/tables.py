"""Reading input tables, naming them for SQL, and describing them."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of the field-fill workload, read as Parquet files named after them.
WORKLOAD_TABLES = (
    "order_items", "papers", "paper_authors", "author_tasks", "categories",
    "badges", "badge_tasks", "catalog_docs", "lookup_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def arriving_files(data_dir: str, name: str) -> str:
    """Path for streaming a table, whether it is one Parquet file or a folder of them.

    File streams take a folder or a pattern, but no single file; the braces make a pattern that fits only this table.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one Parquet table; scans prune columns and push filters."""
    return spark.read.parquet(table_path(data_dir, name))


def load_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet at ``path`` and make it queryable as ``name``, replacing any table of that name."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def register_tables(spark: SparkSession, tables: Mapping[str, object]) -> dict[str, DataFrame]:
    """Make frames queryable by name; pandas frames become Spark DataFrames first."""
    out = {}
    for name, frame in tables.items():
        df = frame if isinstance(frame, DataFrame) else spark.createDataFrame(frame)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def load_workload(spark: SparkSession, data_dir: str,
                  names: Iterable[str] = WORKLOAD_TABLES) -> dict[str, DataFrame]:
    """Register each workload table under its own name."""
    return {n: load_parquet(spark, n, table_path(data_dir, n)) for n in names}


_ERROR_SCHEMA = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("query", T.StringType()),
])


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query over the named tables.

    Errors come back as a one-row ``(error, query)`` frame rather than an exception, so a
    batch of exploratory queries can continue. To find those that only show while it runs, the query
    runs at once; its result is kept in Spark's cache until ``unpersist()``.
    """
    try:
        result = spark.sql(query).persist()
        result.count()
        return result
    except PySparkException as exc:
        return spark.createDataFrame([(str(exc), query)], _ERROR_SCHEMA)


_PROBE_SCHEMA = T.StructType([
    T.StructField("probe", T.IntegerType()),
    T.StructField("query", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.DoubleType()),
])


def run_probes(spark: SparkSession, queries: Iterable[str], max_rows: int = 1000) -> DataFrame:
    """Run exploratory queries, each capped at ``max_rows``, and log the outcome of each.

    The cap is always applied as a ``limit`` on the plan, and only the capped
    row count reaches the driver. One failing query does not stop the rest.
    """
    log = []
    for i, q in enumerate(queries, start=1):
        start = time.perf_counter()
        try:
            n = spark.sql(q).limit(max_rows).count()
            log.append((i, q, True, int(n), None))
        except PySparkException as exc:
            log.append((i, q, False, None, str(exc)))
        elapsed = (time.perf_counter() - start) * 1000.0
        log[-1] = log[-1] + (elapsed,)
    return spark.createDataFrame(log, _PROBE_SCHEMA)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): 1-based position, Spark SQL type name and the table's row count.

    Each table's count is one distributed aggregate; the per-column rows come
    from the schema and are joined to it, so no data passes through the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        cols = spark.createDataFrame(
            [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)],
            "table_name string, column_name string, position int, data_type string")
        counts = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        parts.append(cols.join(counts, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "position", "data_type", "row_count")
