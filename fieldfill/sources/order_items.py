"""Curation of raw sales-document items and the history/later split.

Raw order items arrive as extracted versions: exact repeats, re-sent
corrections and late arrivals are all present, and code values carry stray
white space. Curation keeps one current row per document item so that
fitting and scoring see each item once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfill.functions.text import strip_text

ITEM_KEYS = ("SALESDOCUMENT", "SALESDOCUMENTITEM")
VERSION_COL = "LOADED_AT"
CREATED_COL = "CREATIONTIMESTAMP"
# Free-text columns that curation leaves exactly as extracted.
UNSTRIPPED = ("NETAMOUNT", "ITEMDESCRIPTION")
# The default boundary between training history and later items.
DEFAULT_CUTOFF = _dt.datetime(2022, 1, 1)

# Declared schema of the raw order-item extract.
ORDER_ITEMS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ITEM_KEYS]
    + [T.StructField(CREATED_COL, T.TimestampNTZType()), T.StructField(VERSION_COL, T.TimestampNTZType())]
    + [T.StructField(n, T.StringType()) for n in (
        "SOLDTOPARTY", "SHIPTOPARTY", "SALESDOCUMENTTYPE", "SALESORGANIZATION",
        "DISTRIBUTIONCHANNEL", "ORGANIZATIONDIVISION", "CUSTOMERPAYMENTTERMS", "SALESGROUP",
        "HEADERINCOTERMSCLASSIFICATION", "ITEMINCOTERMSCLASSIFICATION", "SHIPPINGCONDITION",
        "SHIPPINGPOINT", "PLANT", "SALESOFFICE", "COUNTRY", "CUSTOMERGROUP",
        "ADDITIONALCUSTOMERGROUP1", "TOTALCREDITCHECKSTATUS", "NETAMOUNT", "TRANSACTIONCURRENCY")]
    + [T.StructField("BILLINGDOCUMENTDATE", T.DateType()), T.StructField("ITEMDESCRIPTION", T.StringType())]
)


def read_order_items(spark, path: str) -> DataFrame:
    """Read the raw extract with its declared schema (no inference)."""
    return spark.read.schema(ORDER_ITEMS_SCHEMA).parquet(path)


def code_columns(df: DataFrame) -> list[str]:
    """String columns holding codes: every string column but the free-text ones."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in UNSTRIPPED]


def strip_codes(df: DataFrame) -> DataFrame:
    """Strip white space from both ends of every code column; other columns pass unchanged."""
    codes = set(code_columns(df))
    return df.select(*[strip_text(c).alias(c) if c in codes else F.col(c) for c in df.columns])


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One current, stripped row per document item.

    The rows are hash-partitioned once by item key. Within that partitioning,
    one row of the latest loaded version of each item is kept, which drops exact
    repeats too (rows equal in item key and load time are copies of each
    other). The whole curation costs a single shuffle that no hot key can
    unbalance, since item keys are unique up to their versions. The result is
    idempotent and independent of input order.
    """
    stripped = strip_codes(raw)
    keys = list(ITEM_KEYS)
    latest = Window.partitionBy(*keys).orderBy(F.col(VERSION_COL).desc())
    return (stripped
            .repartition(*keys)
            .withColumn("_version_rank", F.row_number().over(latest))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def split_label(cutoff: _dt.datetime = DEFAULT_CUTOFF, ts: str = CREATED_COL):
    """'train' strictly before the cutoff, else 'test' (a row exactly at the cutoff is test)."""
    return F.when(F.col(ts) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def history_before(clean: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Tag each clean item with its split at the cutoff."""
    return clean.select(*ITEM_KEYS, CREATED_COL, split_label(cutoff).alias("split"))


def train_rows(clean: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Training history: items created strictly before the cutoff (pushed down to the scan)."""
    return clean.where(F.col(CREATED_COL) < F.lit(cutoff))


def test_rows(clean: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Later items: created at or after the cutoff."""
    return clean.where(F.col(CREATED_COL) >= F.lit(cutoff))
