"""Running an existing Python row function over the order items, with diagnostics.

The example function is a payment rule written row by row in Python, as an
older predictor might have been: it reads the net amount with ``float`` and
therefore fails on blank, 'n/a' or decimal-comma amounts. These jobs show
what the library does with such a function: apply it safely, diagnose it
per row, and reject it when it fails anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldfill.operators import row_functions as R
from fieldfill.plans.sales import curated_items
from fieldfill.sources.order_items import ITEM_KEYS

RULE_INPUTS = ("TOTALCREDITCHECKSTATUS", "NETAMOUNT")


def payment_rule_by_row(row: dict) -> str:
    """Payment terms from credit status and amount, one row at a time."""
    if row["TOTALCREDITCHECKSTATUS"] in ("B", "R"):
        return "Z001"
    amount = float(row["NETAMOUNT"])
    if amount > 100000:
        return "Z002"
    if amount > 10000:
        return "Z003"
    return "Z004"


def apply_row_function(spark: SparkSession, data_dir: str, fn=payment_rule_by_row) -> DataFrame:
    """The row function applied to every clean item; NULL where it raises."""
    return R.apply_row_function(curated_items(spark, data_dir), fn, RULE_INPUTS, ITEM_KEYS)


def row_function_diagnostics(spark: SparkSession, data_dir: str, fn=payment_rule_by_row) -> DataFrame:
    """Per item: success, value, error message, error type and time of the row function."""
    return R.row_function_diagnostics(curated_items(spark, data_dir), fn, RULE_INPUTS, ITEM_KEYS)


def validate_row_function(spark: SparkSession, data_dir: str, fn=payment_rule_by_row) -> DataFrame:
    """Whether the row function is acceptable: no failure on any item and not NULL on all."""
    return R.validate_row_function(row_function_diagnostics(spark, data_dir, fn))
