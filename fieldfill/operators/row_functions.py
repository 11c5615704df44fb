"""Applying a caller-supplied Python row function to a table, safely.

The function takes one row (a dict of column values) and returns one value.
It runs inside ``mapInPandas`` on Arrow batches, so Spark partitions the work
and only the selected columns travel to Python. A row on which the function
raises gets NULL instead of failing the job; the diagnostics variant also
records the error and the time spent on each row.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RowFunction = Callable[[dict], object]


def _ship_by_value(*fns) -> None:
    """Pickle the given functions' modules by value, so executors need not install them."""
    from pyspark import cloudpickle
    for fn in fns:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__ != "__main__":
            cloudpickle.register_pickle_by_value(module)


def _rows(pdf):
    cols = list(pdf.columns)
    for values in pdf.itertuples(index=False, name=None):
        yield {c: (None if v is None or v != v else v) for c, v in zip(cols, values)}


def apply_row_function(df: DataFrame, fn: RowFunction, inputs: Sequence[str], keys: Sequence[str],
                       value_type: str = "string") -> DataFrame:
    """``keys`` plus ``value`` = fn(row) for every row; NULL where fn raises."""
    cast = _caster(value_type)
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("value", _type(value_type))])

    def run(batches):
        import pandas as pd
        for pdf in batches:
            out = []
            for row in _rows(pdf[list(inputs)]):
                try:
                    out.append(cast(fn(row)))
                except Exception:
                    out.append(None)
            yield pd.concat([pdf[list(keys)].reset_index(drop=True),
                             pd.DataFrame({"value": pd.Series(out, dtype=object)})], axis=1)

    cols = list(dict.fromkeys([*keys, *inputs]))
    _ship_by_value(fn, run)
    return df.select(*cols).mapInPandas(run, schema)


def row_function_diagnostics(df: DataFrame, fn: RowFunction, inputs: Sequence[str], keys: Sequence[str],
                             value_type: str = "string") -> DataFrame:
    """Per row: success, value, error message, error type and execution time in milliseconds."""
    cast = _caster(value_type)
    schema = T.StructType([df.schema[k] for k in keys] + [
        T.StructField("success", T.BooleanType()), T.StructField("value", _type(value_type)),
        T.StructField("error_message", T.StringType()), T.StructField("error_type", T.StringType()),
        T.StructField("execution_time_ms", T.DoubleType())])

    def run(batches):
        import pandas as pd
        for pdf in batches:
            recs = []
            for row in _rows(pdf[list(inputs)]):
                start = time.perf_counter()
                try:
                    recs.append((True, cast(fn(row)), None, None))
                except Exception as exc:
                    recs.append((False, None, str(exc), type(exc).__name__))
                recs[-1] = recs[-1] + ((time.perf_counter() - start) * 1000.0,)
            diag = pd.DataFrame(recs, columns=["success", "value", "error_message", "error_type",
                                               "execution_time_ms"]).astype({"value": object})
            yield pd.concat([pdf[list(keys)].reset_index(drop=True), diag], axis=1)

    cols = list(dict.fromkeys([*keys, *inputs]))
    _ship_by_value(fn, run)
    return df.select(*cols).mapInPandas(run, schema)


def validate_row_function(diagnostics: DataFrame) -> DataFrame:
    """One row: rows, failures, NULL results and whether the function is acceptable.

    A function fails validation if it raises on any row or returns NULL on
    every row.
    """
    n = F.count(F.lit(1))
    return diagnostics.agg(
        n.alias("rows"), F.count_if(~F.col("success")).alias("failures"),
        F.count_if(F.col("success") & F.col("value").isNull()).alias("null_results"),
        F.sum("execution_time_ms").alias("total_time_ms")).withColumn(
        "valid", (F.col("failures") == 0) & (F.col("null_results") < F.col("rows")))


def _type(name: str) -> T.DataType:
    return {"string": T.StringType(), "double": T.DoubleType(), "long": T.LongType(),
            "int": T.IntegerType(), "boolean": T.BooleanType()}[name]


def _caster(name: str):
    if name == "string":
        return lambda v: None if v is None else str(v)
    if name == "double":
        return lambda v: None if v is None else float(v)
    if name in ("long", "int"):
        return lambda v: None if v is None else int(v)
    return lambda v: None if v is None else bool(v)
