"""Storing fitted cascades, and importing lookup files of older predictors.

A model is data, not code: one table of (target, level, key, value,
support, total) rows for any number of targets, partitioned on disk by
target and level so that loading one target's level reads only its files,
plus a small table of the specs that produced it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfill.operators.cascade import MODEL_SCHEMA, CascadeSpec, FittedCascades

MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]


def save_model(model: DataFrame, path: str) -> None:
    """Write a model table as Parquet partitioned by target and level."""
    model.select(*MODEL_COLUMNS).write.mode("overwrite").partitionBy("target", "level").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table back with its declared types and column order."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path).select(*MODEL_COLUMNS)


def spec_table(spark: SparkSession, specs: Sequence[CascadeSpec], model: DataFrame) -> DataFrame:
    """One row per (target, level) of the specs, with the number of model rows each level probes.

    A level that probes another level's lookup reports that lookup's entries.
    The default is the last level, with no key columns and one entry.
    """
    rows = []
    for s in specs:
        for i, lv in enumerate(s.levels, 1):
            keys = list(lv.probe_keys) if lv.probe_keys is not None else list(lv.keys)
            rows.append((s.model_target, i, keys, lv.min_support, lv.lookup_of or i, s.to_json()))
        rows.append((s.model_target, s.default_level, [], 1, s.default_level, s.to_json()))
    meta = spark.createDataFrame(rows, "target string, level int, key_columns array<string>, "
                                       "min_support int, source_level int, spec_json string")
    counts = model.groupBy("target", F.col("level").alias("source_level")).agg(
        F.count(F.lit(1)).alias("entries"))
    return (meta.join(F.broadcast(counts), ["target", "source_level"], "left")
            .select("target", "level", "key_columns", "min_support",
                    F.coalesce("entries", F.lit(0)).cast("long").alias("entries"), "spec_json"))


def save_bundle(fitted: FittedCascades, specs: Sequence[CascadeSpec], path: str) -> None:
    """Write the shared model table and the spec table side by side."""
    spark = fitted.model.sparkSession
    save_model(fitted.model, f"{path}/model")
    spec_table(spark, specs, fitted.model).write.mode("overwrite").parquet(f"{path}/specs")


def load_bundle(spark: SparkSession, path: str) -> tuple[list[CascadeSpec], FittedCascades, DataFrame]:
    """Restore specs, model and spec table; scoring needs no refit.

    Only the distinct spec texts (one per target) reach the driver.
    """
    specs_df = spark.read.parquet(f"{path}/specs")
    texts = [r["spec_json"] for r in specs_df.select("spec_json").distinct().collect()]
    specs = sorted((CascadeSpec.from_json(t) for t in texts), key=lambda s: s.model_target)
    fitted = FittedCascades.of(load_model(spark, f"{path}/model"), materialize=False)
    return specs, fitted, specs_df


def bundle_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(f"{path}/specs").schema
        return True
    except AnalysisException:
        return False


_IMPORTED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("key", T.ArrayType(T.StringType())),
    T.StructField("value", T.StringType()),
])

# Members whose text value is a saved predictor's default answer.
DEFAULT_MEMBERS = ("mode", "global_mode")


def is_json_object(content: Column) -> Column:
    """Whether a text is exactly one JSON object: double quotes only, and nothing after the closing brace.

    The JSON reader stops at the end of the first value. Text after it breaks at least one of two
    wrappings, as the only element of an array and as the only member of an object.
    """
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<map<string,string>>", strict)
    member = F.from_json(F.concat(F.lit('{"document":'), content, F.lit("}")), "map<string,map<string,string>>", strict)
    return F.coalesce((F.size(element) == 1) & F.get(element, F.lit(0)).isNotNull() & (F.size(member) == 1)
                      & F.try_element_at(member, F.lit("document")).isNotNull(), F.lit(False))


def _object_members(contents: pa.Array) -> pa.Array:
    """Names of the members of each JSON object whose value is an object; a name that occurs twice has its last value."""
    return pa.array([[name for name, value in json.loads(text, strict=False).items() if isinstance(value, dict)]
                     for text in contents.to_pylist()], pa.list_(pa.string()))


def import_legacy_lookups(docs: DataFrame, path_col: str = "path",
                          content_col: str = "content") -> tuple[DataFrame, DataFrame]:
    """Lookup files as model rows, plus a quarantine of documents that are not JSON objects.

    Each object-valued member of a document is a level named by the member;
    every entry becomes a row whose key is the entry name split on '|'. A text
    ``mode`` or ``global_mode`` member becomes the 'default' row with an empty
    key; where a document has both, ``mode`` counts. Of members or entries with one name the last
    counts, as in any JSON object. Documents are parsed row by row and never gathered on the driver.
    """
    members = F.from_json(F.col(content_col), "map<string,string>")
    parsed = docs.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"),
                         members.alias("members"))
    is_object = is_json_object(F.col("content"))
    quarantine = parsed.where(~is_object).select("path", "content")
    # The built-in reader keeps the texts of values, but not which of them were objects.
    objects = F.arrow_udf(_object_members, "array<string>")
    good = (parsed.where(is_object).withColumn("objects", objects("content"))
            .select("path", "objects", F.reverse(F.map_keys("members")).alias("names"), F.posexplode("members").alias("at", "level", "text"))
            .where(F.array_contains("objects", F.col("level")) & (F.array_position("names", F.col("level")) == F.size("names") - F.col("at"))))
    levels = (good.select("path", "level", F.posexplode(F.from_json("text", "map<string,string>")).alias("at", "name", "value"))
              .groupBy("path", "level", "name").agg(F.max_by("value", "at").alias("value"))
              .select("path", "level", F.split(F.col("name"), r"\|", -1).alias("key"), "value"))
    # A variant keeps the JSON type, which tells text from numbers and arrays.
    typed = parsed.where(is_object).select("path", F.from_json(
        "content", ", ".join(f"{m} variant" for m in DEFAULT_MEMBERS)).alias("typed"))
    texts = [F.when(F.schema_of_variant(F.col(f"typed.{m}")) == "STRING", F.variant_get(F.col(f"typed.{m}"), "$", "string"))
             for m in DEFAULT_MEMBERS]
    defaults = (typed.select("path", F.lit("default").alias("level"), F.array().cast("array<string>").alias("key"),
                             F.coalesce(*texts).alias("value")).where(F.col("value").isNotNull()))
    return levels.unionByName(defaults), quarantine
