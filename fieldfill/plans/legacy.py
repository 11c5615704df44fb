"""Predicting with the saved lookup files of older predictors.

A file is one predictor. The lookups of its layout are the levels of a cascade and its entries rows of a model table,
so old predictors are scored by the same joins as new ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.functions.text import normalize_key_sql
from fieldfill.operators.cascade import MODEL_SCHEMA, CascadeSpec, FittedCascades, Level, predict_many
from fieldfill.operators.evaluation import is_right
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import sales_splits
from fieldfill.sources.models import import_legacy_lookups, is_json_object
from fieldfill.sources.tables import read_table

# Column that numbers the lookup files.
FILE = "_file"
# Lookup members of the shipping point layout, by the fitted level of today's cascade that they stand for.
SHIPPING_MEMBERS = {1: "sc18", 2: "composite", 3: "variant"}


def joined_key(parts: Sequence[str]) -> str:
    """SQL text of a key as the files spell it: normalized parts with '|' between them."""
    return f"concat_ws('|', {', '.join(normalize_key_sql(p) for p in parts)})"


def layout_cascade(members: Sequence[str], key1: str | None, key2: str | None,
                   columns: Sequence[str]) -> tuple[CascadeSpec, list[str], list[str]] | None:
    """The cascade of a file's layout, its levels' member names and the columns it reads; None for an unknown layout.

    Files with LOOKUP1 and LOOKUP2 name their key columns in ``key1`` and ``key2`` and fill the plant; files with
    ``composite`` and ``variant`` fill the shipping point. A key column that the rows lack reads as ''. Every key starts
    with the file's number, and the file's mode is the last level, so one cascade serves all files of the layout.
    """
    mode = Level((FILE,))
    if {"LOOKUP1", "LOOKUP2"} <= set(members) and key1 is not None and key2 is not None:
        named = [k.split("|") for k in (key1, key2)]
        levels = [Level((FILE, joined_key([f"`{c}`" if c in columns else "''" for c in k]))) for k in named]
        read = sorted({c for k in named for c in k if c in columns} | {S.PLANT})
        return CascadeSpec(S.PLANT, (*levels, mode), name=f"plant by {key1} then {key2}"), ["LOOKUP1", "LOOKUP2", "mode"], read
    if {"composite", "variant"} <= set(members):
        levels = [replace(lv, keys=(FILE, joined_key(lv.keys)), probe_keys=(FILE, joined_key(lv.probe_keys)) if lv.probe_keys else None)
                  for lv in S.shipping_point.levels]
        names = [SHIPPING_MEMBERS[lv.lookup_of or i] for i, lv in enumerate(levels, 1)]
        return (replace(S.shipping_point, levels=(*levels, mode), name="shipping point"), [*names, "mode"],
                [S.DT, S.PLANT, S.SC, S.SP])
    return None


def score_lookup_files(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Per file and answering member: rows answered and answered rightly.

    A file of another layout, or one that is no JSON object, gives one row with level 'none'. Only member names and
    key columns reach the driver, one short row per file; the entries stay a table. All files of a layout share its joins,
    and rows that are alike in the columns that the layout reads are scored once.
    """
    spark = docs.sparkSession
    members = F.from_json("content", "map<string,string>")
    heads = (docs.where(is_json_object(F.col("content"))).select("path", members.alias("m"))
             .select("path", F.map_keys("m").alias("members"), F.col("m")["key1"].alias("key1"),
                     F.col("m")["key2"].alias("key2")).collect())
    layouts, places = {}, []
    for number, h in enumerate(heads):
        if layout := layout_cascade(h.members, h.key1, h.key2, rows.columns):
            spec, names, read = layout
            layouts[spec.name] = spec, read
            places += [(h.path, str(number), spec.name, spec.target, i, member, lv.lookup_of or i)
                       for i, (member, lv) in enumerate(zip(names, spec.levels), 1)]
    levels = spark.createDataFrame(places, f"path string, {FILE} string, layout string, target string, hit_level int, level string, source int")
    unknown = docs.join(levels.select("path").distinct(), "path", "left_anti").select(
        "path", F.lit(None).cast("string").alias("target"), F.lit("none").alias("level"),
        F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("correct"))
    if not layouts:
        return unknown
    entries, _ = import_legacy_lookups(docs)
    fitted_levels = levels.withColumn("level", F.when(F.col("level") == "mode", "default").otherwise(F.col("level"))).select(
        "path", FILE, "layout", "level", "source").distinct()
    key = F.when(F.col("level") == "default", F.array(FILE)).otherwise(F.array(FILE, F.array_join("key", "|")))
    model = entries.join(F.broadcast(fitted_levels), ["path", "level"]).select(
        F.col("layout").alias("target"), F.col("source").alias("level"), key.alias("key"), "value",
        *[F.lit(None).cast(MODEL_SCHEMA[c].dataType).alias(c) for c in ("support", "total")])
    fitted = FittedCascades.of(model)
    answers = []
    for name, (spec, read) in layouts.items():
        files = levels.where(F.col("layout") == name).select("layout", FILE).distinct()
        alike = rows.groupBy(*read).agg(F.count(F.lit(1)).alias("_n")).withColumn("layout", F.lit(name))
        answers.append(predict_many(alike.join(F.broadcast(files), "layout"), fitted, [spec], keys=(FILE, "_n")))
    answered = reduce(DataFrame.unionByName, answers).where("hit_level is not null").groupBy(FILE, "hit_level").agg(
        F.sum("_n").alias("rows"), F.sum(F.when(is_right(), F.col("_n")).otherwise(0)).alias("correct"))
    return (answered.join(F.broadcast(levels), [FILE, "hit_level"]).groupBy("path", "target", "level")
            .agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct")).unionByName(unknown))


def score_legacy_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many later items each lookup of the saved files answers, and how many rightly."""
    _, test = sales_splits(spark, data_dir, materialized=True)
    return score_lookup_files(test, read_table(spark, data_dir, "lookup_files"))
