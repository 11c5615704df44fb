"""Write fitted cascades as the lookup files that row-by-row predictors load, and check them by predicting.

A file is one JSON object: a member for each level maps keys to values, and ``mode`` holds the default. Every entry
stands on a line of its own, so files of any size are written and read in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.operators.cascade import MODEL_SCHEMA, CascadeSpec, FittedCascades, fit_cascades, predict_many
from fieldfill.operators.evaluation import is_right
from fieldfill.plans import sales_specs as S
from fieldfill.plans.legacy import joined_key
from fieldfill.plans.sales import sales_splits
from fieldfill.sources.workspace import materialize, output_path

EXPORTED_SPECS = (S.payment_terms, S.sales_group, S.header_terms, S.item_terms, S.shipping_condition)
# How member names abbreviate key columns; organisation, channel and division together are SA.
SHORT_NAMES = {S.SOLD: "SOLDTO", S.SHIP: "SHIPTO", S.DT: "DT", S.ORG: "ORG", S.SC: "SC", S.SP: "SP", S.PLANT: "PLANT"}


def member_names(spec: CascadeSpec) -> dict[int, str]:
    """Member name of each level, the default's last."""
    names = {}
    for i, level in enumerate(spec.levels, 1):
        text = "_".join(SHORT_NAMES.get(k, k) for k in level.keys)
        names[i] = f"L{i - 1}_" + text.replace("_".join(SHORT_NAMES.get(k, k) for k in S.AREA), "SA")
    return names | {spec.default_level: "mode"}


def with_joined_keys(spec: CascadeSpec) -> CascadeSpec:
    """``spec`` with keys as the files spell them, so that keys of equal text are one key in fitting too."""
    return replace(spec, levels=tuple(replace(lv, keys=(joined_key(lv.keys),)) for lv in spec.levels))


def _json_entry(name: str, value: str) -> str:
    """SQL text of one JSON member without the braces around it."""
    whole = f"to_json(map({name}, {value}), map('ignoreNullFields', 'false'))"
    return f"substring({whole}, 2, length({whole}) - 2)"


def write_lookup_file(model: DataFrame, spec: CascadeSpec, folder: str) -> None:
    """Write the cascade's model rows as one JSON file in ``folder``.

    One file needs one writer; it sorts the entries, on disk if they are many, and passes them on line by line.
    """
    own = model.where(F.col("target") == spec.model_target)
    entries = own.where(F.col("level") != spec.default_level).select("level", F.col("key")[0].alias("key"), "value")
    default = own.where(F.col("level") == spec.default_level).select("level", "value")
    members = (model.sparkSession.createDataFrame(list(member_names(spec).items()), "level int, member string")
               .join(entries.groupBy("level").agg(F.min("key").alias("first")), "level", "left"))
    lines = (members.join(default, "level", "left").select("level", "member", F.lit(None).cast("string").alias("key"), "value", "first")
             .unionByName(entries.join(F.broadcast(members), "level").select("level", "member", "key", "value", "first")))
    opening = "if(level = 1, '{', '},')"
    line = (f"CASE WHEN key IS NOT NULL THEN concat(if(key = first, '', ','), {_json_entry('key', 'value')}) "
            f"WHEN member = 'mode' THEN concat({opening}, {_json_entry('member', 'value')}, '}}') "
            f"ELSE concat({opening}, '\"', member, '\":{{') END AS line")
    (lines.repartition(1).sortWithinPartitions("level", F.col("key").asc_nulls_first())
     .selectExpr(line).write.text(folder))


def write_lookup_files(model: DataFrame, specs: Sequence[CascadeSpec], folder: str) -> None:
    """Write one file per cascade, each in a folder ``target=NAME``."""
    for spec in specs:
        write_lookup_file(model, spec, f"{folder}/target={spec.model_target}")


def read_lookup_files(spark: SparkSession, folder: str, specs: Sequence[CascadeSpec]) -> DataFrame:
    """Model rows from the files of :func:`write_lookup_files`, without supports and totals.

    Tasks read blocks of lines. An entry belongs to the last member that opened before it, and a file has only a few.
    """
    lines = materialize(spark.read.schema("value string, target string").text(folder).select(
        "target", "value", F.struct(F.col("_metadata.file_block_start").alias("block"),
                                    F.monotonically_increasing_id().alias("line")).alias("place")), "lookup_lines")
    opened = F.regexp_extract("value", r'^(?:\{|\},)"(.*)":\{$', 1)
    openings = (lines.where(opened != "").groupBy("target")
                .agg(F.collect_list(F.struct("place", opened.alias("member"))).alias("openings")))
    content = F.regexp_replace(F.regexp_replace("value", r"^(\{|\},|,)", ""), r'^("mode":.*)\}$', "$1")
    is_mode = F.col("value").rlike(r'^(\{|\},)"mode":')
    entry = F.map_entries(F.from_json(F.concat(F.lit("{"), content, F.lit("}")), "map<string,string>"))[0]
    numbers = spark.createDataFrame([(s.model_target, member, i) for s in specs for i, member in member_names(s).items()],
                                    "target string, member string, level int")
    found = lines.where(opened == "").join(F.broadcast(openings), "target", "left").select(
        "target", F.when(is_mode, "mode").otherwise(
            F.expr("array_max(filter(openings, o -> o.place < place)).member")).alias("member"), entry.alias("e"), is_mode.alias("is_mode"))
    return found.join(F.broadcast(numbers), ["target", "member"]).select(
        "target", "level", F.when(F.col("is_mode"), F.array().cast("array<string>")).otherwise(F.array("e.key")).alias("key"),
        F.col("e.value").alias("value"), *[F.lit(None).cast(MODEL_SCHEMA[c].dataType).alias(c) for c in ("support", "total")])


def export_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup files of five fields, and count what each member of the files answers for later items."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    specs = [with_joined_keys(s) for s in EXPORTED_SPECS]
    folder = output_path(spark, "lookup_files")
    names = {s.target: member_names(s) for s in EXPORTED_SPECS}
    write_lookup_files(materialize(fit_cascades(train, specs), "model"), EXPORTED_SPECS, folder)
    fitted = FittedCascades.of(read_lookup_files(spark, folder, EXPORTED_SPECS))
    answered = predict_many(test, fitted, specs, keys=()).groupBy("target", "hit_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_right()).alias("correct"))
    members = spark.createDataFrame([(t, i, member, fitted.sizes.get((t, i), 0)) for t in names for i, member in names[t].items()],
                                    "target string, hit_level int, member string, entries long")
    return members.join(answered, ["target", "hit_level"], "left").select(
        "target", "member", "entries", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "correct")])
