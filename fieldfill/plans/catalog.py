"""Field catalogs: JSON documents describing views and their fields, as queryable tables.

Each catalog document is parsed by Spark's JSON reader into a map of view
structs and flattened with positional explodes, so a large data dictionary
is just another table that can be joined to profiling results. Documents
that do not parse as JSON objects are set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.functions.text import WHITESPACE_SQL
from fieldfill.plans.profiling import column_stats
from fieldfill.sources.models import import_legacy_lookups as _import_lookups
from fieldfill.sources.models import is_json_object
from fieldfill.sources.tables import read_table
from fieldfill.sources.workspace import materialize, output_path

FIELD_TYPE = ("struct<uri:string,fieldName:string,fieldDescription:string,fieldType:string,"
              "fieldDetails:string,dataElementDescription:string,target_column:string,"
              "refers_to_field:string>")
VIEW_TYPE = (f"struct<uri:string,name:string,description:string,shortDescription:string,"
             f"details:string,fields:array<{FIELD_TYPE}>>")
# Business-rule headings of a data element description, in output order.
RULE_HEADINGS = ("Definition", "Use", "Procedure", "Dependencies", "Example")


def parse_catalog(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(views, quarantine): one row per (path, view position, view key) and the unparsable documents.

    When a document repeats a view key, the last one wins.
    """
    views = F.when(is_json_object(F.col("content")), F.from_json("content", f"map<string,{VIEW_TYPE}>"))
    parsed = docs.select("path", "content", views.alias("views"))
    quarantine = parsed.where(F.col("views").isNull()).select("path", "content")
    views = parsed.where(F.col("views").isNotNull()).select(
        "path", F.posexplode("views").alias("view_pos", "view_key", "view"))
    last = views.groupBy("path", "view_key").agg(F.max("view_pos").alias("view_pos"))
    return views.join(last, ["path", "view_key", "view_pos"]), quarantine


def flatten_fields(views: DataFrame) -> DataFrame:
    """One row per (path, view_key, upper-cased field name); the last repeat supplies the text."""
    fields = views.select("path", "view_pos", "view_key",
                          F.coalesce(F.col("view.name"), F.col("view_key")).alias("view_name"),
                          F.posexplode_outer("view.fields").alias("pos", "f")).where(F.col("f").isNotNull())

    def text(c):
        return F.coalesce(F.col(f"f.{c}"), F.lit(""))

    rows = fields.select(
        "path", "view_pos", "view_key", "view_name", "pos",
        F.upper(F.coalesce(F.col("f.fieldName"), F.lit(""))).alias("field_name"),
        F.struct(text("fieldDescription").alias("field_description"), text("fieldType").alias("field_type"),
                 text("fieldDetails").alias("field_details"),
                 text("dataElementDescription").alias("data_element_description"),
                 (F.coalesce(F.length("f.target_column"), F.lit(0)) > 0).alias("is_target"),
                 F.col("f.refers_to_field").alias("refers_to")).alias("attrs"))
    per = rows.groupBy("path", "view_pos", "view_key", "view_name", "field_name").agg(
        (F.min("pos") + 1).cast("int").alias("field_pos"),
        F.max_by("attrs", "pos").alias("a"))
    return per.select("path", "view_pos", "view_key", "view_name", "field_name", "field_pos", "a.*")


def field_catalog_table(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    views, quarantine = parse_catalog(docs)
    return flatten_fields(views), quarantine


CATALOG_COLUMNS = ("path", "view_key", "view_name", "field_name", "field_pos", "field_description",
                   "field_type", "field_details", "data_element_description", "is_target", "refers_to")


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten catalog documents to one row per view and field; write it and the quarantine."""
    out = output_path(spark, "field_catalog")
    fields, quarantine = field_catalog_table(read_table(spark, data_dir, "catalog_docs"))
    quarantine.write.parquet(f"{out}/quarantine")
    fields.select(*CATALOG_COLUMNS).write.parquet(f"{out}/fields")
    return spark.read.parquet(f"{out}/fields")


def rule_text(d: str = "data_element_description"):
    """Known '### Heading' sections of a description in fixed order, or the whole text if none.

    A section runs from after its heading's first occurrence to the nearest
    later occurrence of any known heading, else to the end; surrounding white
    space is stripped. Built as one SQL expression of locate/substring calls.
    """
    markers = [f"### {h}" for h in RULE_HEADINGS]
    rendered = []
    for h, m in zip(RULE_HEADINGS, markers):
        start = f"(locate('{m}', `{d}`) + {len(m)})"
        ends = ", ".join(f"nullif(locate('{o}', `{d}`, {start}), 0)" for o in markers)
        end = f"coalesce(least({ends}), length(`{d}`) + 1)"
        section = f"btrim(substring(`{d}`, {start}, {end} - {start}), {WHITESPACE_SQL})"
        rendered.append(f"CASE WHEN locate('{m}', `{d}`) > 0 THEN concat('{h}: ', {section}) END")
    joined = f"concat_ws('\\n', {', '.join(rendered)})"
    return F.expr(f"CASE WHEN {joined} = '' THEN `{d}` ELSE {joined} END")


def rule_sections_of(fields: DataFrame) -> DataFrame:
    return fields.select("path", "view_key", "field_name", rule_text().alias("rules"))


def rule_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-rule sections of each catalog field's data element description."""
    fields, _ = field_catalog_table(read_table(spark, data_dir, "catalog_docs"))
    return rule_sections_of(fields)


def annotate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog description, target flag and rules for each text column of the order items.

    The first view (by path, then position in its document) holding a field
    of the column's upper-cased name supplies the annotation.
    """
    fields, _ = field_catalog_table(read_table(spark, data_dir, "catalog_docs"))
    fields = fields.withColumn("rules", rule_text())
    first = fields.groupBy("field_name").agg(F.min(F.struct(
        "path", "view_pos", "view_key", "field_description", "is_target", "rules")).alias("m"))
    stats = column_stats(spark, data_dir)
    return stats.join(first, F.upper(stats["column_name"]) == first["field_name"], "left").select(
        "column_name", F.col("m.view_key").alias("view_key"),
        F.col("m.field_description").alias("field_description"), F.col("m.is_target").alias("is_target"),
        F.col("m.rules").alias("rules"), "unique_values", "null_count")


def describe_from_view(columns: list[str], fields: DataFrame) -> DataFrame:
    """Describe columns from the one catalog view that has most of them, ignoring case.

    Ties go to the smallest path, then to the earlier view of its document. A column that the view
    lacks stays undescribed, even if another view has it.
    """
    names = fields.sparkSession.createDataFrame([(c, c.upper()) for c in columns], "column_name string, field_name string")
    covered = materialize(fields.withColumn("rules", rule_text())
                          .join(F.broadcast(names.select("field_name").distinct()), "field_name"), "covered_fields")
    best = (covered.groupBy("path", "view_pos", "view_key").agg((-F.count(F.lit(1))).alias("_fewest"))
            .agg(F.min(F.struct("_fewest", "path", "view_pos", "view_key"))).scalar())
    described = covered.select("field_name", F.struct("path", "view_pos").alias("_at"), F.lit(True).alias("_found"),
                               "field_description", "field_type", "is_target", "refers_to", "rules")
    placed = names.withColumn("_view", best).withColumn("_at", F.struct("_view.path", "_view.view_pos"))
    return placed.join(described, ["field_name", "_at"], "left").select(
        "column_name", "_view.path", "_view.view_key", F.coalesce("_found", F.lit(False)).alias("found"),
        "field_description", "field_type", "is_target", "refers_to", "rules")


def annotate_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order items' columns described from the catalog view that covers most of them."""
    fields, _ = field_catalog_table(read_table(spark, data_dir, "catalog_docs"))
    return describe_from_view(read_table(spark, data_dir, "order_items").columns, fields)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view, including views without fields: description, field count and sorted target fields."""
    views, _ = parse_catalog(read_table(spark, data_dir, "catalog_docs"))
    fields = flatten_fields(views)
    per = fields.groupBy("path", "view_key").agg(
        F.count(F.lit(1)).alias("n_fields"),
        F.sort_array(F.collect_list(F.when(F.col("is_target"), F.col("field_name")))).alias("target_fields"))
    base = views.select("path", "view_key", F.coalesce(F.col("view.description"), F.lit("")).alias("description"))
    return base.join(per, ["path", "view_key"], "left").select(
        "path", "view_key", "description", F.coalesce("n_fields", F.lit(0)).alias("n_fields"),
        F.coalesce("target_fields", F.array().cast("array<string>")).alias("target_fields"))


def import_legacy_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved lookup files of older predictors as model rows; invalid files are quarantined."""
    out = output_path(spark, "legacy_lookups")
    rows, quarantine = _import_lookups(read_table(spark, data_dir, "lookup_files"))
    quarantine.write.parquet(f"{out}/quarantine")
    rows.write.parquet(f"{out}/model")
    return spark.read.parquet(f"{out}/model")
