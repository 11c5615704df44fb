"""Sales-item jobs: curation, fitting and filling of the eight code fields.

Each public job takes a SparkSession and the folder holding the input
Parquet tables, and returns a DataFrame. The jobs are lazy except where a
fitted model is materialized once before it is probed by several joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.functions.text import key_array, safe_int, safe_numeric
from fieldfill.operators.cascade import CascadeSpec, FittedCascades, fit_cascade, fit_cascades, predict
from fieldfill.operators.evaluation import is_right
from fieldfill.operators.modes import mode_table
from fieldfill.plans import sales_specs as S
from fieldfill.sources.order_items import (
    ITEM_KEYS, UNSTRIPPED, clean_order_items as _clean, history_before as _history, read_order_items,
    test_rows, train_rows)
from fieldfill.sources.tables import table_path
from fieldfill.sources.workspace import materialize, output_path

SCORED_COLUMNS = (*ITEM_KEYS, "actual", "prediction", "hit_level", "support", "total")


def curated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the raw order-item extract (lazy)."""
    return _clean(read_order_items(spark, table_path(data_dir, "order_items")))


def sales_splits(spark: SparkSession, data_dir: str, materialized: bool = False,
                 keep_free_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Training history and later items of the curated table.

    ``materialized`` writes the curated table once, for jobs that read it
    many times; both splits then read that table, with the date filter
    pushed down to the scan. The written copy leaves out the free-text
    columns (amount and item description), which no cascade reads and which
    can be the widest columns of the extract, unless ``keep_free_text``.
    """
    clean = curated_items(spark, data_dir)
    if materialized:
        if not keep_free_text:
            clean = clean.drop(*UNSTRIPPED)
        clean = materialize(clean, "curated_order_items")
    return train_rows(clean), test_rows(clean)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw extract and write the curated table; returns the table as written."""
    out = output_path(spark, "curated_order_items")
    curated_items(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def history_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean item with its split: 'train' before the cutoff, else 'test'."""
    return _history(curated_items(spark, data_dir))


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item amount and shipping condition as numbers, with defaults for malformed text."""
    clean = curated_items(spark, data_dir)
    return clean.select(*ITEM_KEYS, safe_numeric("NETAMOUNT").alias("amount"),
                        safe_int("SHIPPINGCONDITION").alias("ship_cond_num"))


def score(train: DataFrame, rows: DataFrame, spec: CascadeSpec,
          fitted: FittedCascades | None = None, keep: Sequence[str] = ITEM_KEYS) -> DataFrame:
    """Fit ``spec`` on train (unless a fitted model is given) and fill ``rows``."""
    fitted = fitted or FittedCascades.of(fit_cascade(train, spec))
    scored = predict(rows, fitted, spec)
    return scored.select(*keep, F.col(spec.target).cast("string").alias("actual"), "prediction",
                         "hit_level", "support", "total")


def answered_by_level(train: DataFrame, rows: DataFrame, spec: CascadeSpec) -> DataFrame:
    """Fit on train, fill rows, and count rows answered and answered rightly per level."""
    scored = score(train, rows, spec, keep=())
    return (scored.groupBy("hit_level")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_right()).alias("correct"))
            .select(F.col("hit_level").cast("int"), "rows", "correct"))


def predict_field(spark: SparkSession, data_dir: str, spec: CascadeSpec) -> DataFrame:
    train, test = sales_splits(spark, data_dir)
    return score(train, test, spec)


def predict_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment terms of later items from the four-level customer/type/organisation cascade."""
    return predict_field(spark, data_dir, S.payment_terms)


def predict_sales_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales group of later items from the six-level customer/type/sales-area cascade."""
    return predict_field(spark, data_dir, S.sales_group)


def predict_header_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header Incoterms classification from the nine-level cascade."""
    return predict_field(spark, data_dir, S.header_terms)


def predict_item_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item Incoterms classification: the header levels fitted on the item target."""
    return predict_field(spark, data_dir, S.item_terms)


def predict_shipping_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping condition from customer, ship-to, type, plant and shipping point levels."""
    return predict_field(spark, data_dir, S.shipping_condition)


def predict_shipping_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping point from plant, with guarded lookups for special conditions and a service flag."""
    return predict_field(spark, data_dir, S.shipping_point)


def predict_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant from the shipping point, then the organisation, then the overall mode."""
    return predict_field(spark, data_dir, S.plant)


def predict_sales_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales office: always the most frequent office of the history."""
    return predict_field(spark, data_dir, S.sales_office)


def fit_cascade_header_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table of the header-Incoterms cascade: every kept (level, key) and the default."""
    train, _ = sales_splits(spark, data_dir)
    return fit_cascade(train, S.header_terms).select("level", "key", "value", "support", "total")


def mode_lookup(spark: SparkSession, data_dir: str, min_support: int = 3) -> DataFrame:
    """Most frequent payment terms per customer and document type with enough support."""
    train, _ = sales_splits(spark, data_dir)
    keyed = train.select(key_array([S.SOLD, S.DT]).alias("k"), F.col(S.PAYMENT_TERMS).alias("v"))
    modes = mode_table(keyed, ["k"], "v", min_support=min_support)
    return modes.select(F.col("k")[0].alias(S.SOLD), F.col("k")[1].alias(S.DT),
                        "value", "support", "total")


def global_mode(spark: SparkSession, data_dir: str, targets: Sequence[str] = S.TARGETS) -> DataFrame:
    """The most frequent value of each target over the history, NULL counted as a value."""
    train, _ = sales_splits(spark, data_dir)
    return overall_modes(train, targets)


def overall_modes(train: DataFrame, targets: Sequence[str] = S.TARGETS) -> DataFrame:
    """The most frequent value of each target; the targets are unpivoted and ranked in one aggregation plan."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("v")) for t in targets])).alias("r")
    ).select("r.target", "r.v")
    return mode_table(long, ["target"], "v").select(
        "target", "value", F.col("support").alias("value_count"), "total")


def single_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales group per ship-to party, rows without a ship-to party left out."""
    train, _ = sales_splits(spark, data_dir)
    rows = train.where(F.col(S.SHIP).isNotNull())
    return mode_table(rows, [S.SHIP], S.SALES_GROUP).select(S.SHIP, "value", "support", "total")


def lookup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation: most frequent non-NULL sales group, its rows, the key's rows and share."""
    train, _ = sales_splits(spark, data_dir, materialized=True)
    per_key = train.groupBy(S.ORG).agg(F.count(F.lit(1)).alias("rows"))
    modes = mode_table(train, [S.ORG], S.SALES_GROUP, ignore_null=True)
    total = train.agg(F.count(F.lit(1))).scalar()
    return (per_key.join(modes, per_key[S.ORG].eqNullSafe(modes[S.ORG]), "left")
            .select(per_key[S.ORG], F.col("value").alias("mode_value"),
                    F.col("support").alias("mode_count"), "rows",
                    (F.lit(100.0) * F.col("rows") / total).alias("pct"))
            .orderBy(F.col("rows").desc(), F.col(S.ORG).asc_nulls_last()))


def filtered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping point per plant, fitted only on items with shipping condition 18 to 20."""
    train, _ = sales_splits(spark, data_dir)
    n = safe_int(S.SC)
    rows = (train.where(F.col(S.SP).isNotNull() & n.between(18, 20))
            .select(key_array([S.PLANT])[0].alias(S.PLANT), S.SP))
    return mode_table(rows, [S.PLANT], S.SP).select(S.PLANT, "value", "support", "total")


def fit_all(train: DataFrame, specs: Sequence[CascadeSpec] = S.ALL_SPECS) -> FittedCascades:
    """Fit every target's cascade in one plan and materialize the shared model once."""
    return FittedCascades.of(fit_cascades(train, specs))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: number of levels, lookup entries kept (default excluded) and default value."""
    train, _ = sales_splits(spark, data_dir)
    fitted = fit_all(train)
    specs = spark.createDataFrame(
        [(s.target, len(s.levels), s.default_level) for s in S.ALL_SPECS],
        "target string, levels int, default_level int")
    model = fitted.model
    entries = (model.join(F.broadcast(specs), "target")
               .groupBy("target").agg(
                   F.count_if(F.col("level") != F.col("default_level")).alias("entries"),
                   F.max(F.when(F.col("level") == F.col("default_level"), F.col("value")))
                   .alias("default_value")))
    return specs.join(entries, "target", "left").select(
        "target", "levels", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        "default_value")
