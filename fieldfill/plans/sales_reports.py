"""Diagnostic reports over filled sales fields: rules, comparisons, errors, samples, forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfill.functions.text import first_present, key_array, safe_numeric
from fieldfill.operators import evaluation as E
from fieldfill.operators.cascade import FittedCascades, fit_cascade, fit_counts
from fieldfill.operators.modes import mode_table, top_values
from fieldfill.operators.rules import amount_bands, decision_rules as _rules, value_map
from fieldfill.plans import sales_specs as S
from fieldfill.plans.drift import period_modes
from fieldfill.plans.sales import curated_items, sales_splits, score
from fieldfill.sources.order_items import ITEM_KEYS


# Hand-written fallback rules: countries to sales organisations.
COUNTRY_TO_ORG = (
    (("DE", "AT", "CH"), "1000"),
    (("US", "CA"), "2000"),
    (("GB", "FR", "IT", "ES"), "3000"),
    (("CN", "JP", "KR"), "4000"),
)
# Customer groups that get sales group '100' in organisation '1000'.
PRIORITY_GROUPS = ("01", "02")
# Payment terms by credit status and amount band (strict lower bounds).
BLOCKED_CREDIT = ("B", "R")
AMOUNT_BANDS = ((100000.0, "Z002"), (10000.0, "Z003"))


def rule_org() -> Column:
    return value_map(F.col("COUNTRY"), COUNTRY_TO_ORG, default="1000")


def rule_group() -> Column:
    cg = first_present("CUSTOMERGROUP", "ADDITIONALCUSTOMERGROUP1")
    org = F.col(S.ORG)
    return _rules([
        (org == "1000", F.when(cg.isin(*PRIORITY_GROUPS), F.lit("100")).otherwise(F.lit("110"))),
        (org == "2000", "200"),
    ], "100")


def rule_pay() -> Column:
    return _rules([(F.col("TOTALCREDITCHECKSTATUS").isin(*BLOCKED_CREDIT), "Z001")],
                  amount_bands(safe_numeric("NETAMOUNT"), AMOUNT_BANDS, "Z004"))


def with_rules(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rule_org", rule_org()).withColumn("rule_group", rule_group()) \
        .withColumn("rule_pay", rule_pay())


def decision_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-written organisation, group and payment rules applied to every clean item."""
    return with_rules(curated_items(spark, data_dir)).select(
        *ITEM_KEYS, "rule_org", "rule_group", "rule_pay")


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-terms cascade against the hand-written payment rule on later items."""
    train, test = sales_splits(spark, data_dir)
    scored = score(train, with_rules(test), S.payment_terms, keep=("rule_pay",))
    return E.compare_predictions(scored, "prediction", "rule_pay", "actual")


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-group accuracy for new customers and for seen customers whose habit held or changed."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    counts = E.outcome_counts(score(train, test, S.sales_group, keep=(S.SOLD,)), by=(S.SOLD,))
    habits = period_modes(train, test, [S.SALES_GROUP]).withColumnRenamed(S.SOLD, "_customer")
    segment = (F.when(~F.col("in_train"), "new")
               .when(F.coalesce(F.col("old_mode") != F.col("new_mode"), F.lit(False)), "seen_changed")
               .otherwise("seen_stable"))
    # Items without a customer stay in the report.
    same = F.col(S.SOLD).eqNullSafe(F.col("_customer"))
    return E.segment_accuracy(counts.join(habits, same).withColumn("segment", segment))


def confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping-condition codes the cascade confuses most, as unordered pairs."""
    train, test = sales_splits(spark, data_dir)
    return E.confusion_pairs(score(train, test, S.shipping_condition))


def mean_reciprocal_rank(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Mean reciprocal rank of the true payment terms in a k-candidate list.

    Candidates: each level holding the row's key (under its support rule)
    contributes its top k non-NULL values in level order, then the overall
    top k; repeats keep their first place and the list is cut to k.
    """
    spec = S.payment_terms
    train, test = sales_splits(spark, data_dir)
    model = fit_cascade(train, spec)
    kept = model.select("level", "key")
    counts = fit_counts(train, [spec]).where(F.col("value").isNotNull())
    tops = top_values(counts, ["target", "level", "key"], "value", k)
    ranked = FittedCascades.of(
        kept.join(tops.drop("target"), ["level", "key"])
        .select(F.lit(spec.model_target).alias("target"), "level", "key",
                F.col("top").alias("candidates")))
    rows = test.select(F.col(spec.target).alias("actual"), *{c for lv in spec.levels for c in lv.keys})
    lists = []
    for i, lv in enumerate(spec.levels, 1):
        part = ranked.entries(spec.model_target, i).select(
            F.col("key").alias(f"_k{i}"), F.col("candidates").alias(f"_c{i}"))
        rows = rows.withColumn(f"_k{i}", key_array(lv.keys)).join(part, f"_k{i}", "left")
        lists.append(F.coalesce(F.col(f"_c{i}"), F.array().cast("array<string>")))
    d = spec.default_level
    overall = ranked.model.where((F.col("target") == spec.model_target) & (F.col("level") == d)) \
        .agg(F.first("candidates")).scalar()
    lists.append(F.coalesce(overall, F.array().cast("array<string>")))
    cands = F.slice(F.array_distinct(F.concat(*lists)), 1, k)
    rr = E.reciprocal_rank(cands, F.col("actual"))
    n = F.count(F.lit(1))
    return rows.agg(n.alias("rows"), F.avg(rr).alias("mrr"),
                    E.ratio(F.count_if(rr == 1.0), n).alias("hit_at_1"))


def remap_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much sales-group accuracy on seen customers would rise if predicted codes were remapped."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    counts = E.outcome_counts(score(train, test, S.sales_group, keep=(S.SOLD,)), by=(S.SOLD,))
    return E.remap_diagnostic(counts.join(train.select(S.SOLD).distinct(), S.SOLD, "left_semi"))


def error_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n later items (by item key) whose payment terms the cascade gets wrong."""
    train, test = sales_splits(spark, data_dir)
    scored = score(train, test, S.payment_terms, keep=ITEM_KEYS + (S.SOLD, S.DT, S.ORG))
    wrong = scored.where(~E.is_right())
    return E.first_rows(wrong, list(ITEM_KEYS), n).select(
        *ITEM_KEYS, "prediction", "actual", *[F.col(c).cast("string").alias(c) for c in (S.SOLD, S.DT, S.ORG)])


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 50, max_classes: int = 20,
                      target: str = S.SALES_GROUP) -> DataFrame:
    """A class-balanced review sample: the first rows of each of the most frequent classes.

    Only the top classes (at most ``max_classes`` rows) are broadcast, and
    each class is cut to its first n rows by a rank filter before anything
    is gathered, so a class holding most rows costs no more than a small one.
    """
    train, _ = sales_splits(spark, data_dir)
    labelled = train.where(F.col(target).isNotNull())
    classes = (labelled.groupBy(target).agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col(target).asc()).limit(max_classes))
    by_rank = Window.orderBy(F.col("_n").desc(), F.col(target).asc())
    everything = Window.partitionBy()
    classes = (classes.withColumn("class_rank", F.row_number().over(by_rank))
               .withColumn("_per", F.greatest(F.lit(2), F.floor(F.lit(n) / F.count(F.lit(1)).over(everything)))))
    in_class = Window.partitionBy(target).orderBy(*ITEM_KEYS)
    picked = (labelled.select(target, *ITEM_KEYS).join(F.broadcast(classes), target)
              .withColumn("_pos", F.row_number().over(in_class))
              .where(F.col("_pos") <= n).where(F.col("_pos") <= F.col("_per")))
    order = Window.orderBy("class_rank", "_pos")
    return (picked.withColumn("sample_pos", F.row_number().over(order))
            .where(F.col("sample_pos") <= n)
            .select(F.col("sample_pos").cast("int"), F.col("class_rank").cast("int"), target, *ITEM_KEYS))


def next_event_dates(train: DataFrame, later: DataFrame, entity: str, ts: str) -> DataFrame:
    """Forecast each entity's next event date from the mean gap between its past event dates.

    Gaps are day differences between consecutive distinct dates of an
    entity; an entity with one date uses the mean of all gaps pooled, and an
    entity seen only later starts from the last training date overall.
    Fractional days are added and the result truncated to a date.
    """
    days = train.select(F.col(entity).alias("e"), F.to_date(ts).alias("d")).distinct()
    prev = Window.partitionBy("e").orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(prev)))
    per = gaps.groupBy("e").agg(F.max("d").alias("last"), F.avg("gap").alias("mean_gap"),
                                F.sum("gap").alias("_sum"), F.count("gap").alias("_cnt"))
    global_gap = per.agg(F.sum("_sum") / F.sum("_cnt")).scalar()
    global_last = per.agg(F.max("last")).scalar()
    entities = train.select(F.col(entity).alias("e")).union(later.select(F.col(entity).alias("e"))).distinct()
    joined = entities.join(per, "e", "left")
    start = F.coalesce(F.col("last"), global_last)
    gap = F.coalesce(F.col("mean_gap"), global_gap)
    seconds = (gap * F.lit(86400.0)).cast("long")
    nxt = F.to_date(F.timestamp_add("SECOND", seconds, start.cast("timestamp_ntz")))
    return joined.select(F.col("e").alias(entity), nxt.alias("next_date"))


def next_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's next order date forecast from the mean gap between its past order dates."""
    train, test = sales_splits(spark, data_dir)
    return next_event_dates(train, test, S.SOLD, "CREATIONTIMESTAMP")


def fill_by_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and coverage of each filled field per sales organisation of the later items.

    Shows where cascades fail locally even when the overall accuracy is good.
    """
    from fieldfill.plans.autocomplete import FieldAutocomplete
    train, test = sales_splits(spark, data_dir, materialized=True)
    model = FieldAutocomplete(S.ALL_SPECS, keys=ITEM_KEYS + (S.ORG,)).fit(train)
    filled = model.transform(test)
    return E.evaluate(filled, by=("target", S.ORG)).select(
        "target", S.ORG, "total_rows", "accuracy", "coverage")


# History before this date forms the older model that model_diff compares with.
PREVIOUS_FIT_END = "2021-01-01"


def model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a refit changes the lookups: per target and level, keys new, retired, changed or unchanged.

    The older model is fitted on history before 2021, the newer on all
    history; the two model tables are joined once on (target, level, key).
    """
    from fieldfill.operators.cascade import fit_cascades
    train, _ = sales_splits(spark, data_dir, materialized=True)
    old = fit_cascades(train.where(F.col("CREATIONTIMESTAMP") < F.lit(PREVIOUS_FIT_END).cast("timestamp_ntz")),
                       S.ALL_SPECS).select("target", "level", "key", F.col("value").alias("old_value"),
                                           F.lit(True).alias("in_old"))
    new = fit_cascades(train, S.ALL_SPECS).select("target", "level", "key", F.col("value").alias("new_value"),
                                                  F.lit(True).alias("in_new"))
    both = old.join(new, ["target", "level", "key"], "full_outer")
    in_old, in_new = F.coalesce("in_old", F.lit(False)), F.coalesce("in_new", F.lit(False))
    same = F.col("old_value").eqNullSafe(F.col("new_value"))
    return both.groupBy("target", F.col("level").cast("int").alias("level")).agg(
        F.count_if(in_new & ~in_old).alias("new_keys"),
        F.count_if(in_old & ~in_new).alias("retired_keys"),
        F.count_if(in_old & in_new & ~same).alias("changed_keys"),
        F.count_if(in_old & in_new & same).alias("unchanged_keys"))
