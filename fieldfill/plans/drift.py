"""Drift between the history and the later period.

Every drift report is a view of one flag table: per (field, customer) seen
in both periods, the customer's most frequent non-NULL value in each period.
The table comes from one unpivot, one count of (period, field, customer,
value) with map-side combining, one ranking aggregate and one pivot of the
two periods by aggregation (no self-join of the periods).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.functions.text import key_array
from fieldfill.operators.evaluation import ratio
from fieldfill.operators.modes import modes_from_counts, pair_counts
from fieldfill.plans import sales_specs as S
from fieldfill.plans.profiling import unpivot
from fieldfill.plans.sales import sales_splits
from fieldfill.sources.workspace import materialize

# Fields whose change is checked alongside a drifted sales group.
CO_CHANGE_EXTRA = (S.ORG, S.DT, S.CHANNEL, S.DIVISION)


def period_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    return (train.withColumn("period", F.lit("train"))
            .unionByName(test.withColumn("period", F.lit("test"))))


def period_modes(train: DataFrame, test: DataFrame, fields: Sequence[str], entity: str = S.SOLD) -> DataFrame:
    """(field, entity, old_mode, new_mode, in_train, in_test) for every entity of either period.

    A mode is the most frequent non-NULL value, ties to the smallest text;
    it is NULL when the entity has only NULL values in that period.
    """
    rows = period_rows(train.select(entity, *fields), test.select(entity, *fields))
    long = unpivot(rows, fields, name="field", value="v", keep=["period", entity])
    counts = pair_counts(long, ["period", "field", entity], "v")
    modes = modes_from_counts(counts.where(F.col("v").isNotNull()), ["period", "field", entity], "v")
    present = counts.select("period", "field", entity).distinct()
    per = present.join(modes.select("period", "field", entity, "value"), ["period", "field", entity], "left")
    return per.groupBy("field", entity).agg(
        F.max(F.when(F.col("period") == "train", F.col("value"))).alias("old_mode"),
        F.max(F.when(F.col("period") == "test", F.col("value"))).alias("new_mode"),
        F.max(F.col("period") == "train").alias("in_train"),
        F.max(F.col("period") == "test").alias("in_test"))


def drift_flags(train: DataFrame, test: DataFrame, fields: Sequence[str], entity: str = S.SOLD) -> DataFrame:
    """Entities seen in both periods, with their two modes and whether they drifted."""
    modes = period_modes(train, test, fields, entity).where(F.col("in_train") & F.col("in_test"))
    drifted = F.coalesce(F.col("old_mode") != F.col("new_mode"), F.lit(False))
    return modes.select("field", entity, "old_mode", "new_mode", drifted.alias("drifted"))


def drift_rate_of(flags: DataFrame) -> DataFrame:
    return flags.groupBy("field").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("drifted").alias("n_drifted")).select(
        "field", "total", "n_drifted", (F.lit(100.0) * ratio(F.col("n_drifted"), F.col("total"))).alias("drift_pct"))


def _flags(spark: SparkSession, data_dir: str, fields: Sequence[str] = S.TARGETS) -> DataFrame:
    train, test = sales_splits(spark, data_dir, materialized=True)
    return drift_flags(train, test, fields)


def drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers whose most frequent value of each field changed between the periods."""
    return drift_rate_of(_flags(spark, data_dir))


def co_drift_matrix(spark: SparkSession, data_dir: str, fields: Sequence[str] = S.TARGETS) -> DataFrame:
    """100 x P(drift on field_b | drift on field_a) for every ordered pair of fields.

    Drifted flags are self-joined on the customer; a customer contributes at
    most one pair per two fields, so the join output is bounded by the
    number of fields squared per customer.
    """
    drifted = materialize(_flags(spark, data_dir, fields).where("drifted").select("field", S.SOLD), "drifted")
    a = drifted.select(F.col("field").alias("field_a"), S.SOLD)
    b = drifted.select(F.col("field").alias("field_b"), S.SOLD)
    both = a.join(b, S.SOLD).groupBy("field_a", "field_b").agg(F.count(F.lit(1)).alias("_both"))
    per_a = a.groupBy("field_a").agg(F.count(F.lit(1)).alias("_a"))
    spark_ = drifted.sparkSession
    grid = spark_.createDataFrame([(x, y) for x in fields for y in fields], "field_a string, field_b string")
    return (grid.join(both, ["field_a", "field_b"], "left").join(per_a, "field_a", "left")
            .select("field_a", "field_b",
                    F.coalesce(F.lit(100.0) * ratio(F.col("_both"), F.col("_a")), F.lit(0.0)).alias("pct")))


def drift_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of accuracy (percent) against drift rate over fields with 50 < accuracy < 95."""
    from fieldfill.plans.autocomplete import evaluate
    rates = drift_rate(spark, data_dir).select(F.col("field").alias("target"), F.col("drift_pct").alias("x"))
    acc = evaluate(spark, data_dir).select("target", (F.lit(100.0) * F.col("accuracy")).alias("y"))
    used = rates.join(acc, "target").where((F.col("y") > 50) & (F.col("y") < 95))
    fit = used.agg(F.count(F.lit(1)).cast("int").alias("n_fields"),
                   F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                   F.regr_r2("y", "x").alias("r2"), F.var_pop("x").alias("_vx"))
    ok = (F.col("n_fields") >= 2) & (F.col("_vx") > 0)
    return fit.select("n_fields", *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])


def drift_co_change(spark: SparkSession, data_dir: str, anchor: str = S.SALES_GROUP) -> DataFrame:
    """Among customers that drifted on the anchor field, how many changed or kept each other field."""
    others = [t for t in S.TARGETS if t != anchor] + list(CO_CHANGE_EXTRA)
    flags = materialize(_flags(spark, data_dir, [anchor, *others]), "drift_flags")
    drifted = flags.where((F.col("field") == anchor) & F.col("drifted")).select(S.SOLD)
    n = drifted.agg(F.count(F.lit(1))).scalar()
    rest = flags.where(F.col("field") != anchor).join(drifted, S.SOLD, "left_semi")
    both = F.col("old_mode").isNotNull() & F.col("new_mode").isNotNull()
    per = rest.groupBy("field").agg(
        F.count_if(both & (F.col("old_mode") != F.col("new_mode"))).alias("changed"),
        F.count_if(both & (F.col("old_mode") == F.col("new_mode"))).alias("stayed"))
    names = flags.sparkSession.createDataFrame([(f,) for f in others], "field string")
    out = names.join(per, "field", "left")
    changed, stayed = F.coalesce("changed", F.lit(0)), F.coalesce("stayed", F.lit(0))
    return out.select("field", n.alias("drifted_entities"), changed.alias("changed"), stayed.alias("stayed"),
                      ratio(changed, changed + stayed).alias("changed_share"))


def mode_transitions(spark: SparkSession, data_dir: str, k: int = 20, field: str = S.SALES_GROUP) -> DataFrame:
    """The most common old-to-new mode changes among drifted customers, by customers and later rows."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    flags = drift_flags(train, test, [field]).where("drifted")
    later = test.groupBy(S.SOLD).agg(F.count(F.lit(1)).alias("_later"))
    return (flags.join(later, S.SOLD, "left").groupBy("old_mode", "new_mode").agg(
        F.count(F.lit(1)).alias("entities"), F.sum("_later").cast("long").alias("later_rows"))
        .orderBy(F.col("entities").desc(), F.col("later_rows").desc(), "old_mode", "new_mode").limit(k))


def key_stability(spark: SparkSession, data_dir: str, spec=S.sales_group, purity: float = 0.8) -> DataFrame:
    """Per key family: later rows on seen keys, the share whose answer changed, and pure-key change rate."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    rows = period_rows(train, test)
    recs = [F.struct(F.lit(i).alias("level"), key_array(lv.keys).alias("key")) for i, lv in enumerate(spec.levels, 1)]
    long = rows.select("period", F.col(spec.target).alias("v"), F.explode(F.array(*recs)).alias("_r")) \
        .select("period", "_r.level", "_r.key", "v")
    counts = pair_counts(long, ["period", "level", "key"], "v")
    modes = modes_from_counts(counts.where(F.col("v").isNotNull()), ["period", "level", "key"], "v")
    test_rows_per_key = counts.where(F.col("period") == "test").groupBy("level", "key").agg(
        F.sum("_n").alias("_later"))
    per_key = modes.groupBy("level", "key").agg(
        F.max(F.when(F.col("period") == "train", F.col("value"))).alias("old"),
        F.max(F.when(F.col("period") == "test", F.col("value"))).alias("new"),
        F.max(F.when(F.col("period") == "train", F.col("support") / F.col("total"))).alias("p_old"),
        F.max(F.when(F.col("period") == "test", F.col("support") / F.col("total"))).alias("p_new"))
    joined = per_key.where(F.col("old").isNotNull()).join(test_rows_per_key, ["level", "key"], "left")
    changed = F.coalesce(F.col("old") != F.col("new"), F.lit(False))
    pure = F.col("new").isNotNull() & (F.col("p_old") >= purity) & (F.col("p_new") >= purity)
    agg = joined.groupBy("level").agg(
        F.coalesce(F.sum("_later"), F.lit(0)).cast("long").alias("seen_rows"),
        F.coalesce(F.sum(F.when(changed, F.col("_later"))), F.lit(0)).cast("long").alias("changed_rows"),
        F.count_if(pure).alias("pure_keys"), F.count_if(pure & changed).alias("_pure_changed"))
    levels = train.sparkSession.createDataFrame([(i,) for i in range(1, len(spec.levels) + 1)], "level int")
    out = levels.join(agg, "level", "left")
    return out.select(F.col("level").cast("int"), F.coalesce("seen_rows", F.lit(0)).alias("seen_rows"),
                      F.coalesce("changed_rows", F.lit(0)).alias("changed_rows"),
                      ratio(F.col("changed_rows"), F.col("seen_rows")).alias("changed_share"),
                      F.coalesce("pure_keys", F.lit(0)).alias("pure_keys"),
                      ratio(F.col("_pure_changed"), F.col("pure_keys")).alias("pure_changed_share"))


def entity_overlap(spark: SparkSession, data_dir: str, entity: str = S.SOLD) -> DataFrame:
    """How many later customers and later rows were already seen in the history."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    seen = train.select(entity).distinct().withColumn("_seen", F.lit(True))
    per = test.groupBy(entity).agg(F.count(F.lit(1)).alias("_rows")).join(seen, entity, "left")
    s = F.coalesce(F.col("_seen"), F.lit(False))
    return per.agg(F.count(F.lit(1)).alias("later_entities"), F.count_if(s).alias("seen_entities"),
                   F.sum("_rows").cast("long").alias("later_rows"),
                   F.coalesce(F.sum(F.when(s, F.col("_rows"))), F.lit(0)).cast("long").alias("seen_rows")).select(
        "later_entities", "seen_entities", ratio(F.col("seen_entities"), F.col("later_entities")).alias("entity_share"),
        "later_rows", "seen_rows", ratio(F.col("seen_rows"), F.col("later_rows")).alias("row_share"))


def value_shares(train: DataFrame, test: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, v, rows and share in each period) over non-NULL values; one row per value seen in either."""
    rows = period_rows(train.select(*fields), test.select(*fields))
    long = unpivot(rows, fields, name="field", value="v", keep=["period"]).where(F.col("v").isNotNull())
    counts = long.groupBy("field", "v").agg(
        F.count_if(F.col("period") == "train").alias("n_train"),
        F.count_if(F.col("period") == "test").alias("n_test"))
    totals = counts.groupBy("field").agg(F.sum("n_train").alias("_t_train"), F.sum("n_test").alias("_t_test"))
    return counts.join(F.broadcast(totals), "field").select(
        "field", "v", "n_train", "n_test",
        F.coalesce(ratio(F.col("n_train"), F.col("_t_train")), F.lit(0.0)).alias("s_train"),
        F.coalesce(ratio(F.col("n_test"), F.col("_t_test")), F.lit(0.0)).alias("s_test"))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 distance (and half of it) between the periods' value shares of each field."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    shares = value_shares(train, test, S.TARGETS)
    return shares.groupBy("field").agg(F.sum(F.abs(F.col("s_train") - F.col("s_test"))).alias("l1")) \
        .withColumn("half_l1", F.col("l1") / 2)


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes found only in the later period ('new') or only in the history ('retired')."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    shares = value_shares(train, test, S.TARGETS)
    new = shares.where((F.col("n_train") == 0) & (F.col("n_test") > 0)).select(
        "field", F.col("v").alias("value"), F.lit("new").alias("status"),
        F.col("n_test").alias("rows"), F.col("s_test").alias("share"))
    retired = shares.where((F.col("n_test") == 0) & (F.col("n_train") > 0)).select(
        "field", F.col("v").alias("value"), F.lit("retired").alias("status"),
        F.col("n_train").alias("rows"), F.col("s_train").alias("share"))
    return new.unionByName(retired)
