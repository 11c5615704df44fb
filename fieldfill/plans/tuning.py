"""Tuning cascades without refitting: thresholds, ablations, orderings and searches.

Supports only remove entries and never change a key's winner, and
reordering or dropping levels only changes which hit is taken. So every
variant is scored from one fit at support 1 and one probe of each row: the
probed rows carry every level's hit, and each variant is one ``coalesce``
over them, counted in a single aggregation. Only per-variant scores (a few
numbers each) reach the driver, where a search decides its next step.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfill.operators.cascade import (
    CascadeSpec, FittedCascades, Level, fit_cascade, fit_cascades, hit_columns, predict, predict_many, probe, resolve)
from fieldfill.operators.evaluation import is_right, outcome_counts, ratio
from fieldfill.operators.resampling import gain_intervals
from fieldfill.plans import sales_specs as S
from fieldfill.plans.sales import sales_splits, score
from fieldfill.sources.workspace import materialize, output_path

SWEEP_SUPPORTS = (1, 2, 3, 5, 10, 20, 50)
GRID_SUPPORTS = (1, 2, 5)
VALIDATION_START = _dt.datetime(2021, 7, 1)
# Columns the greedy search may combine into keys for payment terms.
SEARCH_COLUMNS = (S.SOLD, S.SHIP, S.DT, S.ORG, S.CHANNEL, S.DIVISION)


def at_support_one(spec: CascadeSpec) -> CascadeSpec:
    return spec.with_supports([1] * len(spec.levels))


def probed_rows(train: DataFrame, rows: DataFrame, spec: CascadeSpec,
                keep: Sequence[str] = ()) -> tuple[DataFrame, FittedCascades]:
    """Rows carrying every level's hit of ``spec`` fitted at support 1, materialized once.

    Only the kept columns, the actual value and the hit structs are written,
    so the stored copy is narrow whatever the input width.
    """
    base = at_support_one(spec)
    fitted = FittedCascades.of(fit_cascade(train, base))
    hits = probe(rows.withColumn("_actual", F.col(spec.target).cast("string")), fitted, base)
    return materialize(hits.select(*keep, "_actual", *hit_columns(base))), fitted


def accuracy_of(answer: Column) -> Column:
    return F.count_if(is_right(answer["value"], F.col("_actual")))


def variant_counts(hits: DataFrame, spec: CascadeSpec, variants: dict[str, tuple[Sequence[int], dict[int, int]]],
                   by: Sequence[str] = ()) -> DataFrame:
    """Right-row counts of each (order, supports) variant, plus answered-by-level counts, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, (order, supports) in variants.items():
        ans = resolve(spec, order, supports)
        aggs.append(accuracy_of(ans).alias(f"r_{name}"))
        aggs.append(F.count_if(ans["level"] != spec.default_level).alias(f"c_{name}"))
    return hits.groupBy(*by).agg(*aggs)


def score_variants(hits: DataFrame, spec: CascadeSpec, variants: dict[str, tuple[Sequence[int], dict[int, int]]],
                   by: Sequence[str] = ()) -> dict:
    """The counts of :func:`variant_counts` by group; the groups must be few."""
    return {tuple(r[b] for b in by): r.asDict() for r in variant_counts(hits, spec, variants, by).collect()}


def support_sweep(spark: SparkSession, data_dir: str, spec: CascadeSpec = S.header_terms,
                  supports: Sequence[int] = SWEEP_SUPPORTS) -> DataFrame:
    """One uniform minimum support over all levels: train and test accuracy, gap, model size, change."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    rows = (train.withColumn("_split", F.lit("train")).unionByName(test.withColumn("_split", F.lit("test"))))
    hits, fitted = probed_rows(train, rows, spec, keep=["_split"])
    n_levels = len(spec.levels)
    own = {i: lv.min_support for i, lv in enumerate(spec.levels, 1)}
    variants = {f"s{s}": (None, {i: s for i in range(1, n_levels + 1)}) for s in supports}
    variants["own"] = (None, own)
    scores = score_variants(hits, spec, variants, by=["_split"])
    sizes = fitted.model.where(F.col("level") != spec.default_level).agg(
        *[F.count_if(F.col("support") >= s).alias(f"e{s}") for s in supports]).collect()[0]
    tr, te = scores[("train",)], scores[("test",)]
    own_test = te["r_own"] / te["_rows"]
    out = []
    for s in supports:
        a_tr, a_te = tr[f"r_s{s}"] / tr["_rows"], te[f"r_s{s}"] / te["_rows"]
        out.append((s, a_tr, a_te, a_tr - a_te, int(sizes[f"e{s}"]), a_te - own_test))
    return spark.createDataFrame(out, "min_support int, train_accuracy double, test_accuracy double, "
                                      "gap double, entries bigint, delta double")


def support_grid(spark: SparkSession, data_dir: str, spec: CascadeSpec = S.sales_group,
                 grid: Sequence[int] = GRID_SUPPORTS) -> DataFrame:
    """Every combination of supports for the first three levels, ranked by test accuracy.

    Outcomes are counted per customer before they meet the list of customers with history.
    """
    train, test = sales_splits(spark, data_dir, materialized=True)
    hits, _ = probed_rows(train, test, spec, keep=[S.SOLD])
    settings = [(a, b, c) for a in grid for b in grid for c in grid]
    variants = {f"{a}_{b}_{c}": (None, {1: a, 2: b, 3: c}) for a, b, c in settings}
    seen = train.select(S.SOLD).distinct().withColumn("_seen", F.lit(True))
    per_customer = variant_counts(hits, spec, variants, by=[S.SOLD]).join(seen, S.SOLD, "left")
    sums = [F.sum(c).alias(c) for c in ("_rows", *[f"r_{name}" for name in variants])]
    scores = {r["_known"]: r for r in per_customer.groupBy(F.col("_seen").isNotNull().alias("_known")).agg(*sums).collect()}
    seen_s, new_s = scores.get(True), scores.get(False)
    out = []
    for a, b, c in settings:
        k = f"r_{a}_{b}_{c}"
        r_seen = seen_s[k] if seen_s else 0
        r_new = new_s[k] if new_s else 0
        n_seen = seen_s["_rows"] if seen_s else 0
        n_new = new_s["_rows"] if new_s else 0
        out.append((a, b, c, (r_seen + r_new) / (n_seen + n_new) if n_seen + n_new else None,
                    r_seen / n_seen if n_seen else None, r_new / n_new if n_new else None))
    df = spark.createDataFrame(out, "s1 int, s2 int, s3 int, accuracy double, seen_accuracy double, "
                                    "new_accuracy double")
    order = Window.orderBy(F.col("accuracy").desc_nulls_last(), "s1", "s2", "s3")
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def level_ablation(spark: SparkSession, data_dir: str, spec: CascadeSpec = S.header_terms) -> DataFrame:
    """Test accuracy with each level removed in turn (0 = the full cascade)."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    hits, _ = probed_rows(train, test, spec)
    n = len(spec.levels)
    own = {i: lv.min_support for i, lv in enumerate(spec.levels, 1)}
    variants = {str(j): ([i for i in range(1, n + 1) if i != j], own) for j in range(0, n + 1)}
    sc = score_variants(hits, spec, variants)[()]
    full = sc["r_0"] / sc["_rows"]
    out = [(j, sc[f"r_{j}"] / sc["_rows"], sc[f"r_{j}"] / sc["_rows"] - full) for j in range(0, n + 1)]
    return spark.createDataFrame(out, "removed_level int, accuracy double, delta double")


def strategies(spec: CascadeSpec) -> dict[str, tuple[list[int], dict[int, int]]]:
    """Named orderings and subsets of the standard shipping-condition levels."""
    n = len(spec.levels)
    own = {i: lv.min_support for i, lv in enumerate(spec.levels, 1)}
    customer = next(i for i, lv in enumerate(spec.levels, 1) if lv.keys == (S.SOLD, S.DT))
    point = next(i for i, lv in enumerate(spec.levels, 1) if lv.keys == (S.SP,))
    standard = list(range(1, n + 1))
    by_spec = sorted(standard, key=lambda i: (-len(spec.levels[i - 1].keys), i))
    return {
        "standard": (standard, own),
        "customer_first": ([customer] + [i for i in standard if i != customer], own),
        "by_specificity": (by_spec, own),
        "point_only": ([point], own),
        "mode_only": ([], own),
    }


def compare_strategies(spark: SparkSession, data_dir: str, spec: CascadeSpec = S.shipping_condition) -> DataFrame:
    """Named cascades over the same fitted levels, scored against the standard one."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    hits, _ = probed_rows(train, test, spec)
    named = strategies(spec)
    sc = score_variants(hits, spec, named)[()]
    base = sc["r_standard"] / sc["_rows"]
    out = [(k, sc[f"r_{k}"] / sc["_rows"], sc[f"c_{k}"] / sc["_rows"], sc[f"r_{k}"] / sc["_rows"] - base)
           for k in named]
    return spark.createDataFrame(out, "strategy string, accuracy double, coverage double, delta double")


def search_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit rows (history before the validation start) and validation rows (history from then on)."""
    train, _ = sales_splits(spark, data_dir, materialized=True)
    return (train.where(F.col("CREATIONTIMESTAMP") < F.lit(VALIDATION_START)),
            train.where(F.col("CREATIONTIMESTAMP") >= F.lit(VALIDATION_START)))


def search_candidates(columns: Sequence[str] = SEARCH_COLUMNS) -> list[tuple[str, ...]]:
    return [(c,) for c in columns] + list(combinations(columns, 2))


def discover_cascade(spark: SparkSession, data_dir: str, target: str = S.PAYMENT_TERMS,
                     max_rounds: int = 3) -> DataFrame:
    """Greedy search: append the candidate key that most raises validation accuracy, up to 3 rounds.

    All candidates are fitted once and probed once; each round is one
    aggregation scoring every remaining candidate.
    """
    fit_rows, val_rows = search_split(spark, data_dir)
    cands = search_candidates()
    pool = CascadeSpec(target, tuple(Level(c) for c in cands))
    hits, _ = probed_rows(fit_rows, val_rows, pool)
    chosen: list[int] = []
    base = score_variants(hits, pool, {"start": ([], {})})[()]
    current = base["r_start"] / base["_rows"] if base["_rows"] else 0.0
    history = [(0, [], current)]
    for rnd in range(1, max_rounds + 1):
        remaining = [i for i in range(1, len(cands) + 1) if i not in chosen]
        if not remaining:
            break
        sc = score_variants(hits, pool, {str(i): (chosen + [i], {}) for i in remaining})[()]
        best_i, best = None, current
        for i in remaining:
            acc = sc[f"r_{i}"] / sc["_rows"]
            if acc > best:
                best_i, best = i, acc
        if best_i is None:
            break
        chosen.append(best_i)
        current = best
        history.append((rnd, list(cands[best_i - 1]), current))
    return spark.createDataFrame(history, "round int, key_columns array<string>, val_accuracy double")


def cascade_edits(levels: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Small edits of a cascade given as (level id, support) pairs, in a fixed order."""
    n = len(levels)
    edits = [levels[:i] + levels[i + 1:] for i in range(n)]
    edits += [levels[:i] + [levels[i + 1], levels[i]] + levels[i + 2:] for i in range(n - 1)]
    edits += [levels[:i] + [(levels[i][0], 1)] + levels[i + 1:] for i in range(n)]
    edits += [levels[:i] + [(levels[i][0], levels[i][1] * 2)] + levels[i + 1:] for i in range(n)]
    return edits


def improve_cascade(spark: SparkSession, data_dir: str, spec: CascadeSpec = S.payment_terms,
                    max_rounds: int = 3, good_enough: float = 0.95) -> DataFrame:
    """Hill-climb over small edits, keeping an edit only when validation accuracy strictly rises.

    The improved spec is written next to the run's outputs only when it beat
    the starting cascade.
    """
    fit_rows, val_rows = search_split(spark, data_dir)
    hits, _ = probed_rows(fit_rows, val_rows, spec)

    def label(state):
        return [f"{'+'.join(spec.levels[i - 1].keys)}({s})" for i, s in state]

    def variant(state):
        return ([i for i, _ in state], {i: s for i, s in state})

    state = [(i, lv.min_support) for i, lv in enumerate(spec.levels, 1)]
    sc = score_variants(hits, spec, {"start": variant(state)})[()]
    current = sc["r_start"] / sc["_rows"] if sc["_rows"] else 0.0
    history = [(0, label(state), current)]
    for rnd in range(1, max_rounds + 1):
        if current > good_enough:
            break
        edits = cascade_edits(state)
        sc = score_variants(hits, spec, {str(k): variant(e) for k, e in enumerate(edits)})[()]
        best_k, best = None, current
        for k in range(len(edits)):
            acc = sc[f"r_{k}"] / sc["_rows"]
            if acc > best:
                best_k, best = k, acc
        if best_k is None:
            break
        state, current = edits[best_k], best
        history.append((rnd, label(state), current))
    if len(history) > 1:
        improved = replace(spec, levels=tuple(replace(spec.levels[i - 1], min_support=s) for i, s in state))
        path = output_path(spark, "improved_cascade")
        spark.createDataFrame([(improved.to_json(), json.dumps(history[-1][1]))],
                              "spec_json string, levels string").write.json(path)
    return spark.createDataFrame(history, "round int, levels array<string>, val_accuracy double")


# The first choice of lookup keys for two fields, kept to show what the present ones gained.
FIRST_DESIGNS = (
    CascadeSpec(S.SALES_GROUP, (
        Level((S.SOLD, S.DT), 3), Level((S.SOLD,), 2), Level((S.DT, S.ORG)), Level((S.ORG,)))),
    CascadeSpec(S.SHIPPING_CONDITION, (
        Level((S.SOLD, S.DT, S.SP), 3), Level((S.SHIP, S.DT, S.SP), 3), Level((S.SOLD, S.DT), 3),
        Level((S.SHIP, S.DT), 3), Level((S.DT, S.SP)), Level((S.SOLD,), 2), Level((S.SP,)))),
)


def design_outcomes(train: DataFrame, test: DataFrame, designs: dict[str, Sequence[CascadeSpec]]) -> DataFrame:
    """Counts of actual values and predictions per customer and ``target``, which reads ``design/target``."""
    specs = [replace(s, name=f"{name}/{s.target}") for name, group in designs.items() for s in group]
    scored = predict_many(test, FittedCascades.of(fit_cascades(train, specs)), specs, keys=(S.SOLD,))
    return outcome_counts(scored, by=("target", S.SOLD))


def compare_designs(train: DataFrame, test: DataFrame, designs: dict[str, Sequence[CascadeSpec]],
                    base: str) -> DataFrame:
    """Accuracy of cascades with different keys for the same targets, on all rows, seen and new customers.

    ``designs`` maps a name to one cascade per target; ``delta`` compares with the design named ``base``. All
    designs are fitted in one plan. Outcomes are counted per customer before they meet the list of seen customers.
    """
    counts = design_outcomes(train, test, designs)
    seen = train.select(S.SOLD).distinct().withColumn("_seen", F.lit(True))
    right = F.when(is_right(), F.col("_n")).otherwise(0)
    known = F.col("_seen").isNotNull()

    def accuracy(rows: Column) -> Column:
        return ratio(F.sum(F.when(rows, right)), F.sum(F.when(rows, F.col("_n"))))

    per = counts.join(seen, S.SOLD, "left").groupBy(F.split("target", "/", 2).alias("_name")).agg(
        accuracy(F.lit(True)).alias("accuracy"), accuracy(known).alias("seen_accuracy"),
        accuracy(~known).alias("new_accuracy"))
    design, target = F.col("_name")[0], F.col("_name")[1]
    reference = F.max(F.when(design == base, F.col("accuracy"))).over(Window.partitionBy(target))
    return per.select(target.alias("target"), design.alias("design"), "accuracy", "seen_accuracy", "new_accuracy",
                      (F.col("accuracy") - reference).alias("delta"))


def compare_cascade_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first against the present choice of lookup keys for sales group and shipping condition."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    return compare_designs(train, test, {"first": FIRST_DESIGNS, "current": (S.sales_group, S.shipping_condition)},
                           base="first")


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much the present lookup keys beat the first ones, and how far that depends on which customers ordered."""
    train, test = sales_splits(spark, data_dir, materialized=True)
    counts = design_outcomes(train, test, {"first": FIRST_DESIGNS, "current": (S.sales_group, S.shipping_condition)})
    design, right = F.split_part("target", F.lit("/"), F.lit(1)), F.when(is_right(), F.col("_n")).otherwise(0)
    per_customer = counts.groupBy(F.split_part("target", F.lit("/"), F.lit(2)).alias("name"), S.SOLD).agg(
        F.sum(F.when(design == "current", right).otherwise(-right)).alias("gained"),
        F.sum(F.when(design == "current", F.col("_n")).otherwise(0)).alias("rows"))
    found = gain_intervals(materialize(per_customer, "gains"), S.SOLD)
    return found.select(F.col("name").alias("target"), F.col("groups").alias("customers"), "delta", "lower", "upper")


START_CASCADE = CascadeSpec(S.PAYMENT_TERMS, (Level((S.SOLD,)), Level((S.ORG,))))
# Cascades proposed for payment terms. The items have no region column, so that proposal fails.
PROPOSED_CASCADES = (
    ("organisation", CascadeSpec(S.PAYMENT_TERMS, (Level((S.ORG,)),))),
    ("region", CascadeSpec(S.PAYMENT_TERMS, (Level(("REGION",)),))),
    ("document_type", S.payment_terms),
)


def try_candidates(fit_rows: DataFrame, val_rows: DataFrame, start: CascadeSpec,
                   candidates: Sequence[tuple[str, CascadeSpec]],
                   good_enough: float = 0.95) -> tuple[CascadeSpec | None, list[tuple]]:
    """Try cascades in turn: the best accepted one (None if the start stays) and (position, name, accuracy, status).

    A candidate is accepted when its validation accuracy is strictly above the best so far. One that cannot be fitted
    fails alone. Once a try leaves the best above ``good_enough``, the rest are skipped.
    """
    def accuracy(spec: CascadeSpec) -> float | None:
        scored = predict(val_rows, FittedCascades.of(fit_cascade(fit_rows, spec)), spec)
        right = is_right("prediction", F.col(spec.target).cast("string"))
        return scored.agg(ratio(F.count_if(right), F.count(F.lit(1)))).first()[0]

    best, chosen = accuracy(start), None
    log = [(0, "start", best, "start")]
    done = False
    for position, (name, spec) in enumerate(candidates, 1):
        if done:
            log.append((position, name, None, "skipped"))
            continue
        try:
            reached = accuracy(spec)
        except PySparkException:
            log.append((position, name, None, "failed"))
        else:
            better = reached is not None and reached > best
            if better:
                best, chosen = reached, spec
            log.append((position, name, reached, "accepted" if better else "rejected"))
        done = best is not None and best > good_enough
    return chosen, log


def improve_from_candidates(spark: SparkSession, data_dir: str, start: CascadeSpec = START_CASCADE,
                            candidates: Sequence[tuple[str, CascadeSpec]] = PROPOSED_CASCADES) -> DataFrame:
    """Try the caller's cascades for payment terms and save the best if it beats the present one.

    The saved cascade is read back, fitted on all history and used to fill the later items, which are written beside it.
    """
    train, test = sales_splits(spark, data_dir, materialized=True)
    split = F.lit(VALIDATION_START)
    chosen, log = try_candidates(train.where(F.col("CREATIONTIMESTAMP") < split),
                                 train.where(F.col("CREATIONTIMESTAMP") >= split), start, candidates)
    if chosen is not None:
        out = output_path(spark, "chosen_cascade")
        spark.createDataFrame([(chosen.to_json(),)], "spec_json string").write.parquet(f"{out}/spec")
        saved = CascadeSpec.from_json(spark.read.parquet(f"{out}/spec").first().spec_json)
        score(train, test, saved).write.parquet(f"{out}/filled")
    return spark.createDataFrame(log, "position int, name string, val_accuracy double, status string")
