"""Cascades of most-frequent-value lookups: spec, fitting, probing and resolving.

A cascade fills one categorical target. Each level is a lookup from a
composite key to the key's most frequent target value; a row is answered by
the first level that holds its key, else by the default (the overall mode).

Fitting: every training row is exploded into one (target, level, key, value)
record per fitted lookup (and one for the default, whose key is empty), and
the mode of each (target, level, key) is found with two partially combined
aggregations (:mod:`fieldfill.operators.modes`). Any number of levels and
targets is fitted in one scan and one plan, and every level sees all training
rows.

Scoring: every combination of key parts that occurs in the rows is looked up
once in every level, which gives a hit struct per level;
the answer is the first non-NULL hit in level order, and the rows fetch it by
their combination. Levels whose measured entry counts fit a broadcast budget
are broadcast; if all do, the rows themselves are looked up in a single
pipelined stage with no shuffle. Larger ones (keys built on customers grow with
the data) are joined by the customer alone, all levels in one shuffle. Several targets are filled in one pass over the rows.
Because thresholds only remove entries and never change a key's winner, one
fit at support 1 and one set of joins can serve any number of threshold,
ablation or ordering variants (:func:`resolve`).
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfill.functions.text import normalize_key_sql, sql_ref
from fieldfill.operators.modes import modes_from_counts, winner
from fieldfill.sources.workspace import materialize as materialize_table

MODEL_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("key", T.ArrayType(T.StringType())),
    T.StructField("value", T.StringType()),
    T.StructField("support", T.LongType()),
    T.StructField("total", T.LongType()),
])

HIT_TYPE = "struct<level:int,value:string,support:bigint,total:bigint>"

# Total model entries that may be broadcast to scoring joins (about 30-60 MB).
DEFAULT_BROADCAST_ENTRIES = 300_000


@dataclass(frozen=True)
class Level:
    """One lookup level.

    keys: key parts, as column names or SQL expressions, in key order.
    min_support: entries whose support is below this are dropped.
    fit_filter: SQL predicate choosing the training rows of this level.
    guard: SQL predicate on the scored row; the level answers only where it holds.
    probe_keys: key parts used to probe (default: ``keys``), e.g. a constant part.
    lookup_of: 1-based level whose fitted entries this level probes instead of its own.
    skip_empty: an entry whose value is '' counts as a miss.
    """

    keys: tuple[str, ...]
    min_support: int = 1
    fit_filter: str | None = None
    guard: str | None = None
    probe_keys: tuple[str, ...] | None = None
    lookup_of: int | None = None
    skip_empty: bool = False

    def label(self) -> str:
        return f"{'+'.join(self.keys)}({self.min_support})"


@dataclass(frozen=True)
class CascadeSpec:
    """Ordered levels for one target, ending in the overall mode.

    derived: extra columns (name -> SQL expression) computed on fitting and
    scored rows before keys, guards and filters are evaluated.
    ignore_null_target: fit only rows whose target is not NULL.
    support_on: 'winner' (the winning value's count) or 'group' (the key's rows).
    """

    target: str
    levels: tuple[Level, ...] = ()
    ignore_null_target: bool = False
    support_on: str = "winner"
    derived: tuple[tuple[str, str], ...] = ()
    name: str | None = None

    @property
    def default_level(self) -> int:
        return len(self.levels) + 1

    @property
    def model_target(self) -> str:
        return self.name or self.target

    def fitted_levels(self) -> list[int]:
        return [i for i, lv in enumerate(self.levels, 1) if lv.lookup_of is None]

    def with_supports(self, supports: Sequence[int]) -> "CascadeSpec":
        return replace(self, levels=tuple(replace(lv, min_support=s)
                                          for lv, s in zip(self.levels, supports)))

    def to_dict(self) -> dict:
        return {
            "target": self.target, "name": self.name,
            "ignore_null_target": self.ignore_null_target, "support_on": self.support_on,
            "derived": [list(d) for d in self.derived],
            "levels": [{
                "keys": list(lv.keys), "min_support": lv.min_support,
                "fit_filter": lv.fit_filter, "guard": lv.guard,
                "probe_keys": list(lv.probe_keys) if lv.probe_keys is not None else None,
                "lookup_of": lv.lookup_of, "skip_empty": lv.skip_empty,
            } for lv in self.levels],
        }

    def to_json(self) -> str:
        return json.dumps(self.to_dict(), sort_keys=True)

    @classmethod
    def from_dict(cls, d: Mapping) -> "CascadeSpec":
        levels = tuple(Level(
            keys=tuple(lv["keys"]), min_support=int(lv.get("min_support", 1)),
            fit_filter=lv.get("fit_filter"), guard=lv.get("guard"),
            probe_keys=tuple(lv["probe_keys"]) if lv.get("probe_keys") is not None else None,
            lookup_of=lv.get("lookup_of"), skip_empty=bool(lv.get("skip_empty", False)),
        ) for lv in d.get("levels", []))
        return cls(target=d["target"], levels=levels, name=d.get("name"),
                   ignore_null_target=bool(d.get("ignore_null_target", False)),
                   support_on=d.get("support_on", "winner"),
                   derived=tuple(tuple(x) for x in d.get("derived", [])))

    @classmethod
    def from_json(cls, text: str) -> "CascadeSpec":
        return cls.from_dict(json.loads(text))


def with_derived(df: DataFrame, specs: Sequence[CascadeSpec]) -> DataFrame:
    seen = {}
    for s in specs:
        for name, expr in s.derived:
            seen[name] = expr
    for name, expr in seen.items():
        if name not in df.columns:
            df = df.withColumn(name, F.expr(expr))
    return df


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _normalized_parts(df: DataFrame, parts: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """Add one normalized text column per distinct key part, so each is computed once per row."""
    names = {p: f"_part{i}" for i, p in enumerate(dict.fromkeys(parts))}
    if not names:
        return df, names
    return df.selectExpr("*", *[f"{normalize_key_sql(p)} AS {n}" for p, n in names.items()]), names


def fit_counts(train: DataFrame, specs: Sequence[CascadeSpec]) -> DataFrame:
    """(target, level, key, value, _n) counts of every fitted level and default, in one pass.

    Items that agree in every key part, filter and target are counted first, so that only their
    combinations are repeated for the levels. The combinations are dealt out by the first key, which leaves most keys
    of one customer in one task: the counts of all levels then add up there, before they are shuffled.
    The record list is built as SQL text and parsed once by Spark, however many targets and levels there are.
    """
    rows = with_derived(train, specs)
    all_parts = [p for s in specs for i in s.fitted_levels() for p in s.levels[i - 1].keys]
    rows, names = _normalized_parts(rows, all_parts)
    filters = {f: f"_filter{n}" for n, f in enumerate(dict.fromkeys(
        s.levels[i - 1].fit_filter for s in specs for i in s.fitted_levels() if s.levels[i - 1].fit_filter))}
    values = {t: f"_value{n}" for n, t in enumerate(dict.fromkeys(s.target for s in specs))}
    combinations = rows.selectExpr(
        *names.values(), *[f"coalesce(({f}), FALSE) AS {n}" for f, n in filters.items()],
        *[f"CAST({sql_ref(t)} AS STRING) AS {n}" for t, n in values.items()]
    ).groupBy(*names.values(), *filters.values(), *values.values()).agg(F.count(F.lit(1)).alias("_n"))
    first = next((s.levels[i - 1].keys for s in specs for i in s.fitted_levels()), ())
    if first:
        combinations = combinations.repartition(*[names[p] for p in first])
    records, lookups = [], []
    for s in specs:
        value = values[s.target]
        for i in [*s.fitted_levels(), s.default_level]:
            lv = s.levels[i - 1] if i < s.default_level else None
            conditions = [f"{value} IS NOT NULL"] if s.ignore_null_target else []
            if lv and lv.fit_filter:
                conditions.append(filters[lv.fit_filter])
            key = "array(" + ", ".join(names[p] for p in lv.keys) + ")" if lv else "CAST(array() AS ARRAY<STRING>)"
            record = f"named_struct('lookup', {len(lookups)}, 'key', {key}, 'value', {value})"
            records.append(f"CASE WHEN {' AND '.join(conditions) or 'TRUE'} THEN {record} END")
            lookups.append((_sql_text(s.model_target), i))
    counts = (combinations.selectExpr("_n", f"explode(array({', '.join(records)})) AS r")
              .where("r IS NOT NULL").selectExpr("r.lookup", "r.key", "r.value", "_n")
              .groupBy("lookup", "key", "value").agg(F.sum("_n").alias("_n")))
    return counts.selectExpr(
        f"element_at(array({', '.join(t for t, _ in lookups)}), lookup + 1) AS target",
        f"element_at(array({', '.join(str(i) for _, i in lookups)}), lookup + 1) AS level", "key", "value", "_n")


def _threshold(specs: Sequence[CascadeSpec]) -> Column:
    """Keep-condition of a model row, from each spec's per-level supports."""
    cases = []
    for s in specs:
        measure = "support" if s.support_on == "winner" else "total"
        for i in s.fitted_levels():
            ms = s.levels[i - 1].min_support
            if ms > 1:
                cases.append(f"WHEN target = {_sql_text(s.model_target)} AND level = {i} THEN {measure} >= {ms}")
    return F.expr(f"CASE {' '.join(cases)} ELSE TRUE END") if cases else F.lit(True)


def fit_cascades(train: DataFrame, specs: Sequence[CascadeSpec]) -> DataFrame:
    """Model table of several cascades: one row per kept (target, level, key), defaults included.

    The default row has the default level, an empty key, the overall mode,
    its count and the number of fitted rows.
    """
    return model_from_counts(fit_counts(train, specs), specs)


def model_from_counts(counts: DataFrame, specs: Sequence[CascadeSpec]) -> DataFrame:
    """Model table from the counts of :func:`fit_counts`, or from sums of several such tables."""
    modes = modes_from_counts(counts, ["target", "level", "key"], "value")
    return (modes.where(_threshold(specs))
            .select(F.col("target"), F.col("level").cast("int"), "key", "value", "support", "total"))


def dated_model(counts: DataFrame, specs: Sequence[CascadeSpec]) -> DataFrame:
    """Model table that holds each key once, with a version for every time at which its counts changed.

    ``counts`` are those of :func:`fit_counts` with the time, as text that sorts by time, in a column ``since``. A version is what a fit on
    all counts up to its time gives. Counts only grow, so the winner is the largest count that any value has reached so far.
    """
    lookup = ["target", "level", "key"]
    reached = Window.partitionBy(*lookup, "value").orderBy("since")
    so_far = Window.partitionBy(*lookup).orderBy("since")  # rows of the same time count together
    versions = (counts.repartition(*lookup)
                .withColumn("_reached", F.sum("_n").over(reached))
                .select(*lookup, "since", F.min(winner(F.col("value"), F.col("_reached"))).over(so_far).alias("_w"),
                        F.sum("_n").over(so_far).alias("total"))
                .select(*lookup, "since", F.col("_w.v").alias("value"), (-F.col("_w.neg")).alias("support"), "total")
                .where(_threshold(specs)))
    return versions.groupBy(*lookup).agg(
        F.array_sort(F.collect_set(F.struct("since", _entry_struct().alias("entry")))).alias("versions"))


def fit_cascade(train: DataFrame, spec: CascadeSpec) -> DataFrame:
    return fit_cascades(train, [spec])


@dataclass
class FittedCascades:
    """A model table together with the size of each of its levels.

    The sizes come from one small aggregate over the stored model (one row
    per target and level). Levels are marked small, smallest first, until
    their entries reach ``broadcast_entries``; defaults always fit. Only
    small levels are ever broadcast, so the broadcast total stays within
    that budget however the data grows. Larger levels are shuffle joins.

    With ``as_of``, the model is dated (:func:`dated_model`): it answers each row as it stood at the time in that column of the row.
    """

    model: DataFrame
    sizes: dict[tuple[str, int], int] = field(default_factory=dict)
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES
    small: frozenset = frozenset()
    as_of: str | None = None

    @classmethod
    def of(cls, model: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
           materialize: bool = True, as_of: str | None = None) -> "FittedCascades":
        if materialize:
            model = materialize_table(model)
        entries = F.sum(F.when(F.size("key") > 0, F.size("versions")).otherwise(1)) if as_of else F.count(F.lit(1))
        sizes = {(r["target"], int(r["level"])): int(r["n"]) for r in
                 model.groupBy("target", "level").agg(entries.alias("n")).collect()}
        small, used = set(), 0
        for key, n in sorted(sizes.items(), key=lambda kv: kv[1]):
            if n <= 1 or used + n <= broadcast_entries:
                small.add(key)
                used += n
        return cls(model, sizes, broadcast_entries, frozenset(small), as_of)

    def entry(self) -> Column:
        """What the model holds for a key: one entry, or all its versions."""
        return F.col("versions") if self.as_of else _entry_struct()

    def entry_sql(self, found: str, inputs: Mapping[str, str]) -> str:
        """SQL text of the entry that holds for a row, given what was found for its key."""
        if not self.as_of:
            return found
        return f"try_element_at(filter({found}, v -> v.since <= {inputs[self.as_of]}), -1).entry"

    def is_small(self, target: str, level: int) -> bool:
        return (target, level) in self.small or (target, level) not in self.sizes

    def entries(self, target: str, level: int) -> DataFrame:
        part = self.model.where((F.col("target") == target) & (F.col("level") == level))
        return F.broadcast(part) if self.is_small(target, level) else part

    def shared(self, lookups: Collection[tuple[str, int]]) -> DataFrame:
        """The given small levels as one broadcast table keyed by [target, level, key parts...].

        Every probe of them joins this same table, so Spark ships it
        once and reuses the exchange for all levels of all targets. Beside large levels, the small ones
        are written apart once, so that they are not searched for in the whole model each time.
        """
        if "_entries" not in self.__dict__:
            small = self.model.where(_is_one_of(self.small)).select(
                "target", "level", F.concat(F.array(F.col("target"), F.col("level").cast("string")), F.col("key")).alias("_mk"),
                self.entry().alias("_e"))
            self.__dict__["_entries"] = materialize_table(small, "small_levels") if len(self.small) < len(self.sizes) else small
        return F.broadcast(self.__dict__["_entries"].where(_is_one_of(lookups)).select("_mk", "_e"))

    def gathered(self, lookups: Sequence[tuple[str, int]], position: int) -> DataFrame:
        """Entries of several lookups, one row per value of the key part at ``position``.

        ``_part`` is that value, and ``_m{j}`` maps the keys of the j-th lookup that have it to their entries. The part is a
        customer or another value with few keys of its own, since the others of its key are codes.
        """
        maps = [F.map_from_entries(F.collect_list(F.when(_is_one_of([lookup]), F.struct("key", self.entry())))).alias(f"_m{j}")
                for j, lookup in enumerate(lookups)]
        return self.model.where(_is_one_of(lookups)).groupBy(F.col("key")[position].alias("_part")).agg(*maps)


def _is_one_of(lookups: Collection[tuple[str, int]]) -> Column:
    levels: dict[str, list[int]] = {}
    for target, level in sorted(lookups):
        levels.setdefault(target, []).append(level)
    cond = F.lit(False)
    for target, numbers in levels.items():
        cond = cond | ((F.col("target") == target) & F.col("level").isin(numbers))
    return cond


def _entry_struct() -> Column:
    return F.struct(F.col("level"), F.col("value"), F.col("support"), F.col("total"))


def _key_sql(parts: Sequence[str] | None) -> str:
    if not parts:
        return "CAST(array() AS ARRAY<STRING>)"
    return "array(" + ", ".join(normalize_key_sql(p) for p in parts) + ")"


def _probe_list(spec: CascadeSpec) -> list[tuple[int, int, int, tuple[str, ...], Level | None]]:
    """(hit index, fitted level probed, level number, probe key parts, level) of every level, then the default (index 0)."""
    out = []
    for i, lv in enumerate(spec.levels, 1):
        src = lv.lookup_of or i
        parts = lv.probe_keys or (spec.levels[src - 1].keys if lv.lookup_of else lv.keys)
        out.append((i, src, i, tuple(parts), lv))
    out.append((0, spec.default_level, spec.default_level, (), None))
    return out


def probe_many(rows: DataFrame, fitted: FittedCascades, specs: Sequence[CascadeSpec],
               prefixes: Sequence[str]) -> DataFrame:
    """Add one hit struct per level of every spec (``{prefix}{i}``; ``{prefix}0`` for the default).

    A hit is NULL when the level does not hold the row's key, when its guard
    is false, or when ``skip_empty`` and the entry's value is ''.
    """
    rows = with_derived(rows, specs)
    keep = [f"`{c}`" for c in rows.columns]
    hits = [c for s, p in zip(specs, prefixes) for c in hit_columns(s, p)]
    probes = [Probe(s.model_target, f"{p}{i}", *rest) for s, p in zip(specs, prefixes) for i, *rest in _probe_list(s)]
    read, inputs = _with_inputs(rows, probes, fitted.as_of)
    if all(fitted.is_small(p.target, p.source) for p in probes):
        return _with_hits(read, fitted, probes, inputs).selectExpr(*keep, *hits)
    combinations = materialize_table(read.select(*inputs.values()).distinct(), "combinations")
    found, rest = _with_large_hits(combinations, fitted, probes, inputs)
    found = materialize_table(_with_hits(found, fitted, rest, inputs), "hits")
    return read.join(found.hint("merge"), list(inputs.values())).selectExpr(*keep, *hits)


@dataclass(frozen=True)
class Probe:
    """One lookup of one target, and the column its hit goes to. The default has neither ``parts`` nor ``level``.

    Where several lookups of a target share a column, it gets the hit of the first level.
    """

    target: str
    column: str
    source: int
    number: int
    parts: tuple[str, ...]
    level: Level | None

    def reads(self) -> list[str]:
        """The key parts and the guard that the hit depends on."""
        return [*self.parts, *([self.level.guard] if self.level and self.level.guard else [])]


def _with_inputs(rows: DataFrame, probes: Sequence[Probe], as_of: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Add one column per distinct key part and guard of the probes, and for ``as_of``, and name it by the text it comes from.

    Hits depend on these alone. If a level is too large to broadcast, every combination of them that
    occurs is therefore looked up once, and the rows are shuffled once to fetch the results, not once for each large lookup.
    A customer with very many rows then weighs little in the lookups.
    """
    parts = {e: f"_part{n}" for n, e in enumerate(dict.fromkeys(
        [*(e for p in probes for e in p.parts), *([as_of] if as_of else [])]))}
    guards = {g: f"_guard{n}" for n, g in enumerate(dict.fromkeys(
        p.level.guard for p in probes if p.level and p.level.guard))}
    return rows.selectExpr("*", *[f"{normalize_key_sql(e)} AS {n}" for e, n in parts.items()],
                           *[f"coalesce(({g}), FALSE) AS {n}" for g, n in guards.items()]), parts | guards


def _with_hits(rows: DataFrame, fitted: FittedCascades, probes: Sequence[Probe], inputs: Mapping[str, str]) -> DataFrame:
    """Add the hits of small lookups to rows that hold their ``inputs`` as columns.

    All of them join the one shared broadcast (:meth:`FittedCascades.shared`).
    """
    columns = rows.columns
    lookups = {(p.target, p.source) for p in probes}
    for n, p in enumerate(probes):
        right = fitted.shared(lookups).select(F.col("_mk").alias(f"_s{n}_mk"), F.col("_e").alias(f"_s{n}"))
        rows = rows.join(right, F.expr(f"concat(array({_sql_text(p.target)}, '{p.source}'), {_array_sql(p, inputs)})")
                         == F.col(f"_s{n}_mk"), "left")
    return _with_first(rows, columns, [(p, fitted.entry_sql(f"_s{n}", inputs)) for n, p in enumerate(probes)], inputs)


def _array_sql(probe: Probe, inputs: Mapping[str, str]) -> str:
    return f"array({', '.join(inputs[e] for e in probe.parts)})" if probe.parts else "CAST(array() AS ARRAY<STRING>)"


def _with_first(rows: DataFrame, columns: Sequence[str], entries: Sequence[tuple[Probe, str]],
                inputs: Mapping[str, str]) -> DataFrame:
    """``columns`` with the hits of the probes, whose entries are in the named columns.

    Hits begin with their level, so the least one is the first in the cascade, in whatever order they are found.
    """
    hits: dict[str, list[str]] = {}
    for p, entry in entries:
        hits.setdefault(p.column, [p.column] if p.column in columns else []).append(_hit_sql(p, entry, inputs))
    return rows.selectExpr(*[c for c in columns if c not in hits],
                           *[f"{_least_sql(found)} AS {column}" for column, found in hits.items()])


def _least_sql(hits: Sequence[str]) -> str:
    return f"least({', '.join(hits)})" if len(hits) > 1 else hits[0]


def _with_large_hits(combinations: DataFrame, fitted: FittedCascades, probes: Sequence[Probe],
                     inputs: Mapping[str, str]) -> tuple[DataFrame, list[Probe]]:
    """Add the hits of all lookups that need a shuffle to combinations of the inputs; the other probes come back.

    Large lookups have a customer or ship-to party in their key: the part with the most values. All lookups with
    that part are joined at once, by it alone, and small ones that have it come along. Across the eight sales fields the
    combinations are so shuffled twice, however many levels are large.
    """
    large = [p for p in probes if not fitted.is_small(p.target, p.source)]
    parts = sorted({inputs[e] for p in large for e in p.parts})
    values = combinations.agg(*[F.approx_count_distinct(c).alias(c) for c in parts]).first().asDict()
    found, rest = combinations, list(probes)
    for part in sorted({max((inputs[e] for e in p.parts), key=values.get) for p in large}, key=values.get, reverse=True):
        positions: dict[int, list[Probe]] = {}
        for p in rest:
            key = [inputs[e] for e in p.parts]
            if part in key:
                positions.setdefault(key.index(part), []).append(p)
        rest = [p for p in rest if part not in {inputs[e] for e in p.parts}]
        for position, members in positions.items():
            lookups = list(dict.fromkeys((p.target, p.source) for p in members))
            joined = found.join(fitted.gathered(lookups, position).hint("merge"), F.col(part) == F.col("_part"), "left")
            entries = [fitted.entry_sql(f"_m{lookups.index((p.target, p.source))}[{_array_sql(p, inputs)}]", inputs)
                       for p in members]
            found = _with_first(joined, found.columns, list(zip(members, entries)), inputs)
    return found, rest


def _hit_sql(probe: Probe, entry: str, inputs: Mapping[str, str]) -> str:
    """SQL text of a hit. An entry is used as it is wherever that will do: dozens of hits meet in one projection,
    and Java runs the code of a long one slowly."""
    present = []
    if probe.number != probe.source:
        present.append(f"{entry} IS NOT NULL")
    if probe.level and probe.level.skip_empty:
        present.append(f"NOT ({entry}.value <=> '')")
    if probe.level and probe.level.guard:
        present.append(inputs[probe.level.guard])
    hit = entry if probe.number == probe.source else (
        f"CAST(named_struct('level', {probe.number}, 'value', {entry}.value, 'support', {entry}.support, "
        f"'total', {entry}.total) AS {HIT_TYPE})")
    return f"CASE WHEN {' AND '.join(present)} THEN {hit} END" if present else hit


def _with_answers(rows: DataFrame, fitted: FittedCascades, specs: Sequence[CascadeSpec]) -> DataFrame:
    """Add ``_answer{n}``, the first hit of the n-th spec.

    Beside large levels, the small ones of a cascade are settled apart: their first hit
    depends on few key parts, so it is found once per combination of these and joined as one column.
    """
    rows = with_derived(rows, specs)
    keep = [f"`{c}`" for c in rows.columns]
    answers = [f"_answer{n}" for n in range(len(specs))]
    probes = [Probe(s.model_target, a, *rest) for s, a in zip(specs, answers) for _, *rest in _probe_list(s)]
    read, inputs = _with_inputs(rows, probes, fitted.as_of)
    if all(fitted.is_small(p.target, p.source) for p in probes):
        return _with_hits(read, fitted, probes, inputs).selectExpr(*keep, *answers)

    combinations = materialize_table(read.select(*inputs.values()).distinct(), "combinations")
    found, rest = _with_large_hits(combinations, fitted, probes, inputs)
    dated = [fitted.as_of] if fitted.as_of else []
    settled: dict[tuple[str, ...], list[Probe]] = {}
    for answer in answers:
        run = [replace(p, column=f"_small{answer}") for p in rest if p.column == answer]
        settled.setdefault(tuple(sorted({inputs[e] for p in run for e in [*p.reads(), *dated]})), []).extend(run)
    for reads, run in settled.items():
        if reads:
            firsts = _with_hits(combinations.select(*reads).distinct(), fitted, run, inputs)
            found = found.join(materialize_table(firsts, "first_hits"), list(reads))
        else:
            found = _with_hits(found, fitted, run, inputs)
    columns = set(found.columns)
    found = materialize_table(found.selectExpr(*inputs.values(), *[
        f"{_least_sql([c for c in (a, f'_small{a}') if c in columns])} AS {a}" for a in answers]), "answers")
    return read.join(found.hint("merge"), list(inputs.values())).selectExpr(*keep, *answers)


def probe(rows: DataFrame, fitted: FittedCascades, spec: CascadeSpec,
          prefix: str = "_hit") -> DataFrame:
    """Add one hit struct per level (``{prefix}{i}``) and one for the default (``{prefix}0``)."""
    return probe_many(rows, fitted, [spec], [prefix])


def resolve(spec: CascadeSpec, order: Sequence[int] | None = None,
            supports: Mapping[int, int] | None = None, prefix: str = "_hit",
            use_default: bool = True) -> Column:
    """First hit in ``order`` (default: level order) that meets ``supports``, else the default.

    ``supports`` maps a level to a minimum support applied on top of the fit,
    which is how threshold variants are scored without refitting.
    """
    return F.expr(resolve_sql(spec, order, supports, prefix, use_default))


def resolve_sql(spec: CascadeSpec, order: Sequence[int] | None = None,
                supports: Mapping[int, int] | None = None, prefix: str = "_hit",
                use_default: bool = True) -> str:
    order = list(order) if order is not None else list(range(1, len(spec.levels) + 1))
    measure = "support" if spec.support_on == "winner" else "total"
    picks = []
    for i in order:
        h = f"{prefix}{i}"
        ms = (supports or {}).get(i, 1)
        picks.append(f"CASE WHEN {h}.{measure} >= {ms} THEN {h} END" if ms > 1 else h)
    if use_default:
        picks.append(f"{prefix}0")
    if not picks:
        return f"CAST(NULL AS {HIT_TYPE})"
    return f"coalesce({', '.join(picks)})" if len(picks) > 1 else picks[0]


def hit_columns(spec: CascadeSpec, prefix: str = "_hit") -> list[str]:
    return [f"{prefix}{i}" for i in range(len(spec.levels) + 1)]


def shared_large_probes(fitted: FittedCascades, specs: Sequence[CascadeSpec]) -> int:
    """How many shuffle joins filling ``specs`` in one pass saves: large lookups whose probe key
    another large lookup of the specs already uses."""
    shapes: dict[str, set] = {}
    for spec in specs:
        for _, src, _, parts, _ in _probe_list(spec):
            if not fitted.is_small(spec.model_target, src):
                shapes.setdefault(_key_sql(parts), set()).add((spec.model_target, src))
    return sum(len(m) - 1 for m in shapes.values())


def predict_many(rows: DataFrame, fitted: FittedCascades, specs: Sequence[CascadeSpec],
                 keys: Sequence[str], with_support: bool = False,
                 one_pass: bool | None = None) -> DataFrame:
    """One row per (input row, spec): ``keys``, target, actual, prediction, hit_level [, support, total].

    In one pass, all specs are probed in one plan and
    each input row is expanded into its per-target answers at the end, so
    the rows are read and shuffled once, whatever
    the number of targets. Otherwise each spec is its own pipeline and the
    results are unioned; with every lookup broadcast that is cheaper, since
    no shuffle is shared and each pipeline stays small. ``None`` picks one
    pass exactly when it saves shuffle joins (:func:`shared_large_probes`).
    """
    if one_pass is None:
        one_pass = shared_large_probes(fitted, specs) > 0
    if not one_pass:
        extra = ("support", "total") if with_support else ()
        parts = [predict(rows, fitted, s).select(
            *keys, F.lit(s.model_target).alias("target"), F.col(s.target).cast("string").alias("actual"),
            "prediction", F.col("hit_level").cast("int"), *extra) for s in specs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    found = _with_answers(rows, fitted, specs)
    answers = [f"named_struct('target', {_sql_text(s.model_target)}, 'actual', CAST({sql_ref(s.target)} AS STRING), "
               f"'answer', _answer{n})" for n, s in enumerate(specs)]
    extra = ["_r.answer.support AS support", "_r.answer.total AS total"] if with_support else []
    return found.selectExpr(*[f"`{k}`" for k in keys], f"explode(array({', '.join(answers)})) AS _r").selectExpr(
        *[f"`{k}`" for k in keys], "_r.target AS target", "_r.actual AS actual",
        "_r.answer.value AS prediction", "CAST(_r.answer.level AS INT) AS hit_level", *extra)


def predict(rows: DataFrame, fitted: FittedCascades, spec: CascadeSpec) -> DataFrame:
    """Rows with prediction, hit_level, support and total appended.

    One output row per input row; a row whose answering entry holds NULL gets
    a NULL prediction from that level (presence decides a hit, not the value).
    """
    return _with_answers(rows, fitted, [spec]).select(
        *rows.columns, F.col("_answer0.value").alias("prediction"),
        F.col("_answer0.level").alias("hit_level"), F.col("_answer0.support").alias("support"),
        F.col("_answer0.total").alias("total"))
