"""Overall mode before each cutoff: against a brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np

from fieldfill.plans.papers import overall_modes


def _brute(cutoffs, hist):
    out = {}
    for d in set(cutoffs):
        c = Counter(cat for cat, ts in hist if ts < d)
        if c:
            out[d] = min(c, key=lambda k: (-c[k], k))
    return out


def _day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def test_overall_mode_per_cutoff(spark):
    # Odd rows: history exactly at a cutoff (not before it), a cutoff before
    # all history, repeated cutoffs, ties broken to the smaller category, and
    # a category that appears only late.
    hist = [(3, _day(1)), (3, _day(1)), (1, _day(2)), (1, _day(5)), (2, _day(5)),
            (2, _day(5)), (2, _day(9)), (1, _day(9)), (1, _day(9)), (7, _day(20))]
    cutoffs = [_day(0), _day(1), _day(2), _day(5), _day(5), _day(6), _day(9), _day(10), _day(30)]
    tasks = spark.createDataFrame([(i, d) for i, d in enumerate(cutoffs)], "Author_ID long, date timestamp_ntz")
    h = spark.createDataFrame(hist, "Category int, Submission_Date timestamp_ntz")
    got = {r["date"]: r["Category"] for r in overall_modes(tasks, h).collect()}
    assert got == _brute(cutoffs, hist)


def test_overall_modes_on_tables_match_running_counts(spark, sf001):
    from fieldfill.plans.papers import history, task_rows
    tasks, hist = task_rows(spark, sf001), history(spark, sf001)
    got = {r["date"]: r["Category"] for r in overall_modes(tasks, hist).collect()}
    rows = [(r["Category"], r["Submission_Date"]) for r in hist.collect()]
    assert got and got == _brute([r["date"] for r in tasks.select("date").distinct().collect()], rows)


def _brute_votes(tasks, hist, dated):
    out = {}
    for a, d in set(tasks):
        if any(h_a == a and ts < d for h_a, _, ts in hist):
            continue
        papers = {p for x, p, ts in dated if x == a and ts < d}
        neighbours = {x for x, p, _ in dated if p in papers and x != a}
        modes = []
        for n in neighbours:
            c = Counter(cat for h_a, cat, ts in hist if h_a == n and ts < d)
            if c:
                modes.append(min(c, key=lambda k: (-c[k], k)))
        if modes:
            v = Counter(modes)
            best = min(v, key=lambda k: (-v[k], k))
            out[(a, d)] = (best, v[best], len(modes))
    return out


def test_neighbour_votes_match_brute_force(spark):
    from fieldfill.plans.papers import neighbour_votes
    d1, d2 = _day(10), _day(20)
    # Papers: (author, paper, time). Author 1 is cold at both dates; author 5
    # has history, so it is not cold; paper 9 lies exactly at d1 (not before).
    dated = [(1, 100, _day(1)), (2, 100, _day(1)), (3, 100, _day(1)), (4, 100, _day(1)),
             (1, 101, _day(12)), (6, 101, _day(12)), (1, 9, d1), (7, 9, d1),
             (5, 102, _day(2)), (2, 102, _day(2)), (8, 103, _day(3)), (9, 103, _day(3))]
    # Labelled history (author, category, time): 2 and 3 tie on counts, 4 has
    # none before d1, 6 labels only after d1, 7 labels at d1.
    hist = [(2, 5, _day(0)), (2, 5, _day(2)), (2, 3, _day(4)), (3, 3, _day(1)), (3, 4, _day(1)),
            (4, 9, _day(15)), (6, 3, _day(11)), (7, 1, d1), (5, 2, _day(0)), (8, 2, _day(1))]
    tasks = [(1, d1), (1, d2), (1, d2), (5, d1), (9, d2)]
    t = spark.createDataFrame(tasks, "Author_ID long, date timestamp_ntz")
    h = spark.createDataFrame(hist, "Author_ID long, Category int, Submission_Date timestamp_ntz")
    p = spark.createDataFrame(dated, "Author_ID long, Paper_ID long, Submission_Date timestamp_ntz")
    got = {(r["Author_ID"], r["date"]): (r["Category"], r["votes"], r["neighbours"])
           for r in neighbour_votes(t, h, p).collect()}
    assert got == _brute_votes(tasks, hist, dated)


def _years_before(d, y):
    try:
        return d.replace(year=d.year - y)
    except ValueError:  # 29 February
        return d.replace(year=d.year - y, day=28)


def _brute_own(tasks, hist):
    out = {}
    for a, d in set(tasks):
        w = Counter()
        for h_a, cat, ts in hist:
            if h_a == a and ts < d:
                w[cat] += 4 if ts >= _years_before(d, 1) else 3 if ts >= _years_before(d, 2) \
                    else 2 if ts >= _years_before(d, 3) else 1
        if w:
            best = min(w, key=lambda k: (-w[k], k))
            out[(a, d)] = (best, w[best])
    return out


def test_own_weighted_modes_match_brute_force(spark):
    from fieldfill.plans.papers import own_modes
    T = dt.datetime
    d1, d2, d3 = T(2021, 1, 1), T(2022, 1, 1), T(2024, 2, 29)
    # Odd rows: history exactly one, two and three years before a date (the
    # lower bounds are inclusive), history exactly at a date (not before it),
    # repeated rows, a tie between categories, a leap day, and an author with
    # many task dates.
    hist = [(1, 5, T(2020, 1, 1)), (1, 6, T(2019, 1, 1)), (1, 6, T(2018, 1, 1)), (1, 6, T(2017, 6, 1)),
            (1, 5, d1), (1, 5, d1), (2, 3, T(2019, 12, 31)), (2, 4, T(2020, 1, 1)),
            (2, 3, T(2021, 6, 1)), (3, 7, T(2021, 2, 28)), (3, 8, T(2023, 3, 1)), (3, 8, T(2023, 3, 1))]
    many = [(3, T(2021, 1, 1) + dt.timedelta(days=40 * i)) for i in range(30)]
    tasks = [(1, d1), (1, d2), (2, d1), (2, d2), (3, d3), (4, d2), (1, d1)] + many
    t = spark.createDataFrame(tasks, "Author_ID long, date timestamp_ntz")
    h = spark.createDataFrame(hist, "Author_ID long, Category int, Submission_Date timestamp_ntz")
    got = {(r["Author_ID"], r["date"]): (r["Category"], r["weight"]) for r in own_modes(t, h).collect()}
    assert got == _brute_own(tasks, hist)


def test_overall_modes_with_many_cutoffs_match_running_counts(spark):
    from pyspark.sql import functions as F
    n, cuts = 400_000, 5_000
    second = lambda c: F.timestamp_seconds(c).cast("timestamp_ntz")
    # A multiplicative sequence spreads 400,000 submissions over 20 years without order.
    hist = spark.range(n).select(
        (F.col("id") * F.col("id") % 7).cast("int").alias("Category"),
        second(F.lit(1_000_000_000) + F.col("id") * 7919 % 630_720_000).alias("Submission_Date"))
    tasks = spark.range(cuts).select(second(F.lit(1_000_000_000) + F.col("id") * 104_729 % 630_720_000).alias("date"))
    got = {r.date: r.Category for r in overall_modes(tasks, hist.repartition(8)).collect()}
    ids = np.arange(n, dtype=np.int64)
    category, when = ids * ids % 7, 1_000_000_000 + ids * 7919 % 630_720_000
    sorted_times = [np.sort(when[category == c]) for c in range(7)]
    dates = np.unique(1_000_000_000 + np.arange(cuts, dtype=np.int64) * 104_729 % 630_720_000)
    counts = np.stack([np.searchsorted(t, dates) for t in sorted_times])
    want = {dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(d)): int(c)
            for d, c, most in zip(dates, counts.argmax(axis=0), counts.max(axis=0)) if most}
    assert got == want
