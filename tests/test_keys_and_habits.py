"""Minimal keys, lasting habits and suspect values against exhaustive searches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import  product

import pytest

from fieldfill.plans import habits


def best_cut(values, cost):
    """The best habits by trying all of them."""
    def weight(cut):
        changes = sum(a != b for a, b in zip(cut, cut[1:]))
        return sum(a != b for a, b in zip(cut, values)) + cost * changes, changes, cut
    return list(min(map(weight, product(sorted(set(values)), repeat=len(values))))[2])


@pytest.mark.parametrize("cost", [1, 2, 5])
def test_habits_equal_the_best_of_all_cuts(cost):
    rng = random.Random(cost)
    for _ in range(150):
        values = [rng.choice("ABC") for _ in range(rng.randrange(1, 8))]
        assert habits.habit_of_each_day(values, cost) == best_cut(values, cost)


def test_habits_of_customers(spark):
    start = dt.datetime(2020, 1, 1, 23, 59)
    rows = [("A", start + dt.timedelta(days=i), v) for i, v in enumerate("A" * 10 + "B" * 3)]
    rows += [("B", start + dt.timedelta(days=2 * i), v) for i, v in enumerate("A" * 10 + "B" * 6)]
    # On the first day of C the value y is as frequent as x; NULL is no value.
    rows += [("C", start, v) for v in ("y", "x", "x", "y", None, None, None)] + [("D", start, None)]
    items = spark.createDataFrame(rows, "c string, CREATIONTIMESTAMP timestamp_ntz, f string")
    got = sorted(tuple(r) for r in habits.habit_changes(items, ["f"], "c").collect())
    day = lambda n: (start + dt.timedelta(days=n)).date()
    assert got == [("A", "f", 1, day(0), "A", 13, 10), ("B", "f", 1, day(0), "A", 10, 10), ("B", "f", 2, day(20), "B", 6, 6),
                   ("C", "f", 1, day(0), "x", 1, 1)]


def test_suspects_equal_a_comparison_with_all_other_items(spark):
    rng = random.Random(8)
    rows = [(c, rng.choices([main, "odd", None, ""], [n, 1, 1, 0.3])[0], rng.choice(["s", "t"]))
            for c, main, n in (("A", "m", 60), ("B", "n", 40), ("C", "o", 8), ("D", "p", 100)) for _ in range(90)]
    rows += [("E", "A", None)] * 20 + [("E", "B", None)] + [("F", "A", None)] * 18 + [("F", "B", None)]
    items = [(f"{i:04d}", "10", *r) for i, r in enumerate(rows)]
    table = spark.createDataFrame(items, "SALESDOCUMENT string, SALESDOCUMENTITEM string, c string, f string, g string")
    expected = set()
    for i, (document, item, customer, *fields) in enumerate(items):
        for target, at in (("f", 3), ("g", 4)):
            others = Counter(o[at] for j, o in enumerate(items) if j != i and o[2] == customer and o[at] is not None)
            total = sum(others.values())
            for value, n in others.items():
                if items[i][at] not in (None, value) and total >= 20 and n >= 0.95 * total:
                    expected.add((document, item, target, items[i][at], value, n, total))
    got = [tuple(r) for r in habits.suspect_items(table, ["f", "g"], "c").collect()]
    assert len(got) == len(expected) and set(got) == expected and any(r[2:] == ("f", "B", "A", 20, 20) for r in got)
