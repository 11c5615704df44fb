"""Intervals from redrawn customers against plain redraws, and their hold on simulated data."""

from __future__ import annotations

import numpy as np
import pytest

from fieldfill.operators.resampling import gain_intervals


def test_equals_plain_redraws_and_holds_the_truth(spark):
    """Forty worlds of 120 customers of very different sizes, in which the true gain per row is 0.1."""
    rng = np.random.default_rng(3)
    rows, plain = [], {}
    for world in range(40):
        sizes = rng.geometric(0.1, 120)
        gained = rng.binomial(sizes, rng.beta(1, 4, 120)) - rng.binomial(sizes, 0.1)
        rows += [(f"w{world}", f"c{i}", int(g), int(n)) for i, (g, n) in enumerate(zip(gained, sizes))]
        drawn = rng.integers(0, 120, (4000, 120))
        plain[f"w{world}"] = np.percentile(gained[drawn].sum(1) / sizes[drawn].sum(1), [2.5, 97.5]), gained.sum() / sizes.sum()
    table = spark.createDataFrame(rows, "name string, customer string, gained long, rows long").repartition(6)
    got = gain_intervals(table, "customer").collect()
    for r in got:
        (lower, upper), delta = plain[r.name]
        assert r.groups == 120 and r.delta == pytest.approx(delta)
        assert abs(r.lower - lower) < 0.15 * (upper - lower) and abs(r.upper - upper) < 0.15 * (upper - lower)
    assert len(got) == 40 and sum(r.lower <= 0.1 <= r.upper for r in got) >= 34


def test_no_rows(spark):
    assert gain_intervals(spark.createDataFrame([], "name string, customer string, gained long, rows long"), "customer").count() == 0
