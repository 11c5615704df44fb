"""Hand-written decision rules as ordered (condition, value) lists.

A rule list becomes one CASE expression, evaluated inside generated code
like any other column; there is no per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column | str, Column | str]


def _col(x: Column | str, literal: bool) -> Column:
    if isinstance(x, Column):
        return x
    return F.lit(x) if literal else F.expr(x)


def decision_rules(rules: Sequence[Rule], default: Column | str | None = None) -> Column:
    """First rule whose condition holds gives the value; else ``default``.

    Conditions may be Columns or SQL text; plain string values are literals.
    """
    out = None
    for cond, value in rules:
        c, v = _col(cond, literal=False), _col(value, literal=True)
        out = F.when(c, v) if out is None else out.when(c, v)
    d = _col(default, literal=True) if default is not None else F.lit(None)
    return d if out is None else out.otherwise(d)


def value_map(col: Column, mapping: Sequence[tuple[Sequence[str], str]],
              default: str | None = None) -> Column:
    """Value lists to codes: the first list holding the value gives its code."""
    return decision_rules([(col.isin(*values), code) for values, code in mapping], default)


def amount_bands(amount: Column, bands: Sequence[tuple[float, str]], below: str) -> Column:
    """Strict lower bounds, tested from the highest: amount > bound gives the code."""
    return decision_rules([(amount > F.lit(b), code) for b, code in bands], below)
