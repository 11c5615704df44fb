"""Scalar column functions for cleaning and keying categorical fields.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of code values: the characters Python's
# str.isspace() accepts (ASCII white space, the information separators
# 0x1C-0x1F, NEL, the no-break spaces and the Unicode space separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# The same characters as a Spark SQL string literal.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"


def sql_ref(part: str) -> str:
    """SQL text of a key part: a quoted column name, or an expression as written."""
    return f"`{part}`" if part.replace("_", "").isalnum() else f"({part})"


def normalize_key_sql(part: str, default: str = "") -> str:
    """SQL text of :func:`normalize_key`, for building large projections in one call."""
    return f"coalesce(btrim(CAST({sql_ref(part)} AS STRING), {WHITESPACE_SQL}), '{default}')"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expr_of(c: str | Column) -> Column:
    """A column from a name, a SQL expression text, or a Column."""
    if isinstance(c, Column):
        return c
    if c.replace("_", "").isalnum():
        return F.col(c)
    return F.expr(c)


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode included); NULL stays NULL."""
    return F.btrim(col_of(c).cast("string"), F.lit(WHITESPACE))


def normalize_key(c: str | Column, default: str = "") -> Column:
    """Key part: the value as stripped text, with NULL read as ``default``."""
    return F.coalesce(strip_text(c), F.lit(default))


def normalize_float_key(c: str | Column, default: str = "") -> Column:
    """Key part of a floating-point column: NaN is missing like NULL."""
    col = col_of(c)
    return F.when(F.isnan(col), F.lit(default)).otherwise(normalize_key(col, default))


def key_array(parts: Sequence[str | Column], default: str = "") -> Column:
    """Composite key as an array of normalized parts.

    Arrays keep parts apart, so a separator inside a value cannot merge two
    different keys the way a joined text key would.
    """
    return F.array(*[normalize_key(expr_of(p), default) for p in parts]).cast("array<string>")


def key_text(key: str | Column, sep: str = "|") -> Column:
    """Readable text form of an array key (for reports and file export)."""
    return F.array_join(col_of(key), sep)


def safe_int(c: str | Column, default: int = 0) -> Column:
    """All-digit text (after stripping) as an int; anything else gives ``default``.

    Signs, decimals, letters, '' and NULL all give the default; leading zeros
    are allowed.
    """
    text = strip_text(c)
    parsed = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    return F.coalesce(parsed, F.lit(default)).cast("int")


def safe_numeric(c: str | Column, default: float = 0.0) -> Column:
    """Plain decimal text as a double, else ``default``.

    Accepts an optional '-', digits with at most one '.', and at least one
    digit. Decimal commas, 'n/a', '' and NULL give the default.
    """
    text = strip_text(c)
    ok = text.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.coalesce(F.when(ok, text.try_cast("double")), F.lit(default)).cast("double")


def first_present(*cols: str | Column, skip: Sequence[str] = ("",)) -> Column:
    """First value among alternatives that is neither NULL nor one of ``skip``.

    The last alternative is returned as it is when all earlier ones are
    skipped. Pass ``skip=("", "0")`` to also pass over zeros.
    """
    picks = []
    for c in cols[:-1]:
        col = col_of(c).cast("string")
        picks.append(F.when(col.isNotNull() & ~col.isin(*skip), col))
    return F.coalesce(*picks, col_of(cols[-1]).cast("string"))


def recency_weight(ts: str | Column, cutoff: str | Column | _dt.date,
                   weights: Sequence[int] = (4, 3, 2), base: int = 1) -> Column:
    """Weight of an event by calendar years before the cutoff.

    ``weights[k]`` applies when ts >= cutoff minus (k + 1) years (lower bounds
    inclusive); older events get ``base``.
    """
    t = col_of(ts)
    cut = F.lit(cutoff) if isinstance(cutoff, (_dt.date, _dt.datetime)) else col_of(cutoff)
    w = F.lit(base)
    for years, weight in reversed(list(enumerate(weights, start=1))):
        bound = F.timestamp_add("YEAR", F.lit(-years), cut.cast("timestamp_ntz"))
        w = F.when(t >= bound, F.lit(weight)).otherwise(w)
    return w.cast("long")
