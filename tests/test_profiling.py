"""Approximate column profile: exact rows and NULLs, distinct counts within 5% and exact when few."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldfill.plans.profiling import approx_profile


def test_approx_profile_bounds(spark):
    n = 60_000
    df = spark.range(n).select(
        F.col("id").cast("string").alias("many"),                                   # 60,000 distinct
        F.when(F.col("id") % 7 == 0, None).otherwise((F.col("id") % 97).cast("string")).alias("few"),
        F.when(F.col("id") % 2 == 0, None).otherwise(F.lit(" a ")).alias("one"),    # spaces count
        F.lit(None).cast("string").alias("none"),
        (F.col("id") % 250).cast("string").alias("mid"),
        F.concat(F.lit("x"), (F.col("id") % 20_000).cast("string")).alias("repeats"))
    got = {r.column_name: r for r in approx_profile(df, df.columns).collect()}
    assert all(r.rows == n for r in got.values())
    assert got["few"].null_count == len(range(0, n, 7)) and got["few"].approx_distinct == 97
    assert got["one"].approx_distinct == 1 and got["one"].null_count == n // 2
    assert got["none"].approx_distinct == 0 and got["none"].null_count == n
    for name, exact in [("many", n), ("mid", 250), ("repeats", 20_000)]:
        assert abs(got[name].approx_distinct - exact) <= 0.05 * exact, (name, got[name].approx_distinct)
