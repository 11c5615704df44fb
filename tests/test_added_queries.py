"""Laws that tie the per-organisation and model-diff reports to the overall results."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldfill.operators.cascade import fit_cascades
from fieldfill.plans import sales, sales_reports, sales_specs as S


def test_model_diff_counts_add_up_to_both_models(spark, sf0001):
    diff = {(r.target, r.level): r for r in sales_reports.model_diff(spark, sf0001).collect()}
    train, _ = sales.sales_splits(spark, sf0001)
    old_rows = train.where(F.col("CREATIONTIMESTAMP") < F.lit(sales_reports.PREVIOUS_FIT_END).cast("timestamp_ntz"))
    for rows, fields in ((train, ("new_keys", "changed_keys", "unchanged_keys")),
                         (old_rows, ("retired_keys", "changed_keys", "unchanged_keys"))):
        sizes = {(r.target, r.level): r["count"] for r in fit_cascades(rows, S.ALL_SPECS)
                 .groupBy("target", "level").count().collect()}
        for key, n in sizes.items():
            assert sum(diff[key][f] for f in fields) == n
