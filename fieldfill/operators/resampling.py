"""How far a difference between two predictors depends on which groups of rows happened to be there.

Rows of one customer are alike, so whole customers are redrawn. Each gets a number of copies from a Poisson
distribution, which stands for drawing as many customers as there are with replacement. A customer's copies follow from its
key alone: every task adds up its own customers for all redraws, and only the sums are brought together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfill.operators.evaluation import ratio

REDRAWS = 2000


def redrawn_sums(groups: DataFrame, redraws: int = REDRAWS, seed: int = 1) -> DataFrame:
    """``name, redraw, gained, rows`` for ``name, key, gained, rows``: sums over the redrawn keys.

    ``key`` is a hash of what is redrawn; each name has a key once. Its rows share their copies in every name.
    """
    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, key, gained, rows in zip(*(c.to_pylist() for c in batch.columns)):
                copies = np.random.default_rng((seed, key & (1 << 64) - 1)).poisson(1, redraws)
                sums.setdefault(name, np.zeros((2, redraws), np.int64))
                sums[name] += np.array([[gained], [rows]]) * copies
        for name, (gained, rows) in sums.items():
            yield pa.RecordBatch.from_pydict({"name": [name] * redraws, "redraw": np.arange(redraws, dtype=np.int32),
                                              "gained": gained, "rows": rows})

    summed = groups.select("name", "key", "gained", "rows").mapInArrow(add, "name string, redraw int, gained long, rows long")
    return summed.groupBy("name", "redraw").agg(F.sum("gained").alias("gained"), F.sum("rows").alias("rows"))


def gain_intervals(outcomes: DataFrame, group: str, redraws: int = REDRAWS, seed: int = 1) -> DataFrame:
    """Per ``name``: number of groups, gain per row, and the 2.5th and 97.5th percentile of it over redrawn groups.

    ``outcomes`` has ``name``, ``group``, ``gained`` (rows that got right less those that got wrong) and ``rows``, once per name
    and group. ``groups, delta, lower, upper`` come back; an empty table gives no rows.
    """
    keyed = outcomes.select("name", F.xxhash64(group).alias("key"), "gained", "rows")
    drawn = redrawn_sums(keyed, redraws, seed).withColumn("delta", ratio(F.col("gained"), F.col("rows")))
    spread = drawn.groupBy("name").agg(F.percentile("delta", F.array(F.lit(0.025), F.lit(0.975))).alias("_p"))
    whole = outcomes.groupBy("name").agg(F.count("*").alias("groups"), ratio(F.sum("gained"), F.sum("rows")).alias("delta"))
    return whole.join(spread, "name").select("name", "groups", "delta", F.col("_p")[0].alias("lower"), F.col("_p")[1].alias("upper"))
