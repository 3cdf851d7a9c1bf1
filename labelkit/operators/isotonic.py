"""Isotonic calibration: how often cells of a score are really positive, by group."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.operators.auc import score_counts

BUCKETS = 1024


def pool_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring rows (``score``, ``hits``, ``n``) until the share of hits rises from row to
    row. A merged row keeps its lowest score. This is the least-squares non-decreasing fit."""
    out: list[list] = []
    for score, hits, n in points.sort_values("score")[["score", "hits", "n"]].itertuples(index=False):
        while out and out[-1][1] * n >= hits * out[-1][2]:
            score, more, rows = out.pop()
            hits, n = hits + more, n + rows
        out.append([score, hits, n])
    return pd.DataFrame(out, columns=["score", "hits", "n"])


def calibration_steps(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys`` with both classes among its cells (``y`` 0 or 1), the non-decreasing
    function of the score that is nearest to ``y``: its ``value`` from each ``score`` on.

    Ranges of scores are pooled first, in tasks of their own, and then what is left of a group. A
    group of n cells keeps no more than about n^(2/3) steps, since their shares are all different
    fractions; in practice there are far fewer."""
    keys = list(keys)
    kinds = {f.name: f.dataType.simpleString() for f in cells.schema.fields}
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "score double, hits bigint, n bigint"])

    def pool(names: tuple, points: pd.DataFrame) -> pd.DataFrame:
        out = pool_violators(points)
        for i, key in enumerate(keys):
            out.insert(i, key, names[i])
        return out

    points = score_counts(cells, keys).select(*keys, "score", F.col("_pos").alias("hits"), (F.col("_pos") + F.col("_neg")).alias("n"))
    ranges = points.groupBy(*keys, F.floor(F.col("score") * BUCKETS).alias("_range")).applyInPandas(pool, schema)
    steps = ranges.groupBy(*keys).applyInPandas(pool, schema)
    whole = Window.partitionBy(*keys)
    both = F.sum("hits").over(whole).between(1, F.sum("n").over(whole) - 1)
    return steps.withColumn("_both", both).where("_both").select(*keys, "score", (F.col("hits") / F.col("n")).alias("value"))


def calibrated(cells: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``cells`` of the groups in ``steps`` with the ``value`` of the highest step not above their
    score, or of the group's lowest step when all are above.

    Values never fall, so each is a running maximum: inside a range of scores, then over the ranges
    below. No task holds a whole group's cells."""
    keys = list(keys)
    place = F.floor(F.col("score") * BUCKETS).alias("_range")
    rows = cells.select("*", place, F.lit(None).cast("double").alias("value"))
    rows = rows.unionByName(steps.select(*keys, "score", place, "value"), allowMissingColumns=True).withColumn("_step", F.col("value").isNotNull())
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*keys, "_range").agg(F.max("value").alias("_top"), F.min("value").alias("_least"))
    ranges = ranges.select(
        *keys, "_range", F.max("_top").over(lower).alias("_below"), F.min("_least").over(Window.partitionBy(*keys)).alias("_least")
    )
    inside = F.max("value").over(Window.partitionBy(*keys, "_range").orderBy("score"))
    found = rows.withColumn("_inside", inside).join(ranges, [*keys, "_range"]).where("not _step and _least is not null")
    return found.select(*cells.columns, F.coalesce("_inside", "_below", "_least").alias("value"))
