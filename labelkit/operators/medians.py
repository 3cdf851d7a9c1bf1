"""Exact medians of whole columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, column: str, width: float) -> float | None:
    """The median of a column's values (the mean of the middle two of an even number), or None when it has none.

    Row counts of ranges ``width`` wide tell where the middle lies; only distinct values of that
    range are put in order. Take a width that gives some thousands of ranges."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("range", F.floor(F.col("value") / width))
    ranges = sorted(counts.groupBy("range").agg(F.sum("rows").alias("rows")).collect())
    total = sum(r["rows"] for r in ranges)
    if not total:
        return None
    upto = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
    middle = []
    for place in ((total - 1) // 2, total // 2):
        below = 0
        for r in ranges:
            if below + r["rows"] > place:
                break
            below += r["rows"]
        inside = counts.where(F.col("range") == r["range"]).withColumn("upto", upto)
        middle.append(inside.where(F.col("upto") > place - below).agg(F.min("value")).first()[0])
    return sum(middle) / 2
