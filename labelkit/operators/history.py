"""Generic running and weighted means, as training loops report them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_mean(df: DataFrame, by: Sequence[str], value: str, weight: str | None = None, name: str = "mean") -> DataFrame:
    """sum(value * weight) / sum(weight) per group (plain mean without a
    weight); NULL when the weights sum to 0."""
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*by).agg(
        F.try_divide(F.sum(F.col(value) * w), F.sum(w).cast("double")).alias(name),
        F.sum(w).alias("weight"),
    )


def running_mean(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    weight: str | None = None,
    name: str = "running_mean",
) -> DataFrame:
    """Add the weighted mean of ``value`` over the rows of the group up to and
    including the current one, in ``order``: the running average a training
    loop prints, reset at each group (for example each epoch)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = F.col(weight) if weight else F.lit(1)
    return df.withColumn(name, F.try_divide(F.sum(F.col(value) * wt).over(w), F.sum(wt).over(w).cast("double")))
