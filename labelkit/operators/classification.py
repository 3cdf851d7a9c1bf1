"""Thresholded predictions: confusion counts, F1 and their rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.functions.numeric import safe_ratio


def predicted(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, so 0.5 predicts 0
    (round-half-to-even behaviour)."""
    return (score > threshold).cast("int")


def confusion_counts(cells: DataFrame, keys: Sequence[str], y: str = "y", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Per group: tp, fp, fn, tn over cells with y exactly 0 or 1, and
    ``excluded`` for the other cells. Cells must have finite scores."""
    yy, p = F.col(y), predicted(F.col(score), threshold)
    return cells.groupBy(*keys).agg(
        F.count_if((yy == 1.0) & (p == 1)).alias("tp"),
        F.count_if((yy == 0.0) & (p == 1)).alias("fp"),
        F.count_if((yy == 1.0) & (p == 0)).alias("fn"),
        F.count_if((yy == 0.0) & (p == 0)).alias("tn"),
        F.count_if(~F.coalesce(yy.isin(0.0, 1.0), F.lit(False))).alias("excluded"),
    )


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """2 tp / (2 tp + fp + fn), 0 when the denominator is 0."""
    return safe_ratio(2 * tp, 2 * tp + fp + fn, 0.0)


def confusion_long(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot tp/fp/fn/tn to (actual, predicted, n) rows, empty cells kept,
    with the row-normalized ``rate`` (0 for an empty actual row)."""
    cells = F.stack(
        F.lit(4),
        F.lit(0), F.lit(0), F.col("tn"),
        F.lit(0), F.lit(1), F.col("fp"),
        F.lit(1), F.lit(0), F.col("fn"),
        F.lit(1), F.lit(1), F.col("tp"),
    )
    out = counts.select(*keys, "tp", "fp", "fn", "tn", cells.alias("actual", "predicted", "n"))
    row_total = F.when(F.col("actual") == 1, F.col("tp") + F.col("fn")).otherwise(F.col("tn") + F.col("fp"))
    return out.select(
        *keys,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.col("n").cast("bigint"),
        safe_ratio(F.col("n"), row_total, 0.0).alias("rate"),
    )
