"""Exact running sums over tables of any size.

A window over a whole table, or over one hot group, would put all its rows into one
task. Here rows are cut into buckets by a number spread evenly over [0, 1); only the
sums of the buckets are added up in one place, and each bucket is a window of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_unit(seed: str, *cols) -> Column:
    """A number in [0, 1) drawn from a hash of the seed and the columns, so reruns and
    retried tasks draw the same one."""
    return (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))).cast("double")


def bucket_count(df: DataFrame) -> int:
    """Buckets per group: a few for each shuffle partition, so that work spreads evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_key(col) -> Column:
    """A string key that is never null, so that null groups join and partition like others."""
    return F.coalesce(F.concat(F.lit("="), F.col(col).cast("string") if isinstance(col, str) else col.cast("string")), F.lit(""))


def running_total(df: DataFrame, order: str, value: str, group: str, ties=(), per_group: DataFrame | None = None) -> DataFrame:
    """Add ``before`` (the sum of ``value`` over the rows of the same ``group`` that come
    earlier by ``order``) and ``in_group`` (the sum over the whole group).

    ``order`` lies in [0, 1) and ``group`` is never null; ``ties`` orders equal places.
    ``per_group`` (one row for each group) adds its columns on the way: it is spread over
    the buckets, so a hot group is not a hot join key. The wide rows are shuffled once."""
    n = bucket_count(df)
    cut = df.withColumn("bucket", F.floor(F.col(order) * n).cast("int"))
    sums = cut.groupBy(group, "bucket").agg(F.sum(value).alias("in_bucket"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        group,
        "bucket",
        F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("start"),
        F.sum("in_bucket").over(Window.partitionBy(group)).alias("in_group"),
    )
    if per_group is not None:
        starts = starts.join(per_group, group)
    inside = Window.partitionBy(group, "bucket").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    placed = cut.join(starts, [group, "bucket"])
    return placed.withColumn("before", F.col("start") + F.sum(value).over(inside) - F.col(value)).drop("bucket", "start")
