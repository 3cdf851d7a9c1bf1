"""Keyed merge (upsert) of score increments into a clean score table.

Each increment is cleaned and written once, to ``<target>/increment=<n>``, and counts
once its ``_SUCCESS`` marker exists. The merged table is read from all of them, keeping
one row per key (the earliest ``logged_at``). So increments may arrive in any order and
more than once, a merge writes no rows but its own, and a stopped merge is simply redone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelkit.operators.scores import SCORE_COLUMNS, SCORE_KEY, dedup_scores
from labelkit.sources import files
from labelkit.sources.tables import SCORES_SCHEMA


def merged_increments(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the increments that the table holds."""
    names = [n for n in files.list_names(spark, target) if n.startswith("increment=")]
    return sorted(int(n.split("=")[1]) for n in names if files.committed(spark, os.path.join(target, n)))


def current(spark: SparkSession, target: str, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """The merged table (empty if there are no increments)."""
    paths = [os.path.join(target, f"increment={n}") for n in merged_increments(spark, target)]
    if not paths:
        return spark.createDataFrame([], SCORES_SCHEMA)
    return dedup_scores(spark.read.schema(SCORES_SCHEMA).parquet(*paths), key).select(*SCORE_COLUMNS)


def merge_increment(spark: SparkSession, target: str, increment: DataFrame, number: int, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """Merge increment ``number`` into ``target``; one that is there already is skipped."""
    if number not in merged_increments(spark, target):
        clean = dedup_scores(increment.select(*SCORE_COLUMNS), key).select(*SCORE_COLUMNS)
        clean.write.mode("overwrite").parquet(os.path.join(target, f"increment={number}"))
    return current(spark, target, key)


def merge_all(spark: SparkSession, target: str, increments: Sequence[DataFrame]) -> DataFrame:
    """Merge increments 0..n-1, skipping those that are there already."""
    for i, increment in enumerate(increments):
        merge_increment(spark, target, increment, i)
    return current(spark, target)
