"""Logged model scores: de-duplication, pairing with targets and the long
(run, epoch, split, path, label) cell table every metric starts from.

Scores arrive as one row per (run, epoch, split, image) holding a vector of
per-label probabilities. Retried batch writes repeat a key; the earliest copy
is kept. Targets come from the training manifest under the run's label policy
(train and valid rows) or from the holdout manifest (test rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.functions.numeric import bce, is_finite
from labelkit.operators import policies
from labelkit.vocab import LABELS

SCORE_KEY = ("run_id", "epoch", "split", "path")
SCORE_COLUMNS = ("run_id", "epoch", "split", "batch_id", "path", "scores", "logged_at")


def dedup_scores(scores: DataFrame, key: Sequence[str] = SCORE_KEY, cluster_by: str | None = "path") -> DataFrame:
    """One row per key: the copy with the earliest ``logged_at`` (then the
    smallest batch and vector, so the choice is deterministic).

    With ``cluster_by``, rows are hash-partitioned on that key column first; the
    grouping then needs no second exchange and a later join on the same column
    reuses the partitioning. NULL epochs group together."""
    src = scores.repartition(cluster_by) if cluster_by else scores
    first = F.min(F.struct("logged_at", "batch_id", "scores")).alias("_c")
    rest = [c for c in SCORE_COLUMNS if c not in key and c in ("batch_id", "scores", "logged_at")]
    out = src.groupBy(*key).agg(first).select(*key, *[F.col(f"_c.{c}").alias(c) for c in rest])
    return out.select(*[c for c in SCORE_COLUMNS if c in out.columns])


def target_table(manifest: DataFrame, holdout: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Raw label vectors by path: consistent training-manifest rows (``src`` =
    'manifest') and holdout rows (``src`` = 'holdout')."""
    train = policies.consistent_rows(manifest).select(
        "path", F.lit("manifest").alias("src"), policies.label_vector(labels).alias("raw")
    )
    test = holdout.select("path", F.lit("holdout").alias("src"), policies.label_vector(labels).alias("raw"))
    return train.unionByName(test)


def _src_of(split: Column) -> Column:
    return F.when(split == "test", "holdout").otherwise("manifest")


def scored_rows(
    scores: DataFrame,
    manifest: DataFrame,
    holdout: DataFrame,
    runs: DataFrame,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """De-duplicated score rows that have a target row, with the target vector
    ``y`` (the run's policy applied to training targets; holdout labels as they
    are). Rows without a target are left out."""
    dedup = dedup_scores(scores)
    targets = target_table(manifest, holdout, labels)
    # Join on the path alone: the de-duplicated scores are already
    # hash-partitioned on it, so only the target side moves. The side check
    # follows as a filter, written as a CASE predicate so that the optimizer
    # does not turn it into a second join key.
    side_ok = F.when(F.col("split") == "test", F.col("src") == "holdout").otherwise(F.col("src") == "manifest")
    joined = dedup.join(targets, "path", "inner").where(side_ok)
    # one row per run: Spark broadcasts it by its size; a shuffle join would
    # split a heavy run's rows (adaptive skew join)
    fills = policies.run_fills(runs, labels)
    joined = joined.join(fills, "run_id", "left")
    y = F.when(
        F.col("src") == "holdout", F.col("raw")
    ).otherwise(policies.targets_from_fills(F.col("raw"), F.col("fill_implicit"), F.col("fill_uncertain"), len(labels)))
    return joined.select(*SCORE_COLUMNS, y.alias("y"))


def fixed_length(vector: str, n: int) -> Column:
    """An array of exactly ``n`` numbers: a NULL or shorter one is filled up with NULLs. A longer one
    belongs to another vocabulary, so it fails the job instead of losing values."""
    nulls = F.array_repeat(F.lit(None).cast("double"), n)
    values = F.slice(F.concat(F.coalesce(F.col(vector), nulls), nulls), 1, n)
    message = F.concat(F.lit(f"{vector} has "), F.size(vector).cast("string"), F.lit(f" values for {n} labels"))
    return F.when(F.size(vector) > n, F.raise_error(message)).otherwise(values)


def to_cells(rows: DataFrame, labels: Sequence[str] = LABELS, keep: Sequence[str] = ("run_id", "epoch", "split", "batch_id", "path")) -> DataFrame:
    """Wide score rows to one cell per label: (keep..., label, y, score).
    ``score`` is NULL when the vector is NULL; NaN stays NaN. Every row gives one cell per
    label; a vector longer than the vocabulary is an error."""
    names = F.array(*[F.lit(name) for name in labels])
    y, s = fixed_length("y", len(labels)), fixed_length("scores", len(labels))
    return rows.select(*keep, F.inline(F.arrays_zip(names.alias("label"), y.alias("y"), s.alias("score"))))


def row_losses(rows: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per wide row with at least one finite cell: ``m`` (finite cells) and
    ``loss_sum`` (their summed cross-entropy, soft targets included).

    Cells are generated in whole-stage code and summed per row key; the key
    contains ``path``, on which scored rows are already hash-partitioned, so
    this adds no exchange."""
    keys = ["run_id", "epoch", "split", "batch_id", "path"]
    cells = finite_cells(to_cells(rows, labels, keep=keys))
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"), F.sum(bce(F.col("y"), F.col("score"))).alias("loss_sum")
    )


def finite_cells(cells: DataFrame) -> DataFrame:
    return cells.where(is_finite(F.col("score")))


def hard_cells(cells: DataFrame) -> DataFrame:
    return cells.where(is_finite(F.col("score")) & F.col("y").isin(0.0, 1.0))
