"""Exact ROC AUC by group, distributed.

For one group, with ``pos(s)`` and ``neg(s)`` the positives and negatives at
score ``s``, the Mann-Whitney count is
``U = sum_s pos(s) * (neg(< s) + neg(s) / 2)`` and ``AUC = U / (P * N)``.

A window over a whole group would put the group in one task, and a group can
hold a third of the data. Instead:

1. aggregate cells to (group, score) counts, partially on the map side;
2. cut the score axis into fixed monotone buckets and take the running
   negative count inside each (group, bucket) with a window;
3. sum to (group, bucket) and add, per bucket, its positives times the
   negatives of all lower buckets, from a window over at most ``buckets`` rows
   per group.

Counts are kept as integers (``2U`` is integral), so the result is exact for
any score values, ties counted one half.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.functions.numeric import LOG_FLOOR

DEFAULT_BUCKETS = 1024


def _bucket(score: Column, buckets: int, logit: bool) -> Column:
    # Monotone in the score. Probabilities outside [0, 1] share the end buckets,
    # where the in-bucket order still separates them exactly. Logits have no
    # bounds; their buckets widen with the distance from 0.
    if logit:
        return F.floor(F.signum(score) * F.log1p(F.abs(score)) * (buckets / 8)).cast("int")
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * buckets).cast("int")


def score_counts(
    cells: DataFrame,
    keys: Sequence[str],
    y: str = "y",
    score: str = "score",
    cell_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Stage 1: per (group, score) counts ``_pos``, ``_neg``, ``_oth`` (cells
    whose y is neither 0 nor 1) and ``_x_<name>`` sums of cell-level
    expressions. Partial aggregation shrinks the cells map-side; the result
    can also be merged across increments by summing."""
    cell_sums = dict(cell_sums or {})
    return cells.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(y) == 1.0).alias("_pos"),
        F.count_if(F.col(y) == 0.0).alias("_neg"),
        F.count_if(~F.coalesce(F.col(y).isin(0.0, 1.0), F.lit(False))).alias("_oth"),
        *[F.sum(v).alias(f"_x_{k}") for k, v in cell_sums.items()],
    )


def auc_from_score_counts(
    per_score: DataFrame,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    extras: Mapping[str, Column] | None = None,
    sums: Sequence[str] = (),
    logit: bool = False,
) -> DataFrame:
    """Stages 2 and 3 over per-score counts: ``P``, ``N``, ``U2`` per group,
    plus the ``extras`` (per-score expressions) and the carried ``sums``."""
    keys = list(keys)
    extras = dict(extras or {})
    names = list(extras) + list(sums)
    if "_b" not in per_score.columns:
        per_score = per_score.withColumn("_b", _bucket(F.col("score"), buckets, logit))
    below = Window.partitionBy(*keys, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    per_score = per_score.withColumns({f"_x_{k}": v for k, v in extras.items()})
    per_bucket = per_score.groupBy(*keys, "_b").agg(
        F.sum(F.col("_pos") * (2 * F.col("_below") + F.col("_neg"))).alias("_u2"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
        *[F.sum(f"_x_{k}").alias(f"_x_{k}") for k in names],
    )
    lower = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_nlow", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_p").alias("P"),
        F.sum("_n").alias("N"),
        F.sum(F.col("_u2") + 2 * F.col("_p") * F.col("_nlow")).alias("U2"),
        *[F.sum(f"_x_{k}").alias(k) for k in names],
    )


def auc_counts(
    cells: DataFrame,
    keys: Sequence[str],
    y: str = "y",
    score: str = "score",
    buckets: int = DEFAULT_BUCKETS,
    extras: Mapping[str, Column] | None = None,
    cell_sums: Mapping[str, Column] | None = None,
    logit: bool = False,
    few_ties: bool = False,
) -> DataFrame:
    """Per group: ``P``, ``N``, ``U2`` (twice the Mann-Whitney count), plus

    * ``extras``: sums of expressions over the per-score rows, which may use
      the columns ``score``, ``_pos``, ``_neg`` and ``_oth``;
    * ``cell_sums``: sums of cell-level expressions (losses, confusion
      indicators), so one pass over the cells serves several metrics.

    Cells must have non-NULL, non-NaN scores: probabilities, or with ``logit``
    any numbers. Equal scores are counted before they are brought to their
    bucket; with ``few_ties`` cells go there at once, which shuffles them only
    once."""
    by_score = list(keys)
    if few_ties:
        by_score += ["_b"]
        cells = cells.withColumn("_b", _bucket(F.col(score), buckets, logit)).repartition(*by_score)
    per_score = score_counts(cells, by_score, y, score, cell_sums)
    return auc_from_score_counts(per_score, keys, buckets, extras, list(dict(cell_sums or {})), logit)


def running_counts(
    cells: DataFrame, keys: Sequence[str], y: str = "y", score: str = "score", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Per group and distinct score: the positives and negatives there (``_pos``, ``_neg``) and at all
    lower scores (``pos_below``, ``neg_below``), and those of the whole group (``P``, ``N``).

    Counts run inside buckets of the score axis first and over the buckets' sums then, so no task
    holds a whole group. Keys and scores are not NULL."""
    keys = list(keys)
    per_score = score_counts(cells, keys, y, score).withColumn("_b", _bucket(F.col("score"), buckets, False))
    inside = Window.partitionBy(*keys, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    per_bucket = per_score.groupBy(*keys, "_b").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    per_bucket = per_bucket.select(
        *keys,
        "_b",
        F.sum("_p").over(whole).alias("P"),
        F.sum("_n").over(whole).alias("N"),
        *(F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_low") for c in ("_p", "_n")),
    )
    below = {f"{n}_below": F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0)) for n in ("pos", "neg")}
    out = per_score.withColumns(below).join(per_bucket, [*keys, "_b"])
    sums = [(F.col(f"{n}_below") + F.col(f"_{n[0]}_low")).alias(f"{n}_below") for n in ("pos", "neg")]
    return out.select(*keys, "score", "_pos", "_neg", *sums, "P", "N")


def outscored_shares(cells: DataFrame, keys: Sequence[str], y: str = "y", score: str = "score") -> DataFrame:
    """Per group and distinct score, ``beats``: the share of the group's negatives that a cell of this
    score outscores, and ``beaten``: the share of its positives that outscore the cell, ties counted
    one half. The mean of ``beats`` over the positives is the ROC AUC."""
    c = running_counts(cells, keys, y, score)
    higher = F.col("P") - F.col("pos_below") - F.col("_pos") / 2
    return c.select(
        *keys,
        F.col("score").alias(score),
        F.try_divide(F.col("neg_below") + F.col("_neg") / 2, F.col("N")).alias("beats"),
        F.try_divide(higher, F.col("P")).alias("beaten"),
    )


def auc_ratio(u2: Column, p: Column, n: Column) -> Column:
    """U / (P * N); NULL when a class is absent."""
    return F.when((p > 0) & (n > 0), u2.cast("double") / (F.lit(2.0) * p.cast("double") * n.cast("double")))


def exact_auc(cells: DataFrame, keys: Sequence[str], y: str = "y", score: str = "score", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(keys..., positives, negatives, auc) over cells with y in {0, 1}."""
    c = auc_counts(cells, keys, y, score, buckets)
    return c.select(
        *keys,
        F.col("P").alias("positives"),
        F.col("N").alias("negatives"),
        auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
    )


def auc_with_bounds(cells: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """AUC with soft cells ignored, as confident misses (y=0, score=1) and as
    confident hits (y=1, score=1), in closed form from one pass over the hard
    cells: a soft cell moved to score 1 only pairs with hard cells of the other
    class, at a known rank."""
    s = F.col("score")
    extras = {
        "soft": F.col("_oth"),
        "pos_gt1_2": F.col("_pos") * (F.when(s > 1.0, 2).when(s == 1.0, 1).otherwise(0)),
        "neg_lt1_2": F.col("_neg") * (F.when(s < 1.0, 2).when(s == 1.0, 1).otherwise(0)),
    }
    c = auc_counts(cells, keys, buckets=buckets, extras=extras)
    P, N, U2, S = F.col("P"), F.col("N"), F.col("U2"), F.col("soft")
    return c.select(
        *keys,
        S.alias("soft"),
        auc_ratio(U2, P, N).alias("auc_ignore"),
        auc_ratio(U2 + S * F.col("pos_gt1_2"), P, N + S).alias("auc_lower"),
        auc_ratio(U2 + S * F.col("neg_lt1_2"), P + S, N).alias("auc_upper"),
    )


def soft_as_miss(cells: DataFrame, y: str = "y", score: str = "score") -> DataFrame:
    """Replace each soft cell (y neither 0 nor 1) by a confident miss: y = 0,
    score = 1."""
    hard = F.coalesce(F.col(y).isin(0.0, 1.0), F.lit(False))
    return cells.withColumns(
        {y: F.when(hard, F.col(y)).otherwise(F.lit(0.0)), score: F.when(hard, F.col(score)).otherwise(F.lit(1.0))}
    )


def padded_auc(cells: DataFrame, keys: Sequence[str], buckets: int = 16) -> DataFrame:
    """The padded batch AUC: soft cells as confident misses, two sentinel
    cells (y=0, score=1) and (y=1, score=0) added, AUC over the n + 2 cells,
    times (n + 2) / n. The sentinels enter in closed form."""
    s = F.col("score")
    extras = {
        # pairs of a real positive with the (0, 1) sentinel plus the (1, 0)
        # sentinel with real negatives, doubled
        "pad2": F.col("_pos") * F.when(s > 1.0, 2).when(s == 1.0, 1).otherwise(0)
        + F.col("_neg") * F.when(s < 0.0, 2).when(s == 0.0, 1).otherwise(0),
    }
    c = auc_counts(soft_as_miss(cells), keys, buckets=buckets, extras=extras)
    n = F.col("P") + F.col("N")
    auc = (F.col("U2") + F.col("pad2")).cast("double") / (
        F.lit(2.0) * (F.col("P") + 1).cast("double") * (F.col("N") + 1).cast("double")
    ) * (n + 2).cast("double") / n.cast("double")
    return c.where(n > 0).select(*keys, n.alias("n"), auc.alias("auc"))


def _padded_auc(y: np.ndarray, score: np.ndarray) -> float:
    """The padded AUC of one label's finite ``score`` values, as ``padded_auc`` defines it."""
    hard = (y == 0.0) | (y == 1.0)
    score, positive = np.where(hard, score, 1.0), y == 1.0
    pos, neg = score[positive], np.sort(score[~positive])
    u2 = np.searchsorted(neg, pos).sum() + np.searchsorted(neg, pos, "right").sum()
    u2 += (pos > 1.0).sum() + (pos >= 1.0).sum() + (neg < 0.0).sum() + (neg <= 0.0).sum()
    return float(u2) / (2.0 * (len(pos) + 1) * (len(neg) + 1)) * (len(score) + 2) / len(score)


def batch_metrics(rows: DataFrame, keys: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Per group of ``keys`` and label, over the finite cells of wide rows (``y`` and ``scores``, one value a
    label): their number ``n``, the padded ``auc`` and the summed cross-entropy ``loss_sum``; and ``rows``, the
    group's rows with such a cell.

    Groups are loader batches, small enough for a task. Only whole rows are shuffled, which takes far less
    room than a row for every cell."""
    names = np.array(labels)

    def matrix(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        cells = table.column(column).combine_chunks().flatten()
        shape = (table.num_rows, len(names))
        values = cells.to_numpy(zero_copy_only=False).astype(np.float64).reshape(shape)
        return values, cells.is_null().to_numpy(zero_copy_only=False).reshape(shape)

    def measure(table: pa.Table) -> pa.Table:
        (y, unknown), (score, _) = matrix(table, "y"), matrix(table, "scores")
        finite = ~np.isnan(score)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit, miss = (np.where(s > 0, np.maximum(np.log(s), LOG_FLOOR), LOG_FLOOR) for s in (score, 1.0 - score))
        loss = np.where(finite & ~unknown, -(y * hit + (1.0 - y) * miss), 0.0).sum(0)
        some = np.flatnonzero(finite.any(0))
        auc = [_padded_auc(y[finite[:, i], i], score[finite[:, i], i]) for i in some]
        found = {k: pa.array([table.column(k)[0].as_py()] * len(some), table.schema.field(k).type) for k in keys}
        found |= {"label": pa.array(names[some].tolist(), pa.string()), "n": pa.array(finite.sum(0)[some]), "auc": pa.array(auc, pa.float64())}
        return pa.table(found | {"loss_sum": pa.array(loss[some]), "rows": pa.array(np.full(len(some), finite.any(1).sum()))})

    kept = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.groupBy(*keys).applyInArrow(measure, f"{kept}, label string, n bigint, auc double, loss_sum double, rows bigint")


def soft_as_hit(cells: DataFrame, y: str = "y", score: str = "score") -> DataFrame:
    """Replace each soft cell by a confident hit: y = 1, score = 1."""
    hard = F.coalesce(F.col(y).isin(0.0, 1.0), F.lit(False))
    return cells.withColumns(
        {y: F.when(hard, F.col(y)).otherwise(F.lit(1.0)), score: F.when(hard, F.col(score)).otherwise(F.lit(1.0))}
    )
