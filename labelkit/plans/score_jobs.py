"""Jobs over logged model scores: de-duplication, targets, exact metrics,
training history and reports.

Score rows are keyed by (run, epoch, split, image). Metrics are computed per
(run, epoch, split) group, with test-set rows carrying a NULL epoch that forms
its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.functions.numeric import bce, exact_mean, exact_sum, has_nan, is_finite, safe_ratio
from labelkit.functions.paths import patient_of
from labelkit.operators import auc as aucs
from labelkit.operators import classification as cls
from labelkit.operators import scores as sc
from labelkit.sources.tables import read_table
from labelkit.vocab import LABELS

G = ["run_id", "epoch", "split"]
GL = [*G, "label"]
GB = [*G, "batch_id"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated score rows paired with their target vector ``y``."""
    return sc.scored_rows(
        _scores(spark, data_dir),
        read_table(spark, data_dir, "manifest"),
        read_table(spark, data_dir, "holdout"),
        read_table(spark, data_dir, "training_runs"),
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.to_cells(scored_rows(spark, data_dir))


# --- de-duplication and targets -------------------------------------------


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, epoch, split, image): the earliest logged copy."""
    return sc.dedup_scores(_scores(spark, data_dir))


def scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored image, label and epoch with the run's target."""
    rows = scored_rows(spark, data_dir)
    return sc.to_cells(rows, keep=("run_id", "epoch", "split", "path"))


def unmatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored paths per run and side without a target row, or whose target
    rows disagree."""
    s = _scores(spark, data_dir).select("run_id", "split", "path").distinct()
    s = s.withColumn("src", F.when(F.col("split") == "test", "holdout").otherwise("manifest"))
    man = read_table(spark, data_dir, "manifest").dropDuplicates()
    hold = read_table(spark, data_dir, "holdout").dropDuplicates()
    variants = man.groupBy("path").agg(F.count(F.lit(1)).alias("_v")).withColumn("src", F.lit("manifest")).unionByName(
        hold.groupBy("path").agg(F.count(F.lit(1)).alias("_v")).withColumn("src", F.lit("holdout"))
    )
    j = s.join(variants, ["path", "src"], "left")
    return j.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("_v").isNull()).alias("without_target"),
        F.count_if(F.col("_v") > 1).alias("conflicting"),
    )


def nonfinite_summary(dedup: DataFrame) -> DataFrame:
    nan = F.coalesce(has_nan(F.col("scores")), F.lit(False))
    agg = dedup.groupBy(*G).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("scores").isNull()).alias("null_rows"),
        F.count_if(nan).alias("nan_rows"),
        F.count_distinct(F.when(nan, F.col("batch_id"))).alias("nan_batches"),
    )
    return agg.withColumn("finite", (F.col("null_rows") + F.col("nan_rows")) == 0)


def nonfinite_scores(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """NULL and NaN score rows per run, epoch and split. With ``strict`` the
    job fails when any group is not finite."""
    out = nonfinite_summary(sc.dedup_scores(_scores(spark, data_dir)))
    if strict:
        out = out.withColumn(
            "finite",
            F.when(F.col("finite"), F.col("finite")).otherwise(
                F.raise_error(F.concat(F.lit("non-finite scores in run "), F.col("run_id").cast("string")))
            ),
        )
    return out


# --- loss and whole-split metrics -----------------------------------------


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy per run, epoch and split over finite cells,
    soft targets included."""
    cells = sc.finite_cells(_cells(spark, data_dir))
    return cells.groupBy(*G).agg(
        F.count(F.lit(1)).alias("n"), F.avg(bce(F.col("y"), F.col("score"))).alias("loss")
    )


def label_auc_table(cells: DataFrame) -> DataFrame:
    return aucs.exact_auc(sc.hard_cells(cells), GL)


def label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per run, epoch, split and label (ties one half)."""
    return label_auc_table(_cells(spark, data_dir))


def macro_of(label_aucs: DataFrame) -> DataFrame:
    return label_aucs.groupBy(*G).agg(F.count("auc").alias("labels"), F.avg("auc").alias("auc"))


def macro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the per-label AUCs."""
    return macro_of(label_auc(spark, data_dir))


def auc_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC with soft targets ignored, as confident misses and as confident
    hits."""
    return aucs.auc_with_bounds(sc.finite_cells(_cells(spark, data_dir)), GL)


def label_f1_table(cells: DataFrame) -> DataFrame:
    counts = cls.confusion_counts(sc.finite_cells(cells), GL)
    return counts.select(*GL, "tp", "fp", "fn", "excluded", cls.f1_score(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def label_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at threshold 0.5 on hard targets, with the soft cells counted."""
    return label_f1_table(_cells(spark, data_dir))


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the per-label F1 values per run, epoch and split."""
    return label_f1(spark, data_dir).groupBy(*G).agg(F.count(F.lit(1)).alias("labels"), F.avg("f1").alias("f1"))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 actual-by-predicted counts and row rates per label; every group
    with scored cells gets all four cells, empty ones included."""
    cells = _cells(spark, data_dir)
    hard = is_finite(F.col("score")) & F.coalesce(F.col("y").isin(0.0, 1.0), F.lit(False))
    p = cls.predicted(F.col("score"))
    y = F.col("y")
    counts = cells.groupBy(*GL).agg(
        F.count_if(hard & (y == 1.0) & (p == 1)).alias("tp"),
        F.count_if(hard & (y == 0.0) & (p == 1)).alias("fp"),
        F.count_if(hard & (y == 1.0) & (p == 0)).alias("fn"),
        F.count_if(hard & (y == 0.0) & (p == 0)).alias("tn"),
    )
    return cls.confusion_long(counts, GL)


# --- batch metrics and history --------------------------------------------


def batch_label_table(rows: DataFrame) -> DataFrame:
    """Per batch and label: finite cells, padded AUC and summed cross-entropy."""
    wide = rows.select(*GB, *(sc.fixed_length(c, len(LABELS)).alias(c) for c in ("y", "scores")))
    return aucs.batch_metrics(wide, GB, LABELS)


def batch_padded_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded per-batch AUC the training loop reports."""
    return batch_label_table(scored_rows(spark, data_dir)).select(*GB, "label", "n", "auc")


def batch_table(rows: DataFrame) -> DataFrame:
    """Per batch: rows with a finite cell, cross-entropy and padded macro AUC."""
    return batch_label_table(rows).groupBy(*GB).agg(
        F.max("rows").alias("rows"), (F.sum("loss_sum") / F.sum("n")).alias("loss"), exact_mean(F.col("auc")).alias("auc")
    )


def epoch_table(batches: DataFrame) -> DataFrame:
    """Weighted means per epoch. The AUC has 12 decimals, so that epochs of equal AUC
    compare as equal."""
    return batches.groupBy(*G).agg(
        F.count(F.lit(1)).alias("batches"),
        (F.sum(F.col("rows") * F.col("loss")) / F.sum("rows")).alias("loss"),
        F.round(exact_sum(F.col("rows") * F.col("auc")) / F.sum("rows"), 12).alias("auc"),
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch loss and AUC as the training loop reports them: batch values
    averaged with batch-size weights."""
    return epoch_table(batch_table(scored_rows(spark, data_dir)))


def running_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, its loss and AUC and their running weighted means within
    the epoch, in batch order."""
    b = batch_table(scored_rows(spark, data_dir))
    w = Window.partitionBy(*G).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return b.select(
        *GB,
        "rows",
        "loss",
        (F.sum(F.col("rows") * F.col("loss")).over(w) / F.sum("rows").over(w)).alias("running_loss"),
        "auc",
        (F.sum(F.col("rows") * F.col("auc")).over(w) / F.sum("rows").over(w)).alias("running_auc"),
    )


def running_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and label, the padded AUC and its unweighted running mean."""
    p = batch_label_table(scored_rows(spark, data_dir))
    w = Window.partitionBy(*G, "label").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.select(*GB, "label", "auc", F.avg("auc").over(w).alias("running_auc"))


def progress_report(spark: SparkSession, data_dir: str, every: int = 10) -> DataFrame:
    """The running metrics at every ``every``-th batch of an epoch, from the
    first."""
    r = running_epoch_metrics(spark, data_dir)
    idx = F.row_number().over(Window.partitionBy(*G).orderBy("batch_id")) - 1
    r = r.withColumn("batch_index", idx.cast("bigint"))
    return r.where(F.col("batch_index") % every == 0).select(
        *G, "batch_index", "batch_id", "loss", "running_loss", "auc", "running_auc"
    )


def learning_curves_table(epochs: DataFrame) -> DataFrame:
    e = epochs.where(F.col("epoch").isNotNull())

    def pick(split: str, c: str):
        return F.max(F.when(F.col("split") == split, F.col(c))).alias(f"{split}_{c}")

    return e.groupBy("run_id", "epoch").agg(
        pick("train", "loss"), pick("valid", "loss"), pick("train", "auc"), pick("valid", "auc")
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation loss and AUC side by side per run and epoch."""
    return learning_curves_table(epoch_metrics(spark, data_dir))


def valid_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch metrics of the validation side; no other rows are read."""
    return epoch_table(batch_table(scored_rows(spark, data_dir).where(F.col("split") == "valid")))


def best_so_far(valid: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.greatest(F.lit(0.0), F.coalesce(F.max("auc").over(earlier), F.lit(0.0)))
    return valid.select(
        "run_id", "epoch", "auc", F.coalesce(F.col("auc") > best_before, F.lit(False)).alias("is_best")
    )


def best_so_far_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs whose validation AUC strictly beats all earlier ones (and 0),
    that is, the epochs at which a checkpoint is saved."""
    return best_so_far(valid_epochs(spark, data_dir).select("run_id", "epoch", "auc"))


def best_of(valid: DataFrame, key: str = "run_id") -> DataFrame:
    """Per key, the epoch with the highest auc, earliest on ties."""
    best = F.max(F.struct("auc", (-F.col("epoch")).alias("neg_epoch"))).alias("_b")
    return (
        valid.where(F.col("auc").isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, (-F.col("_b.neg_epoch")).cast("int").alias("epoch"), F.col("_b.auc").alias("auc"))
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch each run keeps for testing."""
    return best_of(valid_epochs(spark, data_dir))


# --- run-level reports ----------------------------------------------------


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: epochs logged, best validation epoch and macro AUC, test macro
    AUC and F1. One pass over the cells gives both AUC counts and confusion
    counts (F1 is a function of the per-score class counts)."""
    runs = read_table(spark, data_dir, "training_runs")
    scores = _scores(spark, data_dir)
    epochs = scores.groupBy("run_id").agg(F.count_distinct("epoch").alias("epochs_logged"))
    cells = sc.hard_cells(_cells(spark, data_dir)).where(F.col("split").isin("valid", "test"))
    above = F.col("score") > 0.5
    counts = aucs.auc_counts(
        cells,
        GL,
        extras={
            "tp": F.when(above, F.col("_pos")).otherwise(0),
            "fp": F.when(above, F.col("_neg")).otherwise(0),
        },
    )
    per_label = counts.select(
        *GL,
        aucs.auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
        cls.f1_score(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp")).alias("f1"),
    )
    per_group = per_label.groupBy(*G).agg(F.round(exact_mean(F.col("auc")), 12).alias("auc"), F.avg("f1").alias("f1"))
    valid = per_group.where(F.col("split") == "valid").select("run_id", "epoch", "auc")
    best = best_of(valid).select("run_id", F.col("epoch").alias("best_epoch"), F.col("auc").alias("best_valid_auc"))
    test = per_group.where(F.col("split") == "test").groupBy("run_id").agg(
        F.avg("auc").alias("test_macro_auc"), F.avg("f1").alias("test_macro_f1")
    )
    return (
        runs.select("run_id", "run_name")
        .join(epochs, "run_id", "left")
        .join(best, "run_id", "left")
        .join(test, "run_id", "left")
        .select("run_id", "run_name", "epochs_logged", "best_epoch", "best_valid_auc", "test_macro_auc", "test_macro_f1")
    )


def run_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs, images, patients, rows and batches logged per run and side."""
    d = sc.dedup_scores(_scores(spark, data_dir))
    return d.groupBy("run_id", "split").agg(
        F.count_distinct("epoch").alias("epochs"),
        F.count_distinct("path").alias("images"),
        F.count_distinct(patient_of("path")).alias("patients"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("epoch", "batch_id")).alias("batches"),
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients scored on both the train and the valid side of one run."""
    s = _scores(spark, data_dir).where(F.col("split").isin("train", "valid"))
    s = s.select("run_id", patient_of("path").alias("patient"), "split", "path").where(F.col("patient").isNotNull())
    per_path = s.distinct()
    per_patient = per_path.groupBy("run_id", "patient").agg(
        F.count_if(F.col("split") == "train").alias("train_images"),
        F.count_if(F.col("split") == "valid").alias("valid_images"),
    )
    return per_patient.where((F.col("train_images") > 0) & (F.col("valid_images") > 0))


# --- test-set reports -----------------------------------------------------


def test_cells(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Test score rows (one per run and image) paired with holdout labels, as
    finite (run_id, label, y, score) cells."""
    s = _scores(spark, data_dir).where(F.col("split") == "test")
    d = sc.dedup_scores(s, key=("run_id", "path"))
    hold = read_table(spark, data_dir, "holdout")
    j = d.join(hold.select("path", *extra, *LABELS), "path")
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("label"), F.col(n).alias("y"), F.try_element_at("scores", F.lit(i + 1)).alias("score"))
            for i, n in enumerate(LABELS)
        ]
    )
    out = j.select("run_id", "path", *extra, F.inline(cells))
    return out.where(is_finite(F.col("score")) & F.col("y").isNotNull())


def missing_test_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test score rows whose path has no holdout row."""
    s = _scores(spark, data_dir).where(F.col("split") == "test")
    return s.join(read_table(spark, data_dir, "holdout").select("path"), "path", "left_anti")


def evaluate_test_set(spark: SparkSession, data_dir: str, criterion: Callable[[Column, Column], Column] = bce) -> DataFrame:
    """Per run and label on the test set: loss, ROC AUC, confusion
    counts at 0.5 and F1, all from one pass over the cells. The loss is the mean of ``criterion``, a
    function of target and score, which is cross-entropy by default. A run whose test
    scores are all missing or NaN has rows with ``n`` 0."""
    cells = test_cells(spark, data_dir)
    runs = _scores(spark, data_dir).where(F.col("split") == "test").select("run_id").distinct()
    groups = runs.select("run_id", F.explode(F.array(*map(F.lit, LABELS))).alias("label"))
    y, p = F.col("y"), cls.predicted(F.col("score"))
    sums = {
        "cells": F.lit(1),
        "loss_sum": criterion(y, F.col("score")),
        "tp": ((y == 1.0) & (p == 1)).cast("int"),
        "fp": ((y == 0.0) & (p == 1)).cast("int"),
        "fn": ((y == 1.0) & (p == 0)).cast("int"),
        "tn": ((y == 0.0) & (p == 0)).cast("int"),
    }
    c = aucs.auc_counts(cells, ["run_id", "label"], cell_sums=sums)
    c = groups.join(c, ["run_id", "label"], "left").fillna(0, ["cells", "P", "N", "tp", "fp", "fn", "tn"])
    return c.select(
        "run_id",
        "label",
        F.col("cells").cast("bigint").alias("n"),
        F.try_divide("loss_sum", "cells").alias("loss"),
        aucs.auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
        *[F.col(k).cast("bigint").alias(k) for k in ("tp", "fp", "fn", "tn")],
        cls.f1_score(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def run_evaluate_test_set(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the per-label report and the test rows without a holdout row."""
    import os

    evaluate_test_set(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    missing_test_targets(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "missing_targets"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def rounded_report(report: DataFrame) -> DataFrame:
    per_label = report.select(
        "run_id",
        "label",
        F.bround("auc", 3).alias("auc_3"),
        F.bround("f1", 3).alias("f1_3"),
        F.bround(safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")), 2).alias("tpr_2"),
        F.bround(safe_ratio(F.col("tn"), F.col("tn") + F.col("fp")), 2).alias("tnr_2"),
    )
    average = report.groupBy("run_id").agg(
        F.lit("Average").alias("label"),
        F.bround(F.avg("auc"), 3).alias("auc_3"),
        F.bround(F.avg("f1"), 3).alias("f1_3"),
        F.lit(None).cast("double").alias("tpr_2"),
        F.lit(None).cast("double").alias("tnr_2"),
    )
    return per_label.unionByName(average)


def rounded_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed test summary: AUC and F1 to 3 places, rates to 2."""
    return rounded_report(evaluate_test_set(spark, data_dir))


def subgroup_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC per run and label within each sex and view subgroup."""
    cells = test_cells(spark, data_dir, extra=("sex", "frontal_lateral")).withColumnRenamed("frontal_lateral", "view")
    c = aucs.auc_counts(cells, ["run_id", "label", "sex", "view"])
    return c.select(
        "run_id",
        "label",
        "sex",
        "view",
        F.col("P").alias("positives"),
        F.col("N").alias("negatives"),
        aucs.auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
    )


def export_frame(scores: DataFrame, runs: DataFrame, run_name: str, label: str, id_col: str, prob_col: str) -> DataFrame:
    pos = LABELS.index(label) + 1
    run_ids = runs.where(F.col("run_name") == run_name).select("run_id")
    test = scores.where(F.col("split") == "test").join(run_ids, "run_id", "left_semi")
    first = test.groupBy("path").agg(F.min(F.struct("logged_at", "scores")).alias("_c"))
    return first.select(
        F.col("path").alias(id_col), F.try_element_at(F.col("_c.scores"), F.lit(pos)).alias(prob_col)
    )


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    run_name: str = "baseline",
    label: str = "no_finding",
    id_col: str = "SUBJECT_ID",
    prob_col: str = "MORTALITY",
) -> DataFrame:
    """One run's test probability of one label per image, under a fixed
    two-column header."""
    return export_frame(read_table(spark, data_dir, "scores"), read_table(spark, data_dir, "training_runs"), run_name, label, id_col, prob_col)


# --- estimates ------------------------------------------------------------


def approx_label_auc(spark: SparkSession, data_dir: str, bins: int = 1 << 20) -> DataFrame:
    """AUC from per-group histograms of ``bins`` equal score bins; counts are exact.

    Only pairs of both classes that share a bin can err, by one half each. Bins of a
    millionth keep that far below 1 percent of the value, also in small groups, and a
    group's histogram never grows beyond ``bins`` rows."""
    cells = sc.hard_cells(_cells(spark, data_dir))
    share = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return aucs.exact_auc(cells.withColumn("score", F.floor(share * bins) / bins), GL)


def approx_patient_counts(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct patients and images per run and
    side (relative standard deviation ``rsd``)."""
    s = _scores(spark, data_dir)
    return s.groupBy("run_id", "split").agg(
        F.approx_count_distinct(patient_of("path"), rsd).alias("patients"),
        F.approx_count_distinct("path", rsd).alias("images"),
    )


# --- per-image AUC ----------------------------------------------------------


def _row_auc_batches(n: int):
    import numpy as np
    import pyarrow as pa

    def matrix(col, k):
        return col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(k, n)

    def run(batches):
        for b in batches:
            k = b.num_rows
            Y, S = matrix(b.column("y"), k), matrix(b.column("scores"), k)
            finite = ~np.isnan(S)
            hard = (Y == 0.0) | (Y == 1.0)
            y = np.where(hard, Y, 0.0)
            s = np.where(hard, S, 1.0)
            pos, neg = finite & (y == 1.0), finite & (y == 0.0)
            m = finite.sum(1)
            a, c = s[:, :, None], s[:, None, :]
            u2 = ((pos[:, :, None] & neg[:, None, :]) * (2 * (a > c) + (a == c))).sum((1, 2))
            pad2 = (pos * (2 * (s > 1.0) + (s == 1.0))).sum(1) + (neg * (2 * (s < 0.0) + (s == 0.0))).sum(1)
            p, q = pos.sum(1), neg.sum(1)
            with np.errstate(divide="ignore", invalid="ignore"):
                auc = (u2 + pad2) / (2.0 * (p + 1) * (q + 1)) * (m + 2) / m
            auc = np.where(m > 0, auc, np.nan)
            yield pa.RecordBatch.from_arrays(
                [b.column("run_id"), b.column("epoch"), b.column("split"), pa.array(m.astype(np.int64)), pa.array(auc)],
                names=["run_id", "epoch", "split", "m", "row_auc"],
            )

    return run


def row_padded_auc(rows: DataFrame, n: int = len(LABELS)) -> DataFrame:
    """Per wide row, ``m`` (finite cells) and ``row_auc``: the padded AUC
    across its labels (soft cells as confident misses, sentinels (0, 1) and
    (1, 0) added, rescaled by (m + 2) / m). Each Arrow batch of rows is
    compared label against label in NumPy, with no shuffle."""
    src = rows.select("run_id", "epoch", "split", sc.fixed_length("y", n).alias("y"), sc.fixed_length("scores", n).alias("scores"))
    schema = "run_id bigint, epoch int, split string, m bigint, row_auc double"
    return src.mapInArrow(_row_auc_batches(n), schema)


def sample_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over images of the padded AUC across each image's labels."""
    r = row_padded_auc(scored_rows(spark, data_dir)).where(F.col("m") > 0)
    return r.groupBy(*G).agg(F.count(F.lit(1)).alias("rows"), F.avg("row_auc").alias("auc"))


def run_export_predictions(spark: SparkSession, data_dir: str, out_file: str, **kw) -> DataFrame:
    """Write the export as one CSV file with the header SUBJECT_ID,MORTALITY
    (or the caller's names), failing when the run's test images and the
    probabilities differ in number."""
    from labelkit.sources.writers import write_single_csv

    df = export_predictions(spark, data_dir, **kw)
    runs = read_table(spark, data_dir, "training_runs").where(F.col("run_name") == kw.get("run_name", "baseline"))
    tested = _scores(spark, data_dir).where(F.col("split") == "test").join(runs.select("run_id"), "run_id", "left_semi")
    write_single_csv(spark, df, out_file, expect_rows=tested.select("path").distinct().count())
    return df


# --- study level ---------------------------------------------------------------


def study_of_path(path: str = "path"):
    """The study a view belongs to: the path up to its fourth segment
    (root/side/patient/study), NULL when the path is shorter."""
    parts = F.split(F.col(path), "/", -1)
    return F.when(F.size(parts) >= 5, F.concat_ws("/", F.slice(parts, 1, 4)))


def study_level_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per run, epoch, split and label over studies instead of
    images: views of one study share their labels, so each study is scored by
    the highest score among its views (finite scores only) and its target is
    the views' common target (the highest, if they disagree). Cells with a
    target other than 0 or 1 are left out, ties count one half."""
    rows = scored_rows(spark, data_dir).withColumn("study", study_of_path("path")).where(F.col("study").isNotNull())
    rows = rows.select(*G, "study", *(sc.fixed_length(c, len(LABELS)).alias(c) for c in ("y", "scores")))
    # whole rows are grouped, not cells, so that each study is shuffled once for all labels
    best = []
    for i in range(len(LABELS)):
        score, y = F.col("scores")[i], F.col("y")[i]
        found = is_finite(score)
        best += [F.max(F.when(found, score)).alias(f"s{i}"), F.max(F.when(found, y)).alias(f"y{i}"), F.count_if(found).alias(f"v{i}")]
    cells = F.array(*(F.struct(F.lit(n).alias("label"), F.col(f"s{i}").alias("score"), F.col(f"y{i}").alias("y"), F.col(f"v{i}").alias("views")) for i, n in enumerate(LABELS)))
    per_study = rows.groupBy(*G, "study").agg(*best).select(*G, F.inline(cells))
    hard = per_study.where((F.col("views") > 0) & F.col("y").isin(0.0, 1.0))
    c = aucs.auc_counts(hard, GL, cell_sums={"views": F.col("views")}, few_ties=True)
    return c.select(
        *GL,
        F.col("P").alias("positive_studies"),
        F.col("N").alias("negative_studies"),
        F.col("views").cast("bigint").alias("views"),
        aucs.auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
    )


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table per run, epoch, split and label: scores cut into
    ``bins`` equal bins on [0, 1] (a score of exactly 1 joins the top bin),
    with the cell count, the mean score and the observed share of positives
    over cells whose target is 0 or 1. A calibrated model has mean score close
    to the positive rate in every bin."""
    cells = sc.hard_cells(_cells(spark, data_dir))
    b = F.least(F.floor(F.greatest(F.col("score"), F.lit(0.0)) * bins), F.lit(bins - 1)).cast("int")
    return cells.withColumn("bin", b).groupBy(*GL, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("y").alias("positive_rate"),
    )
