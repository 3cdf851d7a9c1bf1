"""Jobs that compare training runs: against a baseline, under other losses, thresholds and label
policies, as an ensemble, and by their speed; and what their scores say about the labels."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.functions.numeric import bce, exact_mean, is_finite
from labelkit.operators import auc as aucs
from labelkit.operators import classification as cls
from labelkit.operators import isotonic, policies
from labelkit.operators import scores as sc
from labelkit.operators.joins import join_null_safe
from labelkit.plans.score_jobs import G, best_epoch, evaluate_test_set, scored_rows, test_cells
from labelkit.session import written
from labelkit.sources.tables import read_table
from labelkit.vocab import LABELS

RL = ["run_id", "label"]


def _label_names(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.explode(F.array(*map(F.lit, LABELS))))


# --- against a baseline ---------------------------------------------------------


def paired_auc(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``, over cells with a target ``y`` and two scores (``score``,
    ``baseline_score``): class counts, both ROC AUCs and the standard error of their difference.

    An AUC is the mean share of the other class that a cell outscores. The same images have both
    scores, so the error comes from the difference of the two shares of each cell."""
    new = aucs.outscored_shares(pairs, keys)
    old = aucs.outscored_shares(pairs, keys, score="baseline_score")
    old = old.withColumnsRenamed({"beats": "baseline_beats", "beaten": "baseline_beaten"})
    shares = pairs.join(new, [*keys, "score"]).join(old, [*keys, "baseline_score"])
    positive, negative = F.col("y") == 1.0, F.col("y") == 0.0
    out = shares.groupBy(*keys).agg(
        F.count_if(positive).alias("positives"),
        F.count_if(negative).alias("negatives"),
        F.avg(F.when(positive, F.col("beats"))).alias("auc"),
        F.avg(F.when(positive, F.col("baseline_beats"))).alias("baseline_auc"),
        F.var_samp(F.when(positive, F.col("beats") - F.col("baseline_beats"))).alias("_d"),
        F.var_samp(F.when(negative, F.col("beaten") - F.col("baseline_beaten"))).alias("_e"),
    )
    error = F.sqrt(F.col("_d") / F.col("positives") + F.col("_e") / F.col("negatives"))
    enough = (F.col("positives") > 1) & (F.col("negatives") > 1)
    return out.withColumn("std_error", F.when(enough, error)).drop("_d", "_e")


def compare_runs_to_baseline(spark: SparkSession, data_dir: str, baseline: str = "baseline") -> DataFrame:
    """Each run's test ROC AUC per label beside that of the baseline run on the same images, and the
    95 percent confidence interval of the difference. The baseline is the first run of exactly that
    name; without one there is nothing to compare."""
    runs = read_table(spark, data_dir, "training_runs")
    base = runs.where(F.col("run_name") == baseline).agg(F.min("run_id")).first()[0]
    cells = test_cells(spark, data_dir)
    old = cells.where(F.col("run_id") == base).select("path", "label", F.col("score").alias("baseline_score"))
    pairs = cells.where(F.col("run_id") != base).join(old, ["path", "label"]).where(F.col("y").isin(0.0, 1.0))
    tested = read_table(spark, data_dir, "scores").where((F.col("split") == "test") & (F.col("run_id") != base))
    groups = _label_names(tested.select("run_id").distinct())
    out = groups.join(paired_auc(pairs, RL), RL, "left").fillna(0, ["positives", "negatives"])
    gain, margin = F.col("auc") - F.col("baseline_auc"), 1.96 * F.col("std_error")
    return out.withColumns({"low": gain - margin, "high": gain + margin})


# --- thresholds -----------------------------------------------------------------


def best_thresholds(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per group the ``threshold`` with the highest F1 (the largest on ties) and that F1, among 0 and
    all scores of its cells. A cell counts as positive when its score is above the threshold."""
    c = aucs.running_counts(cells, keys)
    tp, fp = F.col("P") - F.col("pos_below") - F.col("_pos"), F.col("N") - F.col("neg_below") - F.col("_neg")
    tried = c.select(*keys, F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"), (F.col("P") - tp).alias("fn"))
    zero = cls.confusion_counts(cells, keys, threshold=0.0).select(*keys, F.lit(0.0).alias("threshold"), "tp", "fp", "fn")
    f1 = cls.f1_score(F.col("tp"), F.col("fp"), F.col("fn"))
    best = tried.unionByName(zero).groupBy(*keys).agg(F.max(F.struct(f1.alias("f1"), "threshold")).alias("best"))
    return best.select(*keys, "best.threshold", "best.f1")


def tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best decision threshold per label on the validation images of its best epoch, and
    the F1 on the test set with it and with 0.5."""
    rows = scored_rows(spark, data_dir)
    epochs = best_epoch(spark, data_dir).select("run_id", "epoch")
    valid = sc.hard_cells(sc.to_cells(rows.where("split = 'valid'").join(epochs, ["run_id", "epoch"])))
    chosen = best_thresholds(valid, RL).withColumnRenamed("f1", "valid_f1")
    test = sc.hard_cells(sc.to_cells(rows.where("split = 'test'"))).join(chosen, RL)

    def f1(threshold: Column) -> Column:
        above, positive = F.col("score") > threshold, F.col("y") == 1.0
        return cls.f1_score(F.count_if(above & positive), F.count_if(above & ~positive), F.count_if(~above & positive))

    tested = test.groupBy(*RL).agg(f1(F.col("threshold")).alias("test_f1"), f1(F.lit(0.5)).alias("test_f1_default"))
    return chosen.join(tested, RL, "left").select(*RL, "threshold", "valid_f1", "test_f1", "test_f1_default")


# --- losses ---------------------------------------------------------------------

Criterion = Callable[[Column, Column], Column]

#: Named losses of a target and a score.
CRITERIA: Mapping[str, Criterion] = {
    "cross_entropy": bce,
    "squared_error": lambda y, s: (y - s) * (y - s),
    "focal": lambda y, s: (y - s) * (y - s) * bce(y, s),
}


def rank_epochs_by_criterion(spark: SparkSession, data_dir: str, criteria: Mapping[str, Criterion] = CRITERIA) -> DataFrame:
    """The mean of every criterion over each validation epoch, in one pass, and each run's best
    epoch by each (the earliest on ties). Criteria don't influence each other's rows."""
    rows = scored_rows(spark, data_dir).where("split = 'valid' and epoch is not null")
    cells = sc.finite_cells(sc.to_cells(rows)).where(is_finite(F.col("y")))
    means = [exact_mean(loss(F.col("y"), F.col("score"))).alias(f"loss_{i}") for i, loss in enumerate(criteria.values())]
    epochs = cells.groupBy("run_id", "epoch").agg(F.count("*").alias("n"), *means)
    long = F.inline(F.array(*(F.struct(F.lit(name).alias("criterion"), F.col(f"loss_{i}").alias("loss")) for i, name in enumerate(criteria))))
    place = F.row_number().over(Window.partitionBy("run_id", "criterion").orderBy("loss", "epoch"))
    return epochs.select("run_id", "epoch", "n", long).select("run_id", "epoch", "criterion", "n", "loss", (place == 1).alias("is_best"))


# --- speed ----------------------------------------------------------------------


def batch_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest time between the logged batches of every run, epoch and split. A batch's time
    is that of its earliest row, so repeated writes don't matter."""
    scores = read_table(spark, data_dir, "scores")
    batches = scores.groupBy(*G, "batch_id").agg(F.min("logged_at").alias("at"))
    before = F.lag("at").over(Window.partitionBy(*G).orderBy("at"))
    gaps = batches.withColumn("seconds", (F.unix_micros("at") - F.unix_micros(before)) / 1e6)
    times = gaps.groupBy(*G).agg(
        F.count("*").alias("batches"),
        F.min("at").alias("started_at"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    images = scores.groupBy(*G).agg(F.count_distinct("path").alias("images"))
    return join_null_safe(times, images, G).select(*G, "batches", "images", "started_at", "mean_seconds", "max_seconds")


# --- ensemble -------------------------------------------------------------------


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean score of all runs for every test image and label, with the label's value ``y``. It is
    summed exactly and has nine decimals, so the order of runs doesn't matter and equal means tie."""
    mean = F.round(exact_mean(F.col("score")), 9).alias("score")
    return test_cells(spark, data_dir).groupBy("path", "label").agg(F.max("y").alias("y"), mean)


def _ensemble_report(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    y, p = F.col("y"), cls.predicted(F.col("score"))
    hits = {"tp": (y == 1.0) & (p == 1), "fp": (y == 0.0) & (p == 1), "fn": (y == 1.0) & (p == 0)}
    sums = {"images": F.lit(1)} | {k: v.cast("int") for k, v in hits.items()}
    c = aucs.auc_counts(scores, ["label"], cell_sums=sums)
    single = evaluate_test_set(spark, data_dir).groupBy("label").agg(F.max("auc").alias("best_run_auc"))
    labels = spark.range(1).select(F.explode(F.array(*map(F.lit, LABELS))).alias("label"))
    return labels.join(c, "label", "left").join(single, "label", "left").select(
        "label",
        F.coalesce("images", F.lit(0)).cast("bigint").alias("images"),
        aucs.auc_ratio(F.col("U2"), F.col("P"), F.col("N")).alias("auc"),
        cls.f1_score(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        "best_run_auc",
    )


def ensemble_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and F1 per label of all runs' averaged test scores, beside the best single run's AUC."""
    return _ensemble_report(spark, data_dir, ensemble_scores(spark, data_dir))


def run_ensemble_test_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every image's ensemble score and the report on them."""
    scores, report = os.path.join(out_dir, "scores"), os.path.join(out_dir, "report")
    ensemble_scores(spark, data_dir).write.mode("overwrite").parquet(scores)
    _ensemble_report(spark, data_dir, spark.read.parquet(scores)).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


# --- policies -------------------------------------------------------------------


def best_valid_cells(spark: SparkSession, data_dir: str, epochs: DataFrame | None = None) -> DataFrame:
    """Finite cells of every run's validation images at its best epoch (``epochs``, if known already), with
    the raw manifest label as ``y``. Images whose manifest rows differ are left out."""
    epochs = epochs or best_epoch(spark, data_dir).select("run_id", "epoch")
    valid = read_table(spark, data_dir, "scores").where("split = 'valid'").join(epochs, ["run_id", "epoch"])
    manifest = policies.consistent_rows(read_table(spark, data_dir, "manifest"))
    raw = manifest.select("path", policies.label_vector().alias("y"))
    return sc.finite_cells(sc.to_cells(sc.dedup_scores(valid).join(raw, "path"), keep=("run_id", "path")))


def best_policy_per_label(spark: SparkSession, data_dir: str, tie: float = 1e-9) -> DataFrame:
    """For each finding, how well runs of each label policy (the fills for unmentioned and uncertain
    labels) rank validation images with certain labels, which policy is best there, and what AUC its
    runs reach on the test set."""
    epochs = written(best_epoch(spark, data_dir).select("run_id", "epoch"), "best_epochs")
    cells = best_valid_cells(spark, data_dir, epochs)
    valid = aucs.exact_auc(cells.where(F.col("y").isin(0.0, 1.0)), RL).select(*RL, F.col("auc").alias("valid_auc"))
    test = evaluate_test_set(spark, data_dir).select(*RL, F.col("auc").alias("test_auc"))
    fills = policies.run_label_fills(read_table(spark, data_dir, "training_runs"))
    fills = fills.join(epochs.select("run_id"), "run_id")
    policy = [F.col("fill_implicit").alias("implicit_fill"), F.col("fill_uncertain").alias("uncertain_fill")]
    table = fills.join(valid, RL, "left").join(test, RL, "left").groupBy("label", *policy).agg(
        F.count("*").alias("runs"), exact_mean(F.col("valid_auc")).alias("valid_auc"), exact_mean(F.col("test_auc")).alias("test_auc")
    )
    best = F.max("valid_auc").over(Window.partitionBy("label"))
    return table.withColumn("chosen", F.coalesce(best - F.col("valid_auc") < tie, F.lit(False)))


# --- labels ---------------------------------------------------------------------


def estimate_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each finding's uncertain and unmentioned labels are really positive, as fill values for
    a next label policy.

    Each run's scores of validation images are calibrated on the certain labels among them; the mean
    calibrated score of the other labels is the estimate."""
    cells = written(best_valid_cells(spark, data_dir), "valid_cells")
    steps = isotonic.calibration_steps(cells.where(F.col("y").isin(0.0, 1.0)), RL)
    unsure = isotonic.calibrated(cells.where("y is null or y = -1"), steps, RL)
    uncertain = F.col("y").isNotNull()
    found = unsure.groupBy("label").agg(
        F.count_if(uncertain).alias("uncertain"),
        exact_mean(F.when(uncertain, F.col("value"))).alias("uncertain_fill"),
        F.count_if(~uncertain).alias("unmentioned"),
        exact_mean(F.when(~uncertain, F.col("value"))).alias("implicit_fill"),
    )
    return _label_names(spark.range(1)).drop("id").join(found, "label", "left").fillna(0, ["uncertain", "unmentioned"])


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certain manifest labels beside the mean score of the runs that held the image out. A label is
    suspect when the runs score it like images with the opposite label: a 0 at least as high as the
    mean 1, or a 1 no higher than the mean 0."""
    cells = best_valid_cells(spark, data_dir).where(F.col("y").isin(0.0, 1.0))
    mean = F.round(exact_mean(F.col("score")), 9)
    rows = written(cells.groupBy("path", "label").agg(F.max("y").alias("given"), F.count("*").alias("runs"), mean.alias("score")), "label_scores")
    others = rows.groupBy("label", (1 - F.col("given")).alias("given")).agg(mean.alias("threshold"))
    against = F.when(F.col("given") == 0, F.col("score") >= F.col("threshold")).otherwise(F.col("score") <= F.col("threshold"))
    out = rows.join(others, ["label", "given"], "left").withColumn("suspect", F.coalesce(against, F.lit(False)))
    return out.select("path", "label", "given", "runs", "score", "threshold", "suspect")


def run_suspect_labels(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the suspect labels as a review list."""
    suspect_labels(spark, data_dir).where("suspect").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
