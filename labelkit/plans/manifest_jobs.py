"""Jobs over the training manifest: label policies, patient splits and manifest
quality reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.paths import patient_of, study_of
from labelkit.operators import policies, splits
from labelkit.sources.tables import MANIFEST_SCHEMA, read_table
from labelkit.vocab import (
    DEFAULT_IMPLICIT,
    DEFAULT_SEED,
    DEFAULT_TRAIN_SHARE,
    DEFAULT_UNCERTAIN,
    LABELS,
    MANIFEST_META,
)

SPLIT_COLUMNS = [*MANIFEST_META, "patient", "split", *LABELS]

# A well-formed training path: root, side, 8-digit patient, study, view.
TRAIN_PATH_PATTERN = r"^cxr-small/train/patient[0-9]{8}/study[0-9]+/view[0-9]+_(frontal|lateral)\.jpg\z"


def policy_split(
    manifest: DataFrame,
    implicit: float = DEFAULT_IMPLICIT,
    uncertain: float = DEFAULT_UNCERTAIN,
    seed: str = DEFAULT_SEED,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Default policy plus patient split, as one projection with no shuffle."""
    out = policies.apply_policy(manifest, implicit, uncertain)
    out = splits.with_group_key(out)
    out = splits.assign_split(out, "patient", seed, train_share)
    return out.select(*SPLIT_COLUMNS)


def label_policy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row under the default label policy with its patient and
    side; rows without a patient keep a NULL side."""
    return policy_split(read_table(spark, data_dir, "manifest", strict=True))


def write_policy_split(df: DataFrame, out_dir: str, fmt: str = "csv") -> None:
    """Write each side to its own folder (``split=train``, ``split=valid``),
    with a header for CSV. Every task writes its own files on both sides. Rows with a NULL side land in Spark's default
    partition folder instead of being dropped. A rerun replaces the output."""
    writer = df.write.mode("overwrite").partitionBy("split")
    if fmt == "csv":
        writer.option("header", True).csv(out_dir)
    else:
        writer.format(fmt).save(out_dir)


def run_label_policy_split(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = label_policy_split(spark, data_dir)
    write_policy_split(df, out_dir)
    return spark.read.csv(out_dir, header=True, schema=_split_csv_schema())


def _split_csv_schema():
    from pyspark.sql import types as T

    fields = [f for f in MANIFEST_SCHEMA.fields if f.name in MANIFEST_META]
    fields += [T.StructField("patient", T.StringType())]
    fields += [f for f in MANIFEST_SCHEMA.fields if f.name in LABELS]
    fields += [T.StructField("split", T.StringType())]
    return T.StructType(fields)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images, patients and mean target of each label per side.

    Two-level aggregation: per (side, patient) first, so the distinct patient
    count needs no separate distinct pass and a heavy patient is pre-summed
    map-side."""
    df = label_policy_split(spark, data_dir).where(F.col("split").isNotNull())
    per_patient = df.groupBy("split", "patient").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in LABELS]
    )
    per_side = per_patient.groupBy("split").agg(
        F.sum("_rows").alias("images"),
        F.count("patient").alias("patients"),
        *[F.sum(c).alias(c) for c in LABELS],
    )
    stacked = F.stack(F.lit(len(LABELS)), *[x for c in LABELS for x in (F.lit(c), F.col(c))])
    return per_side.select(
        "split", "images", "patients", stacked.alias("label", "_sum")
    ).select(
        "split",
        "label",
        "images",
        "patients",
        (F.col("_sum") / F.col("images")).alias("mean_target"),
    )


def group_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct patient with its hash bucket and side."""
    manifest = read_table(spark, data_dir, "manifest")
    return splits.group_split(splits.with_group_key(manifest.select("path")))


def patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images and distinct studies per patient."""
    m = read_table(spark, data_dir, "manifest").select(patient_of("path").alias("patient"), study_of("path").alias("study"))
    per_study = m.where(F.col("patient").isNotNull()).groupBy("patient", "study").agg(F.count(F.lit(1)).alias("_n"))
    return per_study.groupBy("patient").agg(
        F.sum("_n").alias("images"), F.count("study").alias("studies")
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative, uncertain, unmentioned and other cells per label, in
    one pass over the wide table (no row explosion)."""
    m = read_table(spark, data_dir, "manifest")
    aggs = []
    for c in LABELS:
        v = F.col(c)
        aggs += [
            F.count_if(v == 1.0).alias(f"{c}__pos"),
            F.count_if(v == 0.0).alias(f"{c}__neg"),
            F.count_if(v == -1.0).alias(f"{c}__unc"),
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v.isNotNull() & ~v.isin(1.0, 0.0, -1.0)).alias(f"{c}__other"),
        ]
    wide = m.agg(*aggs)
    stacked = F.stack(
        F.lit(len(LABELS)),
        *[
            x
            for c in LABELS
            for x in (F.lit(c), F.col(f"{c}__pos"), F.col(f"{c}__neg"), F.col(f"{c}__unc"), F.col(f"{c}__null"), F.col(f"{c}__other"))
        ],
    )
    return wide.select(stacked.alias("label", "positive", "negative", "uncertain", "unmentioned", "other"))


def validate(manifest: DataFrame) -> DataFrame:
    """Group identical rows and give each group the first rule it breaks:
    bad_path, bad_label, conflict (another group has the same path) or repeat.
    Returns every group with ``reason`` NULL for clean groups."""
    cols = manifest.columns
    # Grouping by every column treats NULL as equal to NULL; hashing on the path
    # first puts all groups of a path in one partition for the conflict count.
    groups = manifest.repartition("path").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    from pyspark.sql import Window

    per_path = F.count(F.lit(1)).over(Window.partitionBy("path"))
    bad_label = F.lit(False)
    for c in LABELS:
        bad_label = bad_label | (F.col(c).isNotNull() & ~F.col(c).isin(0.0, 1.0, -1.0))
    path_ok = F.coalesce(F.col("path").rlike(TRAIN_PATH_PATTERN), F.lit(False))
    reason = (
        F.when(~path_ok, "bad_path")
        .when(bad_label, "bad_label")
        .when(per_path > 1, "conflict")
        .when(F.col("copies") > 1, "repeat")
    )
    return groups.withColumn("reason", reason)


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: path, reason and copies of every offending group."""
    checked = validate(read_table(spark, data_dir, "manifest", strict=True))
    return checked.where(F.col("reason").isNotNull()).select("path", "reason", "copies")


def run_validate_manifest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write offending groups with all columns and the reason to
    ``quarantine``, and one copy of each clean row to ``clean``."""
    checked = validate(read_table(spark, data_dir, "manifest", strict=True)).persist()
    try:
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        checked.where(F.col("reason").isNull()).drop("reason", "copies").write.mode("overwrite").parquet(
            os.path.join(out_dir, "clean")
        )
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select("path", "reason", "copies")


def _long_targets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    manifest = policies.consistent_rows(read_table(spark, data_dir, "manifest"))
    names = F.array(*[F.lit(n) for n in LABELS])
    long = manifest.select(
        "path", F.inline(F.arrays_zip(names.alias("label"), policies.label_vector().alias("raw")))
    )
    fills = policies.run_label_fills(read_table(spark, data_dir, "training_runs"))
    return long, fills


def apply_run_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's target for every consistent manifest row and label.

    The per-run fill table has one row per (run, label), bounded by the run
    count times the vocabulary, so it is broadcast and joined on the label;
    the output is inherently rows x runs x labels."""
    long, fills = _long_targets(spark, data_dir)
    joined = long.join(fills, "label")
    target = policies.policy_target(F.col("raw"), F.col("fill_implicit"), F.col("fill_uncertain"))
    return joined.select("run_id", "path", "label", "raw", target.alias("target"))


def policy_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of hard zeros, hard ones and soft targets, and the mean target, per
    run and label. The manifest is first reduced to counts per (label, raw
    value), so the per-run work is independent of the manifest size."""
    long, fills = _long_targets(spark, data_dir)
    counts = long.groupBy("label", "raw").agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(fills, "label")
    t = policies.policy_target(F.col("raw"), F.col("fill_implicit"), F.col("fill_uncertain"))
    agg = joined.withColumn("_t", t).groupBy("run_id", "label").agg(
        F.sum("_n").alias("n"),
        F.sum(F.when(F.col("_t") == 0.0, F.col("_n")).otherwise(0)).alias("_zero"),
        F.sum(F.when(F.col("_t") == 1.0, F.col("_n")).otherwise(0)).alias("_one"),
        F.sum(F.col("_t") * F.col("_n")).alias("_sum"),
        F.sum(F.when(F.col("_t").isNotNull(), F.col("_n")).otherwise(0)).alias("_valued"),
    )
    return agg.select(
        "run_id",
        "label",
        "n",
        (F.col("_zero") / F.col("n")).alias("zero_share"),
        (F.col("_one") / F.col("n")).alias("one_share"),
        ((F.col("n") - F.col("_zero") - F.col("_one")) / F.col("n")).alias("soft_share"),
        F.try_divide(F.col("_sum"), F.col("_valued")).alias("mean_target"),
    )


def assign_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-side rows of the default split, shuffled per epoch 0..9 and cut
    into full batches of 64."""
    train = label_policy_split(spark, data_dir).where(F.col("split") == "train").select("path")
    return splits.assign_batches(train, epochs=range(10), batch_size=64).select("epoch", "path", "batch")


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of findings, how many manifest rows (repeats included)
    are positive for both, for each alone, and the lift: both * rows /
    (first * second), NULL when either never occurs. One aggregate over the
    wide table; the pairs come from the fixed vocabulary, not from the data."""
    m = read_table(spark, data_dir, "manifest")
    pairs = [(a, b) for i, a in enumerate(LABELS) for b in LABELS[i + 1 :]]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c) == 1.0).alias(f"{c}__pos") for c in LABELS]
    aggs += [F.count_if((F.col(a) == 1.0) & (F.col(b) == 1.0)).alias(f"{a}__{b}") for a, b in pairs]
    wide = m.agg(*aggs)
    stacked = F.stack(
        F.lit(len(pairs)),
        *[x for a, b in pairs for x in (F.lit(a), F.lit(b), F.col(f"{a}__{b}"), F.col(f"{a}__pos"), F.col(f"{b}__pos"))],
    )
    out = wide.select("_rows", stacked.alias("label_a", "label_b", "both", "a_positive", "b_positive"))
    lift = F.try_divide(F.col("both") * F.col("_rows"), (F.col("a_positive") * F.col("b_positive")).cast("double"))
    return out.select("label_a", "label_b", "both", "a_positive", "b_positive", lift.alias("lift"))
