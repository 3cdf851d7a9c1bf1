"""Declared schemas of the workflow's tables and readers that use them.

Reading with a declared schema skips inference (an extra scan) and keeps label
columns DOUBLE even when a file holds only blanks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from labelkit.vocab import LABELS

_label_fields = [T.StructField(name, T.DoubleType()) for name in LABELS]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("frontal_lateral", T.StringType()),
        T.StructField("ap_pa", T.StringType()),
        *_label_fields,
    ]
)

IMAGES_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

OVERRIDE_TYPE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("implicit_fill", T.DoubleType()),
        T.StructField("uncertain_fill", T.DoubleType()),
    ]
)

TRAINING_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("architecture", T.StringType()),
        T.StructField("pretrained", T.BooleanType()),
        T.StructField("implicit_fill", T.DoubleType()),
        T.StructField("uncertain_fill", T.DoubleType()),
        T.StructField("label_overrides", T.ArrayType(OVERRIDE_TYPE)),
        T.StructField("split_seed", T.LongType()),
        T.StructField("valid_fraction", T.DoubleType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("weight_decay", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

HEAD_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

SCHEMAS = {
    "manifest": MANIFEST_SCHEMA,
    "holdout": MANIFEST_SCHEMA,
    "images": IMAGES_SCHEMA,
    "features": FEATURES_SCHEMA,
    "scores": SCORES_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "head_weights": HEAD_WEIGHTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a folder or a single file)."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, expected: T.StructType) -> None:
    """Fail when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name!r}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read a Parquet table with its declared schema.

    With ``strict``, the file's own schema is compared with the declared one
    first, so a missing or retyped column fails the job instead of reading as
    NULL."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest CSV with a header. Blank cells become NULL; labels stay
    DOUBLE because the schema is declared rather than inferred."""
    return spark.read.csv(path, header=True, schema=MANIFEST_SCHEMA, mode="FAILFAST")


def read_channel_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read the one-line channel statistics file: six comma-separated numbers,
    no header, in the order mean R, G, B then std R, G, B."""
    schema = T.StructType(
        [T.StructField(n, T.DoubleType()) for n in ("mean_R", "mean_G", "mean_B", "std_R", "std_G", "std_B")]
    )
    return spark.read.csv(path, schema=schema, ignoreLeadingWhiteSpace=True, mode="FAILFAST")


def read_images(spark: SparkSession, path: str, drop_invalid: bool = True, root: str | None = None) -> DataFrame:
    """Decode every image file under ``path`` (a folder or glob) with Spark's
    image source, flattened to origin, height, width, nChannels, mode, data.
    Without ``drop_invalid`` an undecodable file is a row with height -1.
    With ``root``, origins are made relative to it (the source reports
    ``file:///...`` URIs)."""
    from pyspark.sql import functions as F

    df = spark.read.format("image").option("dropInvalid", drop_invalid).load(path).select("image.*")
    if root is not None:
        from labelkit.functions.paths import strip_prefix

        df = df.withColumn("origin", strip_prefix("origin", root))
    return df
