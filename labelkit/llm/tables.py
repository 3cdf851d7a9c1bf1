"""Readers shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labelkit.session import checkpoint_root


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table by name. The path goes to Spark as it is, so any store works."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def replace_columns(df: DataFrame, row: str, **new) -> DataFrame:
    """The columns packed in the struct ``row`` followed by ``new``; a new column
    takes the place of an old one of the same name, whatever its case."""
    taken = {name.lower() for name in new}
    kept = [df[row][f.name].alias(f.name) for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*kept, *(c.alias(name) for name, c in new.items()))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back, which
    cuts its lineage: later steps don't depend on the executors that made it."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
