"""Writers for the workflow's text outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from labelkit.sources import files


def write_single_csv(spark: SparkSession, df: DataFrame, out_file: str, expect_rows: int | None = None) -> None:
    """Write ``df`` as one CSV file with a header at ``out_file``.

    Meant for bounded reports (one run's test predictions): the rows pass
    through one writer task. With ``expect_rows``, the job fails when ``df`` has
    another number of rows; nothing is left at ``out_file`` then."""
    if expect_rows is not None and (rows := df.count()) != expect_rows:
        raise ValueError(f"{rows} probabilities for {expect_rows} ids")
    tmp = f"{out_file}.parts-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.option("header", True).csv(tmp)
    parts = [n for n in files.list_names(spark, tmp) if n.startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {tmp}")
    files.rename(spark, os.path.join(tmp, parts[0]), out_file)

