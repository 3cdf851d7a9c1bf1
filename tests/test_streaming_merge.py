"""Streaming monitors over increments, restart from the checkpoint, and the
keyed score merge."""

import os

import pytest
from pyspark.sql import functions as F

from labelkit.plans import score_jobs
from labelkit.sources import merge
from labelkit.sources.tables import read_table


def _increments(spark, data_dir, folder, parts=4):
    """Write the score table as ``parts`` files with a replayed slice, so
    the stream sees repeated keys across increments."""
    s = read_table(spark, data_dir, "scores").withColumn("_p", F.abs(F.xxhash64("path", "run_id")) % parts)
    for p in range(parts):
        s.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"inc{p}"))
    # replay one increment later with later timestamps
    s.where(F.col("_p") == 0).drop("_p").withColumn("logged_at", F.col("logged_at") + F.expr("INTERVAL 1 HOUR")).coalesce(1).write.parquet(
        os.path.join(folder, "replay")
    )
    return [os.path.join(folder, f"inc{p}") for p in range(parts)] + [os.path.join(folder, "replay")]


def _stage(src_dirs, dest):
    """Expose increments to a stream by linking their files into ``dest``."""
    os.makedirs(dest, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(dest, f"{os.path.basename(d)}-{name}"))


def _key(values):
    return tuple((v is None, "" if v is None else v) for v in values)


def _rows(df, keys):
    return sorted(((tuple(r[k] for k in keys), r) for r in df.collect()), key=lambda t: _key(t[0]))


def _same(a, b, cols, tol=1e-9):
    assert len(a) == len(b)
    for (ka, ra), (kb, rb) in zip(a, b):
        assert ka == kb
        for c in cols:
            x, y = ra[c], rb[c]
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or x == pytest.approx(y, abs=tol), (ka, c)
            else:
                assert x == y, (ka, c)


def test_merge_is_idempotent_and_order_free(spark, sf0001, tmp_path):
    s = read_table(spark, sf0001, "scores")
    parts = [s.where(F.abs(F.xxhash64("path")) % 3 == i) for i in range(3)]
    a = merge.merge_all(spark, str(tmp_path / "a"), parts)
    # a rerun of the same increments changes nothing; another order gives the same table
    a2 = merge.merge_all(spark, str(tmp_path / "a"), parts)
    b = merge.merge_all(spark, str(tmp_path / "b"), list(reversed(parts)) + [parts[0]])
    key = ["run_id", "epoch", "split", "path"]
    def norm(df):
        # repr keeps NaN elements comparable
        return sorted((tuple(repr(v) for v in r) for r in df.collect()))

    ra = norm(a)
    assert ra == norm(a2) == norm(b)
    assert ra == norm(score_jobs.merge_scores(spark, sf0001))
