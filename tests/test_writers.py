"""Jobs that write outputs: files land where asked and read back equal."""

import csv
import os

import pytest

from labelkit.operators.scores import to_cells
from labelkit.plans import image_jobs, manifest_jobs, score_jobs
from labelkit.sources.tables import read_channel_stats
from labelkit.sources.writers import write_single_csv


def test_policy_split_folders(spark, sf001, tmp_path):
    out = str(tmp_path / "split")
    back = manifest_jobs.run_label_policy_split(spark, sf001, out)
    sides = sorted(n for n in os.listdir(out) if n.startswith("split="))
    assert "split=train" in sides and "split=valid" in sides
    # rows without a patient are kept in their own folder, not dropped
    n = back.count()
    assert n == manifest_jobs.label_policy_split(spark, sf001).count()
    # a rerun replaces the output rather than adding to it
    assert manifest_jobs.run_label_policy_split(spark, sf001, out).count() == n


def test_quarantine_and_clean(spark, sf001, tmp_path):
    report = manifest_jobs.run_validate_manifest(spark, sf001, str(tmp_path / "v"))
    clean = spark.read.parquet(str(tmp_path / "v" / "clean"))
    quarantined = spark.read.parquet(str(tmp_path / "v" / "quarantine"))
    assert report.count() == quarantined.count()
    assert clean.count() + quarantined.count() == manifest_jobs.validate(spark.read.parquet(os.path.join(sf001, "manifest.parquet"))).count()


def test_channel_stats_line_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "stats")
    info = image_jobs.run_channel_statistics(spark, sf001, out)
    assert info["skipped_undecodable"] >= 0
    back = read_channel_stats(spark, out).first()
    want = image_jobs.channel_statistics(spark, sf001).first()
    for c in want.asDict():
        assert abs(back[c] - want[c]) < 1e-12


def test_export_single_file(spark, sf001, tmp_path):
    out = str(tmp_path / "pred.csv")
    df = score_jobs.run_export_predictions(spark, sf001, out)
    with open(out) as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["SUBJECT_ID", "MORTALITY"]
    assert len(rows) - 1 == df.count()


def test_test_report_and_missing_targets(spark, sf001, tmp_path):
    report = score_jobs.run_evaluate_test_set(spark, sf001, str(tmp_path / "t"))
    assert report.count() == score_jobs.evaluate_test_set(spark, sf001).count()
    assert os.path.exists(tmp_path / "t" / "missing_targets" / "_SUCCESS")


def test_export_fails_when_numbers_differ(spark, tmp_path):
    out = tmp_path / "pred.csv"
    with pytest.raises(ValueError, match="3 probabilities for 4 ids"):
        write_single_csv(spark, spark.range(3), str(out), expect_rows=4)
    assert not out.exists()


def test_longer_score_vectors_are_reported(spark):
    """Invented rows: a short, a missing and a long vector."""
    rows = spark.createDataFrame([("a", [1.0], [0.5]), ("b", None, None), ("c", [1.0, 0.0, 1.0], [0.1, 0.2, 0.3])], "path string, y array<double>, scores array<double>")
    got = to_cells(rows.where("path < 'c'"), labels=("x", "z"), keep=["path"]).collect()
    assert {tuple(r) for r in got} == {("a", "x", 1.0, 0.5), ("a", "z", None, None), ("b", "x", None, None), ("b", "z", None, None)}
    with pytest.raises(Exception, match="has 3 values for 2 labels"):
        to_cells(rows, labels=("x", "z"), keep=["path"]).collect()
