"""Label policies, patient splits, batches and thresholds on small rows."""

import pytest
from pyspark.sql import functions as F

from labelkit.operators import classification as cls
from labelkit.operators import policies
from labelkit.plans import manifest_jobs, score_jobs
from labelkit.sources.tables import MANIFEST_SCHEMA
from labelkit.vocab import LABELS


def _manifest(spark, rows):
    full = []
    for path, age, labels in rows:
        vals = list(labels) + [None] * (len(LABELS) - len(labels))
        full.append((path, "Male", age, "Frontal", "AP", *vals))
    return spark.createDataFrame(full, MANIFEST_SCHEMA)


def test_policy_values(spark):
    df = _manifest(spark, [("cxr-small/train/patient00000001/study1/view1_frontal.jpg", None, [None, -1.0, 0.0, 1.0])])
    r = policies.apply_policy(df, 0.33, 0.66).first()
    assert [r[c] for c in LABELS[:4]] == [0.33, 0.66, 0.0, 1.0]
    assert r["age"] is None  # only labels are filled


def test_per_label_override(spark):
    df = _manifest(spark, [("a/b/c", 1, [None, -1.0])])
    r = policies.apply_policy(df, 0.0, 0.66, per_label={LABELS[1]: (0.0, 1.0)}).first()
    assert r[LABELS[0]] == 0.0 and r[LABELS[1]] == 1.0


def test_short_path_keeps_null_side(spark):
    df = _manifest(spark, [("a/b", 1, []), ("cxr-small/train/patient00000001/s/v.jpg", 1, [])])
    out = {r["path"]: r for r in manifest_jobs.policy_split(df).collect()}
    assert out["a/b"]["patient"] is None and out["a/b"]["split"] is None
    assert out["cxr-small/train/patient00000001/s/v.jpg"]["patient"] == "patient00000001"


def test_known_hash_bucket(spark):
    df = spark.createDataFrame([("patient00001",)], "patient string")
    from labelkit.functions.hashing import seeded_hash

    assert df.select(seeded_hash("6250", F.col("patient"))).first()[0] == 3272531879


def test_split_independent_of_partitioning(spark):
    rows = [(f"cxr-small/train/patient{i:08d}/study1/view1_frontal.jpg", 30, [1.0]) for i in range(300)]
    df = _manifest(spark, rows)
    a = sorted(manifest_jobs.policy_split(df.repartition(2)).select("path", "split").collect())
    b = sorted(manifest_jobs.policy_split(df.repartition(7)).select("path", "split").collect())
    assert a == b
    sides = {r["split"] for r in a}
    assert sides == {"train", "valid"}


def test_no_patient_on_both_sides(spark):
    rows = [(f"cxr-small/train/patient{i % 40:08d}/study{i}/view1_frontal.jpg", 30, []) for i in range(400)]
    out = manifest_jobs.policy_split(_manifest(spark, rows))
    assert out.groupBy("patient").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_threshold_half_predicts_zero(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,)], "s double")
    assert [r[0] for r in df.select(cls.predicted(F.col("s"))).collect()] == [0, 1]


def test_f1_and_confusion_without_positives(spark):
    cells = spark.createDataFrame([("l", 0.0, 0.1), ("l", 0.0, 0.2)], "label string, y double, score double")
    counts = cls.confusion_counts(cells, ["label"])
    f1 = counts.select(cls.f1_score(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1")).first()["f1"]
    assert f1 == 0.0
    cm = cls.confusion_long(counts, ["label"]).collect()
    assert len(cm) == 4
    assert {(r["actual"], r["predicted"]): r["rate"] for r in cm} == {(0, 0): 1.0, (0, 1): 0.0, (1, 0): 0.0, (1, 1): 0.0}


def test_best_so_far_and_best_epoch(spark):
    v = spark.createDataFrame([(1, 0, 0.6), (1, 1, 0.7), (1, 2, 0.7), (1, 3, 0.65), (2, 0, None), (2, 1, -0.1)], "run_id long, epoch int, auc double")
    flags = {(r["run_id"], r["epoch"]): r["is_best"] for r in score_jobs.best_so_far(v).collect()}
    assert flags == {(1, 0): True, (1, 1): True, (1, 2): False, (1, 3): False, (2, 0): False, (2, 1): False}
    best = {r["run_id"]: (r["epoch"], r["auc"]) for r in score_jobs.best_of(v).collect()}
    assert best == {1: (1, 0.7), 2: (1, -0.1)}


def test_consistent_rows_drop_conflicts(spark):
    df = _manifest(spark, [("x", 1, [1.0]), ("x", 1, [1.0]), ("y", 1, [1.0]), ("y", 1, [0.0]), ("z", None, [])])
    assert sorted(r["path"] for r in policies.consistent_rows(df).collect()) == ["x", "z"]


def test_validate_reasons(spark):
    good = "cxr-small/train/patient00000001/study1/view1_frontal.jpg"
    other = "cxr-small/train/patient00000002/study1/view2_lateral.jpg"
    df = _manifest(
        spark,
        [
            (good, 1, [1.0]),
            (good, 1, [1.0]),  # exact repeat
            (other, 1, [2.0]),  # bad label value
            ("train/patient00000003/study1/view1_frontal.jpg", 1, []),  # cut short
            ("cxr-small/train/patient00000004/study1/view1_frontal.jpg", 1, [1.0]),
            ("cxr-small/train/patient00000004/study1/view1_frontal.jpg", 1, [0.0]),  # conflict
        ],
    )
    out = sorted((r["path"], r["reason"], r["copies"]) for r in manifest_jobs.validate(df).where("reason is not null").collect())
    assert out == [
        ("cxr-small/train/patient00000001/study1/view1_frontal.jpg", "repeat", 2),
        ("cxr-small/train/patient00000002/study1/view2_lateral.jpg", "bad_label", 1),
        ("cxr-small/train/patient00000004/study1/view1_frontal.jpg", "conflict", 1),
        ("cxr-small/train/patient00000004/study1/view1_frontal.jpg", "conflict", 1),
        ("train/patient00000003/study1/view1_frontal.jpg", "bad_path", 1),
    ]


def test_run_fill_overrides_last_wins(spark):
    runs = spark.createDataFrame(
        [(1, 0.0, 0.66, [(LABELS[2], 0.1, 0.2), (LABELS[2], 0.3, 0.4)]), (2, 0.33, 1.0, None)],
        "run_id long, implicit_fill double, uncertain_fill double, label_overrides array<struct<label string, implicit_fill double, uncertain_fill double>>",
    )
    f = {r["run_id"]: r for r in policies.run_fills(runs).collect()}
    assert f[1]["fill_implicit"][2] == 0.3 and f[1]["fill_uncertain"][2] == 0.4
    assert f[1]["fill_implicit"][0] == 0.0 and f[2]["fill_uncertain"][5] == 1.0


def test_strict_nonfinite_fails(spark, sf001):
    ok = score_jobs.nonfinite_scores(spark, sf001)
    assert ok.where(~F.col("finite")).count() > 0  # the diverged run
    with pytest.raises(Exception, match="non-finite scores"):
        score_jobs.nonfinite_scores(spark, sf001, strict=True).collect()
