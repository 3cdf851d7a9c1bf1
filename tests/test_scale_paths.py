"""Cases that small tables do not reach by themselves: steps that overshoot, crops inside an
image, several blocks of heads, increments out of order."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.functions import pixels
from labelkit.operators import auc, images, neighbours, scores
from labelkit.sources import merge
from labelkit.sources.tables import SCORES_SCHEMA


def test_crop_inside_resize_equals_crop_first():
    img = np.random.default_rng(1).integers(0, 256, (40, 30, 3), dtype=np.uint8)
    inside = pixels.resize(img, 24, 24, (5, 7, 20, 16))
    assert (inside == pixels.resize(img[5:25, 7:23].copy(), 24, 24)).all()


def test_logit_auc_equals_pair_counting(spark):
    rng = np.random.default_rng(5)
    z, y = np.round(rng.normal(0, 40, 400), 1), (rng.random(400) < 0.4).astype(float)
    df = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(y, z)], "g int, y double, score double")
    c = auc.auc_counts(df, ["g"], logit=True).first()
    p, n = z[y == 1], z[y == 0]
    assert c["U2"] == (2 * (p[:, None] > n) + (p[:, None] == n)).sum()


def test_unique_images_keeps_one_row_per_origin(spark):
    df = spark.createDataFrame([("a", b"1"), ("b", b"2"), ("a", b"1"), ("c", b"3")], "origin string, data binary")
    assert sorted(r["origin"] for r in images.unique_images(df).collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("order", [(0, 1, 2), (0, 2, 1), (2, 1, 0)])
def test_increments_merge_in_any_order(spark, tmp_path, order):
    at = lambda minute: f"timestamp'2026-02-02 00:0{minute}:00'"
    row = lambda path, minute, score: spark.sql(
        f"select 1L run_id, 0 epoch, 'valid' split, 1L batch_id, '{path}' path, array({score}D) scores, {at(minute)} logged_at"
    ).to(SCORES_SCHEMA)
    parts = [row("a", 3, 0.3), row("a", 1, 0.1), row("b", 2, 0.2)]
    for number in order:
        merged = merge.merge_increment(spark, str(tmp_path / "t"), parts[number], number)
    assert sorted((r["path"], r["scores"]) for r in merged.collect()) == [("a", [0.1]), ("b", [0.2])]


def test_batch_metrics_from_whole_rows_equal_those_from_cells(spark, capsys):
    rng = np.random.default_rng(3)
    pick = lambda values: [values[i] for i in rng.integers(0, len(values), 3)]
    made = [(int(i % 4), None if i % 4 == 3 else 1, pick([0.0, 1.0, 0.66, None]), pick([0.0, 0.2, 0.5, 1.0, None, float("nan")])) for i in range(60)]
    rows = spark.createDataFrame(made + [(9, 1, [0.0] * 3, [None] * 3)], "batch int, epoch int, y array<double>, scores array<double>")
    keys, labels = ["batch", "epoch"], ["a", "b", "c"]
    cells = scores.finite_cells(scores.to_cells(rows, labels, keep=keys))
    want = {tuple(r) for r in auc.padded_auc(cells, [*keys, "label"]).collect()}
    found = auc.batch_metrics(rows, keys, labels)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {(r["batch"], r["epoch"], r["label"], r["n"], r["auc"]) for r in found.collect()} == want


def test_equal_neighbours_are_cut_to_the_first_by_name(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS", 7)
    rows = spark.createDataFrame([(f"r{i:03}", [1.0, float(i % 2)]) for i in range(100)], "path string, x array<double>")
    got = neighbours.nearest(rows.where("path = 'r000'"), rows, k=3).orderBy("rank").collect()
    assert [r["neighbour"] for r in got] == ["r002", "r004", "r006"]


def test_cells_with_few_ties_are_shuffled_once(spark):
    rng = np.random.default_rng(8)
    rows = [(None if g == 2 else int(g), float(y), float(s)) for g, y, s in zip(rng.integers(0, 3, 600), rng.integers(0, 2, 600), rng.integers(0, 90, 600) / 90)]
    cells = spark.createDataFrame(rows, "g int, y double, score double")
    plain, once = (auc.auc_counts(cells, ["g"], cell_sums={"n": F.lit(1)}, few_ties=few) for few in (False, True))
    assert sorted(plain.collect(), key=str) == sorted(once.collect(), key=str)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") for df in (plain, once)]
    assert shuffles[1] == shuffles[0] - 1
