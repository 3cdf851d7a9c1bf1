"""Fill values, weight decay, neighbours and image screening against plain recomputations."""

import os

import numpy as np
import pandas as pd
import pytest
from labelkit.operators import isotonic
from labelkit.operators.medians import exact_median
from labelkit.operators.neighbours import nearest
from labelkit.plans import image_jobs, run_jobs
from labelkit.vocab import LABELS


def isotonic_by_definition(score, y):
    """f(s) is the largest, over starts up to s, of the smallest mean from there to an end beyond s."""
    levels = np.unique(score)
    hits = np.array([y[score == s].sum() for s in levels])
    n = np.array([(score == s).sum() for s in levels])
    mean = lambda a, b: hits[a : b + 1].sum() / n[a : b + 1].sum()
    return levels, np.array([max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1)) for i in range(len(levels))])


def filled(cells):
    """Calibrated values of the unsure cells of one run and label."""
    sure = cells[cells.y.isin([0.0, 1.0])]
    if sure.y.nunique() < 2:
        return None
    levels, f = isotonic_by_definition(sure.score.to_numpy(), sure.y.to_numpy())
    unsure = cells[cells.y.isna() | (cells.y == -1.0)]
    at = np.maximum(np.searchsorted(levels, unsure.score.to_numpy(), "right") - 1, 0)
    return unsure.assign(value=f[at])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_values_equal_the_definition(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    cells = run_jobs.best_valid_cells(spark, folder).toPandas()
    parts = [p for _, g in cells.groupby(["run_id", "label"]) if (p := filled(g)) is not None]
    want = pd.concat(parts)
    got = {r["label"]: r for r in run_jobs.estimate_fill_values(spark, folder).collect()}
    assert set(got) == set(LABELS) and len(want)
    for label in LABELS:
        own = want[want.label == label]
        for kind, fill, rows in (("uncertain", "uncertain_fill", own[own.y == -1.0]), ("unmentioned", "implicit_fill", own[own.y.isna()])):
            assert got[label][kind] == len(rows)
            assert got[label][fill] == (pytest.approx(rows.value.mean(), abs=1e-9) if len(rows) else None)


def test_calibration_across_ranges_of_scores(spark):
    rng = np.random.default_rng(5)
    score = np.round(rng.random(400), 2)
    y = (rng.random(400) < score**2).astype(float)
    rows = [("a", float(s), float(v)) for s, v in zip(score, y)] + [("b", 0.5, 1.0)]
    cells = spark.createDataFrame(rows, "k string, score double, y double")
    steps = isotonic.calibration_steps(cells, ["k"])
    asked = spark.createDataFrame([("a", float(s)) for s in np.linspace(-0.2, 1.2, 57)] + [("b", 0.4)], "k string, score double")
    got = sorted((r["score"], r["value"]) for r in isotonic.calibrated(asked, steps, ["k"]).collect())
    levels, f = isotonic_by_definition(score, y)
    want = [(s, f[max(np.searchsorted(levels, s, "right") - 1, 0)]) for s in np.linspace(-0.2, 1.2, 57)]
    assert np.allclose(got, want)


def test_neighbours_tie_by_name_and_leave_out_the_query(spark):
    rows = [("b", [2.0, 0.0]), ("a", [5.0, 0.0]), ("q", [1.0, 0.0]), ("c", [0.0, 1.0]), ("d", [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "path string, x array<double>")
    found = nearest(table.where("path in ('q', 'c')"), table, k=3, block=1).orderBy("path", "rank").collect()
    assert [tuple(r) for r in found] == [("c", 1, "a", 0.0), ("c", 2, "b", 0.0), ("c", 3, "d", 0.0), ("q", 1, "a", 1.0), ("q", 2, "b", 1.0), ("q", 3, "c", 0.0)]
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0


def test_median(spark):
    for values in ([3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 250.0], [7.5] * 9 + [0.1, None]):
        frame = spark.createDataFrame([(v,) for v in values], "v double")
        assert exact_median(frame, "v", 0.5) == np.median([v for v in values if v is not None])
    assert exact_median(frame.limit(0), "v", 0.5) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_screened_images_equal_numpy(spark, data_root, folder, tmp_path):
    folder = os.path.join(data_root, folder)
    images = pd.read_parquet(os.path.join(folder, "images.parquet"))
    images = images[images.height > 0].drop_duplicates("origin").set_index("origin")
    values = images.data.map(lambda d: np.frombuffer(d, np.uint8).astype(float))
    want = pd.DataFrame({"brightness": values.map(np.mean), "contrast": values.map(np.std)})
    off = (want - want.median()) / (want - want.median()).abs().median()
    got = image_jobs.screen_images(spark, folder).toPandas().set_index("origin").loc[want.index]
    assert len(got) == len(want)
    assert np.allclose(got[["brightness", "contrast"]], want) and np.allclose(got[["brightness_off", "contrast_off"]], off)
    assert (got.unusual == (off.abs() > 5).any(axis=1)).all()
    written = image_jobs.run_screen_images(spark, folder, str(tmp_path / "quarantine"))
    assert {r["origin"] for r in written.collect()} == set(got.index[got.unusual])
