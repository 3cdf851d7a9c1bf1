"""Jobs without SQL against independent NumPy/pandas computations over the
same tables, and the laws the approximate jobs promise."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labelkit.plans import image_jobs, score_jobs
from labelkit.vocab import IMAGE_PREFIX, LABELS


def _h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def tables(sf001):
    return {t: pd.read_parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("manifest", "holdout", "images", "features")}


def _rgb(row):
    a = np.frombuffer(row["data"], np.uint8).reshape(row["height"], row["width"], row["nChannels"]).astype(np.float64)
    return np.repeat(a, 3, 2) if row["nChannels"] == 1 else a[:, :, 2::-1]


def _train_images(tables):
    im = tables["images"]
    im = im[(im.height > 0) & im.origin.str.startswith(IMAGE_PREFIX + "cxr-small/train/")]
    return im.drop_duplicates("origin")


def test_moments_and_statistics_from_bytes(spark, sf001, tables):
    im = _train_images(tables)
    means = np.array([_rgb(r).reshape(-1, 3).mean(0) for _, r in im.iterrows()])
    stds = np.array([_rgb(r).reshape(-1, 3).std(0) for _, r in im.iterrows()])
    pooled = np.concatenate([_rgb(r).reshape(-1, 3) for _, r in im.iterrows()])
    per = image_jobs.channel_statistics(spark, sf001).first()
    pool = image_jobs.pooled_channel_statistics(spark, sf001).first()
    legacy = image_jobs.legacy_channel_statistics(spark, sf001).first()
    for i, c in enumerate("RGB"):
        assert per[f"mean_{c}"] == pytest.approx(means[:, i].mean() / 255, rel=1e-12)
        assert per[f"std_{c}"] == pytest.approx(stds[:, i].mean() / 255, rel=1e-12)
        assert pool[f"mean_{c}"] == pytest.approx(pooled[:, i].mean() / 255, rel=1e-12)
        assert pool[f"std_{c}"] == pytest.approx(pooled[:, i].std() / 255, rel=1e-9)
        assert legacy[f"std_{c}"] == pytest.approx(per[f"std_{c}"] / len(im), rel=1e-12)
    moments = {(r["origin"], r["channel"]): r for r in image_jobs.image_moments(spark, sf001).collect()}
    for _, r in im.head(20).iterrows():
        px = _rgb(r).reshape(-1, 3)
        for i, c in enumerate("RGB"):
            m = moments[(r["origin"], c)]
            assert m["n"] == len(px) and m["mean"] == pytest.approx(px[:, i].mean()) and m["std"] == pytest.approx(px[:, i].std())
            assert 0 <= m["mean"] <= 255 and m["std"] <= 127.5


def test_approximate_statistics_within_two_percent(spark, sf001):
    exact = image_jobs.channel_statistics(spark, sf001).first().asDict()
    approx = image_jobs.approx_channel_statistics(spark, sf001).first().asDict()
    for k, v in exact.items():
        assert approx[k] == pytest.approx(v, rel=0.02)


def test_normalized_tensor_elements(spark, sf001, tables):
    stats = image_jobs.channel_statistics(spark, sf001).first()
    m = np.array([stats["mean_R"], stats["mean_G"], stats["mean_B"]])
    s = np.array([stats["std_R"], stats["std_G"], stats["std_B"]])
    im = _train_images(tables).set_index("origin")
    got = image_jobs.normalized_tensors(spark, sf001).limit(15).collect()
    assert got
    for r in got:
        rgb = _rgb(im.loc[r["origin"]])
        want = ((rgb.transpose(2, 0, 1) / 255 - m[:, None, None]) / s[:, None, None]).ravel().astype(np.float32)
        assert np.allclose(np.array(r["tensor"], dtype=np.float32), want, rtol=1e-6, atol=1e-6)


def test_flips_follow_hash(spark, sf001, tables):
    im = tables["images"]
    im = im[im.height > 0].drop_duplicates("origin").set_index("origin")
    rows = image_jobs.flip_images(spark, sf001).where(F.col("epoch").isin(0, 7)).collect()
    assert len(rows) == 2 * len(im)
    for r in rows[:40]:
        src = im.loc[r["origin"]]
        assert r["flipped"] == (_h(f"6250:{r['epoch']}:{r['origin']}") < 2**31)
        a = np.frombuffer(src["data"], np.uint8).reshape(src["height"], src["width"], src["nChannels"])
        want = a[:, ::-1, :] if r["flipped"] else a
        assert bytes(r["data"]) == np.ascontiguousarray(want).tobytes()


def test_approx_auc_and_counts_laws(spark, sf001):
    exact = {(r["run_id"], r["epoch"], r["split"], r["label"]): r for r in score_jobs.label_auc(spark, sf001).collect()}
    approx = score_jobs.approx_label_auc(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["run_id"], r["epoch"], r["split"], r["label"])]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert (r["auc"] is None) == (e["auc"] is None)
        if e["auc"] is not None:
            assert r["auc"] == pytest.approx(e["auc"], rel=0.01)
    s = pd.read_parquet(os.path.join(sf001, "scores.parquet"))
    s["patient"] = s.path.map(lambda p: p.split("/")[2] if len(p.split("/")) >= 3 else None)
    want = s.groupby(["run_id", "split"]).agg(patients=("patient", "nunique"), images=("path", "nunique"))
    for r in score_jobs.approx_patient_counts(spark, sf001).collect():
        w = want.loc[(r["run_id"], r["split"])]
        assert r["patients"] == pytest.approx(w["patients"], rel=0.02)
        assert r["images"] == pytest.approx(w["images"], rel=0.02)


def _samples(tables):
    m = tables["manifest"].drop_duplicates()
    m = m[~m.path.duplicated(keep=False)].copy()
    seg = m.path.str.split("/")
    m["patient"] = seg.map(lambda s: s[2] if len(s) >= 3 else None)
    m = m[m.patient.notna()].copy()
    m["split"] = m.patient.map(lambda p: "train" if _h(f"6250:{p}") / 2**32 < 0.75 else "valid")
    f = tables["features"]
    f = f[~f.embedding.map(lambda e: np.isnan(np.asarray(e, dtype=np.float64)).any())].drop_duplicates("path")
    j = m.merge(f, on="path").sort_values("path")
    X = np.hstack([np.stack(j.embedding.map(lambda e: np.asarray(e, dtype=np.float64))), np.ones((len(j), 1))])
    raw = j[list(LABELS)].to_numpy(dtype=np.float64)
    return j, X, raw


def _policy(raw, imp=0.0, unc=0.66):
    return np.where(np.isnan(raw), imp, np.where(raw == -1, unc, raw))


def _auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    if not len(pos) or not len(neg):
        return None
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def _bce(y, p):
    return -(y * np.maximum(np.log(p), -100) + (1 - y) * np.maximum(np.log(1 - p), -100))
