"""Image moments, channel statistics and transforms on small built images."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelkit.functions import pixels
from labelkit.operators import images as im
from labelkit.plans import image_jobs
from labelkit.vocab import IMAGE_PREFIX, LABELS

GREY = bytes([0, 64, 128, 255])  # 2 x 2 grey image
COLOUR = bytes([30, 20, 10, 60, 50, 40])  # two RGB pixels (10,20,30), (40,50,60) stored BGR


def _images(spark, extra=()):
    rows = [
        (IMAGE_PREFIX + "cxr-small/train/p1/s1/grey.jpg", 2, 2, 1, 0, GREY),
        (IMAGE_PREFIX + "cxr-small/train/p2/s1/colour.jpg", 1, 2, 3, 16, COLOUR),
        # a copy of the grey image and an undecodable file
        (IMAGE_PREFIX + "cxr-small/train/p1/s1/grey.jpg", 2, 2, 1, 0, GREY),
        (IMAGE_PREFIX + "cxr-small/train/p3/s1/broken.jpg", -1, -1, -1, -1, b""),
        *extra,
    ]
    return spark.createDataFrame(rows, "origin string, height int, width int, nChannels int, mode int, data binary")


def _stats(spark, mode):
    return im.channel_statistics(im.image_moments(_images(spark)), mode).first().asDict()


def test_grey_moments(spark):
    m = {r["channel"]: r for r in im.image_moments(_images(spark)).collect() if "grey" in r["origin"]}
    assert set(m) == {"R", "G", "B"}
    assert m["R"]["mean"] == pytest.approx(111.75)
    assert m["G"]["std"] == pytest.approx(94.277184, abs=1e-6)
    assert m["B"]["n"] == 4


@pytest.mark.parametrize(
    "mode,means,stds",
    [
        ("per_image", (0.268137, 0.287745, 0.307353), (0.214269,) * 3),
        ("legacy", (0.268137, 0.287745, 0.307353), (0.107134,) * 3),
        ("pooled", (0.324837, 0.337908, 0.350980), (0.343508, 0.335276, 0.327881)),
    ],
)
def test_channel_statistics_goldens(spark, mode, means, stds):
    s = _stats(spark, mode)
    for c, v in zip("RGB", means):
        assert s[f"mean_{c}"] == pytest.approx(v, abs=1e-6)
    for c, v in zip("RGB", stds):
        assert s[f"std_{c}"] == pytest.approx(v, abs=1e-6)


def test_stats_line_format(spark):
    line = im.stats_line(im.channel_statistics(im.image_moments(_images(spark)))).first()["value"]
    parts = line.split(", ")
    assert len(parts) == 6 and all(float(p) >= 0 for p in parts)


def test_flip_twice_restores():
    rng = np.random.default_rng(3)
    for ch in (1, 3):
        data = rng.integers(0, 256, 5 * 7 * ch).astype(np.uint8).tobytes()
        once = pixels.flip_lr(data, 5, 7, ch)
        assert once != data
        assert pixels.flip_lr(once, 5, 7, ch) == data


def test_flip_images_by_hash(spark):
    out = im.flip_images(_images(spark), epochs=range(4)).collect()
    # two decodable images (the copy collapses), four epochs each
    assert len(out) == 8
    for r in out:
        if "colour" in r["origin"]:
            want = bytes([60, 50, 40, 30, 20, 10]) if r["flipped"] else COLOUR
            assert r["data"] == want


def test_tensor_layout(spark):
    t = im.to_tensors(im.decodable(_images(spark)).dropDuplicates(["origin"]), (0.0, 0.0, 0.0), (1.0, 1.0, 1.0)).collect()
    colour = next(r for r in t if "colour" in r["origin"])
    # channel first: R of both pixels, then G, then B
    expect = np.array([10, 40, 20, 50, 30, 60], dtype=np.float32) / 255
    assert np.allclose(colour["tensor"], expect)


def test_resize_identity_and_constant():
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, (6, 9, 3)).astype(np.uint8)
    assert np.array_equal(pixels.resize(img, 6, 9), img)
    flat = np.full((7, 5, 3), 77, dtype=np.uint8)
    assert np.all(pixels.resize(flat, 224, 224) == 77)
    assert np.all(pixels.resize(flat, 3, 2) == 77)


def test_crop_box_bounds():
    rng = np.random.default_rng(9)
    for _ in range(200):
        top, left, h, w = pixels.crop_box(40, 30, rng)
        assert 0 <= top and top + h <= 40 and 0 <= left and left + w <= 30
        assert h * w >= 0.8 * 40 * 30


def test_augment_repeats_for_seed(spark):
    a = im.augment_images(_images(spark), (0.5,) * 3, (0.2,) * 3, epochs=[0, 1], size=8).orderBy("origin", "epoch").collect()
    b = im.augment_images(_images(spark), (0.5,) * 3, (0.2,) * 3, epochs=[0, 1], size=8).orderBy("origin", "epoch").collect()
    assert [r["tensor"] for r in a] == [r["tensor"] for r in b]
    assert all(im.unpack_tensor(r["tensor"]).size == 3 * 8 * 8 for r in a)


def test_augmenting_spreads_the_images_of_one_file(spark, tmp_path, monkeypatch):
    flat = [(f"{IMAGE_PREFIX}cxr-small/train/p{i}/s1/flat.jpg", 1, 1, 1, 0, bytes([i])) for i in range(40)]
    _images(spark, flat).coalesce(1).write.parquet(str(tmp_path / "images"))
    monkeypatch.setattr(im, "TASK_IMAGES", 10)
    out = im.augment_images(spark.read.parquet(str(tmp_path / "images")), (0,) * 3, (1,) * 3, epochs=[0, 1, 2], size=4)
    tasks = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 42 * 3


def test_augment_without_draws_equals_preprocess(spark):
    """An epoch whose hashes pick neither flip nor jitter/crop gives exactly
    the evaluation tensor."""
    mean, std = (0.5, 0.4, 0.3), (0.2, 0.25, 0.3)
    aug = im.augment_images(_images(spark), mean, std, epochs=range(12), size=8)
    flags = im.with_flip_flags(im.unique_images(im.decodable(_images(spark))), range(12))
    from labelkit.functions.hashing import seeded_hash
    from pyspark.sql import functions as F

    plain = flags.where(~F.col("flipped") & (seeded_hash("6250", F.col("epoch"), F.lit("apply"), F.col("origin")) >= F.lit(2**31)))
    keys = {(r["origin"], r["epoch"]) for r in plain.select("origin", "epoch").collect()}
    assert keys, "no epoch without augmentation among the draws"
    pre = {r["origin"]: np.array(r["tensor"], dtype=np.float32) for r in im.preprocess_images(_images(spark), mean, std, size=8).collect()}
    for r in aug.collect():
        if (r["origin"], r["epoch"]) in keys:
            assert np.array_equal(im.unpack_tensor(r["tensor"]), pre[r["origin"]])


def test_one_step_works_in_every_chain(spark, tmp_path):
    """The same function of pixels serves the data set, the evaluation and the training chain."""
    step = pixels.stretch_contrast
    images = im.decodable(_images(spark))
    even = im.preprocess_images(images, (0, 0, 0), (1, 1, 1), size=4, transform=step).collect()
    assert {(min(r["tensor"]), max(r["tensor"])) for r in even} == {(0.0, 1.0)}
    trained = im.augment_images(images, (0, 0, 0), (1, 1, 1), epochs=[0, 1], size=4, transform=step).collect()
    assert len(trained) == 4
    for r in trained:
        values = im.unpack_tensor(r["tensor"])
        assert values.min() == 0 and values.max() == 1


def test_labelled_tensors_pair_images_with_targets(spark, tmp_path):
    """Rows are made up: a repeated one, a listed image without a file, one that cannot be decoded and
    a path without a patient."""
    meta = {"sex": "Male", "age": 50, "frontal_lateral": "Frontal", "ap_pa": "AP"}
    paths = ["p1/s1/grey.jpg", "p1/s1/grey.jpg", "p2/s1/colour.jpg", "p3/s1/broken.jpg", "p4/s1/none.jpg"]
    rows = [{"path": f"cxr-small/train/{p}", **meta, "no_finding": 1.0, "edema": -1.0} for p in paths] + [{"path": "short", **meta}]
    schema = "path string, sex string, age int, frontal_lateral string, ap_pa string, " + ", ".join(f"{n} double" for n in LABELS)
    data = tmp_path / "data"
    spark.createDataFrame([tuple(r.get(f.split()[0]) for f in schema.split(", ")) for r in rows], schema).write.parquet(str(data / "manifest.parquet"))
    flat = (IMAGE_PREFIX + "cxr-small/train/p5/s1/flat.jpg", 1, 1, 1, 0, bytes([7]))
    _images(spark, [flat]).write.parquet(str(data / "images.parquet"))
    got = image_jobs.run_labelled_tensors(spark, str(data), str(tmp_path / "out")).collect()
    assert sorted((r["path"][16:], r["height"], r["width"]) for r in got) == [("p1/s1/grey.jpg", 2, 2)] * 2 + [("p2/s1/colour.jpg", 1, 2)]
    for r in got:
        assert r["labels"] == pytest.approx([{"no_finding": 1.0, "edema": 0.66}.get(n, 0.0) for n in LABELS])
        grey, colour = [v / 255 for v in GREY] * 3, [0, 0.6, 0.2, 0.8, 0.4, 1]
        assert r["tensor"] == pytest.approx(grey if "grey" in r["path"] else colour)
    missing = spark.read.parquet(str(tmp_path / "out" / "missing_images")).collect()
    assert sorted(r["path"][16:] for r in missing) == ["p3/s1/broken.jpg", "p4/s1/none.jpg"]
    doubled = image_jobs.labelled_tensors(spark, str(data), transform=lambda rgb: rgb / 127.5)
    assert max(max(r["tensor"]) for r in doubled.collect()) == 2.0
    assert pixels.stretch_contrast(np.full((1, 1, 3), 7, np.uint8)).max() == 0


def test_packed_tensors_are_small_and_lossless():
    ramp = np.add.outer(np.arange(64), np.arange(64)).astype(np.uint8)
    smooth = pixels.to_tensor(np.stack([ramp, ramp // 2, 255 - ramp], axis=2), (0.5, 0.4, 0.3), (0.2, 0.3, 0.4))
    packed = pixels.pack_tensor(smooth, 64, 64)
    assert np.array_equal(pixels.unpack_tensor(packed), smooth) and len(packed) < smooth.nbytes / 8
    free = np.random.default_rng(1).normal(size=3 * 20 * 30).astype(np.float32)
    free[:3] = np.nan, -0.0, np.inf
    assert pixels.unpack_tensor(pixels.pack_tensor(free, 20, 30)).tobytes() == free.tobytes()


def test_image_tensors_are_packed_like_any_tensor():
    rng = np.random.default_rng(4)
    colour = rng.integers(40, 200, (9, 7, 3)).astype(np.uint8)
    for rgb in (colour, np.repeat(colour[:, :, :1], 3, axis=2), colour / 255):
        for std in ((0.2, 0.3, 0.4), (0.2, -0.3, 1e9)):
            tensor = pixels.to_tensor(rgb, (0.5, 0.4, 0.3), std)
            assert pixels.pack_image_tensor(rgb, (0.5, 0.4, 0.3), std) == pixels.pack_tensor(tensor, 9, 7)


def test_grey_stays_grey_and_is_jittered_like_colour():
    grey = np.repeat(np.random.default_rng(6).integers(0, 256, (8, 9, 1)).astype(np.uint8), 3, axis=2)
    tinted = np.concatenate([grey, grey[:1]])
    tinted[-1, :, 0] ^= 1
    for order in ([0, 3, 2], [2, 0, 3]):
        out = pixels.color_jitter(grey, 1.1, 1.0, 0.9, 0.1, order)
        assert (out == out[:, :, :1]).all()
        assert np.array_equal(out, pixels.color_jitter(tinted, 1.1, 1.0, 0.9, 0.1, order)[:-1])


def test_resized_images_are_stored_small_and_lossless(spark, tmp_path):
    ramp = np.add.outer(np.arange(40), np.arange(30)).astype(np.uint8)
    shaded = (IMAGE_PREFIX + "cxr-small/train/p6/s1/ramp.jpg", 40, 30, 1, 0, ramp.tobytes())
    _images(spark, [shaded]).write.parquet(str(tmp_path / "images.parquet"))
    for job, plain in ((image_jobs.resize_images, im.resize_images), (image_jobs.random_resized_crop, im.random_resized_crop)):
        want = {r["origin"]: bytes(r["data"]) for r in plain(_images(spark, [shaded])).collect()}
        got = {r["origin"]: r["data"] for r in job(spark, str(tmp_path)).collect()}
        assert {k: im.unpack_pixels(v) for k, v in got.items()} == want and len(want) == 3
        assert all(len(v) < 224 * 224 * 3 / 4 for v in got.values())
