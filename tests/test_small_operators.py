"""Generic helpers: means, sides, soft cells, image attachment, paths."""

import pytest

from labelkit.operators import auc as aucs
from labelkit.operators import history, images
from labelkit.vocab import IMAGE_PREFIX


def test_weighted_and_running_mean(spark):
    df = spark.createDataFrame([("e0", 0, 1.0, 64), ("e0", 1, 3.0, 64), ("e0", 2, 6.0, 2), ("e1", 0, 5.0, 10)], "g string, b int, v double, n int")
    wm = {r["g"]: r["mean"] for r in history.weighted_mean(df, ["g"], "v", "n").collect()}
    assert wm["e0"] == pytest.approx((64 + 3 * 64 + 12) / 130)
    run = {(r["g"], r["b"]): r["running_mean"] for r in history.running_mean(df, ["g"], "b", "v", "n").collect()}
    assert run[("e0", 0)] == 1.0 and run[("e0", 1)] == 2.0 and run[("e1", 0)] == 5.0


def test_soft_as_hit_matches_upper_bound(spark):
    cells = spark.createDataFrame([("g", y, s) for y, s in [(0.0, 0.2), (1.0, 0.7), (0.66, 0.6), (1.0, 0.5)]], "g string, y double, score double")
    upper = aucs.auc_with_bounds(cells, ["g"]).first()["auc_upper"]
    direct = aucs.exact_auc(aucs.soft_as_hit(cells), ["g"]).first()["auc"]
    assert upper == pytest.approx(direct)


def test_attach_images_reports_missing(spark):
    imgs = spark.createDataFrame(
        [
            (IMAGE_PREFIX + "a.jpg", 1, 1, 1, 0, b"\x01"),
            (IMAGE_PREFIX + "a.jpg", 1, 1, 1, 0, b"\x01"),  # a copy
            (IMAGE_PREFIX + "b.jpg", -1, -1, -1, -1, b""),  # undecodable
        ],
        "origin string, height int, width int, nChannels int, mode int, data binary",
    )
    listed = spark.createDataFrame([("a.jpg",), ("b.jpg",), ("c.jpg",)], "path string")
    found, missing = images.attach_images(listed, imgs)
    assert [r["path"] for r in found.collect()] == ["a.jpg"]
    assert sorted(r["path"] for r in missing.collect()) == ["b.jpg", "c.jpg"]
    assert images.resolve_paths(listed, "/data/").first()["file"].startswith("/data/")


def test_read_images_png(spark, tmp_path):
    import struct
    import zlib

    def png(w, h, rows):
        raw = b"".join(b"\x00" + bytes(r) for r in rows)

        def chunk(t, d):
            return struct.pack(">I", len(d)) + t + d + struct.pack(">I", zlib.crc32(t + d) & 0xFFFFFFFF)

        ihdr = struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0)
        return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")

    (tmp_path / "img").mkdir()
    (tmp_path / "img" / "g.png").write_bytes(png(2, 2, [[0, 64], [128, 255]]))
    # made up for the test: bytes that are not an image
    (tmp_path / "img" / "bad.png").write_bytes(b"not an image")
    from labelkit.sources.tables import read_images

    df = read_images(spark, str(tmp_path / "img"), drop_invalid=False, root="file://" + str(tmp_path) + "/")
    rows = {r["origin"]: r for r in df.collect()}
    assert rows["img/g.png"]["height"] == 2 and bytes(rows["img/g.png"]["data"]) == bytes([0, 64, 128, 255])
    assert rows["img/bad.png"]["height"] == -1
    m = {r["channel"]: r["mean"] for r in images.image_moments(df).collect()}
    assert m["R"] == pytest.approx(111.75)


def test_manifest_csv_round_trip(spark, sf0001, tmp_path):
    from labelkit.sources.tables import read_manifest_csv, read_table

    m = read_table(spark, sf0001, "manifest")
    m.write.option("header", True).csv(str(tmp_path / "m"))
    back = read_manifest_csv(spark, str(tmp_path / "m"))
    assert back.schema == m.schema
    def key(r):
        return repr(tuple(r))  # NULL and NaN compare by their text
    assert sorted(map(key, back.collect())) == sorted(map(key, m.collect()))


def test_fill_then_map_equals_policy(spark):
    from labelkit.operators import policies
    from labelkit.sources.tables import MANIFEST_SCHEMA
    from labelkit.vocab import LABELS

    rows = [("p", "M", 1, "Frontal", "AP", *([None, -1.0, 0.0, 1.0] * 4)[: len(LABELS)])]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    a = policies.map_uncertain(policies.fill_implicit(df, 0.33), 0.66).first()
    b = policies.apply_policy(df, 0.33, 0.66).first()
    assert a == b
    # a second application changes nothing when the fills are hard values
    once = policies.apply_policy(df, 0.0, 1.0)
    assert policies.apply_policy(once, 0.0, 1.0).first() == once.first()
