"""Image operators: per-image moments, channel statistics, tensors and the
preprocessing and augmentation chains.

Pixel work runs in ``mapInArrow`` tasks over Arrow batches (NumPy per image),
after every filter and projection, so only the needed columns reach Python.
Random choices come from seeded hashes computed in SQL per (seed, epoch,
image), so a retried task redraws the same values. Pixels are never shuffled
except where copies of one image must be collapsed before an image is
emitted, and where each image takes so much work that it must be spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.functions import pixels
from labelkit.functions.hashing import seeded_hash
from labelkit.functions.paths import strip_prefix
from labelkit.session import written
from labelkit.vocab import DEFAULT_SEED, IMAGE_PREFIX, PRETRAINED_MEAN, PRETRAINED_STD, TRAIN_PREFIX

IMAGE_COLS = ("origin", "height", "width", "nChannels", "mode", "data")
CHANNELS = ("R", "G", "B")


def decodable(images: DataFrame) -> DataFrame:
    """Rows the source could decode (undecodable files have height -1)."""
    return images.where(F.col("height") > 0)


def under(images: DataFrame, side_prefix: str = TRAIN_PREFIX, root: str = IMAGE_PREFIX) -> DataFrame:
    """Images whose path below ``root`` starts with ``side_prefix``."""
    return images.where(strip_prefix("origin", root).startswith(side_prefix))


def unique_images(images: DataFrame) -> DataFrame:
    """One row per origin (rows repeating an origin are copies).

    The repeated origins are found first, from that column alone, and written, so that
    Spark knows their size and can broadcast them; only their pixels are shuffled."""
    repeated = written(images.groupBy("origin").count().where("count > 1").select("origin"), "repeated-origins")
    copies = images.join(repeated, "origin", "left_semi").dropDuplicates(["origin"])
    return images.join(repeated, "origin", "left_anti").unionByName(copies)


#: Images that one output batch is made from: few enough for its bytes to stay small.
BATCH_IMAGES = 64

#: Images that one task augments, about.
TASK_IMAGES = 256


def spread(images: DataFrame) -> DataFrame:
    """The images dealt out evenly to tasks of about ``TASK_IMAGES``, however few files hold them."""
    return images.repartition(images.select("origin").count() // TASK_IMAGES + 1, "origin")


def _slices(batch: pa.RecordBatch, size: int = BATCH_IMAGES) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)


def _map_rows(
    df: DataFrame, fn: Callable[[dict], list[dict]], schema: T.StructType, arrow: pa.Schema, size: int = BATCH_IMAGES
) -> DataFrame:
    """Apply a per-row function returning output rows to Arrow batches, ``size`` rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, size):
                out = [made for row in part.to_pylist() for made in fn(row)]
                yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return df.mapInArrow(run, schema)


# --- moments and statistics -----------------------------------------------

MOMENTS_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("sum", T.LongType()),
        T.StructField("sumsq", T.LongType()),
    ]
)
_MOMENTS_ARROW = pa.schema(
    [
        ("origin", pa.string()),
        ("channel", pa.string()),
        ("n", pa.int64()),
        ("mean", pa.float64()),
        ("std", pa.float64()),
        ("sum", pa.int64()),
        ("sumsq", pa.int64()),
    ]
)


def _moments_row(row: dict) -> list[dict]:
    rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
    return [
        {"origin": row["origin"], "channel": ch, "n": n, "mean": m, "std": s, "sum": t, "sumsq": q}
        for ch, (n, m, s, t, q) in zip(CHANNELS, pixels.channel_moments(rgb))
    ]


def image_moments(images: DataFrame) -> DataFrame:
    """Per decodable image and RGB channel: pixel count, mean, population std
    (0-255 scale), and the integer sum and sum of squares. Copies of an image
    give identical rows, so they are collapsed after the narrow pixel pass and
    no pixel bytes are shuffled."""
    src = decodable(images).select(*IMAGE_COLS)
    return _map_rows(src, _moments_row, MOMENTS_SCHEMA, _MOMENTS_ARROW).dropDuplicates(["origin", "channel"])


def channel_statistics(moments: DataFrame, mode: str = "per_image") -> DataFrame:
    """One row: mean_R, mean_G, mean_B, std_R, std_G, std_B on a 0-1 scale.

    * ``per_image``: unweighted means over images of per-image means and
      deviations;
    * ``legacy``: as ``per_image`` but the summed deviations divided by the
      image count twice;
    * ``pooled``: mean and population deviation over all pixels together,
      exact through integer sums."""

    def on(ch: str, c):
        return F.when(F.col("channel") == ch, c)

    if mode in ("per_image", "legacy"):
        images = F.count_distinct("origin")
        means = [(F.sum(on(ch, F.col("mean"))) / images / 255.0).alias(f"mean_{ch}") for ch in CHANNELS]
        if mode == "per_image":
            stds = [(F.sum(on(ch, F.col("std"))) / images / 255.0).alias(f"std_{ch}") for ch in CHANNELS]
        else:
            stds = [(F.sum(on(ch, F.col("std"))) / images / images / 255.0).alias(f"std_{ch}") for ch in CHANNELS]
        return moments.agg(*means, *stds)
    if mode != "pooled":
        raise ValueError(f"unknown mode {mode!r}")
    dec = "decimal(38,0)"
    sums = []
    for ch in CHANNELS:
        sums += [
            F.sum(on(ch, F.col("n")).cast(dec)).alias(f"n_{ch}"),
            F.sum(on(ch, F.col("sum")).cast(dec)).alias(f"s_{ch}"),
            F.sum(on(ch, F.col("sumsq")).cast(dec)).alias(f"q_{ch}"),
        ]
    agg = moments.agg(*sums)
    out = []
    for ch in CHANNELS:
        n, s, q = (F.col(f"{k}_{ch}") for k in ("n", "s", "q"))
        out.append((s.cast("double") / n.cast("double") / 255.0).alias(f"mean_{ch}"))
    for ch in CHANNELS:
        n, s, q = (F.col(f"{k}_{ch}") for k in ("n", "s", "q"))
        var_n2 = (q * n - s * s).cast("double")
        out.append((F.sqrt(var_n2) / n.cast("double") / 255.0).alias(f"std_{ch}"))
    return agg.select(*out)


STATS_COLUMNS = ("mean_R", "mean_G", "mean_B", "std_R", "std_G", "std_B")


def stats_line(stats: DataFrame) -> DataFrame:
    """The six statistics as one text line separated by a comma and a space."""
    return stats.select(F.concat_ws(", ", *[F.col(c).cast("string") for c in STATS_COLUMNS]).alias("value"))


# --- tensors ----------------------------------------------------------------

TENSOR_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("tensor", T.ArrayType(T.FloatType())),
    ]
)


def _tensor_batches(
    make: Callable[[dict], tuple[int, int, np.ndarray]],
    extra: Sequence[tuple[str, pa.DataType]] = (),
    as_bytes: bool = False,
):
    """Arrow function emitting (origin, [extra...], height, width, tensor);
    with ``as_bytes`` the tensor is compressed without loss (see ``unpack_tensor``)."""
    tensor_type = pa.binary() if as_bytes else pa.list_(pa.float32())
    fields = [("origin", pa.string()), *extra, ("height", pa.int32()), ("width", pa.int32()), ("tensor", tensor_type)]
    arrow = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _slices(batch)):
            rows = part.to_pylist()
            heights, widths, tensors = [], [], []
            for row in rows:
                h, w, t = make(row)
                heights.append(h)
                widths.append(w)
                tensors.append(t)
            offsets = np.zeros(len(tensors) + 1, dtype=np.int32)
            if tensors:
                offsets[1:] = np.cumsum([t.size for t in tensors])
            values = np.concatenate(tensors) if tensors else np.zeros(0, dtype=np.float32)
            cols = [pa.array([r["origin"] for r in rows], pa.string())]
            cols += [pa.array([r[name] for r in rows], typ) for name, typ in extra]
            if as_bytes:
                tensor = pa.array([pixels.pack_tensor(t, h, w) for t, h, w in zip(tensors, heights, widths)], pa.binary())
            else:
                tensor = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float32()))
            cols += [pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), tensor]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow)

    return run


def to_tensors(images: DataFrame, mean: Sequence[float], std: Sequence[float]) -> DataFrame:
    """Native-size channel-first RGB float tensors normalized per channel:
    element c*H*W + y*W + x is (p / 255 - mean_c) / std_c."""
    mean, std = tuple(float(v) for v in mean), tuple(float(v) for v in std)

    def make(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        return row["height"], row["width"], pixels.to_tensor(rgb, mean, std)

    src = images.select(*IMAGE_COLS)
    return src.mapInArrow(_tensor_batches(make), TENSOR_SCHEMA)


def pretrained_tensors(images: DataFrame) -> DataFrame:
    """Tensors normalized with the fixed statistics of pretrained networks."""
    return to_tensors(unique_images(decodable(images)), PRETRAINED_MEAN, PRETRAINED_STD)


# --- geometric and colour transforms ----------------------------------------

IMAGE_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
_IMAGE_ARROW = pa.schema(
    [
        ("origin", pa.string()),
        ("height", pa.int32()),
        ("width", pa.int32()),
        ("nChannels", pa.int32()),
        ("mode", pa.int32()),
        ("data", pa.binary()),
    ]
)


def _as_bgr_row(row: dict, rgb: np.ndarray, packed: bool = False) -> dict:
    data = pixels.encode_bgr(rgb)
    return {
        "origin": row["origin"],
        "height": int(rgb.shape[0]),
        "width": int(rgb.shape[1]),
        "nChannels": 3,
        "mode": 16,
        "data": pixels.pack_pixels(data, *rgb.shape) if packed else data,
    }


def with_flip_flags(images: DataFrame, epochs: Sequence[int], seed: str = DEFAULT_SEED) -> DataFrame:
    """One row per image and epoch with ``flipped`` true when the seeded hash
    of (epoch, origin) falls in the lower half of its range."""
    ep = images.withColumn("epoch", F.explode(_epochs(epochs)))
    return ep.withColumn("flipped", _flipped(seed, F.col("epoch")))


def _epochs(epochs: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(e)) for e in epochs])


def _flipped(seed: str, epoch: Column) -> Column:
    return seeded_hash(seed, epoch, F.col("origin")) < F.lit(2**31)


def flip_images(images: DataFrame, epochs: Sequence[int] = tuple(range(10)), seed: str = DEFAULT_SEED) -> DataFrame:
    """Mirror each decodable image left to right in the epochs its hash picks."""
    src = with_flip_flags(unique_images(decodable(images)).select(*IMAGE_COLS), epochs, seed)
    schema = T.StructType(
        [
            T.StructField("epoch", T.IntegerType()),
            T.StructField("origin", T.StringType()),
            T.StructField("flipped", T.BooleanType()),
            T.StructField("data", T.BinaryType()),
        ]
    )
    arrow = pa.schema([("epoch", pa.int32()), ("origin", pa.string()), ("flipped", pa.bool_()), ("data", pa.binary())])

    def fn(row):
        data = row["data"]
        if row["flipped"]:
            data = pixels.flip_lr(data, row["height"], row["width"], row["nChannels"])
        return [{"epoch": row["epoch"], "origin": row["origin"], "flipped": row["flipped"], "data": data}]

    return _map_rows(src.select("epoch", "flipped", *IMAGE_COLS), fn, schema, arrow)


def resize_images(images: DataFrame, size: int = 224, packed: bool = False) -> DataFrame:
    """Resize to ``size`` x ``size`` RGB with antialiased bilinear
    interpolation, ignoring aspect ratio; output in the image-source layout
    (BGR bytes, mode 16). With ``packed``, the bytes are compressed without
    loss, for storage (see ``unpack_pixels``)."""

    def fn(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        return [_as_bgr_row(row, pixels.resize(rgb, size, size), packed)]

    return _map_rows(unique_images(decodable(images)).select(*IMAGE_COLS), fn, IMAGE_SCHEMA, _IMAGE_ARROW)


def _row_rng(row: dict, key: str = "_rs") -> np.random.Generator:
    return np.random.default_rng(int(row[key]))


def random_resized_crop(
    images: DataFrame, size: int = 224, seed: str = DEFAULT_SEED, epoch: int = 0, packed: bool = False
) -> DataFrame:
    """Crop a random box of 85-100% of the area at aspect ratio 3/4 to 4/3,
    then resize it to ``size`` x ``size``. The box is drawn from the seeded
    hash of (epoch, origin). ``packed`` is that of ``resize_images``."""
    src = unique_images(decodable(images)).select(*IMAGE_COLS)
    src = src.withColumn("_rs", seeded_hash(seed, F.lit(epoch), F.lit("crop"), F.col("origin")))

    def fn(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        box = pixels.crop_box(rgb.shape[0], rgb.shape[1], _row_rng(row))
        return [_as_bgr_row(row, pixels.resize(rgb, size, size, box), packed)]

    return _map_rows(src, fn, IMAGE_SCHEMA, _IMAGE_ARROW)


def color_jitter(images: DataFrame, strength: float = 0.2, seed: str = DEFAULT_SEED, epoch: int = 0) -> DataFrame:
    """Scale brightness, contrast and saturation by factors in [1 - s, 1 + s]
    and shift hue by up to s, in a random order, per image."""
    src = unique_images(decodable(images)).select(*IMAGE_COLS)
    src = src.withColumn("_rs", seeded_hash(seed, F.lit(epoch), F.lit("jitter"), F.col("origin")))

    def fn(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        b, c, s, h, order = pixels.jitter_params(_row_rng(row), strength)
        return [_as_bgr_row(row, pixels.color_jitter(rgb, b, c, s, h, order))]

    return _map_rows(src, fn, IMAGE_SCHEMA, _IMAGE_ARROW)


#: A caller's step in an image chain: (height, width, 3) RGB bytes in, pixels of the same layout out,
#: either bytes or floating-point values on the 0-1 scale.
PixelStep = Callable[[np.ndarray], np.ndarray]


def labelled_tensors(rows: DataFrame, transform: PixelStep) -> DataFrame:
    """Every row of ``rows`` (``path``, ``split``, ``labels`` and an image's columns) with the
    channel-first ``tensor`` of what ``transform`` makes of its pixels, at the image's own size."""

    def make(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        return row["height"], row["width"], pixels.to_tensor(transform(rgb))

    extra = [("path", pa.string()), ("split", pa.string()), ("labels", pa.list_(pa.float32()))]
    schema = "origin string, path string, split string, labels array<float>, height int, width int, tensor array<float>"
    src = rows.select("path", "split", "labels", *IMAGE_COLS)
    return src.mapInArrow(_tensor_batches(make, extra=extra), schema).select("path", "split", "height", "width", "labels", "tensor")


def preprocess_images(
    images: DataFrame, mean: Sequence[float], std: Sequence[float], size: int = 224, transform: PixelStep | None = None, packed: bool = False
) -> DataFrame:
    """Evaluation chain: RGB, resize to ``size``, the caller's ``transform`` if any, channel-first
    floats in [0, 1], normalized by the given channel statistics. One Arrow pass. With
    ``packed``, tensors are compressed without loss, for storage."""
    mean, std = tuple(float(v) for v in mean), tuple(float(v) for v in std)

    def make(row):
        rgb = pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"])
        rgb = pixels.resize(rgb, size, size)
        return size, size, pixels.to_tensor(transform(rgb) if transform else rgb, mean, std)

    src = unique_images(decodable(images)).select(*IMAGE_COLS)
    schema = T.StructType([*TENSOR_SCHEMA.fields[:3], T.StructField("tensor", T.BinaryType())]) if packed else TENSOR_SCHEMA
    return src.mapInArrow(_tensor_batches(make, as_bytes=packed), schema)


def augment_images(
    images: DataFrame,
    mean: Sequence[float],
    std: Sequence[float],
    epochs: Sequence[int] = tuple(range(10)),
    size: int = 224,
    seed: str = DEFAULT_SEED,
    transform: PixelStep | None = None,
) -> DataFrame:
    """Training chain per image and epoch, in one Arrow pass that resizes each image once: RGB, resize,
    random flip, then with probability one half both colour jitter and a
    random resized crop, the caller's ``transform`` if any, tensor, normalize. Draws come from seeded hashes of
    (epoch, origin), so every epoch differs and reruns repeat exactly. The
    tensor (3 x size x size, channel first, float32) is compressed without
    loss; ``unpack_tensor`` reads it (one row per image and epoch)."""
    mean, std = tuple(float(v) for v in mean), tuple(float(v) for v in std)

    def draw(epoch: Column) -> Column:
        varied = seeded_hash(seed, epoch, F.lit("apply"), F.col("origin")) < F.lit(2**31)
        rs = seeded_hash(seed, epoch, F.lit("draw"), F.col("origin"))
        return F.struct(epoch.alias("epoch"), _flipped(seed, epoch).alias("flipped"), varied.alias("varied"), rs.alias("_rs"))

    src = spread(unique_images(decodable(images)).select(*IMAGE_COLS)).withColumn("draws", F.transform(_epochs(epochs), draw))
    schema = T.StructType(
        [T.StructField("origin", T.StringType()), T.StructField("epoch", T.IntegerType())]
        + TENSOR_SCHEMA.fields[1:3]
        + [T.StructField("tensor", T.BinaryType())]
    )
    arrow = pa.schema([("origin", pa.string()), ("epoch", pa.int32()), ("height", pa.int32()), ("width", pa.int32()), ("tensor", pa.binary())])

    def augmented(rgb: np.ndarray, drawn: dict) -> bytes:
        if drawn["flipped"]:
            rgb = np.ascontiguousarray(rgb[:, ::-1, :])
        if drawn["varied"]:
            rng = _row_rng(drawn)
            b, c, s, h, order = pixels.jitter_params(rng)
            rgb = pixels.color_jitter(rgb, b, c, s, h, order)
            rgb = pixels.resize(rgb, size, size, pixels.crop_box(size, size, rng))
        return pixels.pack_image_tensor(transform(rgb.copy()) if transform else rgb, mean, std)

    def fn(row):
        rgb = pixels.resize(pixels.decode_rgb(row["data"], row["height"], row["width"], row["nChannels"]), size, size)
        same = {"origin": row["origin"], "height": size, "width": size}
        return [{**same, "epoch": drawn["epoch"], "tensor": augmented(rgb, drawn)} for drawn in row["draws"]]

    return _map_rows(src, fn, schema, arrow, size=max(1, BATCH_IMAGES // max(1, len(epochs))))


def resolve_paths(df: DataFrame, root: str, path: str = "path", name: str = "file") -> DataFrame:
    """Prefix each relative path with the data root."""
    return df.withColumn(name, F.concat(F.lit(root), F.col(path)))


def attach_images(listed: DataFrame, images: DataFrame, root: str = IMAGE_PREFIX, path: str = "path") -> tuple[DataFrame, DataFrame]:
    """Pair listed rows with their decodable image (origin ``root`` + path).
    Returns (rows with image columns, listed rows without a decodable
    image). Copies of an image are collapsed first; the join shuffles both
    sides on the path, so neither needs to fit in memory."""
    files = unique_images(decodable(images)).withColumn(path, strip_prefix("origin", root))
    with_image = listed.join(files, path, "inner")
    missing = listed.join(files.select(path), path, "left_anti")
    return with_image, missing


def unpack_pixels(data: bytes) -> bytes:
    """The image-source bytes of a packed image."""
    return pixels.unpack_pixels(data)


def unpack_tensor(data: bytes) -> np.ndarray:
    """The float32 values of a packed tensor."""
    return pixels.unpack_tensor(data)
