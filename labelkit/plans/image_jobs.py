"""Jobs over the decoded image table: moments, channel statistics, image
matching, tensors, transforms and batch inference."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.paths import strip_prefix
from labelkit.functions.pixels import stretch_contrast
from labelkit.operators import images as im
from labelkit.operators.medians import exact_median
from labelkit.operators.policies import label_vector
from labelkit.operators.splits import hash_sample
from labelkit.plans.manifest_jobs import label_policy_split
from labelkit.session import written
from labelkit.sources.tables import read_table
from labelkit.vocab import IMAGE_PREFIX


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _train_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.under(im.decodable(_images(spark, data_dir)))


def image_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel count, mean and population deviation per image and channel."""
    return im.image_moments(_images(spark, data_dir)).select("origin", "channel", "n", "mean", "std")


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel mean and deviation of the training images (0-1 scale, each
    image weighing the same)."""
    return im.channel_statistics(im.image_moments(_train_images(spark, data_dir)), "per_image")


def pooled_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel mean and deviation over all training pixels pooled."""
    return im.channel_statistics(im.image_moments(_train_images(spark, data_dir)), "pooled")


def legacy_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel statistics with the summed deviations divided by the image
    count twice, as older statistics files hold them."""
    return im.channel_statistics(im.image_moments(_train_images(spark, data_dir)), "legacy")


def run_channel_statistics(spark: SparkSession, data_dir: str, out_path: str, mode: str = "per_image") -> dict:
    """Write the six statistics as one headerless text line and report how
    many undecodable training images were skipped."""
    images = im.under(_images(spark, data_dir))
    skipped = images.where(F.col("height") <= 0).select("origin").distinct().count()
    stats = im.channel_statistics(im.image_moments(im.decodable(images)), mode)
    im.stats_line(stats).coalesce(1).write.mode("overwrite").text(out_path)
    return {"skipped_undecodable": skipped}


def screen_images(spark: SparkSession, data_dir: str, spreads: float = 5.0) -> DataFrame:
    """Every image's brightness and contrast (mean and deviation of its bytes) and how far they lie from
    the median image, in median distances. Images more than ``spreads`` of them away are unusual."""
    total, squares, n = (F.sum(c).cast("decimal(19,0)") for c in ("sum", "sumsq", "n"))
    sums = im.image_moments(_images(spark, data_dir)).groupBy("origin").agg(total.alias("total"), squares.alias("squares"), n.alias("n"))
    contrast = F.sqrt((F.col("squares") * F.col("n") - F.col("total") * F.col("total")).cast("double")) / F.col("n")
    images = written(sums.select("origin", (F.col("total").cast("double") / F.col("n")).alias("brightness"), contrast.alias("contrast")), "screening")
    unusual = F.lit(False)
    for measure in ("brightness", "contrast"):
        centre = exact_median(images, measure, 1 / 16)
        away = F.col(measure) - F.lit(centre)
        spread = exact_median(images.select(F.abs(away).alias("distance")), "distance", 1 / 16)
        images = images.withColumn(f"{measure}_off", F.try_divide(away, F.lit(spread)))
        unusual = unusual | (F.abs(away) > spreads * F.lit(spread))
    return images.withColumn("unusual", unusual)


def run_screen_images(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the unusual images as a quarantine list."""
    screen_images(spark, data_dir).where("unusual").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def sample_images(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """A reproducible sample of ``n`` decodable images: the smallest seeded
    hashes of the origin. Chosen on metadata, before any pixel is read."""
    meta = im.decodable(_images(spark, data_dir)).select("origin", "height", "width", "nChannels").dropDuplicates(["origin"])
    return hash_sample(meta, n, "origin")


def approx_channel_statistics(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Channel statistics estimated from a hash sample of ``n`` training
    images (all of them when fewer)."""
    train = _train_images(spark, data_dir)
    picked = hash_sample(train.select("origin").distinct(), n, "origin")
    return im.channel_statistics(im.image_moments(train.join(picked, "origin", "left_semi")), "per_image")


def match_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed paths against image files: listed, image rows, decodable."""
    listed = (
        read_table(spark, data_dir, "manifest").select("path")
        .unionByName(read_table(spark, data_dir, "holdout").select("path"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    files = _images(spark, data_dir).select(strip_prefix("origin", IMAGE_PREFIX).alias("path"), "height")
    per_file = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("image_rows"), F.max(F.col("height") > 0).alias("decodable")
    )
    j = listed.join(per_file, "path", "full_outer")
    return j.select(
        "path",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("image_rows", F.lit(0)).cast("bigint").alias("image_rows"),
        F.coalesce("decodable", F.lit(False)).alias("decodable"),
    )


def run_match_images(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write listed paths without a decodable file as a missing-image report."""
    m = match_images(spark, data_dir)
    m.where(F.col("listed") & ~F.col("decodable")).write.mode("overwrite").parquet(os.path.join(out_dir, "missing_images"))
    return m


def _one_row(df: DataFrame) -> tuple[float, ...]:
    """The single statistics row as numbers (six values)."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError("expected exactly one statistics row")
    return tuple(float(v) for v in rows[0])


def normalized_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native-size tensors of the training images normalized by their own
    channel statistics. The statistics are one aggregate row of six numbers,
    passed to every task as constants."""
    train = _train_images(spark, data_dir)
    s = _one_row(im.channel_statistics(im.image_moments(train), "per_image").select(*im.STATS_COLUMNS))
    return im.to_tensors(im.unique_images(train), s[:3], s[3:])


def pretrained_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native-size tensors normalized with the fixed pretrained statistics."""
    return im.pretrained_tensors(_images(spark, data_dir))


def flip_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image in epochs 0-9, mirrored when its seeded hash says so."""
    return im.flip_images(_images(spark, data_dir))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image resized to 224 x 224, its bytes compressed
    without loss (``unpack_pixels`` reads them)."""
    return im.resize_images(_images(spark, data_dir), packed=True)


def random_resized_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random 85-100% crop of each image resized to 224 x 224, compressed
    like those of ``resize_images``."""
    return im.random_resized_crop(_images(spark, data_dir), packed=True)


def color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image with random brightness, contrast, saturation and hue."""
    return im.color_jitter(_images(spark, data_dir))


def _train_stats(spark: SparkSession, data_dir: str) -> tuple[float, ...]:
    return _one_row(im.channel_statistics(im.image_moments(_train_images(spark, data_dir)), "per_image"))


def _listed_with_images(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    listed = label_policy_split(spark, data_dir).where("split is not null")
    listed = listed.select("path", "split", label_vector(dtype="float").alias("labels"))
    return im.attach_images(listed, _images(spark, data_dir))


def labelled_tensors(spark: SparkSession, data_dir: str, transform: im.PixelStep = stretch_contrast) -> DataFrame:
    """The data set that training reads: every manifest image that has a side, passed through
    ``transform``, with its target vector under the default label policy."""
    return im.labelled_tensors(_listed_with_images(spark, data_dir)[0], transform)


def run_labelled_tensors(spark: SparkSession, data_dir: str, out_dir: str, transform: im.PixelStep = stretch_contrast) -> DataFrame:
    """Write the data set by side, and the listed rows without a decodable image beside it."""
    found, missing = _listed_with_images(spark, data_dir)
    tensors, report = os.path.join(out_dir, "tensors"), os.path.join(out_dir, "missing_images")
    im.labelled_tensors(found, transform).write.mode("overwrite").partitionBy("split").parquet(tensors)
    missing.select("path", "split").write.mode("overwrite").parquet(report)
    return spark.read.parquet(tensors)


def preprocess_images(spark: SparkSession, data_dir: str, transform: im.PixelStep | None = None) -> DataFrame:
    """Evaluation tensors (224 x 224) of every decodable image, normalized by
    the training images' channel statistics and compressed without loss
    (``unpack_tensor`` reads them)."""
    s = _train_stats(spark, data_dir)
    return im.preprocess_images(_images(spark, data_dir), s[:3], s[3:], transform=transform, packed=True)


def augment_images(spark: SparkSession, data_dir: str, transform: im.PixelStep | None = None) -> DataFrame:
    """Augmented training tensors for every training image and epoch 0-9."""
    s = _train_stats(spark, data_dir)
    return im.augment_images(_train_images(spark, data_dir), s[:3], s[3:], transform=transform)


def batch_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a small fixed network over the evaluation tensors of every
    decodable image, computed in batches of 64 on the executors."""
    from labelkit.operators.inference import batch_infer as infer
    from labelkit.operators.inference import pooled_projection_network

    s = _train_stats(spark, data_dir)
    tensors = im.preprocess_images(_images(spark, data_dir), s[:3], s[3:])
    out = infer(tensors, pooled_projection_network(), "tensor", "scores", input_size=3 * 224 * 224)
    return out.select("origin", "scores")
