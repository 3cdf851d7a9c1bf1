"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch keeps the ``k`` smallest distinct hashes of a text's shingles. Sketches of
parts merge into the sketch of the whole, and two sketches estimate how much the
shingle sets resemble or contain each other and how many shingles there are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.llm.ordering import bucket_count
from labelkit.llm.tables import read_corpus

HASH_RANGE = float(1 << 63)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, k: int = 128, words: int = 5) -> Column:
    """The ``k`` smallest distinct hashes (0 to 2^63 - 1, ascending) of the text's shingles of
    ``words`` consecutive words. Words stand between ASCII white space. A shorter text
    is one shingle; null, empty and blank texts have an empty sketch."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", F.coalesce(text, F.lit("")))
    hashes = F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(words))).bitwiseAND(F.lit((1 << 63) - 1)))

    def smallest(found: Column) -> Column:
        front = F.array_distinct(F.slice(found, 1, 2 * k))
        enough = (F.size(front) >= k) | (F.size(found) <= 2 * k)
        return F.slice(F.when(enough, front).otherwise(F.array_distinct(found)), 1, k)

    found = _bind(hashes, lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(F.array().cast("array<bigint>")))
    return _bind(F.sort_array(found), smallest)


def merge_sketches(a: Column, b: Column, k: int = 128) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    full = (F.lit(float(k - 1)) * HASH_RANGE) / F.greatest(F.element_at(a, -1), F.lit(1))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(full)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1: the share of the union's
    sketch that both have. Two empty sketches are alike (1)."""
    union = merge_sketches(a, b, k)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.greatest(F.size(union), F.lit(1)))


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1 (empty: 1)."""
    both = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def merged_sketch(df: DataFrame, by: list[str], column: str = "sketch", k: int = 128) -> DataFrame:
    """One sketch for each group of ``by``, merged from the sketches of its rows. Hashes are
    counted once per group before the shuffle, and only the ``k`` smallest remain."""
    hashes = df.select(*by, F.explode(column).alias("hash")).distinct()
    ranked = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("hash")))
    return ranked.where(F.col("place") <= k).groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(column))


def with_next_row(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row the values of ``columns`` (old name: new name) in the next row by
    ``key``; the first row follows the last.

    Rows are cut into ranges of the key. The first row of each range is copied to the range
    before it, so every range finds its successor without a second shuffle. ``key`` is
    unique and not null. The ranges' bounds, one number each, are all the driver holds."""
    n = bucket_count(df)
    cuts = df.agg(F.min(key), F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()
    bounds = sorted({cuts[0], *(cuts[1] or [])} - {None})
    if not bounds:
        return df.select("*", *(F.col(old).alias(new) for old, new in columns.items()))
    last = len(bounds) - 1
    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key))) - 1
    ranges = df.withColumn("range", at)
    before = F.when(F.col("range") == 0, last).otherwise(F.col("range") - 1)
    home = lambda copy, where: F.struct(F.lit(copy).alias("copy"), where.alias("range"))
    homes = F.when(F.col(key).isin(bounds), F.array(home(0, F.col("range")), home(1, before)))
    ranges = ranges.withColumn("home", F.explode(F.coalesce(homes, F.array(home(0, F.col("range"))))))
    order = Window.partitionBy("home.range").orderBy("home.copy", key)
    following = ranges.withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
    return following.where("home.copy = 0").drop("range", "home")


def fingerprint_text(a: Column) -> Column:
    """A sketch as text: its hashes in decimal, comma-joined."""
    return F.array_join(a.cast("array<string>"), ",")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it whose second half is replaced
    by the beginning of the next document, and estimate how much the fingerprint resembles
    that of the edited text and that of the next document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("sketch", sketch(F.col("text")))
    pairs = with_next_row(docs, "doc_id", {"text": "next_text", "sketch": "next_sketch"})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    prints = pairs.withColumn("edited_sketch", sketch(F.col("edited")))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
