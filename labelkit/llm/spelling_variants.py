"""Group spelling variants: words one edit apart, each led to its most frequent form.

Words are brought together by chunks (asymmetric signatures). The shorter word of a pair is cut
into two disjoint chunks, of which one edit leaves at least one whole. The longer word gives the
grams that stand where such a chunk can stand: at the same place or one later. Short chunks are
frequent, so the other half is cut into two in the same way, and both what is left of it and the
whole chunk must agree. Only words that do are compared letter by letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.tables import settle

WORD = "[A-Za-zÀ-ÿ]+"


def count_words(df: DataFrame, text: str = "text", pattern: str = WORD, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for all matches of ``pattern`` in all texts, with A-Z taken as a-z, that
    have at least ``min_length`` characters and occur ``min_count`` times. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column("text"):
                # bytes.lower changes A-Z alone
                counts.update(find(value.as_buffer().to_pybytes().lower().decode()))
            found = [(w, n) for w, n in counts.items() if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())], ["word", "n"])

    texts = df.where(df[text].isNotNull()).select(df[text].alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column, length: Column) -> Column:
    """Hashes of ``word`` without each of its four quarters, as a word of ``length`` letters that is
    one edit away is cut: the letters before the quarter, and those after it up to the end."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    kept = [F.concat(F.left(word, a.cast("int")), F.right(word, (length - b).cast("int"))) for a, b in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(length, F.lit(i), k) for i, k in enumerate(kept)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by exactly one inserted, deleted or
    replaced character, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    A table of words is small on disk, but its grams are not, so neither side is broadcast."""
    size = F.length("word")
    chunks = words.select(F.struct("word", "n").alias("a"), F.explode(signatures(F.col("word"), size)).alias("chunk"))
    both = F.concat(signatures(F.col("word"), size), signatures(F.col("word"), size - 1))
    grams = words.select(F.struct("word", "n").alias("b"), F.explode(both).alias("chunk"))
    longer = F.length("b.word") > F.length("a.word")
    pairs = chunks.join(grams.hint("merge"), "chunk").where(longer | (F.length("b.word") == F.length("a.word")) & (F.col("a.word") < F.col("b.word")))
    pairs = pairs.where(F.levenshtein("a.word", "b.word", 1) == 1).select("a", "b").distinct()
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    return pairs.select(ways).select("way.a.word", "way.a.n", F.col("way.b.word").alias("near"), F.col("way.b.n").alias("near_n"))


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``): ``form``, its near word of largest ``n``
    (ties: the first by code points) if that occurs at least ``factor`` times as often, ``root``, the
    last word that forms lead to (itself without one), ``n``, ``n_near`` and ``form_n``.

    Rows with a null word are left out, and so are columns of other names."""
    words = settle(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    table = words.join(near.hint("merge"), "word", "left")
    follows = -F.col("best.rank") >= factor * F.col("n")
    table = settle(
        table.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(follows, F.col("best.near")).alias("form"),
            F.when(follows, -F.col("best.rank")).alias("form_n"),
        )
    )
    # each round doubles the steps taken, and counts grow with every step, so rounds are few
    links = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = settle(links.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
        links = links.select("word", "root")
    out = table.join(links.select("word", "root").hint("merge"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
