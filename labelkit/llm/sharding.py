"""Cut a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.ordering import group_key, running_total, seeded_unit
from labelkit.llm.tables import read_corpus, replace_columns


def interleave_shards(
    df: DataFrame, shards: int = 8, source: str = "source", keys: tuple[str, ...] = ("doc_id",), seed: str = "shards"
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the place in the shard, gapless from 0).

    The rows of each source are shuffled by a seeded hash and ranked; the rank divided by
    the source's size is the row's fraction. Sorted by fraction, every stretch of the
    corpus holds the sources in their overall proportions, so equal cuts give shards of
    equal mixture whose row counts differ by at most one.

    Every row is placed once: nulls in any column, empty texts and repeated rows
    included; a null source is a source of its own. Rows that are equal in ``keys`` and
    source are interchangeable and may change places on a rerun. An empty table gives
    an empty result. Old columns named ``shard`` or ``slot`` are replaced."""
    rows = df.select(
        F.struct(*(df[c] for c in df.columns)).alias("row"),
        group_key(df[source]).alias("mixed"),
        seeded_unit(seed, *(df[k] for k in keys)).alias("draw"),
        F.lit(1).cast("long").alias("one"),
    )
    ranked = running_total(rows, "draw", "one", "mixed")
    spread = ranked.select(
        "row", "mixed", "one", "draw", F.lit("all").alias("corpus"), ((F.col("before") + 0.5) / F.col("in_group")).alias("fraction")
    )
    placed = running_total(spread, "fraction", "one", "corpus", ties=("mixed", "draw"))
    shard = F.expr(f"(before * {shards}) div in_group")
    first = F.expr(f"(((before * {shards}) div in_group) * in_group + {shards - 1}) div {shards}")
    return replace_columns(placed, "row", shard=shard.cast("int"), slot=F.col("before") - first)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shards of equal mixture. Shards follow the row
    law: their row counts differ by at most one. ``size`` is the text's bytes plus one and
    ``text_crc32`` its checksum, both taken from the sharded rows to prove them whole."""
    out = interleave_shards(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    text = F.coalesce("text", F.lit(""))
    return out.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
