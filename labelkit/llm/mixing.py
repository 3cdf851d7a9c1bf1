"""Mix sources to target weights, repeating small sources where their target asks for it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.llm.ordering import group_key, running_total, seeded_unit
from labelkit.llm.tables import read_corpus, replace_columns


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(5, 2, 1), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``mixed`` key, ``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and share ``budget``
    times the whole size. No target exceeds ``most`` times its source; the excess goes to
    the others by weight. The common level of the uncapped sources is the largest
    one found while capping sources in the order in which they fill up."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    table = table.withColumn("cap", F.col("source_size") * most)
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "mixed")
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * budget - F.coalesce(F.sum("cap").over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", left / weight_left)
    target = F.least("cap", F.col("weight") * F.max("level").over(everyone))
    return table.withColumn("target", target).drop("weight", "cap", "level")


def split_blocks(targets: DataFrame, shards: int, blocks: int, seed: str) -> DataFrame:
    """Add ``block_shards``: the output shard of each of the source's blocks.

    Each source gets a quota of about ``blocks`` in all, in proportion to its target, one
    at least. A tree halves the range of shards level by level; at each node an exact share
    of the blocks, drawn without replacement, goes left, so the numbers per source follow
    the multivariate hypergeometric law. The table is as long as blocks plus sources."""
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    quota = F.greatest(F.lit(1), F.round(F.coalesce(share, F.lit(0.0)) * blocks).cast("int"))
    quotas = targets.select("mixed", quota.alias("quota"))
    tree = quotas.select("mixed", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("block"))
    tree = tree.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        node = Window.partitionBy("low", "high")
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "mixed", "block"), "mixed", "block"))
        middle = F.expr("(low + high) div 2").cast("int")
        tree = tree.withColumns({"middle": middle, "left": draw * (F.col("high") - F.col("low")) <= F.count("*").over(node) * (middle - F.col("low"))})
        inner = F.col("high") - F.col("low") > 1
        tree = tree.select(
            "mixed",
            "block",
            F.when(inner & ~F.col("left"), F.col("middle")).otherwise(F.col("low")).alias("low"),
            F.when(inner & F.col("left"), F.col("middle")).otherwise(F.col("high")).alias("high"),
        )
    leaves = tree.groupBy("mixed").agg(F.array_sort(F.collect_list(F.struct("block", "low"))).alias("leaves"))
    return targets.join(leaves.select("mixed", F.col("leaves.low").alias("block_shards")), "mixed")


def plan_mix(
    df: DataFrame,
    size: Column,
    source: str = "source",
    keys: tuple[str, ...] = ("doc_id",),
    weights=(5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    shards: int = 8,
    blocks: int = 1024,
    seed: str = "mix",
) -> DataFrame:
    """Every row with ``size``, its source's ``source_size`` and ``target``, and
    ``copy_shards``: one output shard for each copy that the mix takes (none: empty).

    The rows of a source are permuted by a seeded hash. The mix takes whole passes over
    them while the target allows, then rows from the front of one more pass up to the
    nearest row; so a source misses its target by half a row at most. The stretch
    taken is cut into blocks, which a splitting tree deals to the shards.

    Rows of size 0 add nothing but are kept once for each pass. Nulls, empty texts and
    repeated rows count as any row; a null source is a source of its own. An empty
    table gives an empty result. Old columns named like new ones are replaced."""
    rows = df.select(
        F.struct(*(df[c] for c in df.columns)).alias("row"),
        group_key(df[source]).alias("mixed"),
        df[source].alias("source"),
        seeded_unit(seed, *(df[k] for k in keys)).alias("draw"),
        size.alias("words"),
    )
    sizes = rows.groupBy("mixed").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    per_source = split_blocks(source_targets(sizes, weights, budget, most), shards, blocks, seed).drop("source")
    placed = running_total(rows.drop("source"), "draw", "words", "mixed", per_group=per_source)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    middle = F.col("before") + F.col("words") / 2
    copies = (passes + F.when(middle < F.col("target") - passes * F.col("source_size"), 1).otherwise(0)).cast("int")
    place = lambda i: (i * F.col("source_size") + F.col("middle")) / F.greatest("target", F.lit(1.0)) * F.size("block_shards")
    shard = lambda i: F.get("block_shards", F.least(F.floor(place(i)), F.size("block_shards") - 1).cast("int"))
    placed = placed.withColumns({"middle": middle, "copies": copies})
    taken = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard))
    return replace_columns(
        placed,
        "row",
        size=F.col("words"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copy_shards=F.coalesce(taken, F.array().cast("array<int>")),
    )


def mixed_rows(planned: DataFrame, keys: tuple[str, ...] = ("doc_id",), seed: str = "mix") -> DataFrame:
    """The mix itself: one row per copy, with its output ``shard`` and its ``place``, a
    seeded number by which each shard is shuffled when written. Old columns named ``copy``,
    ``shard`` or ``place`` are replaced."""
    kept = [c for c in planned.columns if c.lower() not in ("copy", "shard", "place", "copy_shards")]
    out = planned.select(*kept, F.posexplode("copy_shards").alias("copy", "shard"))
    return out.withColumn("place", seeded_unit(seed, "shard", "copy", *(F.col(k) for k in keys)))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150 percent of their words, sources weighing 5, 2, 1 in turn,
    and report how many words the mix takes from each."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    planned = plan_mix(docs, docs["words"])
    taken = F.col("size") * F.size("copy_shards")
    return planned.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "copy_shards")
