"""Near-duplicate documents by an LSH forest of MinHash signatures.

Each tree of the forest sorts all signatures by its own minhashes. Neighbours share the
longest common prefix: where texts are few, one equal minhash makes neighbours; in dense
regions only longer prefixes do, so depth adapts to the region, down to the whole
signature. Neighbours whose sketches agree well enough are joined to loose clusters. Inside
these, links are confirmed on the full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.components import connected_components
from labelkit.llm.tables import read_corpus, settle
from labelkit.llm.words import chunks, hash_shingles, hash_words, mix, shingle_sets

TREES, DEPTH, NEIGHBOURS = 12, 5, 32
#: Shingles compared in one task; larger clusters are cut into parts that meet pair by pair.
TASK_SHINGLES = 1 << 21

_ODD = np.random.default_rng(11).integers(1, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)


def _signatures(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int64)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            minima = np.zeros((batch.num_rows, TREES * DEPTH), np.uint32)
            for row, data, offsets in chunks(batch.column("text")):
                found, start = hash_shingles(*hash_words(data, offsets), n)
                sets = [np.unique(found[a:b]) for a, b in zip(start, start[1:])]
                length = np.array([len(s) for s in sets])
                rows = row + np.flatnonzero(length)
                size[row : row + len(sets)] = length
                if not len(rows):
                    continue
                hashes = np.concatenate(sets)
                begin = np.r_[0, np.cumsum(length[length > 0])[:-1]]
                sums[0, rows] = np.add.reduceat(hashes, begin)
                sums[1, rows] = np.add.reduceat(mix(hashes + np.uint64(1)), begin)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i, odd in enumerate(_ODD):
                    drawn = short * odd
                    minima[rows, i] = np.minimum.reduceat(drawn ^ (drawn >> np.uint32(15)), begin)
            ordered, sketch = minima.astype(">u4"), minima.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(size),
                    *(pa.array(s.view(np.int64)) for s in sums),
                    pa.array([r.tobytes() for r in ordered], pa.binary()),
                    pa.array([r.tobytes() for r in sketch], pa.binary()),
                ],
                ["id", "n_shingles", "sum1", "sum2", "minima", "sketch"],
            )

    return sign


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected with each of ``n`` indices by the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _neighbour_links(least: float):
    """Links within a sorted run: neighbours under the same first minhash whose sketches agree in
    a share ``least`` of places. Each row is linked once, with the first of its cluster."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[np.ndarray] = []
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            head = np.frombuffer(b"".join(batch.column("head").to_pylist()), ">u4").astype(np.int64)
            head = head + (batch.column("tree").to_numpy(zero_copy_only=False).astype(np.int64) << 32)
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
            ids, head, sketch = (np.concatenate(x) for x in zip(last, (ids, head, sketch))) if last else (ids, head, sketch)
            pairs = []
            for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                a = np.flatnonzero(head[:-step] == head[step:])
                for part in np.array_split(a, len(a) // 100_000 + 1):
                    pairs.append((part, step, (sketch[part] == sketch[part + step]).mean(axis=1) >= least))
            a = np.concatenate([p[ok] for p, _, ok in pairs] or [np.empty(0, np.int64)])
            b = np.concatenate([p[ok] + s for p, s, ok in pairs] or [np.empty(0, np.int64)])
            root = _roots(len(ids), a, b)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
            last = [x[-NEIGHBOURS:] for x in (ids, head, sketch)]

    return link


def _confirmed_links(n: int, percent: int):
    """Links between texts of one task whose full shingle sets reach ``percent``, one for each text
    that is linked with an earlier one's cluster. An inverted index counts common shingles."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        sets = [s for c in table.column("text").chunks for s in shingle_sets(c, n)]
        size = np.array([len(s) for s in sets], np.int64)
        start = np.r_[0, np.cumsum(size)]
        _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(ids)), size)[np.argsort(which, kind="stable")]
        begin = np.r_[0, np.cumsum(count)]
        a, b = [], []
        for i in range(1, len(ids)):
            shared = which[start[i] : start[i + 1]]
            shared = shared[count[shared] > 1]
            if len(shared):
                many = count[shared]
                at = np.repeat(begin[shared] - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
                common = np.bincount(owners[at], minlength=len(ids))[:i]
                near = np.flatnonzero(100 * common >= percent * (size[:i] + size[i] - common))
                a.append(np.full(len(near), i))
                b.append(near)
        none = [np.empty(0, np.int64)]
        root = _roots(len(ids), np.concatenate(a or none), np.concatenate(b or none))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return confirm


def _comparison_groups(members: DataFrame) -> DataFrame:
    """Add ``task``: small clusters share tasks; the texts of a cluster beyond ``TASK_SHINGLES`` are
    dealt to parts, and every two parts meet in a task of their own."""
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    tasks = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(4 * total / TASK_SHINGLES))
    parts = F.ceil(F.col("weight") / TASK_SHINGLES).cast("int")
    members = members.join(weights, "component").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.concat_ws(":", "component", F.least(p, own).cast("string"), F.greatest(p, own).cast("string")),
    )
    shared = F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"))
    return members.select("id", F.explode(F.when(F.col("parts") > 1, meets).otherwise(shared)).alias("task"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` for every row of ``df``.

    A text's set holds its distinct shingles of ``words`` words (between ASCII white space, A-Z
    taken as a-z); a shorter text is one shingle. Texts are linked when their sets'
    Jaccard similarity is ``percent`` or more, and a component is the smallest key that links
    reach. Equal sets form one class first, however many copies there are.

    Null, empty and blank texts have no shingles and are linked with nothing. ``key`` is a
    whole number; rows that share one are taken as one document, and a null key stays alone."""
    docs = df.select(df[key].cast("long").alias("id"), df[text].alias("text"))
    schema = "id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, minima binary, sketch binary"
    signed = settle(docs.mapInArrow(_signatures(words), schema))
    same = ["n_shingles", "sum1", "sum2"]
    classes = signed.where("n_shingles > 0 and id is not null").groupBy(*same)
    classes = settle(classes.agg(F.min("id").alias("id"), F.first("minima").alias("minima"), F.first("sketch").alias("sketch")))

    share = percent / 100
    least = share - 4.5 * math.sqrt(share * (1 - share) / (TREES * DEPTH))
    forest = classes.select("id", "sketch", "minima", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    place = F.col("tree") * (4 * DEPTH) + 1
    # a tree's sketch starts behind its own minhashes, so it orders texts that agree in all of these
    after = (F.col("tree") + 1) * DEPTH
    turned = F.concat(F.substring("sketch", after + 1, F.lit(TREES * DEPTH)), F.substring("sketch", F.lit(1), after))
    forest = forest.select("tree", F.substring("minima", place, F.lit(4 * DEPTH)).alias("prefix"), "id", turned.alias("sketch"))
    runs = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = forest.repartitionByRange(runs, "tree", "prefix", "sketch").sortWithinPartitions("tree", "prefix", "sketch", "id")
    forest = forest.select("tree", F.substring("prefix", 1, 4).alias("head"), "id", "sketch")
    loose = connected_components(forest.mapInArrow(_neighbour_links(least), "a bigint, b bigint"))

    members = loose.withColumnRenamed("node", "id").join(classes.select("id", "n_shingles"), "id")
    groups = _comparison_groups(members).join(docs, "id")
    links = groups.groupBy("task").applyInArrow(_confirmed_links(words, percent), "a bigint, b bigint")
    linked = connected_components(links)

    named = classes.join(linked, classes["id"] == linked["node"], "left")
    named = named.select(*same, F.coalesce("component", "id").alias("component"))
    out = signed.select("id", *same).join(named, same, "left")
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    return out.select(
        F.col("id").alias(key), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component")
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are 85 percent alike or more; the document with
    the smallest id of each group is kept."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, words=3, percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
