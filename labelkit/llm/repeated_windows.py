"""Remove passages of many words that occur more than once, by super-k-mer partitioning.

A window is a run of ``length`` words. Its minimiser is the run of three words in it with the
smallest hash. Consecutive windows mostly share their minimiser, so they travel as one packed
string to the bucket that it names, and equal windows always meet there. Each bucket sorts its
windows, which tells exactly those that occur again.

A passage that very many documents share fills its bucket with the texts around it. Such a
bucket is dealt to several parts. A part settles what repeats within it and sends on one row for
each distinct window; a second grouping, by window, finds those that other parts hold too."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus, settle
from labelkit.llm.words import CHUNK, chunks, mix, run_hasher, word_places

#: Words of a minimiser: single words are too frequent to spread windows evenly.
GRAM = 3
#: Bytes of text whose runs are packed together, and bytes of text for each bucket.
PACKED, BUCKET_BYTES = 1 << 23, 1 << 22

_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
RUNS = "bucket int, n_bytes bigint, ids array<bigint>, prints array<bigint>, places array<int>, sizes array<int>, packed binary"
FOUND = "id bigint, print bigint, begin int, end int, high bigint, low bigint"


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first word in it, minimiser, first byte and end of every run of windows that share their
    minimiser's place. Each window of a row lies in one run."""
    starts, ends, first = word_places(data, offsets)
    grams = len(starts) - GRAM + 1
    if len(starts) < length:
        return (np.empty(0, np.int64),) * 5
    hashes = run_hasher(run_hasher(_BYTE[data])(starts, ends))(slice(0, grams), slice(GRAM, None))
    lowest = hashes >> np.uint64(32) << np.uint64(32) | np.arange(grams, dtype=np.uint64)
    width, window = 1, length - GRAM + 1
    while width * 2 <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: grams - window + 1], lowest[window - width :][: grams - window + 1])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[: len(lowest)]
    at = np.flatnonzero(np.arange(len(lowest)) + length <= first[row + 1])
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    begin = np.flatnonzero(np.r_[True, (lowest[at][1:] != lowest[at][:-1]) | (np.diff(at) != 1)])
    head, tail = at[begin], at[np.r_[begin[1:], len(at)] - 1]
    row = row[head]
    return row, head - first[row], (lowest[head] >> np.uint64(32)).astype(np.int64), starts[head], ends[tail + length - 1]


def pack_runs(length: int, buckets: int, sizes_only: bool = False):
    """Cut texts (``id``, ``print``, ``text``) into runs of windows and pack those of one bucket
    together, a few megabytes of text at a time."""

    def pack(held: list[tuple]) -> pa.RecordBatch:
        ids, prints, places, minimisers = (np.concatenate([h[i] for h in held]) for i in range(4))
        runs = [r for h in held for r in h[4]]
        bucket, size = minimisers % buckets, np.fromiter(map(len, runs), np.int32, len(runs))
        order = np.argsort(bucket, kind="stable")
        begin = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        groups = np.split(order, begin[1:]) if len(order) else []
        ends = pa.array(np.r_[begin, len(order)].astype(np.int32)) if len(order) else pa.array([0], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (ids, prints, places.astype(np.int32), size)]
        packed = [None if sizes_only else pa.compress(b"".join([runs[i] for i in g]), "zstd", asbytes=True) for g in groups]
        columns = [pa.array(bucket[order][begin].astype(np.int32)), pa.array([int(size[g].sum()) for g in groups], pa.int64())]
        names = ["bucket", "n_bytes", "ids", "prints", "places", "sizes", "packed"]
        out = pa.RecordBatch.from_arrays([*columns, *lists, pa.array(packed, pa.binary())], names)
        return out.select(names[:2]) if sizes_only else out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy() for c in ("id", "print"))
            for begin, data, offsets in chunks(batch.column("text")):
                row, place, minimiser, first, end = window_runs(data, offsets, length)
                text = data.tobytes()
                held.append((ids[begin + row], prints[begin + row], place, minimiser, [text[a:b] for a, b in zip(first.tolist(), end.tolist())]))
                size += len(data)
                if size > PACKED:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return run


def unpack_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the packed runs, and each run's first word, with the number of words
    at the end."""
    words, first, total = [], [], 0
    texts, sizes, held = [], [], 0
    for i, (n_bytes, packed) in enumerate(zip(table.column("n_bytes").to_pylist(), table.column("packed"))):
        texts.append(pa.decompress(packed.as_buffer(), n_bytes, "zstd", asbytes=True))
        sizes.append(table.column("sizes")[i].values.to_numpy())
        held += n_bytes
        if held > CHUNK or i == len(table) - 1:
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum(np.concatenate(sizes))]
            starts, ends, own = word_places(data, offsets)
            words.append(run_hasher(_BYTE[data])(starts, ends))
            first.append(own[:-1] + total)
            total += len(starts)
            texts, sizes, held = [], [], 0
    return np.concatenate(words), np.r_[np.concatenate(first), total]


def repeated_windows(length: int):
    """The words covered by windows that occur more than once in a bucket or in its part."""

    def find(table: pa.Table) -> pa.Table:
        words, first = unpack_words(table)
        ids, prints, places = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "prints", "places"))
        windows = np.diff(first) - length + 1
        begin = np.r_[0, np.cumsum(windows)]
        run = np.repeat(np.arange(len(windows)), windows)
        inside = np.arange(begin[-1]) - begin[run]
        at = first[run] + inside
        high, low = (run_hasher(w)(at, at + length) for w in (words, mix(words + np.uint64(1))))
        order = np.argsort(high, kind="stable")
        same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
        again = np.zeros(len(order), bool)
        again[order] = np.r_[False, same] | np.r_[same, False]
        # windows of one run that follow each other remove one stretch of words
        hits = np.flatnonzero(again)
        edge = np.flatnonzero(np.r_[True, (np.diff(hits) != 1) | (np.diff(run[hits]) != 0)]) if len(hits) else hits
        head, tail = hits[edge], hits[np.r_[edge[1:], len(hits)] - 1] if len(hits) else hits
        none = pa.nulls(len(head), pa.int64())
        stretch = [ids[run[head]], prints[run[head]], (places[run[head]] + inside[head]).astype(np.int32), (places[run[head]] + inside[tail] + length).astype(np.int32)]
        schema = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("high", pa.int64()), ("low", pa.int64())])
        out = pa.table([*map(pa.array, stretch), none, none], schema=schema)
        if table.column("parts")[0].as_py() == 1:
            return out
        # other parts may hold a window too: say where it stands, or nothing if it is settled here
        one = order[np.r_[True, ~same]]
        where, known = run[one], again[one]
        start = (places[where] + inside[one]).astype(np.int32)
        place = [pa.array(x, mask=known) for x in (ids[where], prints[where], start, start + np.int32(length))]
        keys = [pa.array(x[one].view(np.int64)) for x in (high, low)]
        return pa.concat_tables([out, pa.table([*place, *keys], schema=schema)])

    return find


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of ``spans`` from each ``text`` and join the others by one space."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            words = text.as_buffer().to_pybytes().split()
            n_words, n_removed = len(words), 0
            if spans:
                gone = np.zeros(n_words, bool)
                for span in spans:
                    gone[span["begin"] : span["end"]] = True
                n_removed = int(gone.sum())
                words = [words[i] for i in np.flatnonzero(~gone)]
            rows.append((n_words, n_removed, b" ".join(words).decode()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_words", "n_removed", "kept"])


def remove_repeated_windows(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by one space) for
    every row.

    Words stand between ASCII white space. A word goes if a window of ``length`` words around it
    also starts anywhere else, in the same text or another; no copy stays. ``key`` is a whole
    number. Null texts are empty, and texts shorter than a window stay whole. Rows with a null or
    repeated key are texts of their own, so repeated rows remove each other. Other columns are
    left out."""
    docs = df.select(df[key].cast("long").alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    docs = docs.withColumns({"id": F.coalesce("key", F.lit(0)), "print": F.xxhash64("text")})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) + 1
    texts = docs.select("id", "print", "text")

    # buckets far above the usual size are dealt to parts; runs hold each text about three times
    loads = texts.mapInArrow(pack_runs(length, buckets, sizes_only=True), "bucket int, n_bytes bigint")
    loads = loads.groupBy("bucket").agg(F.ceil(F.sum("n_bytes") / (6 * BUCKET_BYTES)).cast("int").alias("parts"))
    loads = settle(loads.where("parts > 1"))
    runs = texts.mapInArrow(pack_runs(length, buckets), RUNS).join(loads, "bucket", "left")
    runs = runs.withColumn("parts", F.coalesce("parts", F.lit(1)))
    runs = runs.withColumn("part", F.pmod(F.xxhash64("ids", "places"), F.col("parts")))
    found = settle(runs.groupBy("bucket", "part").applyInArrow(repeated_windows(length), FOUND))

    span = F.struct("id", "print", "begin", "end")
    shared = found.where("high is not null").groupBy("high", "low")
    shared = shared.agg(F.count("*").alias("parts"), F.collect_list(F.when(F.col("begin").isNotNull(), span)).alias("spans"))
    spans = found.where("high is null").select("id", "print", "begin", "end").union(shared.where("parts > 1").select(F.inline("spans")))
    spans = spans.groupBy("id", "print").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    out = docs.join(spans, ["id", "print"], "left").select("key", "text", "spans")
    return out.mapInArrow(cut_words, "key bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("key", key)


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all passages of 35 words that occur again are gone."""
    out = remove_repeated_windows(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
