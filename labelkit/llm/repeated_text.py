"""Remove passages that earlier documents hold already, by merging Burrows-Wheeler transforms.

Byte strings of ``length`` are brought together by an anchor that each contains: the
smallest hash of the short byte runs in it. Neighbouring strings with the same anchor form a
segment. Documents are dealt to blocks, and each block sends the hashes of its distinct
segments, but no text, to be matched by anchor. What comes back is two bits a segment: whether an
earlier document holds all of it, and whether another one has its anchor and the text on one side of
it in other text. A common phrase alone is not enough, so the share of such segments does not grow
with the number of documents.

Only the latter segments travel as bytes, once each however many copies there are. They are
sorted in shards, and the shards' transforms are merged by refining their interleave one
symbol a round, which also tells which strings share a prefix of that length. No suffixes of
different shards are ever compared or sorted again."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus
from labelkit.llm.words import chunks, run_hasher

#: Bytes of an anchor: longer ones are shared less often by chance, but there are more of them.
ANCHOR = 20
#: Segments whose suffixes are sorted together; UTF-8 never holds the byte END.
SHARD, END = 512, 255
#: Segments whose shards are merged together, as long as one anchor does not have more.
MERGED = 2048
#: Bytes of text in a block of documents, on average.
BLOCK_BYTES = 1 << 23

_BYTE = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)


def segments_of(data: np.ndarray, offsets: np.ndarray, length: int, with_sides: bool = False) -> tuple[np.ndarray, ...]:
    """Row, anchor, digest, first and last start (in the row) of every segment: a run of strings of
    ``length`` bytes that share their anchor's place. Each string of a row lies in one segment.

    A string reaches past its anchor, on one side or the other, by half of its remaining bytes. So
    segments share a string only if they agree in such a piece left or right of the anchor. The
    last array, ``with_sides``, holds short hashes of both pieces, or 0 where a segment ends before."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5 + (np.empty(0, np.int32),) * with_sides
    hashes = run_hasher(_BYTE[data])
    grams = len(data) - ANCHOR + 1
    lowest = hashes(slice(0, grams), slice(ANCHOR, None)) >> np.uint64(32) << np.uint64(32) | np.arange(grams, dtype=np.uint64)
    width, window = 1, length - ANCHOR + 1
    while width * 2 <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: grams - window + 1], lowest[window - width :][: grams - window + 1])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + length <= offsets[row + 1])
    if not len(starts):
        return (np.empty(0, np.int64),) * 5 + (np.empty(0, np.int32),) * with_sides
    picked = lowest[starts]
    begin = np.flatnonzero(np.r_[True, (picked[1:] != picked[:-1]) | (np.diff(starts) != 1)])
    first, last = starts[begin], starts[np.r_[begin[1:], len(starts)] - 1]
    digest = hashes(first, last + length).view(np.int64)
    found = row[first], (picked[begin] >> np.uint64(32)).astype(np.int64), digest, first - offsets[row[first]], last - offsets[row[first]]
    if not with_sides:
        return found
    at, half = (picked[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64), (length - ANCHOR) // 2
    sides = np.zeros((len(first), 2), np.uint16)
    for side, low in enumerate((at - half, at + ANCHOR)):
        whole = np.flatnonzero((low >= first) & (low + half <= last + length))
        sides[whole, side] = np.maximum(hashes(low[whole], low[whole] + half) >> np.uint64(48), 1)
    return *found, sides.view(np.int32).ravel()


def to_planes(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight side by side, which lets compression drop
    those that hardly change."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


class Block(NamedTuple):
    """The segments of a block's documents and its entries: the distinct segments in an order that
    depends on the documents alone, each with its bucket and the smallest id that holds it."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    entry: np.ndarray
    bucket: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    sides: np.ndarray
    owner: np.ndarray
    sample: np.ndarray


def read_block(table: pa.Table, length: int, buckets: int) -> Block:
    """Cut a block's documents (``id``, ``text``) into segments; ``sample`` is one segment of each
    entry, taken from its owner."""
    ids = table.column("id").to_numpy()
    text = table.column("text").cast(pa.large_string()).combine_chunks()
    parts = [(begin, segments_of(data, offsets, length, with_sides=True)) for begin, data, offsets in chunks(text)]
    row = np.concatenate([begin + p[0] for begin, p in parts])
    anchor, digest, first, last, sides = (np.concatenate([p[i] for _, p in parts]) for i in range(1, 6))
    # equal digests mean equal segments, so one sort of plain numbers brings all copies together
    known, holder = np.unique(ids, return_inverse=True)
    order = np.argsort(digest)
    new = np.diff(digest[order], prepend=~digest[order[:1]]) != 0
    group, holder = np.cumsum(new) - 1, holder[row[order]]
    lowest = np.minimum.reduceat(holder, np.flatnonzero(new))
    own = np.flatnonzero(holder == lowest[group])
    sample = order[own[np.diff(group[own], prepend=-1) > 0]]
    bucket = anchor[sample] % buckets
    small = [x.astype(np.uint16) if n <= 1 << 16 else x for x, n in ((lowest, len(known)), (bucket, buckets))]
    rank = np.lexsort(small)
    place = np.empty_like(rank)
    place[rank] = np.arange(len(rank))
    entry = np.empty(len(order), np.int64)
    entry[order] = place[group]
    owner, sample = known[lowest], sample[rank]
    return Block(row, first, last, entry, bucket[rank], anchor[sample], digest[sample], sides[sample], owner[rank], sample)


def match_entries(table: pa.Table) -> pa.Table:
    """For the entries of all blocks in one bucket, two bit strings a block: ``repeated`` (an earlier
    document of another block holds the segment) and ``unclear`` (the entry stands for all copies
    of its segment, and different segments of other documents share its anchor and a side of it)."""
    anchors, digests, sides = (table.column(c).combine_chunks() for c in ("anchors", "digests", "sides"))
    sizes = anchors.value_lengths().to_numpy()
    anchor, digest = anchors.flatten().to_numpy(), digests.flatten().to_numpy()
    owner = np.concatenate([from_planes(x) for x in table.column("owners").to_pylist()])
    order = np.lexsort((owner, digest, anchor))
    anchor, digest, owner = anchor[order], digest[order], owner[order]
    other = np.r_[True, anchor[1:] != anchor[:-1]]
    new = other | np.r_[True, digest[1:] != digest[:-1]]
    lowest = owner[new]
    begin = np.flatnonzero(other[new])
    several = np.minimum.reduceat(lowest, begin) != np.maximum.reduceat(lowest, begin)
    marks = np.zeros((2, len(order)), bool)
    marks[0, order] = lowest[np.cumsum(new) - 1] < owner
    group = np.cumsum(other) - 1
    tried = np.flatnonzero(new & several[group])
    pieces = np.ascontiguousarray(sides.flatten().to_numpy()[order[tried]]).view(np.uint16).reshape(-1, 2)
    for piece in pieces.T:
        some = tried[piece > 0]
        if len(some):
            place = group[some] << 16 | piece[piece > 0]
            by_place = np.argsort(place)
            some, place = some[by_place], place[by_place]
            begin = np.flatnonzero(np.diff(place, prepend=-1))
            several = np.minimum.reduceat(owner[some], begin) != np.maximum.reduceat(owner[some], begin)
            marks[1, order[some]] |= np.repeat(several, np.diff(begin, append=len(some)))
    cuts = np.cumsum(sizes)[:-1]
    repeated, unclear = ([np.packbits(m).tobytes() for m in np.split(x, cuts)] for x in marks)
    columns = {"repeated": pa.array(repeated, pa.binary()), "unclear": pa.array(unclear, pa.binary())}
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket")} | columns)


def read_marks(block: Block, table: pa.Table, name: str) -> np.ndarray:
    """One of the bits that ``match_entries`` found, for each entry of the block."""
    out = np.zeros(len(block.bucket), bool)
    for bucket, bits in zip(table.column("bucket").to_pylist(), table.column(name).to_pylist()):
        if bits is not None:
            a, b = np.searchsorted(block.bucket, [bucket, bucket + 1])
            out[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return out


def shard_transform(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of sorted ``segments``, each closed by END, with the segment and
    offset of every suffix in sorted order."""
    size = np.array([len(s) + 1 for s in segments])
    text = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    start = np.r_[0, np.cumsum(size)]
    segment = np.repeat(np.arange(len(segments)), size)
    offset = np.arange(len(text)) - start[segment]
    padded = np.r_[text, np.full(size.max(), END, np.uint8)]
    keys = np.lib.stride_tricks.sliding_window_view(padded, size.max())[: len(text)].copy()
    keys[np.arange(size.max()) >= (size[segment] - offset)[:, None]] = END
    order = np.argsort(keys.view(f"S{size.max()}").ravel(), kind="stable")
    before = np.where(offset == 0, END, text[np.arange(len(text)) - 1])
    return before[order], segment[order], offset[order]


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shard transforms: the shard of each suffix in merged order by ``depth`` symbols, and
    its interval, a number shared by the suffixes that agree in all of them.

    A round puts one more symbol in front: taking the transforms' symbols in the present order
    and sorting them stably gives the order by one symbol more."""
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.int32), [len(t) for t in transforms])
    interval = np.zeros(len(shard), np.int32 if len(shard) < 1 << 31 else np.int64)
    small = np.uint8 if len(transforms) <= 256 else np.int32
    for _ in range(depth):
        merged = np.empty_like(symbols)
        merged[np.argsort(shard.astype(small), kind="stable")] = symbols
        order = np.argsort(merged, kind="stable")
        shard, symbol, interval = shard[order], merged[order], interval[order]
        interval = np.cumsum(np.r_[False, (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])], dtype=interval.dtype)
    return shard, interval


def first_owners(segments: list[bytes], owner: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each of the sorted distinct ``segments``, the smallest
    ``owner`` of a segment that holds it."""
    parts = [shard_transform(segments[i : i + SHARD]) for i in range(0, len(segments), SHARD)]
    shard, interval = merge_transforms([p[0] for p in parts], length)
    back = np.argsort(shard, kind="stable")
    interval = interval[back]
    segment = np.concatenate([p[1] + i * SHARD for i, p in enumerate(parts)])
    offset = np.concatenate([p[2] for p in parts])
    size = np.array([len(s) for s in segments])
    whole = offset + length <= size[segment]
    lowest = np.full(interval.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, interval[whole], owner[segment[whole]])
    begin = np.r_[0, np.cumsum(size - length + 1)]
    found = np.empty(begin[-1], np.int64)
    found[begin[segment[whole]] + offset[whole]] = lowest[interval[whole]]
    return np.split(found, begin[1:-1])


def may_repeat(segments: pa.Array, anchor: np.ndarray, length: int) -> np.ndarray:
    """Whether each of the distinct ``segments`` can share a string of ``length`` bytes with another.
    Such a string reaches past the anchor, on one side or the other, by half of its remaining bytes,
    so segments that agree with no other on either side are done."""
    segments = segments.cast(pa.large_binary())
    offsets = np.frombuffer(segments.buffers()[1], np.int64)[segments.offset : segments.offset + len(segments) + 1]
    data = np.frombuffer(segments.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    begin, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    hashes = run_hasher(_BYTE[data])
    grams = hashes(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None)) >> np.uint64(32)
    own = np.repeat(np.arange(len(segments)), end - begin)[: len(grams)]
    at = np.flatnonzero(grams == anchor[own].astype(np.uint64))
    at = at[at + ANCHOR <= end[own[at]]]
    at = at[np.diff(own[at], prepend=-1) > 0]
    out, half = np.zeros(len(segments), bool), (length - ANCHOR) // 2
    for low, high in ((at - half, at + ANCHOR), (at, at + ANCHOR + half)):
        whole = np.flatnonzero((low >= begin) & (high <= end))
        _, which, count = np.unique(hashes(low[whole], high[whole]), return_inverse=True, return_counts=True)
        out[whole[count[which] > 1]] = True
    return out


def compare_segments(length: int):
    """Find the strings of each segment that an earlier document holds too."""

    def compare_some(table: pa.Table) -> pa.Table:
        table = table.sort_by("segment")
        segments, owner = table.column("segment").to_pylist(), table.column("owner").to_numpy()
        unique = np.array([i for i, s in enumerate(segments) if not i or s != segments[i - 1]])
        found = first_owners([segments[i] for i in unique], np.minimum.reduceat(owner, unique), length)
        which = np.searchsorted(unique, np.arange(len(segments)), "right") - 1
        places = [np.flatnonzero(found[w] < o).astype(np.int32) for w, o in zip(which, owner)]
        some = np.flatnonzero([len(p) for p in places])
        out = table.select(["block", "entry"]).take(some)
        return out.append_column("places", pa.array([places[i] for i in some], pa.list_(pa.int32())))

    def compare(table: pa.Table) -> pa.Table:
        # strings under different anchors differ, so a few anchors are compared at a time
        shared = may_repeat(table.column("segment").combine_chunks(), table.column("anchor").to_numpy(), length)
        table = table.filter(pa.array(shared)).sort_by("anchor")
        if not len(table):
            return pa.table([[]] * 3, schema=pa.schema([("block", pa.int32()), ("entry", pa.int64()), ("places", pa.list_(pa.int32()))]))
        begin = np.flatnonzero(np.diff(table.column("anchor").to_numpy(), prepend=-1))
        cuts = begin[np.diff(begin // MERGED, prepend=-1) > 0]
        return pa.concat_tables([compare_some(table.slice(a, b - a)) for a, b in zip(cuts, np.r_[cuts[1:], len(table)])])

    return compare


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) for every row.

    A byte goes if a string of ``length`` bytes around it also starts in a document with a
    smaller key; repeats within one document stay. Null texts are empty; texts shorter than
    ``length`` stay whole. ``key`` is a whole number that tells documents apart; rows with a
    null key stay whole and take nothing from others."""
    docs = df.select(df[key].cast("long").alias("id"), F.coalesce(df[text], F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # a bucket takes about as many entries as a block sends
    blocks = buckets = math.ceil(size / BLOCK_BYTES) + 1
    # every use below reads the same shuffle, so texts move once
    known = docs.where("id is not null").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartition("block")

    def send(table: pa.Table) -> pa.Table:
        block = read_block(table, length, buckets)
        held, begin = np.unique(block.bucket, return_index=True)
        ends = pa.array(np.r_[begin, len(block.bucket)].astype(np.int32))
        anchors, digests = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (block.anchor.astype(np.uint32).view(np.int32), block.digest))
        sides = pa.ListArray.from_arrays(ends, pa.array(block.sides))
        owners = pa.array([to_planes(x) for x in np.split(block.owner, begin[1:])] if len(held) else [], pa.binary())
        number = pa.array(np.full(len(held), table.column("block")[0].as_py(), np.int32))
        columns = {"bucket": pa.array(held.astype(np.int32)), "block": number, "anchors": anchors, "digests": digests}
        return pa.table(columns | {"sides": sides, "owners": owners})

    entries = known.groupBy("block").applyInArrow(send, "bucket int, block int, anchors array<int>, digests array<bigint>, sides array<int>, owners binary")
    marks = entries.groupBy("bucket").applyInArrow(match_entries, "block int, bucket int, repeated binary, unclear binary")

    def fetch(table: pa.Table, marks: pa.Table) -> pa.Table:
        block = read_block(table, length, buckets)
        entry = np.flatnonzero(read_marks(block, marks, "unclear"))
        sample = block.sample[entry]
        texts, row = table.column("text").combine_chunks(), None
        segments = []
        for at in np.argsort(block.row[sample], kind="stable"):
            if block.row[sample[at]] != row:
                row = block.row[sample[at]]
                data = texts[row].as_py().encode()
            segments.append((at, data[block.first[sample[at]] : block.last[sample[at]] + length]))
        segments = [s for _, s in sorted(segments)]
        number = pa.array(np.full(len(entry), marks.column("block")[0].as_py() if len(marks) else 0, np.int32))
        columns = [pa.array(block.bucket[entry].astype(np.int32)), number, pa.array(entry)]
        columns += [pa.array(block.anchor[entry]), pa.array(block.owner[entry]), pa.array(segments, pa.binary())]
        return pa.table(columns, ["bucket", "block", "entry", "anchor", "owner", "segment"])

    unclear = known.groupBy("block").cogroup(marks.groupBy("block"))
    unclear = unclear.applyInArrow(fetch, "bucket int, block int, entry bigint, anchor bigint, owner bigint, segment binary")
    places = unclear.groupBy("bucket").applyInArrow(compare_segments(length), "block int, entry bigint, places array<int>")

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([[]] * 5, schema=kept_schema)
        block = read_block(table, length, buckets)
        ids = table.column("id").to_numpy()
        whole = read_marks(block, found, "repeated")[block.entry] | (block.owner[block.entry] < ids[block.row])
        some = found.filter(found.column("entry").is_valid())
        partly = dict(zip(some.column("entry").to_pylist(), some.column("places")))
        by_row = np.argsort(block.row, kind="stable")
        begin = np.searchsorted(block.row[by_row], np.arange(len(ids) + 1))
        rows = []
        for i, value in enumerate(table.column("text")):
            data = value.as_py().encode()
            edge = np.zeros(len(data) + 1, np.int64)
            own = by_row[begin[i] : begin[i + 1]]
            gone = own[whole[own]]
            np.add.at(edge, block.first[gone], 1)
            np.add.at(edge, block.last[gone] + length, -1)
            for segment in own[~whole[own]] if partly else ():
                if (at := partly.get(int(block.entry[segment]))) is not None:
                    at = at.values.to_numpy() + block.first[segment]
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + length, -1)
            out = np.cumsum(edge)[:-1] > 0
            spans = np.count_nonzero(out & ~np.r_[False, out[:-1]])
            rows.append((int(ids[i]), len(data), int(out.sum()), spans, np.frombuffer(data, np.uint8)[~out].tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), kept_schema)], schema=kept_schema)

    kept_schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    found = marks.drop("unclear").unionByName(places, allowMissingColumns=True)
    out = known.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    data = F.encode("text", "UTF-8")
    nameless = docs.where("id is null").select("id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), data)
    return out.union(nameless).withColumnRenamed("id", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that earlier documents hold are gone."""
    out = remove_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
