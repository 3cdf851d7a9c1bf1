"""Align the tokens of two tokenizers over the same text.

Both cut the same bytes. Where tokens of both end at the same byte, the text falls apart into
groups that can be aligned on their own. These cuts are found by divide and conquer: look for a
common end near the middle of an interval by bisection, then do the same on both halves; an
interval without a cut is a group.

Most text is made of words seen before, and no token reaches over the space between two words, so
each block of texts aligns its distinct words once. How often two tokens overlap in the whole
corpus is counted over the blocks' distinct pairs, and the counts come back to each block by a
join; links themselves never travel."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus, settle

#: Characters of text in a block.
BLOCK = 3 << 20
#: A space and the word behind it; other white space stays between words, and the end with the last.
WORD = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?")
#: How byte-level vocabularies cut a text before they merge bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A block's distinct pairs of tokens with the number of their links, and its words and texts, packed.
BLOCKS = "block bigint, a array<int>, b array<int>, n array<bigint>, packed binary"
ALIGNED = "key bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"

Encoder = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself for visible
    Latin-1 characters, and those from U+0100 on, in order, for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(model: bytes, kind: str) -> Encoder:
    """A function from texts that begin with a space to token ids, and the bytes of every token. The
    file is a byte-level one of ``tokenizers`` (``json``) or its ranks (``tiktoken``), which cut alike but
    several times faster, or one of SentencePiece (``model``) that puts the first space there itself.
    Special tokens' strings in a text are plain text."""
    if kind == "json":
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer, alphabet = Tokenizer.from_str(model.decode()), byte_alphabet()
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = {t["id"] for t in json.loads(model)["added_tokens"]}
        names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
        table = [b"" if i in added else bytes(alphabet[c] for c in name) for i, name in enumerate(names)]
        return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], table
    if kind == "tiktoken":
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, model.splitlines())}
        encoding = Encoding("ranks", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        return lambda texts: [*map(encoding.encode_ordinary, texts)], table
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        table = []
        for i in range(pieces.get_piece_size()):
            name = pieces.id_to_piece(i)
            table.append(bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode())
        return lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1), table
    raise ValueError(f"no tokenizer library for files of kind {kind!r}")


def common_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all values that ``b`` holds too; both ascend.

    All open intervals of ``a`` are searched at once. Each starts at its middle and moves right, from
    the next value of ``b`` to the next of ``a``, until both agree. Then the interval is split there; if
    there is no such value up to its end, only the part before the middle stays."""
    found = []
    low, high = np.array([0]), np.array([len(a)])
    at = middle = (low + high) // 2
    while len(low):
        done = at >= high
        value = a[np.minimum(at, len(a) - 1)]
        ahead = b[np.minimum(np.searchsorted(b, value), len(b) - 1)]
        cut = ~done & (ahead == value)
        # nothing is left in b once it ends before the value
        done |= ahead < value
        moving = ~done & ~cut
        found.append(at[cut])
        low, high, at, middle = (
            np.r_[low[moving], low[cut], at[cut] + 1, low[done]],
            np.r_[high[moving], middle[cut], high[cut], middle[done]],
            np.r_[np.searchsorted(a, ahead[moving]), np.full(2 * cut.sum() + done.sum(), -1)],
            np.r_[middle[moving], np.full(2 * cut.sum() + done.sum(), -1)],
        )
        fresh = at < 0
        at[fresh] = middle[fresh] = (low[fresh] + high[fresh]) // 2
        some = low < high
        low, high, at, middle = low[some], high[some], at[some], middle[some]
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


class Words(NamedTuple):
    """Aligned words. Tokens of one kind stand behind each other in ``ids``, and ``counts`` says how many
    each word has. The ends of all tokens cut a word into stretches, each inside one token of either
    kind: ``ends`` holds 1 for a stretch that ends with a first token, 2 with a second one and 3 with
    both, ``n_links`` the stretches of each word. ``wrong`` words don't come back from a tokenizer."""

    counts: list[np.ndarray]
    ids: list[np.ndarray]
    ends: np.ndarray
    n_links: np.ndarray
    wrong: np.ndarray


def align_words(words: list[str], encoders: tuple[Encoder, Encoder]) -> Words:
    """Align the tokens of each word. All words stand on one line, where the end of each is a cut."""
    ids = [encode(words) for encode, _ in encoders]
    wrong = np.zeros(len(words), bool)
    for found, (_, table) in zip(ids, encoders):
        if b"".join(map(table.__getitem__, chain.from_iterable(found))) != "".join(words).encode():
            wrong |= [b"".join([table[t] for t in tokens]) != w.encode() for w, tokens in zip(words, found)]
    for i in np.flatnonzero(wrong):
        ids[0][i] = ids[1][i] = []
    counts = [np.fromiter(map(len, found), np.int32, len(words)) for found in ids]
    ids = [np.fromiter(chain.from_iterable(found), np.int32, n.sum()) for found, n in zip(ids, counts)]
    places = [np.cumsum(np.fromiter(map(len, table), np.int64, len(table))[tokens]) for tokens, (_, table) in zip(ids, encoders)]
    either = np.union1d(*places)
    ends = np.ones(len(either), np.uint8)
    ends[np.searchsorted(either, places[1])] = 2
    ends[np.searchsorted(either, places[0][common_cuts(*places)])] = 3
    last = np.r_[0, places[0]][np.cumsum(counts[0])]
    return Words(counts, ids, ends, np.diff(np.searchsorted(either, last, "right"), prepend=0), wrong)


def linked_pairs(ids: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each stretch the two tokens in which it lies, the first id in the upper half."""
    a, b = (tokens[np.cumsum(e) - e] for tokens, e in zip(ids, (ends & 1, ends.astype(np.int64) >> 1)))
    return a.astype(np.int64) << 32 | b


def group_texts(counts: list[np.ndarray], ids: list[np.ndarray], ends: np.ndarray) -> list[str]:
    """The groups of each word, as ``a1,a2|b1;a3|b2,b3``."""
    cut = ends == 3
    group = np.cumsum(cut) - cut
    own = [group[(ends & kind) > 0] for kind in (1, 2)]
    order = np.argsort(np.concatenate([2 * own[0], 2 * own[1] + 1]), kind="stable")
    # a comma follows each token, but a bar the last of the first kind in a group, a semicolon that of the second
    mark = np.concatenate([(np.diff(g, append=-1) != 0) * k for g, k in zip(own, (1, 2))])[order]
    tokens, place = np.unique(np.concatenate(ids)[order], return_inverse=True)
    names = [f"{i}{m}" for m in ",|;" for i in tokens.tolist()]
    text = [*map(names.__getitem__, (place + len(tokens) * mark).tolist())]
    end = np.cumsum(counts[0] + counts[1]).tolist()
    return ["".join(text[i:j])[:-1] for i, j in zip([0, *end], end)]


def split_words(text: str) -> list[str]:
    """A text behind one space, cut before each space that ends a word. Nothing is lost."""
    return (WORD.findall(" " + text) or [" " + text]) if text else []


def pack(keys: list[int], *numbers: np.ndarray) -> bytes:
    """Keys and lists of whole numbers from 0 up as compressed bytes, which take far less room in
    files and shuffles than arrays do."""
    small = [pa.array(n.astype(np.min_scalar_type(n.max(initial=0)))) for n in numbers]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.array(keys, pa.int64()), *small)]
    batch, out = pa.RecordBatch.from_arrays(columns, [*map(str, range(len(columns)))]), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(value: pa.Scalar) -> tuple[pa.Array, list[np.ndarray]]:
    keys, *numbers = (c[0].values for c in pa.ipc.open_stream(value.as_buffer()).read_next_batch().columns)
    return keys, [n.to_numpy() for n in numbers]


def align_blocks(models: list[tuple[bytes, str]]):
    """Align the distinct words of each block of texts. A text is kept as places in the list of words."""

    def align_block(number: int, keys: list[int], texts: list[str], encoders) -> pa.RecordBatch:
        known: dict[str, int] = {}
        words = [np.array([known.setdefault(w, len(known)) for w in split_words(t)], np.int32) for t in texts]
        found = align_words(list(known), encoders)
        if found.wrong.any():
            # a text with a word that tokens do not give back has no tokens at all
            words = [w[:0] if found.wrong[w].any() else w for w in words]
        flat = np.concatenate(words)
        uses = np.repeat(np.bincount(flat, minlength=len(known)), found.n_links)
        pairs, place = np.unique(linked_pairs(found.ids, found.ends), return_inverse=True)
        row = {
            "block": number,
            "a": (pairs >> 32).astype(np.int32),
            "b": (pairs & 0xFFFFFFFF).astype(np.int32),
            "n": np.bincount(place, uses, minlength=len(pairs)).astype(np.int64),
            "packed": pack(keys, *found.counts, *found.ids, found.n_links, found.ends, np.array([*map(len, words)]), flat),
        }
        types = [pa.int64(), *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = tuple(load_encoder(*m) for m in models)
        number, keys, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                keys.append(key)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > BLOCK:
                    yield align_block(number, keys, texts, encoders)
                    number, keys, texts, size = number + 1, [], [], 0
        if keys:
            yield align_block(number, keys, texts, encoders)

    return run


def add_up(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The figures of every text of a block, from its words and the corpus-wide ``counts`` of its pairs."""
    keys, (*found, n_links, ends, n_words, words) = unpack(block.column("packed")[0])
    sizes, ids = [n.astype(np.int64) for n in found[:2]], found[2:]
    pairs = counts.column("a").to_numpy().astype(np.int64) << 32 | counts.column("b").to_numpy()
    order = np.argsort(pairs)
    place = order[np.searchsorted(pairs[order], linked_pairs(ids, ends))]
    per_link = [ends == 3, np.ones(len(ends)), *(counts.column(c).to_numpy()[place] for c in ("best", "total"))]

    def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][np.r_[0, np.cumsum(sizes, dtype=np.int64)]])

    sums = [totals(x[words], n_words) for x in (*sizes, *(totals(x, n_links) for x in per_link))]
    groups = pa.array(group_texts(sizes, ids, ends), pa.string()).take(pa.array(words))
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_words)].astype(np.int32)), groups), ";")
    return pa.table([keys, *map(pa.array, sums), texts], ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(df: DataFrame, file_a: str, file_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text, behind a space, as two tokenizer files cut it: ``key``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links (pairs of tokens that share bytes), and ``groups``, their
    ids as ``a1,a2|b1;a3|b2,b3``. Over all texts, a pair of ids counts as often as links hold it;
    ``count_sum`` adds the counts of a text's links, and ``n_best`` says how many are the most frequent of
    their second id.

    ``key`` is a whole number and may be null or repeated; each row is a text of its own. Texts that
    are null or empty, or that either tokenizer does not give back byte by byte, have no tokens.
    Other columns are left out. No token of either file may hold a space behind another character."""
    models = []
    for path in (file_a, file_b):
        with open(path, "rb") as f:
            models.append((f.read(), path.rsplit(".", 1)[-1]))
        if any(re.search(r"\S ", token.decode(errors="replace")) for token in load_encoder(*models[-1])[1]):
            raise ValueError(f"{path} has tokens that reach from one word into the next")
    docs = df.select(df[key].cast("long").alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    blocks = settle(docs.mapInArrow(align_blocks(models), BLOCKS))

    seen = blocks.select(F.col("block").alias("home"), F.inline(F.arrays_zip("a", "b", "n")))
    totals = seen.groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = (F.col("total") == F.max("total").over(Window.partitionBy("b"))).cast("long")
    counts = seen.join(totals.withColumn("best", best), ["a", "b"]).select("home", "a", "b", "total", "best")
    out = blocks.select("block", "packed").groupBy("block").cogroup(counts.groupBy("home")).applyInArrow(add_up, ALIGNED)
    return out.withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level tokenizer and a piece tokenizer cut every document, side by side. Their files
    are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    out = align_tokens(read_corpus(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return out.withColumn("groups_sha256", digest).drop("groups")
