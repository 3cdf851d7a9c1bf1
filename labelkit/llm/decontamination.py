"""Find benchmark items that leaked into documents, word for word or rephrased.

Passages that hold enough of an item's rarest words are candidates;
the longest common subsequence of words and a check for the item's answer decide."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus
from labelkit.llm.words import chunks, hash_words

#: Every ``STEP`` words of a document begin a passage (more often for items of under twice as many words).
STEP = 16
#: Words are counted by this many slots of their hash, and the counts are summed in so many slices.
SLOTS, SLICES = 1 << 16, 8


def _word_lists(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in chunks(pa.array(texts, pa.string())):
        words, first = hash_words(data, offsets)
        out += [words[a:b] for a, b in zip(first, first[1:])]
    return out


def slot_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SLOTS)).astype(np.int64)


def summed(docs: DataFrame, partial: Callable[[Iterator[pa.Array]], np.ndarray], kind: type) -> np.ndarray:
    """The sum of what ``partial`` makes of each partition's texts: numbers of ``kind``, as many for
    each slot. The partitions' results are added slice by slice, each slice in a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.split(partial(batch.column("text") for batch in batches).astype(kind), SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in pieces])], ["slice", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), kind) for x in table.column("sums"))
        return pa.table({"slice": table.column("slice")[:1], "sums": pa.array([total.tobytes()])})

    schema = "slice int, sums binary"
    rows = docs.select("text").mapInArrow(run, schema).groupBy("slice").applyInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["sums"], kind) for r in sorted(rows)] or [np.zeros(SLOTS, kind)])


def word_weights(docs: DataFrame) -> np.ndarray:
    """The weight of the words of each slot: the logarithm of how rare they are among the documents."""

    def count(texts: Iterator[pa.Array]) -> np.ndarray:
        seen = np.zeros((SLOTS, 2), np.int64)
        for text in texts:
            seen[0, 1] += len(text)
            for _, data, offsets in chunks(text):
                words, first = hash_words(data, offsets)
                pairs = np.repeat(np.arange(len(offsets) - 1), np.diff(first)) * SLOTS + slot_of(words)
                pairs.sort()
                seen[:, 0] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % SLOTS, minlength=SLOTS)
        return seen

    found = summed(docs, count, np.int64).reshape(-1, 2)
    return np.log((found[0, 1] + 1) / (found[:, 0] + 1)) + 0.01


def cosine(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> float:
    """The cosine of two word lists, each word weighted by its rarity."""
    slots, at = np.unique(slot_of(np.r_[a, b]), return_inverse=True)
    x, y = (np.bincount(i, minlength=len(slots)) * weight[slots] for i in (at[: len(a)], at[len(a) :]))
    return float(x @ y / max(np.linalg.norm(x) * np.linalg.norm(y), 1e-12))


class ItemIndex:
    """Finds every passage that can hold ``share`` of an item's words in order.

    Such a passage lacks few of the item's words, so it holds some of any larger choice of them.
    The rarest are chosen: they are seldom met by chance, and no passage is missed however
    many documents there are."""

    def __init__(self, words: list[np.ndarray], answers: list[np.ndarray], weight: np.ndarray, share: float):
        self.size = np.array([len(w) for w in words])
        self.step = np.clip(self.size // 2, 1, STEP)
        self.vocabulary = np.unique(np.concatenate([*words, *answers]))
        rarity = weight[slot_of(self.vocabulary)]
        least, chosen = [], []
        for own in words:
            terms = np.searchsorted(self.vocabulary, own)
            terms = terms[np.lexsort((terms, -rarity[terms]))]
            needed = max(1, math.ceil(share * len(own) - 1e-9))
            rare = np.unique(terms[: len(own) - needed + 1 + needed // 4])
            least.append(needed - np.count_nonzero(~np.isin(terms, rare)))
            chosen.append(rare)
        #: How many words of a passage must be among the item's chosen ones.
        self.least = np.array(least)
        terms = np.concatenate(chosen)
        order = np.argsort(terms, kind="stable")
        self.item = np.repeat(np.arange(len(words)), [len(c) for c in chosen])[order]
        self.begin = np.searchsorted(terms[order], np.arange(len(self.vocabulary) + 1))

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the vocabulary, and whether it is there."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return at, self.vocabulary[at] == words

    def candidates(self, at: np.ndarray, known: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, and the first and last passage of every run of passages to look at."""
        place = np.flatnonzero(known)
        have = np.diff(self.begin)[at[place]]
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))[place]
        nth = np.arange(have.sum()) - np.repeat(np.cumsum(have) - have, have)
        item = self.item[np.repeat(self.begin[at[place]], have) + nth]
        row, place = np.repeat(row, have), np.repeat(place, have)
        order = np.lexsort((place, row, item))
        item, row, place = item[order], row[order], place[order]
        end = np.arange(len(item)) + self.least[item] - 1
        start = np.flatnonzero(end < len(item))
        end = end[start]
        near = (item[end] == item[start]) & (row[end] == row[start]) & (place[end] - place[start] < 3 * self.size[item[start]])
        start, end = start[near], end[near]
        item, row = item[start], row[start]
        size, step = self.size[item], self.step[item]
        low = np.maximum(-((2 * size - 1 - place[end] + first[row]) // step), 0)
        high = np.minimum(place[start] - first[row] + size, first[row + 1] - first[row] - 1) // step
        some = low <= high
        item, row, low, high = item[some], row[some], low[some], high[some]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (low[1:] > high[:-1] + 1)
        begin = np.flatnonzero(new)
        if len(begin):
            yield from zip(*(x.tolist() for x in (row[begin], item[begin], low[begin], high[np.r_[begin[1:], len(item)] - 1])))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine word operation per element of ``b``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    free = full = (1 << len(a)) - 1
    for x in b.tolist():
        hit = free & places.get(x, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def answer_of(text: str | None) -> str:
    """The last sentence of three words or more, which carries a question's answer when the
    benchmark has no column for it."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+", text or "") if len(s.split()) >= 3]
    return sentences[-1] if sentences else text or ""


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    overlap: float = 0.75,
    rephrased: float = 0.55,
) -> DataFrame:
    """One row per document and benchmark item that leaked into it: ``key``, ``item_id``,
    ``cosine`` (of the item and a passage as long as it), ``overlap`` (the share of the item's words
    found in order near the passage) and ``answer`` (that share for the item's answer).

    An item leaked if ``overlap`` of its words are there, or ``rephrased`` of them with nearly all
    of its answer. Near means at most the item's length before or after the passage.
    ``items`` has ``item_id``, ``text`` and optionally ``answer``, and meets every document.
    Null and empty texts and items hold no words and match nothing. Repeated rows of a
    document give one row per item."""
    docs = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    answer = items["answer"] if "answer" in items.columns else F.lit(None).cast("string")
    listed = [r for r in items.select("item_id", "text", answer.alias("answer")).orderBy("item_id").toLocalIterator()]
    words = _word_lists([r["text"] for r in listed])
    answers = _word_lists([r["answer"] or answer_of(r["text"]) for r in listed])
    listed = [(r["item_id"], w, a) for r, w, a in zip(listed, words, answers) if len(w)]
    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, item_id bigint, cosine double, overlap double, answer double"
    if not listed:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    ids, words, answers = zip(*listed)
    weight = word_weights(docs)
    index = ItemIndex(words, answers, weight, min(overlap, rephrased))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for begin, data, offsets in chunks(batch.column("text")):
                hashed, first = hash_words(data, offsets)
                at, known = index.known(hashed)
                for row, j, low, high in index.candidates(at, known, first):
                    item, ending, step, size = words[j], answers[j], int(index.step[j]), len(words[j])

                    def held(part: np.ndarray, low: int, high: int) -> float:
                        a, b = max(first[row], first[row] + low * step - size), min(first[row + 1], first[row] + high * step + 2 * size)
                        return common_subsequence(part, hashed[a:b][known[a:b]]) / max(len(part), 1)

                    # what all passages of the run hold together bounds what each of them holds
                    if held(item, low, high) < min(overlap, rephrased):
                        continue
                    for k in range(low, high + 1):
                        share = held(item, k, k)
                        if share < min(overlap, rephrased):
                            continue
                        ended = held(ending, k, k)
                        if share >= overlap or share >= rephrased and ended >= 0.9:
                            start = first[row] + k * step
                            alike = cosine(item, hashed[start : min(start + size, first[row + 1])], weight)
                            place = (begin + row, ids[j])
                            best[place] = max(best.get(place, (0.0, 0.0, 0.0)), (share, alike, ended))
            rows = pa.array([r for r, _ in best], pa.int64())
            share, alike, ended = (pa.array(x, pa.float64()) for x in (zip(*best.values()) if best else ((), (), ())))
            found = [batch.column("key").take(rows), pa.array([i for _, i in best], pa.int64()), alike, share, ended]
            yield pa.RecordBatch.from_arrays(found, ["key", "item_id", "cosine", "overlap", "answer"])

    best = docs.mapInArrow(run, schema).groupBy("key", "item_id").agg(*(F.max(c).alias(c) for c in ("cosine", "overlap", "answer")))
    return best.withColumnRenamed("key", key)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
