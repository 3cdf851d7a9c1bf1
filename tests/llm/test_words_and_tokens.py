"""Repeated windows, token alignment and spelling variants against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from labelkit.llm import repeated_windows, spelling_variants, token_alignment

SCHEMA = "doc_id bigint, text string, id string, word string, block string"


@pytest.fixture(scope="module")
def rows():
    """Invented documents with shared passages, repeated rows, odd white space, nulls and long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(60)
    texts = [f"{text(rng.randint(0, 40))} {shared} {text(rng.randint(0, 40))}" for _ in range(30)]
    texts += [text(rng.choice([1, 20, 90])) for _ in range(20)] + ["tick\t tock\n" * 40, "x " * 100, text(1500)]
    texts += [None, "", " ", " \n\t ", "a  b   c ", "it's  <s> <|endoftext|> \x1f ok", "日本語 テキスト🎉 ünï", "▁ bar", " lead", "trail  "]
    out = [(i, t, "other", "columns", "stay out") for i, t in enumerate(texts)]
    return out + [out[0], (None, texts[31], "null", "key", "row"), (31, texts[1], "same", "key", "row")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 500])
def test_repeated_windows_equal_brute_force(docs, rows, nothing, monkeypatch, bucket_bytes):
    """Small buckets make the shared passage overfill its own, so it is dealt to several parts."""
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", bucket_bytes)
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    want = []
    for key, words in split:
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 34):
            gone[i : i + 35] |= seen[tuple(words[i : i + 35])] > 1
        want.append((key, len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    got = [tuple(r) for r in repeated_windows.remove_repeated_windows(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeated_windows.remove_repeated_windows(nothing).count() == 0


def test_common_cuts_are_the_intersection():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, rng.integers(2, 200), rng.integers(1, 80))) for _ in range(2))
        assert a[token_alignment.common_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_rank_files_cut_like_their_tokenizer(rows):
    folder, encoders = os.environ["TOKENIZER_DIR"], []
    for kind in ("json", "tiktoken"):
        with open(os.path.join(folder, f"byte_bpe_50k.{kind}"), "rb") as f:
            encoders.append(token_alignment.load_encoder(f.read(), kind))
    texts = [" " + r[1] for r in rows if r[1]] + [" " + "".join(map(chr, range(i, i + 500))) for i in range(1, 0xD000, 500)]
    assert encoders[0][0](texts) == encoders[1][0](texts)
    assert encoders[0][1][:-1] == encoders[1][1]


@pytest.mark.parametrize("kind", ["json", "tiktoken"])
def test_alignment_equals_walk_over_whole_texts(docs, rows, nothing, kind):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in (f"byte_bpe_50k.{kind}", "piece_bpe_32k.model")]
    encoders = []
    for path in files:
        with open(path, "rb") as f:
            encoders.append(token_alignment.load_encoder(f.read(), path.rsplit(".")[-1]))
    links, groups = [], []
    for _, text, *_ in rows:
        text = " " + text if text else ""
        ids = [encode([text])[0] if text else [] for encode, _ in encoders]
        tokens = [[table[i] for i in found] for found, (_, table) in zip(ids, encoders)]
        if any(b"".join(t) != text.encode() for t in tokens):
            ids = tokens = [[], []]
        ends = [np.cumsum([len(x) for x in t], dtype=int).tolist() for t in tokens]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups.append([[[i for i, e in zip(*x) if a < e <= b] for x in zip(ids, ends)] for a, b in zip([0, *cuts], cuts)])
        owner = [[i for i, t in enumerate(ts) for _ in t] for ts in tokens]
        links.append([(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*owner)))])
    seen = Counter(p for found in links for p in found)
    best = Counter()
    for (_, b), n in seen.items():
        best[b] = max(best[b], n)
    want = []
    for (key, *_), found, parts in zip(rows, links, groups):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in part) for part in parts)
        n = [sum(len(part[i]) for part in parts) for i in (0, 1)]
        want.append((key, *n, len(parts), len(found), sum(seen[p] == best[p[1]] for p in found), sum(seen[p] for p in found), text))
    got = [tuple(r) for r in token_alignment.align_tokens(docs, *files).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_alignment.align_tokens(nothing, *files).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark, nothing):
    rng = random.Random(8)
    words = {"".join(rng.choice("aéb") for _ in range(rng.randint(5, 8))): rng.choice([3, 3, 4, 6, 9, 20, 50]) for _ in range(250)}
    words |= {"x": 4, "xy": 9, "aaaaaaaaaaaa": 3, "aaaaaaaaaaa": 3, "aaaaaaaaaa": 6}
    near = {w: sorted((v for v in words if one_apart(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: next((v for v in near[w][:1] if words[v] >= 2 * n), None) for w, n in words.items()}
    want = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    table = spark.createDataFrame([(w, n, "other") for w, n in words.items()] + [(None, 5, "null")], "word string, n int, root string")
    assert {tuple(r) for r in spelling_variants.spelling_variants(table).collect()} == want
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_with_plain_letters_lowered(spark, nothing):
    texts = [("Große Ähren große 1große",), (None,), ("",), ("ÄHREN Ähren Ähren short no",), ("x" * 100_000,)]
    table = spark.createDataFrame(texts, "text string").repartition(2)
    got = spelling_variants.count_words(table, min_count=3).collect()
    assert {tuple(r) for r in got} == {("große", 3), ("Ähren", 4)}
    assert spelling_variants.count_words(nothing).count() == 0


def test_grams_of_a_small_word_table_are_not_broadcast(spark, capsys):
    spelling_variants.near_words(spark.createDataFrame([("abcde", 3), ("abcdf", 3)], "word string, n bigint")).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
