"""Corpus operators against brute force on small tables with odd rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labelkit.llm import (
    decontamination,
    fingerprints,
    html_wrappers,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_text,
    sharding,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, source string, shard string, row string"


def made_text(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, nulls, empty, blank and long texts."""
    rng = random.Random(5)
    texts = [made_text(rng, rng.choice([1, 3, 40, 120])) for _ in range(60)]
    texts += texts[:12] + [t + " tail" for t in texts[20:40]] + [None, "", " \n ", "Ünï cödé " * 9, made_text(rng, 6000), texts[5]]
    return [(i * 3, t, None if i % 17 == 0 else f"s{i % 3 if i % 2 else 0}", "old", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_mixed(docs, nothing, rows):
    got = sharding.interleave_shards(docs, shards=7).toPandas()
    assert sorted(got["doc_id"]) == [r[0] for r in rows]
    sizes = got.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    mixed = got[got["source"] == "s0"].groupby("shard").size()
    assert mixed.max() - mixed.min() <= 2
    assert sharding.interleave_shards(nothing).count() == 0


def test_mix_reaches_targets(docs, nothing):
    planned = mixing.plan_mix(docs, mixing.word_count(F.col("text")), shards=4, blocks=64)
    got = planned.toPandas()
    got["taken"] = got["size"] * got["copy_shards"].map(len)
    total = got["size"].sum()
    groups = got.groupby(got["source"].fillna("~")).agg({"size": ["sum", "max"], "target": "first", "taken": "sum"})
    assert groups["target"]["first"].sum() == pytest.approx(1.5 * total)
    for _, g in groups.iterrows():
        assert g["target"]["first"] <= 2 * g["size"]["sum"] + 1e-6
        assert abs(g["taken"]["sum"] - g["target"]["first"]) <= g["size"]["max"] / 2 + 1
    assert mixing.mixed_rows(planned).count() == got["copy_shards"].map(len).sum()
    assert mixing.plan_mix(nothing, mixing.word_count(F.col("text"))).count() == 0


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_sketches_estimate_and_merge(docs, rows):
    got = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.sketch(F.col("text"), k=64)).collect()}
    for i, text, *_ in rows:
        size = len(shingles((text or "").swapcase().swapcase(), 5))
        assert len(got[i]) == min(size, 64) and got[i] == sorted(set(got[i]))
    pair = docs.where("doc_id = 0").select(F.lit("a b c d e f g h").alias("x"), F.lit("a b c d e f g z").alias("y"))
    x, y = (fingerprints.sketch(F.col(c)) for c in "xy")
    near, within, n = pair.select(fingerprints.resemblance(x, y), fingerprints.containment(x, y), fingerprints.distinct_shingles(x)).first()
    assert (near, within, n) == (pytest.approx(3 / 5), pytest.approx(3 / 4), 4)
    merged = fingerprints.merged_sketch(docs.select("source", fingerprints.sketch(F.col("text"), 64).alias("sketch")), ["source"], k=64)
    for source, sketch in merged.where("source is not null").collect():
        every = set().union(*(got[r[0]] for r in rows if r[2] == source))
        assert sketch == sorted(every)[:64]


def test_next_row_wraps_around(docs, rows, nothing):
    got = {r["doc_id"]: r["next"] for r in fingerprints.with_next_row(docs.select("doc_id", "text"), "doc_id", {"text": "next"}).collect()}
    assert got == {r[0]: rows[(i + 1) % len(rows)][1] for i, r in enumerate(rows)}
    assert fingerprints.with_next_row(nothing, "doc_id", {"text": "next"}).count() == 0


def test_near_copies_among_many_texts_with_one_passage(spark):
    """The same passage in every text makes many agree in all minhashes of a tree."""
    rng = np.random.default_rng(3)
    shared = " ".join(f"s{i}" for i in range(100))
    own = rng.integers(0, 1 << 40, (6_000, 80))
    copies = own[:100].copy()
    copies[:, [9, 25, 41]] = rng.integers(0, 1 << 40, (100, 3))
    texts = [(i, shared + " " + " ".join(map(str, row))) for i, row in enumerate(np.vstack([own, copies]).tolist())]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=3, percent=85)
    linked = {r["doc_id"]: r["component"] for r in found.where("doc_id <> component").collect()}
    assert linked.items() <= {6_000 + i: i for i in range(100)}.items() and len(linked) >= 99


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, nothing, words, percent):
    sets = {r[0]: shingles(r[1], words) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near_duplicates.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeats_equal_brute_force(docs, rows, nothing):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        own, gone = [data[k : k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, piece in enumerate(own):
            if piece in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(own)
        want[i] = bytes(c for c, g in zip(data, gone) if not g)
    got = repeated_text.remove_repeats(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_merged_transforms_find_first_owners(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", 3)
    rng = random.Random(2)
    segments = sorted({bytes(rng.choice(b"ab") for _ in range(rng.randint(6, 12))) for _ in range(30)})
    owner = np.array([rng.randint(0, 99) for _ in segments])
    got = repeated_text.first_owners(segments, owner, 6)
    for segment, owners in zip(segments, got):
        for k, low in enumerate(owners):
            assert low == min(o for s, o in zip(segments, owner) if segment[k : k + 6] in s)


def test_segments_without_common_strings_are_set_aside():
    rng = random.Random(4)
    made = lambda n: bytes(rng.choice(b"abcdefgh") for _ in range(n))
    middle = [made(60) for _ in range(40)]
    texts = [made(rng.randint(0, 40)) + m[rng.randint(0, 4) : rng.randint(55, 60)] + made(40) for m in middle for _ in range(3)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    row, anchor, _, first, last = repeated_text.segments_of(data, offsets, 50)
    pieces = {(a, texts[r][f : l + 50]) for r, a, f, l in zip(row, anchor, first, last)}
    anchors, segments = zip(*sorted(pieces))
    strings = [{s[k : k + 50] for k in range(len(s) - 49)} for s in segments]
    shared = np.array([any(i != j and own & other for j, other in enumerate(strings)) for i, own in enumerate(strings)])
    kept = repeated_text.may_repeat(pa.array(segments, pa.binary()), np.array(anchors), 50)
    assert shared.any() and kept[shared].all() and not kept.all()


def test_license_templates():
    automaton = licenses.TokenAutomaton({"a b [c d] {2} e": "x", "b b": "y"})
    find = lambda text: sorted(automaton.matches([w.encode() for w in text.split()]))
    assert find("a b c d q r e") == [(0, 7, "x")]
    assert find("a b e b b") == [(0, 3, "x"), (3, 5, "y")]
    assert find("a b q r s e") == [] and find("") == []


def test_license_scan_spans(spark):
    texts = ["Under the MIT-License, under the MIT License!", None, "", "Apache License, Version 2.0 ünder cc-by-nc"]
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r["n_words"] for r in got] == [8, 0, 0, 9]
    assert [[(s["start"], s["label"]) for s in r["phrase_spans"]] for r in got] == [[(0, "mit"), (4, "mit")], [], [], [(0, "apache-2"), (6, "cc-by-nc")]]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_licenses_with_changed_terms_are_not_labelled(spark):
    texts = {
        MIT: ["mit"],
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE CORP"): ["mit"],
        MIT.replace("without restriction", "without restriction except commercial use"): [],
        MIT[:300]: [],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "word " * 50_000 + MIT: ["mit"],
    }
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s["label"] for s in r["template_spans"]] for r in got] == list(texts.values())
    assert licenses.scan_licenses(spark.createDataFrame([], "text string, n_words string")).count() == 0


def test_token_cache_is_used_again(spark, docs, rows, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as f:
        encode = token_counts.load_encoder(f.read(), "json")
    want = dict(zip([r[0] for r in rows], encode([r[1] or "" for r in rows])))
    cache = f"{tmp_path}/cache"
    for _ in range(2):
        got = token_counts.count_tokens(docs, "text", path, cache, drops_white_space=True).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    kept = spark.read.parquet(cache)
    assert kept.count() == kept.select("digest").distinct().count()


def test_main_text_of_pages(spark):
    page = (
        "<!DOCTYPE html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
        "<div class='ad'>Buy</div><article><h1>Head&amp;line</h1><p>One <b>bo</b>ld\n text<br><p>Two</p>"
        "<div class='comments'>Nice!</div></article><footer>&copy; us</footer>"
    )
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "nowhere", ""), (4, "http://b.example", "<p>Only &lt;this&gt;</p>")]
    got = html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "Head&line One bold text Two", 2: "", 3: "", 4: "Only <this>"}


def test_pages_of_one_host_are_built_differently(spark):
    pages = [
        "<article><p>First</p></article><p>Around</p>",
        "<body class='has-sidebar'><main class='no-sidebar'><p>Second</p></main><p>Around</p>",
        "<div class='with-sidebar'><p>Third</p><div class='cookie-banner'>Accept</div><div class='box sidebar'>More</div></div>",
    ]
    rows = [(i, url, page) for url in ("http://a.example/x", None) for i, page in enumerate(pages)]
    got = html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(i, t) for i, t in enumerate(["First", "Second", "Third"]) for _ in range(2)]


def test_texts_of_all_pages_of_a_host_are_not_main_text(spark):
    """Invented pages: six articles with one notice, a near copy of the first, and a site of copies."""
    page = lambda name, n: "<article><h1>" + name + "</h1>" + "".join(f"<p>{name} {i}</p>" for i in range(n)) + "<p>Read <b>all</b> for 1 euro</p><p>end " + name
    made = [("One", 3), ("Two", 1), ("Three", 5), ("One", 4), ("Four", 2), ("Five", 3), ("Six", 2)]
    pages = [*(page(*m) for m in made), ""]
    rows = [(i, "http://a.example/x", p) for i, p in enumerate(pages)] + [(i + 10, "http://b.example", pages[0]) for i in range(3)]
    got = html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    text = lambda name, n, notice="": " ".join([name, *(f"{name} {i}" for i in range(n))]) + f"{notice} end {name}"
    want = {i: text(*m) for i, m in enumerate(made)} | {len(made): ""}
    assert {r["page_id"]: r["text"] for r in got} == want | {i: text("One", 3, " Read all for 1 euro") for i in (10, 11, 12)}


def test_articles_keep_their_headers_and_common_headings(spark):
    """Invented pages of one site whose articles have the same two headings and headers of their own.
    Other columns keep their values, whatever their names."""
    page = lambda i: (
        f"<header>Site</header><article><header><h1>Title {i}</h1></header><h2>Introduction</h2><p>First {i}</p>"
        f"<div class='header'>Chapter {i}</div><h2>References</h2><p>Last {i}</p></article>"
    )
    for n in (2, 9):
        rows = [(i, "http://a.example/x", page(i), "w", "old") for i in range(n)]
        table = spark.createDataFrame(rows, "page_id int, url string, html string, wrapper string, text string")
        got = {r["page_id"]: (r["text"], r["wrapper"]) for r in html_wrappers.extract_main_text(table).collect()}
        assert got == {i: (f"Title {i} Introduction First {i} Chapter {i} References Last {i}", "w") for i in range(n)}
    assert html_wrappers.extract_main_text(table.limit(0)).count() == 0


def test_quality_without_labels_keeps_everything(docs, rows):
    nobody = docs.select("text", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    got = quality.classify_quality(docs, nobody, path="row").collect()
    assert len(got) == len(rows) and all(r["kept"] and r["quality"] == 0.5 for r in got)


def test_wrappers_take_in_optional_and_repeated_groups():
    wrapper = html_wrappers.align(["a/h1", "a/p"], ["a/h1", "a/div", "a/p+"])
    assert wrapper == ["a/h1", "a/div?", "a/p+"]
    assert html_wrappers.align(wrapper, ["a/p"]) == ["a/h1?", "a/div?", "a/p+"]


def test_leaks_found_word_for_word_and_rephrased(spark):
    rng = random.Random(9)
    items = [(i, made_text(rng, 30) + ". The answer is " + made_text(rng, 3) + ".") for i in range(20)]
    around = lambda t: f"{made_text(rng, 70)} {t} {made_text(rng, 50)}"
    words = items[3][1].split()
    rephrased = " ".join(w if i % 4 or i > 28 else "changed" for i, w in enumerate(words))
    docs = [(1, around(items[7][1])), (2, around("")), (3, around(rephrased)), (4, None), (5, ""), (6, items[7][1])]
    docs += [(i, made_text(rng, 90)) for i in range(10, 60)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 7), (3, 3), (6, 7)}


def test_leaks_among_rare_words_and_of_long_items(spark):
    """Invented items: one of common words, with every fifth replaced, among words of no other
    document, and one much longer than the others."""
    rng = random.Random(11)
    common = sorted({made_text(rng, 1) for _ in range(60)})
    items = [(0, " ".join(rng.sample(common, 40))), (1, made_text(rng, 600))]
    only_here = iter(f"word{i}" for i in range(1000))
    around = lambda text: " ".join([*(next(only_here) for _ in range(50)), text, *(next(only_here) for _ in range(50))])
    changed = " ".join(next(only_here) if i % 5 == 4 else w for i, w in enumerate(items[0][1].split()))
    docs = [(1, around(changed)), (2, around(items[1][1])), (3, around(""))]
    docs += [(i, " ".join(rng.sample(common, 20))) for i in range(10, 2000)]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 0), (2, 1)}


def test_quality_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    train, held = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    judged = quality.classify_quality(docs, quality.labelled_documents(docs, train))
    good = (F.col("l.quality") == 1) & (F.col("l.toxic") == 0)
    right, n = judged.alias("j").join(held.alias("l"), "doc_id").agg(F.avg((F.col("j.kept") == good).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.93


def test_a_phrase_in_other_text_is_no_reason_to_compare_segments():
    def unclear(*texts):
        parts = [repeated_text.segments_of(np.frombuffer(t, np.uint8), np.array([0, len(t)]), 50, with_sides=True) for t in texts]
        anchors, digests, sides = ([p[i] for p in parts] for i in (1, 2, 5))
        owners = [repeated_text.to_planes(np.full(len(a), i)) for i, a in enumerate(anchors)]
        table = pa.table({"block": range(len(texts)), "bucket": [0] * len(texts), "anchors": anchors, "digests": digests, "sides": sides, "owners": owners})
        marks = repeated_text.match_entries(table).column("unclear").to_pylist()
        return [int(np.unpackbits(np.frombuffer(m, np.uint8)).sum()) for m in marks]

    # random letters made up for the test
    a, b, c, d, shared = (bytes(np.random.default_rng(i).integers(97, 123, 60, np.uint8)) for i in range(5))
    for n in range(20, 35):
        assert unclear(a + shared[:n] + b, c + shared[:n] + d) == [0, 0]
    for n in range(50, 61):
        assert min(unclear(a + shared[:n] + b, c + shared[:n] + d)) > 0
