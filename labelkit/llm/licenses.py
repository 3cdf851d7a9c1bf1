"""License scans: match license texts against templates with optional and replaceable parts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus

#: Short phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License texts and the sentences that put a text under a license: words in [] may be missing, {n} stands
#: for up to n words of any kind (names, years, titles). All other words are mandatory and in this order,
#: so a license with changed terms is not taken for the original.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
    "of the software the software is provided as is without warranty of any kind express or implied including but not "
    "limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event "
    "shall {8} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [1] redistributions of source code must retain the above copyright notice this list "
    "of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution [[3] neither the name of {16} may be used to endorse or promote products derived from this "
    "software without specific prior written permission] this software is provided by {8} as is and any express or "
    "implied warranties including but not limited to the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed in no event shall {8} be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss "
    "of use data or profits or business interruption however caused and on any theory of liability whether in contract "
    "strict liability or tort including negligence or otherwise arising in any way out of the use of this software even "
    "if advised of the possibility of such damage": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
    "provided as is and {8} disclaims all warranties with regard to this software including all implied warranties of "
    "merchantability and fitness in no event shall {8} be liable for any special direct indirect or consequential "
    "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
    "negligence or other tortious action arising out of or in connection with the use or performance of this "
    "software": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu [lesser] general "
    "public license as published by the free software foundation either version {2} of the license or at your option "
    "any later version this program is distributed in the hope that it will be useful but without any warranty without "
    "even the implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at": "mpl-2",
    "licensed under the apache license version 2 0": "apache-2",
    "[released] [licensed] under the {2} mit license": "mit",
    "licensed under the gnu [lesser] general public license": "gpl",
    "licensed under [a] [the] creative commons attribution {3} license": "cc-by",
    "copyright {8} all rights reserved": "all-rights-reserved",
}

_LOWER_WORDS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))


def license_words(text: str) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_LOWER_WORDS).split()


class TokenAutomaton:
    """Templates compiled into one automaton over words. A state is a place in a template;
    optional parts add a jump over them, replaceable parts a chain of states that take any word."""

    def __init__(self, templates: dict[str, str]):
        self.steps: list[dict[bytes | None, int]] = []
        self.jumps: list[list[int]] = []
        self.labels: dict[int, str] = {}
        self.starts: dict[bytes, set[int]] = {}
        for markup, label in templates.items():
            self._add(markup, label)

    def _state(self) -> int:
        self.steps.append({})
        self.jumps.append([])
        return len(self.steps) - 1

    def _add(self, markup: str, label: str) -> None:
        first = here = self._state()
        opened = []
        for token in markup.replace("[", " [ ").replace("]", " ] ").split():
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.jumps[opened.pop()].append(here)
            elif token.startswith("{"):
                chain = [here] + [self._state() for _ in range(int(token[1:-1]))]
                for a, b in zip(chain, chain[1:]):
                    self.steps[a][None] = b
                    self.jumps[a].append(chain[-1])
                here = chain[-1]
            else:
                after = self._state()
                self.steps[here][token.encode()] = after
                here = after
        self.labels[here] = label
        for state in self._reach({first}):
            for word in self.steps[state]:
                self.starts.setdefault(word, set()).add(first)

    def _reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in self.jumps[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, str]]:
        """Start, end and label of every accepted run of words, the longest for each label and start."""
        if self.starts.keys().isdisjoint(words):
            return
        for start, word in enumerate(words):
            if word not in self.starts:
                continue
            states, at, ends = self._reach(self.starts[word]), start, {}
            while states and at < len(words):
                nexts = {s for state in states for s in (self.steps[state].get(words[at]), self.steps[state].get(None)) if s}
                states, at = self._reach(nexts), at + 1
                ends |= {self.labels[s]: at for s in states if s in self.labels}
            for label, end in ends.items():
                yield start, end, label


def scan_licenses(df: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Add ``n_words`` and ``phrase_spans`` and ``template_spans``: arrays of (start, end, label)
    in words from 0, for every place where a phrase or a whole template stands.

    Templates accept a text only if all mandatory words match in order. Null, empty and
    word-less texts have no words and no spans. Old columns of these names are replaced."""
    span = "array<struct<start:bigint,end:bigint,label:string>>"
    new = {"n_words": "bigint", "phrase_spans": span, "template_spans": span}
    df = df.select(*(c for c in df.columns if c.lower() not in new))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"{n} {t}" for n, t in new.items()])
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = TokenAutomaton(phrases), TokenAutomaton(templates)
        for batch in batches:
            found = []
            for value in batch.column(text):
                words = license_words(value.as_py() or "")
                spans = ([dict(zip(("start", "end", "label"), m)) for m in a.matches(words)] for a in (short, long))
                found.append((len(words), *spans))
            counts, *spans = zip(*found) if found else ((), (), ())
            added = [pa.array(counts, pa.int64()), *(pa.array(s, arrow_span) for s in spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *new])

    return df.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes. ``n_base``, ``first_word``, ``last_word``
    and ``base_labels`` are about the short phrases; ``labels`` adds those of templates, and
    ``score`` is the share of the document's words that lie in the longest match."""
    out = scan_licenses(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    spans = F.concat("phrase_spans", "template_spans")
    longest = F.array_max(F.transform(spans, lambda s: s["end"] - s["start"]))
    return out.select(
        "doc_id",
        "n_words",
        F.size("phrase_spans").cast("long").alias("n_base"),
        F.array_min("phrase_spans.start").alias("first_word"),
        F.array_max("phrase_spans.start").alias("last_word"),
        joined(F.col("phrase_spans.label")).alias("base_labels"),
        joined(spans["label"]).alias("labels"),
        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"),
        "template_spans",
    )
