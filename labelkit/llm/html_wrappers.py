"""Main text of web pages by wrappers inferred for each host.

A page is a stream of tags and texts. Pages of one host come from few templates, so
their streams align. Aligning them one after the other gives the host's wrapper, a regular
expression without alternatives: texts that differ become slots, adjacent repeats become one
repeated group, and slots that some pages lack become optional. Texts that all pages share are the
site's own, if there are enough different pages to tell. What a page has in slots of its article, and in no menu, notice or other
furniture, is its main text."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labelkit.llm.tables import read_corpus

#: Elements whose content is never shown as text.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "textarea", "iframe", "object"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that belong to the page, not to its article.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements inside a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold the whole page or its article, whatever their names say about its layout.
CONTENT = {"html", "body", "main", "article"}
_NAMES = (
    "(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|modal|nav|"
    "navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|"
    "toolbar|widget)"
)
#: Names in class, id and role that stand for furniture: such words alone or joined, as in
#: ``cookie-banner``, but not ``has-sidebar``.
FURNITURE_NAMES = re.compile(rf"(?<!\S){_NAMES}(?:[_-]+{_NAMES})*(?!\S)", re.I)
HEADER = re.compile(r"(?<!\S)header(?!\S)", re.I)
HEADING = re.compile(r"/h[1-6]$")
#: Different articles that must share a text before it counts as the site's own.
EVIDENCE = 5
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/)?(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: An element of these ends an open element of the same set's partner without a closing tag.
CLOSED_BY = {"p": "p li td th tr", "li": "li", "td": "td th", "th": "td th", "tr": "tr", "dt": "dt dd", "dd": "dt dd"}


def walk(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, path, text): ``text`` with its path of enclosing block elements, ``break``
    at block edges. Furniture in a path carries a ``-``."""
    path: list[str] = []
    names: list[str] = []
    for m in TOKEN.finditer(page):
        tag = m["tag"]
        if m["text"] is not None:
            yield "text", "/".join(path), m["text"]
        elif tag:
            tag = tag.lower()
            if tag in INLINE:
                continue
            yield "break", "/".join(path), ""
            if m["close"]:
                if tag in names:
                    keep = len(names) - 1 - names[::-1].index(tag)
                    del names[keep:], path[keep:]
            elif tag not in VOID and not m["rest"].endswith("/"):
                if names and names[-1] in CLOSED_BY.get(tag, "").split():
                    names.pop(), path.pop()
                named = " ".join(v.strip("\"'") for v in NAMED.findall(m["rest"]))
                if "article" in names:
                    # an article's own header is part of it
                    named = HEADER.sub("", named)
                dropped = tag in FURNITURE or tag in HIDDEN or tag == "header" and "article" not in names
                dropped |= tag not in CONTENT and bool(FURNITURE_NAMES.search(named))
                names.append(tag)
                path.append(f"{'-' if dropped else ''}{tag}")


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Path and text of every block of text in a page: character references decoded, white space
    runs as one space."""
    pieces: list[str] = []
    place = ""
    for kind, path, text in chain(walk(page), [("break", "", "")]):
        if kind == "text":
            pieces.append(text)
            place = path
        elif pieces:
            if whole := " ".join(html.unescape("".join(pieces)).split()):
                yield place, whole
            pieces = []


def in_furniture(path: str) -> bool:
    return path.startswith("-") or "/-" in path


def worded(path: str, text: str) -> str:
    """A token for this very text in this place."""
    return f"{path}={blake2b(text.encode(), digest_size=8).hexdigest()}"


def skeleton(page: str) -> list[str]:
    """The tokens of a page in order: its texts with their wording; furniture and headings, which
    articles may share by chance, as slots."""
    loose = lambda path: in_furniture(path) or HEADING.search(f"/{path}")
    return fold([path if loose(path) else worded(path, text) for path, text in blocks(page)])


def marks(slot: str) -> str:
    return slot[len(slot.rstrip("+?")) :]


def fold(slots: list[str]) -> list[str]:
    """Adjacent slots of one path as one repeated slot, which is optional if all of them are."""
    folded: list[str] = []
    for slot in slots:
        if folded and "=" not in slot and folded[-1].rstrip("+?") == slot.rstrip("+?"):
            needed = "?" not in marks(folded[-1]) or "?" not in marks(slot)
            folded[-1] = slot.rstrip("+?") + ("+" if needed else "+?")
        else:
            folded.append(slot)
    return folded


def loosen(tokens: list[str]) -> list[str]:
    """Texts turned into slots, which take any wording."""
    return fold([t.split("=")[0] for t in tokens])


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """The wrapper widened to accept ``page`` too. Texts that both have keep their wording
    (``path=hash``), all others become slots. Slots are written ``path``, with ``+`` if repeated and ``?``
    if optional; slots found on one side only become optional."""
    bare = lambda slots: [s.rstrip("+?") for s in slots]
    both = lambda a, b: a.rstrip("+?") + "".join(m for m in "+?" if m in marks(a) + marks(b))
    optional = lambda s: s if "?" in marks(s) else f"{s}?"
    fixed = [[i for i, t in enumerate(tokens) if "=" in t] for tokens in (wrapper, page)]
    texts = SequenceMatcher(None, [wrapper[i] for i in fixed[0]], [page[i] for i in fixed[1]], autojunk=False)
    same = [(fixed[0][a + k], fixed[1][b + k]) for a, b, n in texts.get_matching_blocks() for k in range(n)]
    out: list[str] = []
    i = j = 0
    for end, stop in [*same, (len(wrapper), len(page))]:
        left, right = loosen(wrapper[i:end]), loosen(page[j:stop])
        for kind, a, b, c, d in SequenceMatcher(None, bare(left), bare(right), autojunk=False).get_opcodes():
            if kind == "equal":
                out += map(both, left[a:b], right[c:d])
            else:
                out += map(optional, left[a:b] + right[c:d])
        out += wrapper[end : end + 1]
        i, j = end + 1, stop + 1
    return fold(out)


def join_wrappers(one: tuple[list[str], int], other: tuple[list[str], int]) -> tuple[list[str], int]:
    """Align two wrappers, each with the number of different articles that it was made of.

    Two pages with half of their texts in common are copies of one article: they don't tell its
    texts from the site's, so only the first counts."""
    (wrapper, n), (page, m) = one, other
    known = {t.rstrip("+?") for t in wrapper}
    if n > 1 and not any("=" in t for t in wrapper) and known.issuperset(t.split("=")[0].rstrip("+?") for t in page):
        return wrapper, n + m
    if n == m == 1:
        own, others = ({t for t in tokens if "=" in t} for tokens in (wrapper, page))
        if 2 * len(own & others) >= min(len(own), len(others)):
            return one
    return align(wrapper, page), n + m


def infer_wrappers(pages: DataFrame, parts: int = 16) -> DataFrame:
    """``host`` and ``wrapper`` for every host of ``pages`` (``host``, ``html``).

    Pages are aligned where they are read, so a host with a third of all pages sends few
    rows. Each host's wrappers are aligned in ``parts`` first, and then the parts. Pages without
    text tell nothing, and pages without a host have no wording in common."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list[str], int]] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                tokens = skeleton(page or "")
                if any("=" in t for t in tokens):
                    new = (tokens if host else loosen(tokens), 1 if host else 2)
                    found[host] = join_wrappers(found[host], new) if host in found else new
        columns = [pa.array(list(found), pa.string()), pa.array(["\n".join(w) for w, _ in found.values()], pa.string())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in found.values()], pa.int64())], ["host", "wrapper", "n"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["n", "wrapper"], ascending=[False, True])
        wrapper, n = reduce(join_wrappers, ((w.split("\n"), int(n)) for w, n in zip(ordered["wrapper"], ordered["n"])))
        return pd.DataFrame({"host": group["host"].iloc[:1].tolist(), "wrapper": ["\n".join(wrapper)], "n": [n]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        merged = merge(group)
        if merged["n"][0] < EVIDENCE:
            merged["wrapper"] = ["\n".join(loosen(merged["wrapper"][0].split("\n")))]
        return merged

    schema = "host string, wrapper string, n bigint"
    found = pages.select("host", "html").mapInArrow(local, schema)
    partly = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(parts))).applyInPandas(merge, schema)
    return partly.groupBy("host").applyInPandas(finish, schema).drop("n")


def main_text(page: str, fixed: list[str]) -> str:
    """The texts that a page puts into its wrapper's slots: those in ``article``, else in ``main``, else
    in the whole page, without furniture and the wrapper's ``fixed`` texts. Blocks are joined by one space."""
    parts = [(path, text) for path, text in blocks(page) if not in_furniture(path)]
    if fixed:
        at, slots = 0, []
        for path, text in parts:
            token = worded(path, text)
            if token in fixed[at:]:
                at = fixed.index(token, at) + 1
            else:
                slots.append((path, text))
    else:
        slots = parts
    for element in ("article", "main"):
        if any(element in path.split("/") for path, _ in parts):
            slots = [(path, text) for path, text in slots if element in path.split("/")]
            break
    return " ".join(text for _, text in slots)


def extract_main_text(df: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page (empty if it has none).

    A null or relative address belongs to a host of its own kind; null and empty pages have an
    empty text. Repeated rows stay. Old columns ``text`` and ``host`` are replaced."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    packed = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), host.alias("host"))
    wrappers = infer_wrappers(df.select(host.alias("host"), df[page].alias("html")))
    joined = packed.join(wrappers, "host", "left").select("row", "wrapper")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, list[str]] = {}
        for batch in batches:
            texts = []
            for body, wrapper in zip(batch.column("row").field(page).to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in known:
                    known = {} if len(known) > 10_000 else known
                    known[wrapper] = [t for t in (wrapper or "").split("\n") if "=" in t]
                texts.append(main_text(body or "", known[wrapper]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = StructType([packed.schema["row"], StructField("text", StringType())])
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("text", "host")]
    return joined.mapInArrow(extract, schema).select(*kept, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    out = extract_main_text(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
