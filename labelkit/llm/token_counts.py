"""Token counts with a digest cache: only texts never counted before are encoded."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.tables import read_corpus
from labelkit.session import checkpoint_root

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"
REMEMBERED_WORDS = 1_000_000

#: Counts of words by tokenizer version. A Python worker keeps them from one task to the next.
_COUNTED: dict[str, dict[str, int]] = {}


@lru_cache(maxsize=1)
def load_encoder(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts for a ``tokenizers`` file (``json``) or a
    SentencePiece file (``model``), without tokens that mark a text's ends."""
    if kind == "json":
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer library for files of kind {kind!r}")


def by_words(encode: Callable[[list[str]], list[int]], version: str) -> Callable[[list[str]], list[int]]:
    """The same counts for tokenizers that drop white space: a text has as many tokens as its
    words have one by one, so each word is encoded once and remembered."""
    known = _COUNTED.setdefault(version, {})

    def count(texts: list[str]) -> list[int]:
        words = [t.split(" ") for t in texts]
        new = list(set().union(*words) - known.keys())
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(set().union(*words))
        known.update(zip(new, encode(new)))
        return [sum(map(known.__getitem__, w)) for w in words]

    return count


def count_tokens(
    df: DataFrame, text: str, tokenizer_file: str, cache_dir: str, drops_white_space: bool = False
) -> DataFrame:
    """Add ``n_tokens`` to every row of ``df``.

    The digest of a text's normalised content and the digest of the tokenizer file are the
    key of a cache table under ``cache_dir``. Distinct texts missing there are encoded once
    and appended; then all rows take their count from the cache. With
    ``drops_white_space``, for tokenizers that ignore it, texts that differ only in having line
    ends for spaces share one entry.

    A null text counts as empty. Repeated rows stay. An old ``n_tokens`` is replaced."""
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    kind, version = tokenizer_file.rsplit(".", 1)[-1], hashlib.sha256(model).hexdigest()
    spark, content = df.sparkSession, F.coalesce(F.col(text), F.lit(""))
    if drops_white_space:
        content = F.translate(content, "\n", " ")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    cache = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_encoder(model, kind)
        counter = by_words(counter, version) if drops_white_space else counter
        for batch in batches:
            counts: list[int] = []
            for start in range(0, batch.num_rows, 64):
                counts += counter(batch.column("content").slice(start, 64).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * batch.num_rows), pa.array(counts, pa.int64())],
                ["digest", "tokenizer", "n_tokens"],
            )

    digest: Column = F.unhex(F.sha2(content, 256))
    texts = df.select(content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    misses = texts.join(cache().select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    misses.select("digest", "content").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    counts = cache().groupBy("digest").agg(F.max("n_tokens").alias("found"))
    packed = df.select(F.struct(*(df[c] for c in df.columns if c.lower() != "n_tokens")).alias("row"), digest.alias("digest"))
    return packed.join(counts, "digest", "left").select("row.*", F.col("found").alias("n_tokens"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, cache_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``. The tokenizer defaults to
    the word-piece file in the folder that TOKENIZER_DIR names; pass ``cache_dir`` to keep
    counts from one run to the next (by default the cache is new)."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache_dir = cache_dir or f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4().hex}"
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, "text", tokenizer_file, cache_dir, drops_white_space=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
