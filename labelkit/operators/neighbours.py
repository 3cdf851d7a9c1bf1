"""Nearest neighbours by cosine similarity, exact and in blocks of queries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.operators.heads import row_blocks

#: Rows that a block of queries meets at a time.
ROWS = 1024
_FOUND = pa.schema([("path", pa.string()), ("neighbour", pa.string()), ("similarity", pa.float64())])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _closest(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` most similar rows of each path, equal ones by neighbour."""
    found = found.sort_by([("path", "ascending"), ("similarity", "descending"), ("neighbour", "ascending")])
    codes = found.column("path").combine_chunks().dictionary_encode().indices.to_numpy()
    return found.filter(pa.array(np.arange(len(codes)) - np.searchsorted(codes, codes) < k))


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10, block: int = 2048) -> DataFrame:
    """For each query the ``k`` rows most similar to it: ``path``, ``rank`` (from 1), ``neighbour`` and
    ``similarity``. Both tables have a distinct ``path`` and ``x``, a vector of numbers that are not all zero.

    A block of queries meets all rows in one pass, in which each task keeps its own best ``k``. A
    query is never its own neighbour. Similarities have twelve decimals, so that vectors of the
    same direction tie whatever their length; ties are ordered by neighbour."""

    def search(paths: list[str], vectors: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _FOUND.empty_table()
            for part in (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS)):
                part = part.take(pc.sort_indices(part.column("path")))
                names = part.column("path").cast(pa.string())
                x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                alike = np.round(vectors @ _unit(x).T, 12)
                # one more than needed, since the query itself may be among them; of equal ones the first by name
                most = min(k + 1, len(x))
                least = np.partition(alike, -most, axis=1)[:, -most, None]
                above, tied = alike > least, alike == least
                tied &= tied.cumsum(axis=1) <= most - above.sum(axis=1, keepdims=True)
                query, row = np.nonzero(above | tied)
                new = pa.table([pa.array(paths, pa.string()).take(query), names.take(row), pa.array(alike[query, row])], schema=_FOUND)
                new = new.filter(pc.not_equal(new.column("path"), new.column("neighbour")))
                best = _closest(pa.concat_tables([best, new]), k)
            yield from best.combine_chunks().to_batches()

        return run

    found = []
    for part in row_blocks(queries.select("path", "x"), block):
        vectors = _unit(np.array([r["x"] for r in part], np.float64)) if part else np.empty((0, 0))
        source = rows.select("path", "x") if part else rows.select("path", "x").limit(0)
        found.append(source.mapInArrow(search([r["path"] for r in part], vectors), "path string, neighbour string, similarity double"))
    order = Window.partitionBy("path").orderBy(F.desc("similarity"), "neighbour")
    out = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return out.where(F.col("rank") <= k).select("path", "rank", "neighbour", "similarity")
