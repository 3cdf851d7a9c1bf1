"""Portable seeded hashing.

Random choices (split sides, shuffles, flips) are drawn from a hash of the seed
and the row's key instead of a random generator, so they do not depend on
partitioning, ordering or task retries, and any SQL engine with MD5 can repeat
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(seed: str, parts) -> Column:
    pieces = [F.lit(f"{seed}:")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return F.concat(*pieces)


def seeded_hash(seed: str, *parts) -> Column:
    """First 8 hex digits of MD5(seed ':' part1 ':' part2 ...) as an unsigned
    32-bit integer (BIGINT). NULL when any part is NULL."""
    return F.conv(F.substring(F.md5(_text(str(seed), parts)), 1, 8), 16, 10).cast("bigint")


def unit_interval(seed: str, *parts) -> Column:
    """The seeded hash scaled into [0, 1)."""
    return seeded_hash(seed, *parts) / F.lit(TWO_POW_32)
