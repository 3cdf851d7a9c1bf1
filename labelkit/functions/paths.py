"""Path parsing. Paths look like ``<root>/<side>/<patient>/<study>/<view>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segment(path, index: int) -> Column:
    """The 0-based ``index``-th '/'-separated segment, NULL when missing.
    The text is used exactly: no trimming and no case folding."""
    return F.get(F.split(_col(path), "/", -1), index)


def patient_of(path="path") -> Column:
    """Patient id: the third segment of the path."""
    return path_segment(path, 2)


def study_of(path="path") -> Column:
    """Study id: the fourth segment of the path."""
    return path_segment(path, 3)


def strip_prefix(origin, prefix: str) -> Column:
    """Remove a leading ``prefix``; values without it are kept whole."""
    c = _col(origin)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
