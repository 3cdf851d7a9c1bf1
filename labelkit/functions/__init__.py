"""Column-expression helpers. Everything here returns a ``Column`` evaluated
inside Spark's generated code, except ``pixels``, which holds the NumPy kernels
that Arrow-batched image tasks call."""

from labelkit.functions.hashing import seeded_hash, unit_interval
from labelkit.functions.paths import path_segment, patient_of, study_of, strip_prefix
from labelkit.functions.numeric import (
    bce,
    clamped_ln,
    has_nan,
    is_finite,
    safe_ratio,
    sigmoid,
)

__all__ = [
    "seeded_hash",
    "unit_interval",
    "path_segment",
    "patient_of",
    "study_of",
    "strip_prefix",
    "bce",
    "clamped_ln",
    "has_nan",
    "is_finite",
    "safe_ratio",
    "sigmoid",
]
