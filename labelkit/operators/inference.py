"""Batch inference of user-supplied networks over tensor columns.

Uses ``predict_batch_udf``: the network is built once per Python worker by the
user's factory and applied to Arrow batches of stacked tensors on the
executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_infer(
    df: DataFrame,
    make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    input_col: str = "tensor",
    output_col: str = "output",
    input_size: int | None = None,
    batch_size: int = 64,
) -> DataFrame:
    """Add ``output_col`` (ARRAY<DOUBLE>) with the network's output per row.
    ``make_model`` returns a function from an (n, features) float32 batch to
    an (n, outputs) array."""
    udf = predict_batch_udf(
        make_model,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[input_size]] if input_size else None,
    )
    return df.withColumn(output_col, udf(F.col(input_col)))


def pooled_projection_network(channels: int = 3, size: int = 224, grid: int = 8, hidden: int = 32, outputs: int = 14, seed: int = 6250):
    """A small fixed network for pipelines and tests: average pooling of each
    channel on a grid x grid lattice, a ReLU layer of ``hidden`` units and
    ``outputs`` sigmoid scores. Weights are drawn once from ``seed``."""

    def make():
        rng = np.random.default_rng(seed)
        w1 = rng.normal(0, 1 / np.sqrt(channels * grid * grid), (channels * grid * grid, hidden)).astype(np.float32)
        w2 = rng.normal(0, 1 / np.sqrt(hidden), (hidden, outputs)).astype(np.float32)
        cell = size // grid

        def predict(x: np.ndarray) -> np.ndarray:
            n = x.shape[0]
            img = x.reshape(n, channels, grid, cell, grid, cell).mean(axis=(3, 5)).reshape(n, -1)
            h = np.maximum(img @ w1, 0.0)
            return 1.0 / (1.0 + np.exp(-(h @ w2)))

        return predict

    return make
