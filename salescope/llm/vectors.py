"""Embeddings as whole numbers, so that sums over them are exact whatever their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers from here on are refused: their squares would leave 64 bits.
LARGEST = 1 << 28


def is_finite(vector: str) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    # Not a number counts as more than infinity.
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def dimensions(vectors: DataFrame) -> int:
    """The length that all ``vectors`` (embedding) must have, 0 if there are none."""
    first = vectors.select(F.size("embedding").alias("n")).first()
    return first.n if first else 0


def whole_numbers(vectors: pa.Array, factor: int, width: int) -> np.ndarray:
    """floor(factor * x) of each component, a row for each vector."""
    if (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"all vectors must have {width} components")
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * factor)
    if (np.abs(scaled) >= LARGEST).any():
        raise ValueError(f"components must be below {LARGEST / factor:g} in size")
    return scaled.astype(np.int64).reshape(len(vectors), width)
