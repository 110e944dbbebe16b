"""Whitening of embeddings: uncorrelated components of variance 1, most variance first.

The cross-products of all dimensions are counted on bits. A task shifts its
components to start at zero and packs each binary digit of each dimension over 64
rows into a word. The rows in which two digits are both set are the set bits
of the two words' conjunction; weighted by the digits' values, these counts give the sum of
products exactly. Sums are centred as whole numbers, and only then turned into
the floating-point matrix whose eigenvectors are the components. So neither
the order of rows nor a large common offset costs precision.

Vectors that are null or hold null or non-finite components are left out. All
others must have one length. Rows with equal ids are whitened each for itself.
Components without variance, as when there are fewer vectors than dimensions,
can't be scaled to 1 and are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.vectors import dimensions, is_finite, whole_numbers

# Components are counted in steps of 1 / FACTOR.
FACTOR = 1024
COMPONENTS = 8
# Rows whose bits are packed at once.
BLOCK = 4096


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Words (digit, dimension, word) with the binary digits of ``values`` (row, dimension), which are not negative."""
    digits = np.arange(max(int(values.max()).bit_length(), 1))[:, None, None]
    padded = np.pad(values, ((0, -len(values) % 64), (0, 0)))
    return np.ascontiguousarray(np.packbits((padded.T >> digits & 1).astype(np.uint8), axis=2)).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """The sum over rows of the products of each two dimensions of ``values`` (row, dimension)."""
    least = values.min(0)
    shifted = values - least
    planes = bit_planes(shifted)
    weights = 1 << np.arange(len(planes))
    products = np.stack([np.einsum("a,b,abd->d", weights, weights, np.bitwise_count(planes[:, None, i, None] & planes).sum(3, dtype=np.int64))
                         for i in range(values.shape[1])])
    sums = shifted.sum(0)
    return products + np.outer(least, sums) + np.outer(sums, least) + len(values) * np.outer(least, least)


@dataclass(frozen=True)
class Whitening:
    n: int  # vectors learnt from
    sums: np.ndarray  # of their whole numbers, by dimension
    axes: np.ndarray  # (dimension, component), scaled to variance 1
    explained: np.ndarray  # each component's share of the variance
    identity_error: float  # how far the whitened vectors' covariances are from 0 and variances from 1, at most


def learn_whitening(vectors: DataFrame) -> Whitening | None:
    """The ``COMPONENTS`` main components of ``vectors`` (embedding); None if there are no vectors."""
    kept = vectors.where(is_finite("embedding")).select("embedding")
    size = dimensions(kept)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(size, np.int64), np.zeros((size, size), np.int64)
        for batch in batches:
            values = whole_numbers(batch["embedding"], FACTOR, size)
            n += len(values)
            sums += values.sum(0)
            for start in range(0, len(values), BLOCK):
                products += cross_products(values[start : start + BLOCK])
        if n:
            yield pa.record_batch([pa.array(range(size)), pa.array([n] * size), pa.array(sums), pa.array(list(products), pa.list_(pa.int64()))],
                                  ["dimension", "n", "total", "products"])

    added = kept.mapInArrow(add_up, "dimension long, n long, total long, products array<long>")
    rows = added.groupBy("dimension").agg(F.sum("n"), F.sum("total"), *(F.sum(F.get("products", F.lit(k))) for k in range(size))).orderBy("dimension").collect() if size else []
    if not rows:
        return None
    # Python's whole numbers, which have no limit.
    n, sums, products = rows[0][1], np.array([r[2] for r in rows], object), np.array([r[3:] for r in rows], object)
    covariance = ((n * products - np.outer(sums, sums)) / n**2).astype(np.float64)
    values, vectors_ = np.linalg.eigh(covariance)
    main = [k for k in np.argsort(-values)[:COMPONENTS] if values[k] > values.max() * size * np.finfo(np.float64).eps]
    axes = vectors_[:, main] / np.sqrt(values[main])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(main))).max(initial=0)
    return Whitening(n, sums, axes, values[main] / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (an array of components) of each row of ``vectors`` (vec_id, embedding).

    deviation is the squared distance from the mean, times the squared number
    of vectors learnt from, in whole numbers.
    """
    @F.arrow_udf("struct<deviation: decimal(38, 0), whitened: array<double>>")
    def projected(batch: pa.Array) -> pa.Array:
        values = whole_numbers(batch, FACTOR, len(model.sums))
        largest = model.n * int(np.abs(values).max(initial=0)) + max(map(abs, model.sums))
        fits = largest**2 * len(model.sums) < 1 << 63
        kind = np.int64 if fits else object  # Python's whole numbers have no limit, but take longer
        centred = model.n * values.astype(kind) - model.sums.astype(kind)
        return pa.StructArray.from_arrays([pa.array([int(x) for x in (centred**2).sum(1)], pa.decimal128(38, 0)),
                                           pa.array(list((centred / model.n).astype(np.float64) @ model.axes), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return vectors.where(is_finite("embedding")).select("vec_id", projected("embedding").alias("p")).select("vec_id", "p.*")
