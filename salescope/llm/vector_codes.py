"""Short codes for embeddings: each part of a vector is named by the nearest entry of a codebook.

The codebooks are learnt by rounds of assigning all parts to their nearest
entries and moving each entry to the mean of its parts. Everything is counted in
whole numbers, so the same vectors give the same codes on any cluster.

The nearest entry is found by Orchard's search. Every entry has a list of all
entries by their distance from it. A search follows the list of the best entry so far,
jumps to the list of an entry that proves nearer, and skips entries it has
visited. It ends at an entry more than twice as far from the best one as that is
from the vector: by the triangle inequality, no later one can be nearer.

Vectors that are null or hold null or non-finite components get no code. All
others must have one length, a multiple of ``PARTS``. Rows with equal ids are coded
each for itself. With fewer vectors than ``ENTRIES``, there are as many entries as vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored
from salescope.llm.vectors import dimensions, is_finite, whole_numbers

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are counted in steps of 1 / FACTOR.
FACTOR = 4096


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``points`` the index of the nearest of ``entries``, the lowest of equals, and the squared distance.

    All points search at once, each along the list of its own best entry.
    """
    apart = ((entries[:, None] - entries) ** 2).sum(2)
    lists = apart.argsort(1, kind="stable")
    apart = np.take_along_axis(apart, lists, 1)

    best, place = np.zeros((2, len(points)), np.int64)
    least = ((points - entries[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    searching = np.arange(len(points))
    while len(searching):
        searching = searching[place[searching] < len(entries)]
        # Distances are squared, so twice the distance is four times the number.
        searching = searching[apart[best[searching], place[searching]] <= 4 * least[searching]]
        found = lists[best[searching], place[searching]]
        place[searching] += 1
        new = ~visited[searching, found]
        rows, found = searching[new], found[new]
        visited[rows, found] = True
        distance = ((points[rows] - entries[found]) ** 2).sum(1)
        nearer = (distance < least[rows]) | (distance == least[rows]) & (found < best[rows])
        rows = rows[nearer]
        best[rows], least[rows], place[rows] = found[nearer], distance[nearer], 0
    return best, least


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` (part, entry, position) with each entry moved to the mean of the parts it is nearest to."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            points = whole_numbers(batch["embedding"], FACTOR, parts * width).reshape(-1, parts, width)
            for part in range(parts):
                best, _ = nearest(points[:, part], codebooks[part])
                chosen = np.eye(entries, dtype=np.int64)[best]
                counts[part] += chosen.sum(0)
                sums[part] += chosen.T @ points[:, part]
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                              ["part", "entry", "n", "sums"])

    added = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    moved = codebooks.copy()
    for part, entry, n, *sums in added.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(k))) for k in range(width))).collect():
        moved[part, entry] = [total // n for total in sums]
    return moved


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, position) for ``vectors`` (vec_id, embedding), starting from those with the smallest ids."""
    size = dimensions(vectors)
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    first = pa.array([r.embedding for r in vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).collect()], pa.list_(pa.float64()))
    codebooks = whole_numbers(first, FACTOR, size).reshape(len(first), PARTS, size // PARTS).swapaxes(0, 1)
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with their code, two hex digits a part, and error, the squared distances to the coded entries."""
    parts, _, width = codebooks.shape

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(batch: pa.Array) -> pa.Array:
        points = whole_numbers(batch, FACTOR, parts * width).reshape(-1, parts, width)
        found = [nearest(points[:, part], codebooks[part]) for part in range(parts)]
        codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(least for _, least in found))], ["code", "error"])

    return vectors.withColumn("coded", coded("embedding")).select(*vectors.columns, "coded.*")


def code_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error of each row of ``vectors`` (vec_id, embedding, label), and the codebooks learnt from all of them."""
    # Read once for each round.
    kept = stored(vectors.where(is_finite("embedding")).select("vec_id", "embedding", "label"), "vector_codes/vectors")
    codebooks = learn_codebooks(kept)
    return encode(kept, codebooks).drop("embedding"), codebooks
