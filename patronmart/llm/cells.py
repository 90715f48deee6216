"""Partition vectors into cells with spherical k-means for approximate nearest-neighbour search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.llm.arrays import concat_ranges

_SAMPLE_PER_CELL = 32
_DOT_PRODUCTS_PER_BATCH = 1 << 22


def fit_centroids(
    vectors: DataFrame,
    num_cells: int | None = None,
    max_samples: int = 200_000,
    num_iter: int = 8,
) -> np.ndarray:
    """Fit unit-length centroids on the `vector` column. `num_cells` defaults to sqrt(row count).

    Uses at most `max_samples` rows, sampled by hash so that runs are deterministic. This also caps
    the number of centroids at one for every few sampled rows.
    """
    num_rows = vectors.count()
    if not num_rows:
        return np.ones((1, 1))
    num_cells = max(
        1, min(num_cells or math.isqrt(num_rows), num_rows, max_samples // 8)
    )
    num_samples = min(num_cells * _SAMPLE_PER_CELL, max_samples)
    vector_hash = F.xxhash64("vector")
    candidates = vectors.filter(
        vector_hash / 2.0**64 + 0.5 <= (1.2 * num_samples + 50) / num_rows
    )
    sample = (
        candidates.select("vector")
        .orderBy(vector_hash)
        .limit(num_samples)
        .toArrow()["vector"]
    )
    sample = sample.combine_chunks()
    [(dim, _)] = Counter(sample.value_lengths().to_pylist()).most_common(1)
    points = to_unit_vectors(sample, dim)

    centroids = points[:num_cells]
    for _ in range(num_iter):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add a `cells` column with the indices of the `num_probes` centroids nearest to `vector`."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    num_probes = min(num_probes, len(centroids))

    @F.arrow_udf("array<int>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        nearest = _find_nearest_centroids(
            to_unit_vectors(batch, centroids_bc.value.shape[1]),
            centroids_bc.value,
            num_probes,
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_probes
        return pa.ListArray.from_arrays(offsets, nearest.astype(np.int32).ravel())

    return vectors.withColumn("cells", assign_cells("vector"))


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and finite in every component."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return L2-normalized float64 rows, zero-padding or wrapping each vector to fit `dim`."""
    values = vectors.flatten().to_numpy().astype(float)
    sizes = vectors.value_lengths().to_numpy()
    if (sizes == dim).all():
        rows = values.reshape(-1, dim)
    else:
        rows = np.zeros((len(vectors), dim))
        rows[
            np.repeat(np.arange(len(vectors)), sizes), concat_ranges(0, sizes) % dim
        ] = values
    # Scaling by a power of two first is exact, and prevents overflow and underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _DOT_PRODUCTS_PER_BATCH + 1
    )
    top_k = (
        np.argpartition(-batch @ centroids.T, k - 1)[:, :k].copy() for batch in batches
    )
    return np.concatenate(list(top_k))
