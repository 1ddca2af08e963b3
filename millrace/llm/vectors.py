"""Helpers for embedding columns and double-precision cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, pmod, xxhash64

# Rounding error in a matrix product can misorder similarities that differ by less than this.
COSINE_TOLERANCE = 1e-9


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and finite, so cosine similarity is defined."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def draw_sample(df: DataFrame, row_count: int, sample_size: int, seed: int) -> pa.Table:
    """Return the ``sample_size`` lowest-hashing of ``row_count`` distinct rows, ordered by hash."""
    hash_fraction = pmod(xxhash64(lit(seed), *df.columns), lit(2**53)) / 2**53
    # Pre-filter so that each task does not send a full sample of its own.
    return (
        df.filter(hash_fraction < (2 * sample_size + 100) / row_count)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert valid vectors to a zero-padded float64 matrix with at least ``min_width`` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when its components are squared.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt((matrix * matrix).sum(axis=-1, keepdims=True))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity.

    Unlike a matrix product, this gives bit-identical results for equal pairs at any position.
    """
    squared_norm_product = (left * left).sum(axis=-1) * (right * right).sum(axis=-1)
    return (left * right).sum(axis=-1) / np.sqrt(squared_norm_product)
