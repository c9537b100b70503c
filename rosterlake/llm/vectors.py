"""Shared helpers for the embedding operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    sequence,
)

from rosterlake.llm.ragged import to_contiguous_array

_COMPONENTS_PER_BLOCK = 2**22


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, nonzero, and has no null, NaN or infinite components."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def compute_block_counts(
    df: DataFrame, group_by: Sequence[str], block_size: int, output_col: str
) -> DataFrame:
    """Compute the number of blocks of about ``block_size`` rows per group, as ``output_col``.

    ``group_by`` must include ``dims``. Blocks of high-dimensional vectors hold fewer rows, so that
    their size in bytes is also bounded.
    """
    rows_per_block = least(lit(block_size), ceil(_COMPONENTS_PER_BLOCK / col("dims")))
    return df.groupBy(*group_by).agg(
        ceil(count("*") / rows_per_block).alias(output_col)
    )


def explode_range(count_col: str) -> Column:
    """Explode a row into one row per integer from 0 to ``count_col - 1``."""
    return explode(sequence(lit(0), col(count_col) - 1))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a matrix, preserving their dtype."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), -1)


def rescale_vectors(vectors: np.ndarray, axis: int | None = 1) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two to avoid over/underflow in products."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis, keepdims=True))[1])


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each pair of corresponding rows."""
    return np.einsum("ij,ij->i", left, right)
