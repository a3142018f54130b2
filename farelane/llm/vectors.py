"""Helpers for embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    forall,
    greatest,
    isnotnull,
    lit,
)

from farelane.llm.arrays import expand_counts


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, with no null, NaN or infinite components."""
    max_abs = greatest(F.abs(array_max(column)), F.abs(array_min(column)))
    has_no_null = forall(column, isnotnull)
    return coalesce(has_no_null & (max_abs > 0) & (max_abs < float("inf")), lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones to ``width``."""
    components = vectors.flatten().to_numpy().astype(np.float64)
    if len(components) == len(vectors) * width:
        return components.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = components
    return matrix
