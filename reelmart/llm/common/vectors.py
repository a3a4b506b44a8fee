"""Validate embeddings for comparison and normalize them without overflow."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector`, nulling zero vectors and any with null or non-finite values."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    return embeddings.select(
        col("vec_id").cast("long"), when(is_valid, vector).alias("vector")
    )


def rescale_vectors(vectors: np.ndarray, axis: int | None = 1) -> np.ndarray:
    """Scale losslessly by a power of two so the largest magnitude, per row or overall, is near 1."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=axis, keepdims=True))
    return np.ldexp(vectors, -exponent)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
