"""Helpers that validate, stage and convert embeddings for the vector operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, size

from rollwatch.llm.sampling import bounded_sample
from rollwatch.staging import stage_as_table

# Maximum number of elements (rows times dimensions) in a sample.
MAX_SAMPLE_ELEMENTS = 1 << 23


class StagedVectors(NamedTuple):
    """A staged ``table`` of ``count`` vectors, the longest of which has ``dimensions`` elements."""

    table: DataFrame
    count: int
    dimensions: int

    def sample(self, max_rows: int) -> np.ndarray:
        """Return a deterministic sample of at most ``max_rows`` vectors."""
        max_rows = max(1, min(max_rows, MAX_SAMPLE_ELEMENTS // self.dimensions))
        rows = (
            bounded_sample(self.table, "vec_id", self.count, max_rows)
            .toArrow()
            .sort_by("vec_id")
        )
        return to_matrix(rows["embedding"], self.dimensions)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``vec_id``, dropping null ids and null, zero or non-finite vectors.

    If an id has several valid vectors, the maximum is kept.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    grouped = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max("embedding").alias("embedding"))


def stage_vectors(vectors: DataFrame) -> StagedVectors:
    """Stage a DataFrame and compute its row count and maximum ``embedding`` length."""
    table = stage_as_table(vectors)
    count, dimensions = table.agg(F.count("*"), F.max(size("embedding"))).first()
    return StagedVectors(table, count, dimensions or 1)


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = pc.list_flatten(embeddings)
    return matrix


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, up to rounding error. Leading axes are batch axes."""
    products = left @ right.swapaxes(-1, -2)
    return np.maximum(
        (left**2).sum(axis=-1)[..., None]
        - 2 * products
        + (right**2).sum(axis=-1)[..., None, :],
        0,
    )
