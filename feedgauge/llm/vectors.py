"""Helpers for validating embeddings and converting them to matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

# Per-row overhead for the id and the few scalar columns stored with a vector.
_SCALAR_BYTES = 32


def is_valid_vector() -> Column:
    """Check that a row has a ``vec_id`` and a finite, nonzero ``embedding`` with no null elements."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    nonzero = F.exists("embedding", lambda x: x != 0)
    return F.coalesce(F.col("vec_id").isNotNull() & finite & nonzero, F.lit(False))


def get_embedding_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length (1 if there are no embeddings)."""
    num_rows, dims = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return num_rows, dims or 1


def estimate_vector_bytes(vectors: DataFrame, num_rows: int, dims: int) -> int:
    """Estimate the in-memory size of a vector table, given its shape from ``get_embedding_shape``."""
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    return num_rows * (dims * (4 if is_float32 else 8) + _SCALAR_BYTES)


def as_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding short vectors."""
    matrix = np.zeros((len(vectors), dims))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def aggregate_vector_statistic(
    vectors: DataFrame, dims: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a matrix statistic over all vectors. It must be additive and have a fixed shape."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (
            statistic(as_matrix(batch["embedding"], dims)) for batch in batches
        )
        values = sum(batch_stats, statistic(np.zeros((0, dims)))).ravel()
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = statistic(np.zeros((0, dims)))
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
