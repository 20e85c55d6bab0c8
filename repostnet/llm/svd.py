"""Randomised singular value decomposition (SVD) of a tall, sparse, row-distributed matrix.

Implements subspace iteration from Halko, Martinsson and Tropp (2011). Each pass broadcasts a basis,
every task multiplies it by its partition's Gram matrix, and the partial products are summed by row
band. Only matrices of size (columns x rank) are ever held on a single node.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repostnet.llm.arrays import group_indices

OVERSAMPLING = 16
POWER_ITERATIONS = 2
_BAND_ROWS = 512
_ROWS_PER_STEP = 64


def randomized_svd(
    matrix: DataFrame,
    n_columns: int,
    rank: int,
    power_iterations: int = POWER_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` singular values and their right singular vectors as columns.

    Each sparse row has ``columns`` and ``values`` arrays; values at duplicate column indices are
    summed. Fewer than ``rank`` components are returned if the matrix has a lower rank.
    """
    subspace_dim = min(n_columns, rank + OVERSAMPLING)
    product = np.random.default_rng(0).standard_normal((n_columns, subspace_dim))
    for _ in range(power_iterations + 1):
        basis, _ = np.linalg.qr(product)
        product = _multiply_by_gram_matrix(matrix, basis.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _multiply_by_gram_matrix(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A is the distributed ``matrix``."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value, order="C")
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                active_columns, dense = _densify(batch[start : start + _ROWS_PER_STEP])
                product[active_columns] += dense.T @ (
                    dense @ broadcast_basis.value[active_columns]
                )
        for start in range(0, len(product), _BAND_ROWS):
            if (band := product[start : start + _BAND_ROWS]).any():
                yield pa.record_batch({"start": [start], "band": [band.tobytes()]})

    def sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for record in (row for batch in batches for row in batch.to_pylist()):
            total += np.frombuffer(record["band"], np.float32).astype(np.float64)
        yield pa.record_batch(
            {"start": [record["start"]], "band": [np.float32(total).tobytes()]}
        )

    schema = "start BIGINT, band BINARY"
    bands = (
        matrix.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_bands, schema)
    )
    product = np.zeros(basis.shape)
    for row in bands.collect():
        band = np.frombuffer(row.band, np.float32).reshape(-1, basis.shape[1])
        product[row.start : row.start + len(band)] = band
    broadcast_basis.destroy()
    return product


def _densify(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a small sparse batch's active column indices and a dense matrix over those columns."""
    active_columns, col_idx = np.unique(
        batch["columns"].flatten().to_numpy(), return_inverse=True
    )
    dense = np.zeros((len(batch), len(active_columns)), np.float32)
    row_idx = group_indices(batch["columns"].offsets.to_numpy())
    np.add.at(dense, (row_idx, col_idx), batch["values"].flatten().to_numpy())
    return active_columns, dense
