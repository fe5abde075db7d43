"""Randomised singular value decomposition (Halko, Martinsson and Tropp, 2011) on Spark."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rowtide.llm.arrays import batch_by_length, lengths_to_offsets, steps
from rowtide.llm.tasks import Batches, map_batches
from rowtide.workspace import eager_shuffle_cleanup

_NUM_BLOCKS = 256
_ENTRIES_TYPE = pa.list_(pa.float32())
_VALUES_PER_STEP = 2**10
_LARGE_GROUP_SHARE = 1 / 16
_LARGE_GROUPS_PER_STEP = 48


class RowBlock(Protocol):
    """A block of sparse matrix rows, stored in whichever format is fastest to multiply."""

    def add_gram_product(self, dense: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``total`` in place, where ``A`` is this block."""


SparseRows = Iterator[RowBlock]


def randomised_svd(
    matrix: DataFrame,
    width: int,
    rank: int,
    oversampling: int = 8,
    power_iterations: int = 1,
    read: Callable[[Batches], SparseRows] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``rank`` singular values and right singular vectors of a sparse matrix.

    Every row must have the same number of ``columns`` (indices below ``width``) and ``values``,
    unless ``read`` is given to decode another format. Rows stay on the executors; only matrices of
    shape ``(width, rank + oversampling)`` are transferred.

    Power iterations align random probe vectors with the dominant subspace, and a final pass
    multiplies the matrix by them. Every pass scans all rows, since a direction that the probes miss
    is lost however large its singular value is.
    """
    read = read or _iter_ellpack_rows
    probes = np.random.default_rng(0).standard_normal(
        (width, rank + oversampling), np.float32
    )
    if not power_iterations:
        probes = np.linalg.qr(probes).Q
    with eager_shuffle_cleanup(matrix.sparkSession):
        for _ in range(power_iterations):
            probes = np.linalg.qr(_gram_product(matrix, read, probes)).Q
        return _nystrom_decomposition(probes, _gram_product(matrix, read, probes), rank)


def _nystrom_decomposition(
    probes: np.ndarray, product: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the SVD from ``A.T @ A @ probes`` for orthonormal ``probes`` (Tropp et al., 2017).

    A shift on the order of the rounding error keeps this numerically stable for low-rank matrices.
    """
    shift = np.finfo(np.float32).eps * (np.linalg.norm(product) or 1)
    shifted = product + shift * probes
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ shifted)
    factor = shifted @ (eigenvectors / np.sqrt(eigenvalues.clip(shift)))
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return np.sqrt((values[:rank] ** 2 - shift).clip(0)), vectors[:, :rank].copy()


def sparse_product(
    columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, in chunks that fit in the CPU cache."""
    product = np.empty((len(columns), 1, dense.shape[1]), dense.dtype)
    for chunk in steps(
        len(columns), max(_VALUES_PER_STEP // max(columns.shape[1], 1), 1)
    ):
        np.matmul(
            values[chunk, None], dense.take(columns[chunk], axis=0), out=product[chunk]
        )
    return product[:, 0]


def grouped_sums(
    dense: np.ndarray,
    rows: np.ndarray,
    groups: np.ndarray,
    weights: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the given ``rows`` of ``dense`` by group, yielding batches of group ids and their sums.

    Each group is yielded once. Large groups use a dense matrix product, which reads ``dense``
    sequentially. The remaining groups are batched by size.
    """
    members = rows if weights is None else np.arange(len(rows))
    sizes = np.bincount(groups)
    bits = int(members.max(initial=0)).bit_length()
    key_dtype = np.int32 if len(sizes) << bits <= 2**31 else np.int64
    sorted_members = groups.astype(key_dtype) << bits | members.astype(key_dtype)
    sorted_members.sort()
    sorted_members &= 2**bits - 1
    starts = lengths_to_offsets(sizes)
    large_groups = np.flatnonzero(sizes > _LARGE_GROUP_SHARE * len(dense))
    for chunk in steps(len(large_groups), _LARGE_GROUPS_PER_STEP):
        weight_matrix = np.empty((len(large_groups[chunk]), len(dense)), dense.dtype)
        for weight_row, group in zip(weight_matrix, large_groups[chunk]):
            idx = sorted_members[starts[group] : starts[group + 1]]
            bincount_args = (
                (idx, None) if weights is None else (rows.take(idx), weights.take(idx))
            )
            weight_row[:] = np.bincount(*bincount_args, len(dense))
        yield large_groups[chunk], weight_matrix @ dense
    sizes[large_groups] = 0
    for size, group_ids in batch_by_length(sizes, _VALUES_PER_STEP):
        idx = sorted_members.take(starts[group_ids] + np.arange(size)[:, None])
        if weights is None:
            sums = np.ones(size, dense.dtype).dot(
                dense.take(idx, axis=0).reshape(size, -1)
            )
        else:
            sums = np.einsum(
                "ij,ijk->jk", weights.take(idx), dense.take(rows.take(idx), axis=0)
            )
        yield group_ids, sums.reshape(len(group_ids), -1)


class _EllpackRows(NamedTuple):
    """A :class:`RowBlock` in ELLPACK format: a matrix of column indices and a matrix of values."""

    columns: np.ndarray
    values: np.ndarray

    def add_gram_product(self, dense: np.ndarray, total: np.ndarray) -> None:
        product = sparse_product(self.columns, self.values, dense)
        rows, _ = nonzero = np.nonzero(self.values)
        for columns, sums in grouped_sums(
            product, rows, self.columns[nonzero], self.values[nonzero]
        ):
            total[columns] += sums


def _gram_product(
    matrix: DataFrame, read: Callable[[Batches], SparseRows], dense: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ dense`` by summing the per-partition products block by block."""
    dense_broadcast = matrix.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(dense)
    )
    schema = "slab int, entries array<float>"
    partial_sums = map_batches(
        matrix, partial(_multiply_rows, dense_broadcast, read), schema
    )
    total = (
        partial_sums.groupBy("slab")
        .applyInArrow(_sum_blocks, schema)
        .toArrow()
        .sort_by("slab")
    )
    dense_broadcast.destroy()
    entries = total["entries"].combine_chunks().flatten().to_numpy()
    return entries.reshape(dense.shape) if len(entries) else np.zeros_like(dense)


def _iter_ellpack_rows(batches: Batches) -> SparseRows:
    for batch in batches:
        yield _EllpackRows(_as_matrix(batch["columns"]), _as_matrix(batch["values"]))


def _multiply_rows(
    dense: Broadcast, read: Callable[[Batches], SparseRows], batches: Batches
) -> Batches:
    total = np.zeros_like(dense.value)
    for block in read(batches):
        block.add_gram_product(dense.value, total)
    entries = pa.array(np.array_split(total.ravel(), _NUM_BLOCKS), _ENTRIES_TYPE)
    yield pa.record_batch(
        {"slab": np.arange(_NUM_BLOCKS, dtype=np.int32), "entries": entries}
    )


def _sum_blocks(slabs: pa.Table) -> pa.Table:
    total = _as_matrix(slabs["entries"].combine_chunks()).sum(axis=0)
    return pa.table(
        {"slab": slabs["slab"][:1], "entries": pa.array([total], _ENTRIES_TYPE)}
    )


def _as_matrix(rows: pa.ListArray) -> np.ndarray:
    entries = rows.flatten().to_numpy()
    return entries.reshape(len(rows), len(entries) // len(rows))
