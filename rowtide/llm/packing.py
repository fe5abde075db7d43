"""Compact binary encoding for matrices of small integers, to shuffle many values in few rows."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.text import flat_bytes

MIN_COMPRESSED_COLUMNS = 512


@dataclass(frozen=True)
class BlockCodec:
    """Encodes and decodes a matrix of ``rows`` rows as blocks of consecutive columns.

    Small blocks are left uncompressed and processed in bulk, so the cost per column is independent
    of the block count. ``rising`` delta-encodes a block's first row, which must be non-decreasing.
    """

    rows: int
    dtype: np.dtype
    rising: bool = False

    def cut(self, matrix: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
        """Encode the matrix as ``size`` and ``content`` columns, with one row per block."""
        offsets = lengths_to_offsets(sizes)
        is_large = sizes >= MIN_COMPRESSED_COLUMNS
        raw_bytes = matrix.T[np.repeat(~is_large, sizes)].astype(self.dtype).tobytes()
        byte_offsets = (
            lengths_to_offsets(sizes * ~is_large) * self.rows * self.dtype.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(raw_bytes)]
        content = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        blocks = (
            matrix[:, offsets[i] : offsets[i + 1]] for i in np.flatnonzero(is_large)
        )
        packed = pa.array(
            map(pack_delta if self.rising else pack_matrix, blocks), pa.large_binary()
        )
        content = pc.replace_with_mask(content, is_large, packed).cast(pa.binary())
        return {"size": pa.array(sizes), "content": content}

    def join(self, blocks: pa.RecordBatch | pa.Table) -> np.ndarray:
        sizes = blocks["size"].to_numpy()
        content = blocks["content"]
        content = (
            content.combine_chunks()
            if isinstance(content, pa.ChunkedArray)
            else content
        )
        offsets = lengths_to_offsets(sizes)
        is_large = sizes >= MIN_COMPRESSED_COLUMNS
        matrix = np.empty((self.rows, offsets[-1]), self.dtype)
        raw_bytes, _ = flat_bytes(content.filter(~is_large))
        matrix.T[np.repeat(~is_large, sizes)] = raw_bytes.view(self.dtype).reshape(
            -1, self.rows
        )
        for i in np.flatnonzero(is_large):
            block = (unpack_delta if self.rising else unpack_matrix)(content[i].as_py())
            matrix[:, offsets[i] : offsets[i + 1]] = block
        return matrix


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress rows of non-negative integers, entropy coding each byte plane separately."""
    downcast = matrix.astype(
        np.min_scalar_type(matrix.max(initial=0)).newbyteorder("<"), order="C"
    )
    packed = io.BytesIO()
    packed.write(bytes([len(downcast), downcast.itemsize]))
    with zstandard.ZstdCompressor(1).stream_writer(
        packed, downcast.nbytes, closefd=False
    ) as writer:
        for row in downcast:
            for plane in row.view(np.uint8).reshape(-1, downcast.itemsize).T:
                writer.write(plane.copy())
                writer.flush()
    return packed.getvalue()


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Decompress a packed matrix into the smallest unsigned dtype that holds its values."""
    num_rows, itemsize = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        num_rows, itemsize, -1
    )
    return np.stack(planes.swapaxes(0, 1), axis=-1).view(f"<u{itemsize}")[..., 0]


def pack_delta(matrix: np.ndarray) -> bytes:
    """Delta-encode a non-decreasing first row for better compression, then apply :func:`pack_matrix`."""
    encoded = matrix.copy()
    encoded[0, 1:] = np.diff(matrix[0])
    return pack_matrix(encoded)


def unpack_delta(packed: bytes) -> np.ndarray:
    encoded = unpack_matrix(packed)
    first_row = np.cumsum(encoded[0])
    return np.vstack([first_row.astype(np.min_scalar_type(first_row[-1])), encoded[1:]])
