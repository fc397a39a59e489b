"""Task-local ragged arrays, stored as a flat array of values and the ``offsets`` of each row."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return concat_ranges(0, np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_array_from_row_indices(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into a list array. The input must be sorted by row index."""
    return to_list_array(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row as raw bytes to avoid per-element overhead in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, which must have no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as varints: 7 data bits and a high continuation bit."""
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    starts = lengths_to_offsets(byte_counts)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = values & 0x7F
        pending = np.flatnonzero(values > 0x7F)
        data[positions[pending]] |= 0x80
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return pack_binary(data, starts[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(column)
    starts = np.append(0, np.flatnonzero(data < 0x80) + 1)
    values = (data[starts[:-1]] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(np.diff(starts) > 1)
    byte_index = 1
    while len(pending):
        byte = data[starts[pending] + byte_index].astype(np.int64)
        values[pending] |= (byte & 0x7F) << 7 * byte_index
        pending = pending[byte > 0x7F]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, offsets)


def translate_bytes(data: np.ndarray, table: bytes, dtype=np.uint8) -> np.ndarray:
    """Map bytes through a lookup table, several times faster than indexing with ``table[data]``."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full slice ``data[start:end]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def load_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]

    lengths = ends - starts
    hashes = mix64(load_block(starts, ends)) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, n_extra_blocks)
    block_offsets = concat_ranges(1, n_extra_blocks) * 8
    block_hashes = mix64(
        load_block(starts[slice_indices] + block_offsets, ends[slice_indices])
        ^ mix64(block_offsets)
    )
    hashes[long_indices] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(strings)
    return hash_slices(data, offsets[:-1], offsets[1:])


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)
