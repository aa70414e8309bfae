"""NumPy helpers for tasks that store many short sequences in one flat array.

Sequence `i` of a flat array is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard

# An odd 64-bit constant with well-distributed bits (2**64 divided by the golden ratio).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to zero."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return whether each element differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def is_tuple_run_start(columns: np.ndarray) -> np.ndarray:
    """Return whether each tuple differs from the previous one. `columns[i]` holds tuple field `i`."""
    return np.any([is_run_start(column) for column in columns], axis=0)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal elements."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def build_hash_tables(keys: np.ndarray) -> list[np.ndarray]:
    """Build a multilevel hash index of distinct 64-bit keys for `lookup`.

    A slot stores one key's index. On collision, its bits are inverted and the other keys overflow to the next table.
    """
    tables = []
    indices = np.arange(len(keys), dtype=np.min_scalar_type(-len(keys) - 1))
    while len(keys):
        table = np.zeros(2 << len(keys).bit_length(), indices.dtype)
        slots = _slots(keys, len(tables), len(table))
        table[slots] = indices
        entries = table.take(slots)
        overflow = np.flatnonzero(entries != indices)
        table[slots[overflow]] = ~entries[overflow]
        keys, indices = keys[overflow], indices[overflow]
        tables.append(table)
    return tables


def lookup(
    keys: np.ndarray, wanted: np.ndarray, tables: list[np.ndarray] | None = None
) -> np.ndarray:
    """Return the index of each `wanted` key in the distinct 64-bit `keys`, or -1 if it is missing.

    Pass `tables` from `build_hash_tables` to reuse them across lookups.
    """
    indices = np.full(len(wanted), -1)
    pending = slice(None)
    for depth, table in enumerate(tables or build_hash_tables(keys)):
        entries = table.take(_slots(wanted, depth, len(table)))
        candidates = np.maximum(entries, ~entries).astype(np.int64)
        is_mismatch = keys.take(candidates) != wanted
        indices[pending] = np.where(is_mismatch, -1, candidates)
        overflow = np.flatnonzero(is_mismatch & (entries < 0))
        if not len(overflow):
            break
        pending = pending[overflow] if depth else overflow
        wanted = wanted[overflow]
    return indices


def _slots(keys: np.ndarray, depth: int, size: int) -> np.ndarray:
    """Hash keys to slots in a table whose size is a power of two, using a different multiplier per depth."""
    slots = keys.view(np.uint64) * np.uint64(
        pow(int(HASH_MULTIPLIER), depth + 1, 2**64)
    )
    slots >>= np.uint64(65 - size.bit_length())
    return slots.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def hashed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range, eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_words(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            words[positions]
            << np.maximum(64 - (remaining_bytes << 3), 0).view(np.uint64)
        )

    hashes = hash_words(starts, lengths) + lengths.view(np.uint64)
    multiword_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multiword_ids] - 1) >> 3
    range_ids = np.repeat(multiword_ids, tail_counts)
    byte_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) << 3
    tail_hashes = hash_words(
        starts[range_ids] + byte_offsets, lengths[range_ids] - byte_offsets
    )
    hashes[multiword_ids] += segment_sums(
        mix64(tail_hashes + byte_offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts),
    )
    return hashes


def permutations(count: int) -> list[tuple[np.uint32, np.uint32]]:
    """Return (multiplier, increment) pairs for `count` fixed pseudo-random permutations of the 32-bit integers."""
    coefficients = mix64(np.arange(1, count + 1)).view(np.uint32)
    return list(zip(coefficients[::2] | np.uint32(1), coefficients[1::2], strict=True))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per sequence."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(array: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow binary or string array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(*columns: np.ndarray) -> bytes:
    """Pack columns like `pack_unsorted`, delta-encoding the first column, which must be sorted."""
    return pack_unsorted(np.diff(columns[0], prepend=0), *columns[1:])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the columns serialized by `pack`."""
    columns = unpack_unsorted(packed)
    np.cumsum(columns[0], out=columns[0])
    return columns


def pack_unsorted(*columns: np.ndarray) -> bytes:
    """Pack equal-length columns of non-negative integers into one compressed value for a shuffle.

    Each byte plane of a column is compressed separately.
    """
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        len(columns[0]) * sum(widths)
    )
    parts = [bytes([len(columns), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in (
            np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack_unsorted(packed: bytes) -> np.ndarray:
    """Decode the columns serialized by `pack_unsorted`."""
    widths = packed[1 : 1 + packed[0]]
    planes = np.frombuffer(
        zstandard.decompress(packed[1 + packed[0] :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.empty((len(widths), planes.shape[1]), np.int64)
    for column, width, end in zip(columns, widths, accumulate(widths), strict=True):
        values = planes[end - 1].astype(np.min_scalar_type(256**width - 1))
        for plane in planes[end - width : end - 1][::-1]:
            values <<= 8
            values |= plane
        column[:] = values
    return columns


def stable_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort tuples of non-negative 64-bit integers.

    Each pass sorts integers that pack as many fields as fit plus the row index, which is faster than `np.argsort`.
    """
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    keys = []
    free_bits = -1
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        if bits + index_bits > 63:
            column = np.unique(column, return_inverse=True)[1]
            bits = index_bits
        if bits <= free_bits:
            keys[-1], free_bits = keys[-1] << bits | column, free_bits - bits
        else:
            keys = [*keys, column]
            free_bits = 63 - index_bits - bits
    for key in reversed(keys):
        indexed_keys = key[order] << index_bits | indices
        indexed_keys.sort()
        indexed_keys &= 2**index_bits - 1
        order = order[indexed_keys]
    return order


def sum_counts_by_tuple(
    columns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tuples and their total counts.

    `columns[i]` holds tuple field `i`. All fields must be non-negative integers.
    """
    keys = columns[0]
    for column in columns[1:]:
        # If the composite key would overflow, use dense ranks, which preserve order and fit in one integer.
        if (int(keys.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            keys, column = (
                np.unique(values, return_inverse=True)[1] for values in (keys, column)
            )
        keys = keys * (column.max(initial=0) + 1) + column
    # The input usually arrives in sorted runs, which a stable sort only has to merge.
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return columns.take(order[offsets[:-1]], axis=1), segment_sums(
        counts[order], offsets
    )


def pack_tuples(*columns: np.ndarray) -> bytes:
    """Pack sorted tuples like `pack`, delta-encoding a field when all earlier fields match the previous tuple."""
    encoded_columns = [columns[0]]
    same_prefix = ~is_run_start(columns[0])
    for column in columns[1:]:
        encoded_columns.append(
            np.where(same_prefix, np.diff(column, prepend=0), column)
        )
        same_prefix &= encoded_columns[-1] == 0
    return pack(*encoded_columns)


def unpack_tuples(packed: bytes) -> np.ndarray:
    """Decode the columns serialized by `pack_tuples`."""
    columns = unpack(packed)
    is_start = is_run_start(columns[0])
    for column in columns[1:]:
        if is_start.all():
            break
        starts = np.flatnonzero(is_start)
        is_start |= column != 0
        prefix_sums = np.cumsum(column, out=column)[starts - 1]
        prefix_sums[0] = 0
        column -= np.repeat(prefix_sums, np.diff(starts, append=len(column)))
    return columns


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch into one compressed value for a shuffle."""
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
        writer.write(batch)
    return stream.getvalue().to_pybytes()


def deserialize_batch(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def bundle(*values: bytes) -> bytes:
    """Combine several packed values into one binary value."""
    return serialize_batch(
        pa.record_batch({"value": pa.array(values, pa.large_binary())})
    )


def unbundle(packed: bytes) -> list[bytes]:
    return deserialize_batch(packed)["value"].to_pylist()


def iter_groups(
    group_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each non-negative group ID with its column slices, preserving row order within the group."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_ids, *columns = (
        column.take(order, axis=0) for column in (group_ids, *columns)
    )
    for start, end in pairwise(run_offsets(group_ids)):
        yield int(group_ids[start]), [column[start:end] for column in columns]
