"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values stores its minimum and each value's delta from that minimum. Deltas are bit-packed
at the width that fits a chosen percentile of them; the high bits of larger deltas are stored separately as
exceptions. All numbers are little-endian:

    minimum u32 | width u8 | exceptions u8 | bytes per exception u8
    `width` bit planes of 16 bytes, least significant bit first
    the position of each exception, u8 | the high bits of each exception
"""

import math

import numpy as np

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial final block is padded with its last value."""
    blocks = np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)]
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    width = _bit_length(
        sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_SIZE) - 1]
        - sorted_blocks[:, 0]
    )
    block, position = np.divmod(
        np.flatnonzero(deltas > ((1 << width) - 1).astype(np.uint32)[:, None]),
        BLOCK_SIZE,
    )

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], width
    headers["exceptions"] = np.bincount(block, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - width + 7
    ) // 8

    planes = np.empty((len(blocks), width.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & np.uint32(1 << bit) != 0, bitorder="little"
        ).reshape(-1, PLANE_BYTES)
    high_bits = (
        (deltas[block, position] >> width[block])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )

    sizes, section = _sections(headers)
    data = np.empty(len(section), np.uint8)
    data[section == 0] = headers.view(np.uint8)
    data[section == 1] = planes[_first(width, planes.shape[1])].ravel()
    data[section == 2] = position
    data[section == 3] = high_bits[_first(headers["high_bytes"][block], 4)]
    return data, sizes


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up `data`, given the byte offset of each."""
    headers = (
        data[block_offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    width = headers["width"]
    _, section = _sections(headers)

    planes = np.zeros((len(headers), width.max(initial=0), PLANE_BYTES), np.uint8)
    planes[_first(width, planes.shape[1])] = data[section == 1].reshape(-1, PLANE_BYTES)
    deltas = np.zeros(len(headers) * BLOCK_SIZE, np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas += deltas
        deltas += np.unpackbits(planes[:, bit], bitorder="little")

    block = np.repeat(np.arange(len(headers)), headers["exceptions"])
    high_bits = np.zeros((len(block), 4), np.uint8)
    high_bits[_first(headers["high_bytes"][block], 4)] = data[section == 3]
    deltas[block * BLOCK_SIZE + data[section == 2]] |= (
        high_bits.view("<u4").ravel() << width[block]
    )
    return (deltas.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]).ravel()


def _sections(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's size and each byte's section: header (0), bit plane (1), position (2) or high bits (3)."""
    width, exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    sizes = np.stack(
        [
            np.full_like(width, HEADER_DTYPE.itemsize),
            width * PLANE_BYTES,
            exceptions,
            exceptions * high_bytes,
        ]
    )
    return sizes.sum(axis=0), np.repeat(
        np.tile(np.arange(4, dtype=np.uint8), len(headers)), sizes.T.ravel()
    )


def _first(counts: np.ndarray, num_columns: int) -> np.ndarray:
    """Return a mask that selects the first `counts[row]` columns of each row."""
    return np.arange(num_columns) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
