"""Vectorized reader for batches of binary messages, with one cursor per message advanced using NumPy.

The `rows` argument holds the indexes of the cursors to advance. A malformed message is marked as failed
and returns zeros on subsequent reads, without affecting the other messages.
"""

import numpy as np
import pyarrow as pa

MAX_VARINT_BYTES = 10


class Cursors:
    """Per-message read cursors. `problems` holds each message's first error; `ok` flags those with no error."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self.data = np.pad(np.frombuffer(data or b"", np.uint8), (0, MAX_VARINT_BYTES))
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.ones(len(payloads), bool)
        self.problems = np.full(len(payloads), None, object)

    def fail(self, rows: np.ndarray, error_message: str) -> None:
        rows = rows[self.ok[rows]]
        self.ok[rows], self.problems[rows], self.position[rows] = (
            False,
            error_message,
            self.end[rows],
        )

    def remaining(self, rows: np.ndarray) -> np.ndarray:
        return self.end[rows] - self.position[rows]

    def varint(self, rows: np.ndarray) -> np.ndarray:
        """Read one base-128 varint per row, reinterpreting its bits as a signed 64-bit integer."""
        values = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for shift in range(0, 7 * MAX_VARINT_BYTES, 7):
            if not len(pending):
                break
            byte = self.data[self.position[rows[pending]]]
            self.position[rows[pending]] += 1
            values[pending] |= (byte & 127).astype(np.int64) << shift
            pending = pending[byte >= 128]
        self.fail(
            np.append(rows[pending], rows[self.remaining(rows) < 0]),
            "a varint is cut or too long",
        )
        self.position[rows] = np.minimum(self.position[rows], self.end[rows])
        return values * self.ok[rows]

    def zigzag(self, rows: np.ndarray) -> np.ndarray:
        values = self.varint(rows)
        return (values.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(values & 1)

    def skip(
        self, rows: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by `lengths` bytes and return the start offsets and lengths of the skipped ranges."""
        self.fail(
            rows[(lengths < 0) | (lengths > self.remaining(rows))],
            "a length points outside the payload",
        )
        starts = self.position[rows]
        lengths = lengths * self.ok[rows]
        self.position[rows] = starts + lengths
        return starts, lengths

    def numbers(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        """Read one value per row of a fixed-width `dtype`, such as `<f8`."""
        width = np.dtype(dtype).itemsize
        return (
            self.data[self.skip(rows, width)[0][:, None] + np.arange(width)]
            .view(dtype)
            .ravel()
        )

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.data[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    def as_text(self, rows: np.ndarray, values: pa.Array) -> pa.Array:
        """Decode bytes as UTF-8. Arrow validates the whole array at once, so invalid values are found by bisection."""
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            if len(rows) == 1:
                self.fail(rows, "the payload holds text that is not UTF-8")
                return pa.array([""])
        mid = len(rows) // 2
        return pa.concat_arrays(
            [
                self.as_text(rows[:mid], values[:mid]),
                self.as_text(rows[mid:], values[mid:]),
            ]
        )
