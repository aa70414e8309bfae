"""Helpers for iterating over the rows of Arrow batches inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def python_values(array: pa.Array) -> list:
    """Like `to_pylist` but much faster. Supports integers, booleans, strings and structs of them (as tuples)."""
    if pa.types.is_struct(array.type):
        values = np.fromiter(
            zip(*map(python_values, array.flatten()), strict=True), object, len(array)
        )
    else:
        filled = array.fill_null(0) if pa.types.is_integer(array.type) else array
        values = filled.to_numpy(zero_copy_only=False).astype(object)
    values[array.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def iter_rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of the selected columns."""
    return zip(*(python_values(batch[name]) for name in column_names), strict=True)
