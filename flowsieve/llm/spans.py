"""Parts of many texts, such as their words, as numbers that stand for the distinct ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute


def number_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct ones among the bytes between neighbouring offsets, and each span's place among them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def places_in(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Place of each value in ``known``, or -1."""
    return pa.compute.index_in(values, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)
