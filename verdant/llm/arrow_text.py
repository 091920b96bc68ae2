"""Views of an Arrow text column as one flat byte array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the offsets of each text (one more than texts); null counts as empty."""
    filled = column.cast(pa.large_string()).fill_null("")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return flat, offsets - offsets[0]
