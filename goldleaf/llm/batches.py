"""Cuts batches of rows by the size of their texts, to bound a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is worked on alone.
BYTES_TOGETHER = 4_000_000


def parts(batch: pa.RecordBatch, text: int, rows: int, size: int = BYTES_TOGETHER) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of at most ``rows`` rows whose texts, in column number
    ``text``, have at most ``size`` bytes together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        end = np.searchsorted(total, size + (total[at - 1] if at else 0), "right")
        end = max(at + 1, min(int(end), at + rows))
        yield batch.slice(at, end - at)
        at = end
