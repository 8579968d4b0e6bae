"""Arrow batches cut to a bounded number of text bytes, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of each batch with about ``max_bytes`` of text, and their texts.

    A single longer text makes a slice of its own. Texts may not be null.
    """
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, end - at), texts.slice(at, end - at).to_pylist()
            at = end
