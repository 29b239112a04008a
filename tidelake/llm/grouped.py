"""Work on many small groups at once: rows sorted by their group, read in chunks that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows that are gathered before a chunk is handed on; a larger group is still handed on whole.
CHUNK_ROWS = 200_000


def group_starts(columns: list[pa.ChunkedArray | pa.Array]) -> np.ndarray:
    """Positions where a new group begins, in rows that are sorted by the given integer columns."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        values = column.to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], chunk_rows: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """Tables of about ``chunk_rows`` rows that never cut a group; memory is bounded by that and the largest group."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= chunk_rows:
            table = pa.Table.from_batches(held)
            last = int(group_starts([table[k] for k in keys])[-1])
            if last:
                yield table.slice(0, last).combine_chunks()
            held = table.slice(last).to_batches()
            rows = table.num_rows - last
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges ``start .. start + count - 1``, and the range it comes from."""
    source = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    return source, starts[source] + within
