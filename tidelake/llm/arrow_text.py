"""Text columns as byte buffers: the vectorised ground that the text operators stand on.

An Arrow string column already holds all its texts in one UTF-8 buffer with offsets. Statistics and
hashes are computed over that buffer with numpy, without creating a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once. One longer text is still handled whole.
SLICE_BYTES = 4_000_000

#: Word separators: space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX = np.random.default_rng(20240229)
BYTE_KEYS = _MIX.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def run_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the counted bytes between each start and the next."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), STEP))
    terms = BYTE_KEYS[data[starts[0] :]] * powers[place]
    terms[~counted[starts[0] :]] = 0
    return mixed(np.add.reduceat(terms, starts - starts[0]))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the buffer, and the index of each text's first word (one more entry than texts)."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    return run_hashes(LOWER[data] if lower else data, starts, inside), np.searchsorted(starts, offsets)


def windows_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, by its first word; runs are not stopped at text ends."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * STEP + words[k : k + count]
    return mixed(total)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``size`` bytes of text, or of one longer text."""
    _, offsets = buffer_of(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def with_text_columns(
    docs: DataFrame,
    fields: list[T.StructField],
    prepare: Callable[[], Callable[[pa.Array], list]],
    text: str = "text",
    drop_text: bool = True,
) -> DataFrame:
    """Add columns computed from a text column, one Arrow slice at a time.

    ``prepare`` runs once per task and returns the function from texts to the new columns. Columns of
    ``docs`` named like a new one are replaced; the text column itself is dropped unless asked for.
    """
    new = {f.name.lower() for f in fields} | ({text.lower()} if drop_text else set())
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, names=schema.names)

    read = docs.select(*dict.fromkeys([*names, text]))
    return read.mapInArrow(run, schema)
