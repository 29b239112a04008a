"""Find stretches of text that repeat with a period (template loops, stuck generators, tables of one row).

A run is a stretch of words whose smallest period fits at least four times into it, and that neither side can
extend. Short periods are found by comparing the text with itself at each lag. Longer ones are found by scale:
inside a run, the least hash among neighbouring n-grams (a minimizer) comes back exactly one period later. So
the few minimizers that equal the one before them are the only places where a longer run can be, and each is
extended to both sides word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidelake.llm.arrow_text import STEP, mixed, with_text_columns

#: Periods up to here are found by comparing at each lag; a power of two.
SHORT = 8
REPEATS, LEAST_WORDS = 4, 6

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays share from their beginning."""
    done, step = 0, 64
    size = min(len(a), len(b))
    while done < size:
        differ = np.flatnonzero(a[done : min(done + step, size)] != b[done : min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, size), step * 4
    return size


def has_smaller_period(root: np.ndarray) -> bool:
    """Whether a run's first period is itself a shorter sequence repeated."""
    size = len(root)
    return any(size % part == 0 and np.array_equal(root[part:], root[:-part]) for part in range(1, size // 2 + 1))


def at_lag(words: np.ndarray, lag: int) -> Iterator[tuple[int, int, int]]:
    """Stretches that equal themselves ``lag`` words on: ``start, length, lag``."""
    same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
    turns = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = turns[::2], turns[1::2] - turns[::2] + lag
    long = lengths >= max(LEAST_WORDS, REPEATS * lag)
    for start, length in zip(starts[long].tolist(), lengths[long].tolist(), strict=True):
        yield start, length, lag


def sliding(values: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    """Least or greatest value of every window of ``width`` entries, a power of two."""
    step = 1
    while step < width:
        values = least_or_most(values[:-step], values[step:])
        step *= 2
    return values


def repeated_minimizers(grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimizers that come back after more than half of ``scale``, and at most ``scale`` words: places and distances."""
    width = scale // 2
    least = sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    order = chosen[np.argsort(grams[chosen], kind="stable")]
    distance = np.diff(order)
    found = (grams[order[1:]] == grams[order[:-1]]) & (distance > width) & (distance <= scale)
    return order[:-1][found], distance[found]


def at_scale(words: np.ndarray, grams: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Stretches with a period from half of ``scale`` to ``scale``, grown from repeated minimizers."""
    places, distances = repeated_minimizers(grams, scale)
    order = np.lexsort((places, distances))
    known, end = 0, -1
    for place, lag in zip(places[order].tolist(), distances[order].tolist(), strict=True):
        if lag == known and place < end:
            continue
        start = place - common(words[:place][::-1], words[: place + lag][::-1])
        known, end = lag, place + common(words[place:], words[place + lag :])
        if end - start + lag >= REPEATS * lag:
            yield start, end - start + lag, lag


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in texts laid end to end, as rows of start, length and period.

    ``words`` holds a number per word, and after each text a number that stands nowhere else; ``lengths`` counts
    the entries of each text, that one included.
    """
    found = [run for lag in range(1, min(SHORT, len(words) - 1) + 1) for run in at_lag(words, lag)]
    place, grams, scale = np.arange(len(words)), mixed(words.astype(np.uint64) + STEP), 1
    while True:
        # Only texts that can hold four of the next periods go on to the next scale.
        long = lengths > REPEATS * (scale + 1 if scale >= SHORT else 1)
        stay = np.repeat(long, lengths)
        words, place, grams, lengths = words[stay], place[stay], grams[stay], lengths[long]
        if not len(words):
            break
        grams = mixed(grams * STEP + np.concatenate([grams[scale:], np.zeros(scale, np.uint64)]))
        scale *= 2
        if scale > SHORT:
            found += [(int(place[start]), length, lag) for start, length, lag in at_scale(words, grams, scale)]
    return np.array(found, np.int64).reshape(-1, 3)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), np.bincount(text.filter(real).to_numpy(), minlength=len(texts))


def _analysed(texts: pa.Array) -> list:
    words, counts = _split(texts)
    first = np.concatenate([[0], np.cumsum(counts)])
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = -1 - np.arange(len(texts))
    numbers = np.insert(numbers, first[1:], ends)
    runs = runs_of(numbers, counts + 1)
    runs = np.array([r for r in runs.tolist() if not has_smaller_period(numbers[r[0] : r[0] + r[2]])], np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first[1:] + np.arange(1, len(texts) + 1), runs[:, 0], "right")
    start = runs[:, 0] - text  # among all words, without the ends of texts
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + runs[:, 2], 1)
    np.add.at(change, start + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])[first]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), words.filter(pa.array(kept))), " ")
    spans = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[text], runs[:, 1], runs[:, 2])], names=RUN.names)
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), collapsed]


def find_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to documents, in place of their text.

    ``runs`` lists every run by start, then period: number of its first word, length and period in words.
    ``collapsed`` is the text with only the first period of each run left, its words joined by single
    spaces. Words are split at white space and compared exactly. Null texts count as empty, with no runs.
    Other columns stay, except those named like a new one.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return with_text_columns(docs, fields, lambda: _analysed, text=text_column)
