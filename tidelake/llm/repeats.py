"""Remove every passage that an earlier text, or an earlier part of the same text, already has.

Equal strings are found by prefix doubling: strings of length 2h are named by the pair of names that their
halves of length h have, so names grow from single bytes to the threshold in a few steps. A name is unique
or not; only positions whose name is shared go on to the next comparison.

Sorting every byte position would multiply the corpus, so the first comparisons run on anchors. Of the
32-byte strings inside a threshold-long string, the one with the smallest name is its anchor. The choice
depends on the string alone, so equal strings have equal anchors, and neighbouring strings mostly share
one. An anchor with the run of strings around it is one row, and three comparisons settle everything:

1. Anchors with a unique name drop out: no string around them repeats.
2. A run that equals an earlier one as a whole repeats as a whole.
3. Of the others, which differ near an edit or at a passage's edge, each string is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import BYTE_KEYS, STEP, buffer_of, mixed, slices
from tidelake.llm.tables import stored

#: Bytes of a string that counts as repeated, and of an anchor.
THRESHOLD, ANCHOR = 100, 32


def doubled(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of strings that are longer by ``offset``, from the pairs of names at that offset."""
    power = pow(int(STEP), offset, 2**64)
    return names[:-offset] * np.uint64(power) + names[offset:]


def string_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the anchor-long and of the threshold-long string at every position."""
    names = BYTE_KEYS[data]
    for offset in (1, 2, 4, 8):
        names = doubled(names, offset)
    anchors = doubled(mixed(names), 16)
    return mixed(anchors), mixed(doubled(doubled(anchors, 32), THRESHOLD - 64))


def smallest_in_window(keys: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return np.minimum(keys[: len(keys) - (size - width)], keys[size - width :])


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of strings that share an anchor: first string, number of strings, names of anchor and run."""
    if len(data) < THRESHOLD:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    anchors, names = string_names(data)
    keys = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    at = (smallest_in_window(keys, THRESHOLD - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= THRESHOLD
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - THRESHOLD + 1] -= 1
    strings = np.flatnonzero(np.cumsum(change[: len(at)], dtype=np.int8))
    if not len(strings):
        return runs_of(data[:0], offsets)
    own = at[strings]
    begins = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(strings) > 1)]))
    begins = np.union1d(begins, np.searchsorted(strings, offsets[:-1][long]))
    first, windows = strings[begins], np.diff(begins, append=len(strings))
    anchor = own[begins]
    whole = mixed(names[first] * STEP + names[first + windows - 1] + (windows * 256 + anchor - first).astype(np.uint64))
    return first, windows, anchors[anchor], whole


def earlier_exists(names: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the same name stands at a smaller id, or at the same id and a smaller place."""
    order = np.lexsort((places, ids, names))
    n, i, p = names[order], ids[order], places[order]
    leads = np.concatenate([[True], n[1:] != n[:-1]])[: len(n)]
    leader = np.maximum.accumulate(np.where(leads, np.arange(len(n)), 0))
    out = np.empty(len(n), bool)
    out[order] = (i != i[leader]) | (p != p[leader])
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of runs. Those that equal an earlier one of the same slice are settled here."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = buffer_of(part.column("text"))
            first, windows, anchor, whole = runs_of(data, offsets)
            text = np.searchsorted(offsets, first, "right") - 1
            ids, start = part.column("id").to_numpy()[text], first - offsets[text]
            settled = earlier_exists(whole ^ anchor, ids, start)
            anchor = np.where(settled, mixed(first.astype(np.uint64)), anchor)  # spread: nothing is left to compare
            columns = [ids, start.astype(np.int32), windows.astype(np.int32), anchor.view(np.int64), whole.view(np.int64), settled]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "windows", "anchor", "whole", "settled"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of the runs that differ from their like."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = buffer_of(part.column("text"))
            runs = part.column("runs")
            counts = np.diff(runs.offsets.to_numpy())
            flat = runs.flatten()
            windows = flat.field("windows").to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(part)), counts)
            first = flat.field("start").to_numpy() + offsets[text]
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            strings = np.repeat(first, windows) + within
            _, names = string_names(data)
            name, anchor = names[strings], np.repeat(flat.field("anchor").to_numpy(), windows)
            text = np.repeat(text, windows)
            ids, start = part.column("id").to_numpy()[text], strings - offsets[text]
            settled = earlier_exists(name, ids, start)
            # Nothing is left to compare for settled strings: they travel by document, marked by a negative start.
            name = np.where(settled, mixed(ids.astype(np.uint64)), name)
            start = np.where(settled, -1 - start, start)
            # A few bits of the anchor's name beside the string's own keep chance collisions out of any corpus.
            columns = [ids, start.astype(np.int32), name.view(np.int64), np.where(settled, 0, anchor).astype(np.int16)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "start", "name", "anchor"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = buffer_of(part.column("text"))
            kept, sizes, removed, spans = [], [], [], []
            for k, runs in enumerate(part.column("runs")):
                text = data[offsets[k] : offsets[k + 1]]
                change = np.zeros(len(text) + 1, np.int32)
                if runs.is_valid and len(runs):
                    start = runs.values.field("start").to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + runs.values.field("windows").to_numpy() + THRESHOLD - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(text[~gone].tobytes())
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] > gone[:-1]) + (gone[0] if len(gone) else 0)))
            columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            columns.append(pa.array([hashlib.sha256(x).hexdigest() for x in kept]))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one; overlaps count. Returns per
    document ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``, where ``kept`` is the remaining
    UTF-8 bytes (a cut can fall inside a character). Null texts count as empty. Rows that repeat an id
    with its text are one document and don't repeat each other.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    runs = docs.mapInArrow(_runs, "id long, start int, windows int, anchor long, whole long, settled boolean")
    place = F.struct("id", "start")
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    compared = (
        runs.withColumn("shared", F.min("whole").over(same_anchor) < F.max("whole").over(same_anchor))
        .withColumn("repeats", F.col("settled") | (F.min(place).over(same_run) < place))
        .where("repeats OR shared")
        .select("id", "start", "windows", F.when(~F.col("repeats"), F.col("anchor")).otherwise(0).alias("anchor"), "repeats")
    )
    compared = stored(compared, "repeated-runs")
    as_list = F.collect_list(F.struct("start", "windows", "anchor")).alias("runs")
    open_runs = compared.where("NOT repeats").groupBy("id").agg(as_list)
    strings = docs.join(open_runs, "id").mapInArrow(_strings, "id long, start int, name long, anchor short")
    same_string = Window.partitionBy("name", "anchor")
    single = strings.withColumn("first", F.min(place).over(same_string)).where((F.col("start") < 0) | (F.col("first") < place))
    start = F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start")).alias("start")
    single = stored(single.select("id", start, F.lit(1).alias("windows"), F.lit(0).cast("long").alias("anchor")), "repeated-strings")
    covered = compared.where("repeats").select("id", "start", "windows", "anchor").unionByName(single)
    return docs.join(covered.groupBy("id").agg(as_list), "id", "left").mapInArrow(
        _without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
