"""Quality rules: text statistics, fixed limits on them, and an isolation forest over the rest.

An isolation forest cuts the space of statistics by random features at random values until every row of a
small random sample stands alone. The samples are documents labelled good, so a document unlike them is
alone after few cuts, whatever makes it unusual. No sample is drawn here: all documents labelled good are
counted in the trees, which gives the mean over all samples. The path length at which a document counts as
too unusual is set where it best separates all documents labelled good and bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.arrow_text import SPACE, buffer_of, mixed, run_hashes, windows_of, with_text_columns, words_of
from tidelake.llm.tables import stored

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
TREES, TREE_ROWS, TREE_DEPTH = 200, 256, 10
#: Share of documents labelled good that the threshold may cost at most.
GOOD_LOST = 0.005

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: The rates that the forest looks at: one statistic for each unit of another.
RATES = (
    ("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_dup_lines", "n_words"), ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"), ("n_marks", "n_words"),
)
_SYMBOL, _CAPITAL, _MARK = (np.isin(np.arange(256), list(s)) for s in (b"#*$%&|<>", bytes(range(65, 91)), b"!?;:,.()[]{}\"'"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one exists, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_equal, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_equal[order[1:][same]] = any_equal[order[:-1][same]] = True
    return any_equal, later


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = buffer_of(texts)
    n = len(texts)
    inside = ~SPACE[data]
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    words, first = words_of(data, offsets)
    salt = mixed(np.arange(n, dtype=np.uint64) + np.uint64(1))

    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data[:-1] == 10) + 1]))
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    lines = run_hashes(data, line_starts, data != 10) ^ salt[line_text]
    worded = np.add.reduceat(inside, line_starts, dtype=np.int64) > 0 if len(line_starts) else np.empty(0, bool)
    _, later = _repeated(lines[worded])
    dup_lines = np.bincount(line_text[worded][later], minlength=n)

    word_text = np.repeat(np.arange(n), np.diff(first))
    windows = windows_of(words, WINDOW)
    at = np.flatnonzero(np.arange(len(windows)) + WINDOW <= first[word_text[: len(windows)] + 1])
    twice, _ = _repeated(windows[at] ^ salt[word_text[at]])
    change = np.zeros(len(words) + WINDOW + 1, np.int64)
    change[at[twice]] += 1
    change[at[twice] + WINDOW] -= 1
    covered = np.cumsum(change)[: len(words)] > 0
    repeat_words = np.bincount(word_text[covered], minlength=n)

    return [
        np.diff(first), per_text(inside & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]), dup_lines, repeat_words,
        per_text(_CAPITAL[data]), per_text(_MARK[data]),
    ]


def rule_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by the statistics that the rules use, all long; 0 for null and empty texts.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines``
    (lines with a word that equal an earlier line); ``n_repeat_words`` (words in eight-word windows that
    the text has twice or more); ``n_capitals`` (A to Z); ``n_marks`` (ASCII punctuation).
    """
    return with_text_columns(docs, [T.StructField(s, T.LongType()) for s in STATISTICS], lambda: _statistics, text_column)


def scaled(rates: np.ndarray) -> np.ndarray:
    """Rates on a log scale, so that a rate's first steps away from zero count most."""
    return np.log(rates + 0.01)


def features(statistics: np.ndarray) -> np.ndarray:
    """Rates that do not depend on a text's length, from one row of ``STATISTICS`` per document."""
    column = dict(zip(STATISTICS, statistics.astype(float).T, strict=True))
    return scaled(np.stack([column[of] / np.maximum(column[per], 1) for of, per in RATES], 1))


def feature_range(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest value of each feature over all rows of a table of statistics."""
    rates = [F.col(of) / F.greatest(F.col(per), F.lit(1)) for of, per in RATES]
    found = np.array(table.agg(*map(F.min, rates), *map(F.max, rates)).first(), float)
    return scaled(found[: len(RATES)]), scaled(found[len(RATES) :])


class IsolationForest:
    """Full trees in flat arrays: node k has the children 2k+1 and 2k+2.

    The cuts are random. How soon they isolate a row follows from how many good rows fall on each side, so the
    path lengths are the expected ones over all samples of ``TREE_ROWS`` rows that could be drawn.
    """

    def __init__(self, box: tuple[np.ndarray, np.ndarray], seed: int = 7):
        """Cuts fall anywhere between the least and greatest features in ``box``."""
        dice = np.random.default_rng(seed)
        low, high = (np.tile(side, (TREES, 1, 1)) for side in box)
        features, cuts = [], []
        for depth in range(TREE_DEPTH):
            k = dice.integers(low.shape[2], size=(TREES, 2**depth, 1))
            cut = dice.uniform(np.take_along_axis(low, k, 2), np.take_along_axis(high, k, 2))
            below, above = high.copy(), low.copy()
            np.put_along_axis(below, k, cut, 2)
            np.put_along_axis(above, k, cut, 2)
            low, high = (np.stack(sides, 2).reshape(TREES, 2 ** (depth + 1), -1) for sides in ((low, above), (below, high)))
            features.append(k[:, :, 0])
            cuts.append(cut[:, :, 0])
        self.feature, self.cut = np.concatenate(features, 1), np.concatenate(cuts, 1)
        self.length = np.zeros((TREES, 2**TREE_DEPTH))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, one line per tree."""
        every, found = np.arange(len(rows)), np.empty((TREES, len(rows)), np.int64)
        for tree, (feature, cut) in enumerate(zip(self.feature, self.cut, strict=True)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            found[tree] = node - (2**TREE_DEPTH - 1)
        return found

    def fit(self, good: DataFrame) -> None:
        """Count the rows of a table of statistics in all leaves; only these counts leave the tasks."""
        first = np.arange(TREES)[:, None] * 2**TREE_DEPTH

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            here = np.zeros(self.length.size, np.int64)
            for batch in batches:
                rows = features(np.stack([c.to_numpy() for c in batch.columns], 1))
                here += np.bincount((self.leaves(rows) + first).ravel(), minlength=len(here))
            at = np.flatnonzero(here)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(here[at])], ["leaf", "n"])

        found = good.select(*STATISTICS).mapInArrow(counted, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(self.length.size)
        counts[found["leaf"].to_numpy()] = found["n"].to_numpy()
        self.length = expected_lengths(counts.reshape(self.length.shape))

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of cuts after which each row stands alone, in thousandths; short for unusual rows."""
        return np.round(np.take_along_axis(self.length, self.leaves(rows), 1).mean(0), 3)


def expected_lengths(counts: np.ndarray) -> np.ndarray:
    """The expected path length at each leaf, from the rows in the leaves of each tree."""
    total = counts[0].sum()
    drawn = int(min(TREE_ROWS, total))
    # What the drawn rows in a last node would still need on average, had the tree gone on.
    n = np.arange(1, drawn + 1)
    rest = np.concatenate([[0], 2 * (np.cumsum(1 / n) - 1 / n) - 2 * (n - 1) / n])
    length = np.interp(drawn * counts / total, np.arange(drawn + 1), rest)
    for depth in range(TREE_DEPTH):
        share = counts.reshape(len(counts), 2**depth, -1).sum(2) / total
        # A node is cut if it holds two drawn rows or more.
        cut = 1 - (1 - share) ** drawn - drawn * share * (1 - share) ** (drawn - 1)
        length += np.repeat(cut, 2 ** (TREE_DEPTH - depth), 1)
    return length


def calibrated(lengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The path length below which a document is rejected, from the good and bad rows of each length.

    Of all thresholds that cost at most ``GOOD_LOST`` of the good rows, the one that rejects the most bad
    rows net of good ones.
    """
    order = np.argsort(lengths)
    lost, caught = np.cumsum(good[order]) / good.sum(), np.cumsum(bad[order]) / bad.sum()
    gain = np.where(lost <= GOOD_LOST, caught - lost, -1.0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return -np.inf
    return float(np.nextafter(lengths[order][best], np.inf))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the rules' statistics, ``base_failed``, ``kept``, and what else the forest went by.

    ``labels`` has the document id and ``quality`` (1 good, 0 bad). A document fails the base rules with
    under 20 words or over 30 % repeated words. Null and empty texts fail. The forest judges what passes
    the base rules; without documents labelled both good and bad, it rejects nothing.
    """
    table = stored(rule_statistics(docs.select(id_column, text_column), text_column), "quality-statistics")
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    table = table.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    passed = table.where("NOT base_failed")
    known = labels.select(F.col(id_column), F.col("quality").alias("__quality")).where("__quality IS NOT NULL")
    labelled = stored(passed.join(known, id_column).select(id_column, *STATISTICS, "__quality"), "quality-labelled")
    forest, least = None, -np.inf
    if labelled.select(F.col("__quality") == 1).distinct().count() == 2:
        forest = IsolationForest(feature_range(passed))
        forest.fit(labelled.where("__quality = 1"))

    @F.pandas_udf("double")
    def path_length(*columns):
        rows = features(np.stack([c.to_numpy() for c in columns], 1))
        return pd.Series(forest.path_lengths(rows) if forest else np.zeros(len(rows)))

    if forest:
        # There are only some thousand lengths, however many rows.
        good = (F.col("__quality") == 1).cast("long")
        lengths = labelled.select(path_length(*STATISTICS).alias("length"), good.alias("good"))
        least = calibrated(*lengths.groupBy("length").agg(F.sum("good"), F.sum(1 - F.col("good"))).toPandas().to_numpy(float).T)
    judged = table.withColumn("path_length", path_length(*STATISTICS))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= F.lit(float(least))))
    return judged.select(id_column, *STATISTICS[:5], "base_failed", "kept", *STATISTICS[5:], "path_length")
