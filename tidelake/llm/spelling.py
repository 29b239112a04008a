"""Group spelling variants: words one edit apart, and the common form that each rare one stands for.

One edit leaves one half of a word as it is. So the search matches a half exactly, and goes on over the other
half while it allows a single inserted, deleted or replaced letter. It walks an FM-index of the vocabulary:
an interval of suffix ranks stands for all words with the letters read so far, and reading one more letter
narrows the interval. An index of the words reads them forwards, and one of the reversed words backwards, so
either half can come first.

The vocabulary grows with the corpus. It is dealt by the exact half, which both words of a pair share, and
each task indexes and searches only what it was dealt.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import slices
from tidelake.llm.grouped import spread, whole_groups
from tidelake.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 200_000
#: Words with one half in common that share an index. More are dealt to several, and searched in each.
INDEXED_TOGETHER = 20_000
#: Rows of small groups that share an index. Its arrays take some 600 bytes for each, in every task at once.
CHUNK_ROWS = 40_000
#: Words searched at once.
SEARCHED_TOGETHER = 2_000


def _counted(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[{LETTERS}]{{{least},}}")
    counts: Counter[str] = Counter()

    def taken() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            text = "\n".join(t for t in part.column("text").to_pylist() if t)
            counts.update(run.findall(text.encode().lower().decode()))
            if len(counts) > COUNTED_AT_ONCE:
                yield taken()
                counts.clear()
    yield taken()


def count_words(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """Runs of letters in all texts, A to Z lower-cased: ``word, n``."""
    found = docs.select(F.col(text_column).alias("text")).mapInArrow(lambda b: _counted(b, least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


class Words:
    """Words laid end to end as letter numbers from 1."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, letters = np.unique(points, return_inverse=True)
        self.letters = np.append(letters + 1, 0)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes


class PrefixIndex:
    """An FM-index of words written backwards, so that each letter read goes on to the right in the word."""

    def __init__(self, words: Words, held: np.ndarray):
        sizes = words.sizes[held]
        self.size = int(sizes.sum()) + len(held)
        # Each word backwards, then its end. Ends rank by word, which makes every suffix unique.
        owner, back = spread(np.zeros(len(held), np.int64), sizes + 1)
        at_end = back == sizes[owner]
        text = np.where(at_end, 0, words.letters[words.starts[held][owner] + np.maximum(sizes[owner] - 1 - back, 0)])
        rank, step = np.where(at_end, owner, len(held) + text), 1
        while True:
            follows = np.concatenate([rank[step:], np.zeros(min(step, self.size), np.int64)])[: self.size]
            found, rank = np.unique(rank * (self.size + len(words.alphabet) + 2) + follows, return_inverse=True)
            if len(found) == self.size:
                break
            step *= 2
        suffix = np.empty(self.size, np.int64)
        suffix[rank] = np.arange(self.size)
        #: The letter that follows in the word; 0 where the word is complete.
        self.next = np.where(back[suffix] == 0, 0, text[suffix - 1])
        self.steps = np.sort(self.next * self.size + np.arange(self.size))
        self.word = held[owner[suffix]]
        self.words, self.n_letters = len(held), len(words.alphabet)

    def read(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each interval of ranks to the words that go on with a letter."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval numbers and the letters that can follow there, each once."""
        wide = high - low > self.n_letters
        source, row = spread(low, np.where(wide, 0, high - low))
        every, letter = spread(np.ones(len(low), np.int64), np.where(wide, self.n_letters, 0))
        pairs = np.unique(np.concatenate([source * (self.n_letters + 1) + self.next[row], every * (self.n_letters + 1) + letter]))
        source, letter = np.divmod(pairs, self.n_letters + 1)
        return source[letter > 0], letter[letter > 0]


def one_edit_on(words: Words, index: PrefixIndex, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked word and an indexed one that differ by one edit behind the first half."""
    asks, place = asked, np.zeros(len(asked), np.int64)
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), index.words)
    edited = []
    while len(asks):
        inside = place < words.sizes[asks]
        # From the second half on: leave a letter out, put one in, or replace one.
        free = place >= words.sizes[asks] // 2
        out = free & inside
        edited.append((asks[out], place[out] + 1, low[out], high[out]))
        at = np.flatnonzero(free)
        source, letter = index.letters(low[at], high[at])
        source = at[source]
        a, b = index.read(letter, low[source], high[source])
        edited.append((asks[source], place[source], a, b))
        other = inside[source] & (letter != words.letters[words.starts[asks[source]] + place[source]])
        edited.append((asks[source][other], place[source][other] + 1, a[other], b[other]))
        low, high = index.read(words.letters[words.starts[asks] + np.where(inside, place, 0)], low, high)
        stay = inside & (low < high)
        asks, place, low, high = asks[stay], place[stay] + 1, low[stay], high[stay]
    asks, place, low, high = (np.concatenate(column) for column in zip(*edited, strict=True))
    found = []
    while len(asks):
        done = place == words.sizes[asks]
        a, b = index.read(np.zeros(int(done.sum()), np.int64), low[done], high[done])
        source, step = spread(a, b - a)
        found.append((asks[done][source], index.word[index.steps[step]]))
        asks, place, low, high = asks[~done], place[~done], low[~done], high[~done]
        low, high = index.read(words.letters[words.starts[asks] + place], low, high)
        stay = low < high
        asks, place, low, high = asks[stay], place[stay] + 1, low[stay], high[stay]
    pairs = np.unique(np.concatenate([a * len(words.sizes) + b for a, b in found]))
    return np.divmod(pairs, len(words.sizes))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["half", "part"], CHUNK_ROWS):
        coded = table["word"].combine_chunks().dictionary_encode()
        distinct, number = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        words = Words(distinct.to_pylist())
        held = np.unique(number[table["held"].to_numpy()])
        asked = np.unique(number[table["asks"].to_numpy()])
        uses = np.zeros(len(distinct), np.int64)
        uses[number] = table["n"].to_numpy()
        if not len(held):
            continue
        index = PrefixIndex(words, held)
        for begin in range(0, len(asked), SEARCHED_TOGETHER):
            a, b = one_edit_on(words, index, asked[begin : begin + SEARCHED_TOGETHER])
            yield pa.RecordBatch.from_arrays([distinct.take(pa.array(a)), distinct.take(pa.array(b)), pa.array(uses[b])], ["word", "near", "near_n"])


def near_behind_half(vocabulary: DataFrame) -> DataFrame:
    """Words that differ by one edit behind their first half: ``word, near, near_n``, from ``word, n``."""
    size = F.length("word")
    # A word of one letter more or less has its half in the same place, or one letter on.
    halves = F.array_distinct(F.array(*(F.floor((size + d) / 2).cast("int") for d in (-1, 0, 1))))
    dealt = vocabulary.select("word", "n", F.explode(halves).alias("letters")).select(
        "word", "n", F.xxhash64(F.expr("left(word, letters)"), "letters").alias("half"), (F.col("letters") == F.floor(size / 2)).alias("asks")
    )
    large = dealt.groupBy("half").agg(F.count("*").alias("size")).where(F.col("size") > INDEXED_TOGETHER)
    parts = F.coalesce(F.ceil(F.col("size") / INDEXED_TOGETHER), F.lit(1)).cast("int")
    spread_out = dealt.join(large, "half", "left").withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = spread_out.withColumn("held", F.pmod(F.xxhash64("word"), "parts") == F.col("part")).where("held OR asks")
    together = rows.select("half", "part", "word", "n", "held", "asks").repartition("half", "part").sortWithinPartitions("half", "part")
    return together.mapInArrow(_searched, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms: ``word, root``. Each turn doubles the steps that are taken at once."""
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(
            reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def group_variants(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_uses: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with the common word that each is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters (A to Z lower-cased) of at least ``least_letters`` letters that occur at
    least ``least_uses`` times. ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least ``ratio`` times as often, else null;
    ``root`` is where following the forms ends. Null texts have no words; only the text column is read.
    """
    if least_letters < 3 or ratio < 2:
        raise ValueError("words need three letters to have two halves when one is lost, and forms must be more frequent")
    vocabulary = stored(count_words(docs, text_column, least_letters, least_uses), "spelling-words")
    backwards = near_behind_half(vocabulary.withColumn("word", F.reverse("word")))
    near = near_behind_half(vocabulary).unionByName(backwards.withColumn("word", F.reverse("word")).withColumn("near", F.reverse("near")))
    best = (
        near.repartition("word")
        .dropDuplicates(["word", "near"])
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    common = F.col("best.less") <= -ratio * F.col("n")
    judged = vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")
    )
    judged = stored(judged, "spelling-forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
