"""Remove lines that repeat or nearly repeat a line elsewhere in the corpus.

Lines are normalised to words (lower case, letters and digits only) and summed up in a sketch: by each of twenty
hash functions, the least hash of their word pairs. Two lines have the same least hash as often as they share word
pairs, so lines with a fifth of other words still agree in several places, and unrelated ones in hardly any.
Lines that agree in one of forty triples of places are compared by edit distance over words. Of each connected
group of alike lines, only the first occurrence stays.

Everything here is an expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import connected_groups, discard, stored

#: In alike lines, at most one word in so many is inserted, deleted or replaced.
WORDS_PER_EDIT = 5
#: Each letter of the Thai, Lao, Burmese, Khmer, Japanese and Chinese scripts, which put no spaces between words, counts as a word.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"
#: Hash functions of a sketch.
PLACES = 20
#: Steps from each place to the others of its triples. All differences are distinct: triples share one place at most.
STEPS = ((1, 4), (2, 7))
#: The triples are indexed in so many turns, to hold the keys of only one at a time.
TURNS = 4


def words_in(line: Column) -> Column:
    """The words of a line, separated by single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), UNSPACED, " $1 "), r"[^\p{L}\p{N}]+", " "))


def normalised(words: Column) -> Column:
    """A line that is one long word counts as its letters."""
    return F.when(F.contains(words, F.lit(" ")), words).otherwise(F.trim(F.regexp_replace(words, r"(\S)", "$1 ")))


def lines_of(docs: DataFrame) -> DataFrame:
    """All lines with a letter or digit: ``id``, ``line`` (its number in the text) and its ``content``."""
    # Only an outer explode computes its array once; an inner one is preceded by a filter that computes it as well.
    lines = docs.select("id", F.posexplode_outer(F.transform(F.split("text", "\n"), words_in)).alias("line", "words"))
    return lines.where("words <> ''").select("id", "line", normalised(F.col("words")).alias("content"))


def pair_hashes(content: Column) -> Column:
    """A hash for each word and the one after it."""
    paired = lambda words: F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.hash(a, b))
    return F.transform(F.array(F.split(content, " ")), paired)[0]


def sketches(lines: DataFrame) -> DataFrame:
    """Each distinct content's ``key`` (its hash), ``words`` (their number) and ``sketch``.

    Lines of so few words that a single edit is too much have none: they repeat only lines that are equal.
    """
    pairs = lines.select(F.xxhash64("content").alias("key"), F.explode_outer(F.array(pair_hashes(F.col("content")))).alias("pairs"))
    pairs = pairs.where(F.size("pairs") >= WORDS_PER_EDIT).select("key", F.size("pairs").alias("words"), F.explode("pairs").alias("pair"))
    # Multiplied by an odd number, the lower bits come in another order for each number.
    dice = random.Random(1)
    turned = [(F.col("pair").cast("long") * (2 * dice.getrandbits(29) + 1)).bitwiseAND(F.lit(2**31 - 1)).cast("int") for _ in range(PLACES)]
    least = pairs.groupBy("key", "words").agg(*(F.min(t).alias(f"m{k}") for k, t in enumerate(turned)))
    return least.select("key", "words", F.array(*(f"m{k}" for k in range(PLACES))).alias("sketch"))


def block_keys(sketch: Column, turn: int) -> Column:
    """The keys of one turn's triples of places."""
    triples = [(k, (k + a) % PLACES, (k + b) % PLACES) for a, b in STEPS for k in range(PLACES)]
    return F.array(*(F.xxhash64(F.lit(n), *(sketch[k] for k in triples[n])) for n in range(turn, len(triples), TURNS)))


def lines_at(text: Column, places: Column) -> Column:
    """The lines of a text that stand at ``places``; the text is split once, not for each place."""
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(places, lambda place: F.get(lines, place)))[0]


def in_letters(content: Column) -> Column:
    """One letter for each word, out of 20,480 by the word's hash, so that a distance of letters is one of words."""

    def letter(word: Column) -> Column:
        n = F.pmod(F.hash(word), F.lit(5 * 4096))
        # The three bytes that encode letter 0x4000 + n.
        return F.hex(F.lit(0xE48080) + F.floor(n / 4096) * 65536 + F.floor(n / 64) % 64 * 256 + n % 64)

    return F.decode(F.unhex(F.array_join(F.transform(F.split(content, " "), letter), "")), "UTF-8")


def near(a: Column, b: Column) -> Column:
    """Whether lines of so many words can be alike."""
    return F.abs(a - b) * WORDS_PER_EDIT <= F.greatest(a, b)


def alike(a: Column, b: Column) -> Column:
    """Whether few enough words differ between two lines, each given ``in_letters``."""
    most = F.floor(F.greatest(F.length(a), F.length(b)) / WORDS_PER_EDIT).cast("int")
    return F.call_function("levenshtein", a, b, most) >= 0


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line to remove, ``id`` and ``line``: alike lines stand earlier, by document id and line number."""
    place = F.struct("id", "line")
    lines = stored(lines_of(docs).select("*", F.xxhash64("content").alias("key")), "lines")
    distinct = stored(lines.groupBy("key").agg(F.min(place).alias("first")), "distinct-lines")
    sketched = stored(sketches(lines.select("content")), "line-sketches")
    # The same line leads in all blocks of a group, so that most of its pairs are the same ones.
    by_key = Window.partitionBy("block").orderBy("key")
    blocks = []
    for turn in range(TURNS):
        keyed = sketched.select("key", "words", F.explode(block_keys(F.col("sketch"), turn)).alias("block"))
        ranked = keyed.select("*", F.row_number().over(by_key).alias("rank"), F.lead("key").over(by_key).alias("next"))
        blocks.append(stored(ranked.where("rank > 1 OR next IS NOT NULL").drop("next"), "line-blocks"))
    discard(sketched)
    waiting = reduce(DataFrame.unionByName, blocks)

    # The first occurrence stands for all, so that a frequent line is read once.
    wanted = distinct.join(waiting.select("key").distinct(), "key", "left_semi").select("first.id", "first.line", "key")
    contents = lines.join(wanted, ["id", "line", "key"], "left_semi").select("key", in_letters(F.col("content")).alias("content"))
    involved = stored(contents, "line-contents")
    contents = involved.dropDuplicates(["key"])

    links, leaders = [], 1
    while not waiting.isEmpty():
        # The first lines of each block meet all others. Those alike to one lead no more, but stay to be met by later
        # leaders, as they may link them.
        first = waiting.where(F.col("rank") <= leaders).select("block", F.col("key").alias("leader"), F.col("words").alias("other"))
        pairs = waiting.join(first, "block").where((F.col("key") != F.col("leader")) & near(F.col("words"), F.col("other")))
        pairs = pairs.select("key", "block", F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b"))
        texts = pairs.select("a", "b").distinct().join(contents.select(F.col("key").alias("a"), "content"), "a").join(
            contents.select(F.col("key").alias("b"), F.col("content").alias("other")), "b"
        )
        found = stored(texts.where(alike(F.col("content"), F.col("other"))).select("a", "b"), "line-pairs")
        links.append(found)
        settled = pairs.join(found, ["a", "b"], "left_semi").select("key", "block", F.lit(True).alias("settled")).distinct()
        left = waiting.where(F.col("rank").isNull() | (F.col("rank") > leaders)).join(settled, ["key", "block"], "left")
        left = left.withColumn("leads", F.col("rank").isNotNull() & F.col("settled").isNull())
        in_turn = Window.partitionBy("block").orderBy(F.desc("leads"), "key")
        ranked = left.select(
            "block", "key", "words", F.when(F.col("leads"), F.row_number().over(in_turn)).alias("rank"),
            F.first("leads").over(in_turn).alias("any"), F.lag("key").over(in_turn).alias("last"), F.lead("key").over(in_turn).alias("next"),
        )
        waiting = stored(ranked.where("any AND (last IS NOT NULL OR next IS NOT NULL)").drop("any", "last", "next"), "line-blocks")
        discard(*blocks)
        blocks = [waiting]
        leaders *= 8
    discard(involved, *blocks)
    kept = distinct.select("key", F.col("first").alias("kept"))
    if links:
        members = distinct.join(connected_groups(reduce(DataFrame.unionByName, links)).withColumnRenamed("id", "key"), "key", "left")
        members = members.withColumn("group", F.coalesce("group", "key"))
        kept = members.join(members.groupBy("group").agg(F.min("first").alias("kept")), "group").select("key", "kept")
    repeated = stored(lines.join(kept, "key").where(F.col("kept") < place).select("id", "line"), "repeated-lines")
    discard(lines, distinct, *links)
    return repeated


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: tuple[str, str] = ("n_lines", "n_removed")
) -> DataFrame:
    """The documents with their repeated lines removed, and, in the columns ``counts``, their lines and how many went.

    Keeps all other columns of ``docs``. Lines without letters or digits stay. A text whose lines all go is left
    empty; null stays null and counts no lines. Rows that repeat an id are one document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gone = repeated_lines(texts).groupBy(F.col("id").alias("__id")).agg(F.collect_set("line").alias("__gone"))
    n_lines = F.coalesce(F.size(F.split(F.col(text_column), "\n")), F.lit(0))
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), "__gone")
    shortened = F.array_join(lines_at(F.col(text_column), left), "\n")
    new = {
        text_column: F.when(F.col("__gone").isNull() | F.col(text_column).isNull(), F.col(text_column)).otherwise(shortened),
        counts[0]: F.greatest(F.lit(0), n_lines),
        counts[1]: F.coalesce(F.size("__gone"), F.lit(0)),
    }
    joined = docs.join(gone, F.col(id_column) == F.col("__id"), "left")
    plain = [F.col(c) for c in docs.columns if c not in new]
    return joined.select(*plain, *(v.alias(k) for k, v in new.items()))
