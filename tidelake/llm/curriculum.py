"""Mix sources to target weights along a curriculum that changes over training time.

Each source has a weight schedule over training time (0 to 1). Integrated, a schedule says how many of
the source's words training has asked for by any time; inverted, it says at which time a word of the
source is due. Documents of a source are lined up in a fixed random order, and each one trains at the
time when the demand reaches it. Sorting by that position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import stored

#: Weights of the sources in name order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and no document, is used more often than this.
MOST_REPEATS = 3
#: Relative demand at the start and end of training, by the same turn as the weights: the first kind of
#: source is asked for evenly, the second fades out and the third fades in.
SCHEDULE = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5))
#: Hash ranges into which a source's order is cut, so that no task sorts a whole source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``target``, ``start``, ``end``.

    ``sizes`` has one row per source with its ``source_size``. All words are shared out by weight; a
    source is asked for at most ``MOST_REPEATS`` times its size, and what it can't give is shared again
    among the rest. With sources in order of size per weight, those up to some point are at their limit
    and the others share what is left, so one running sum finds the outcome of all re-sharing.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("turn") + 1).cast("int"))
    ranked = (
        sizes.withColumn("turn", turn)
        .withColumn("weight", pick(WEIGHTS))
        .withColumn("limit", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        ranked.withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("weights"))
        .withColumn("nth", F.row_number().over(order))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("nth", "level"))).over(everyone)["level"])
    )
    return shared.select(
        "source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target"),
        pick([s for s, _ in SCHEDULE]).alias("start"), pick([e for _, e in SCHEDULE]).alias("end"),
    )


def due_time(share: Column, start: Column, end: Column) -> Column:
    """The training time by which a source has been asked for ``share`` of its words.

    With demand moving evenly from ``start`` to ``end``, the share asked for by time t is
    (start t + (end - start) t^2 / 2) / ((start + end) / 2); this is its inverse.
    """
    asked = share * (start + end) / 2
    return 2 * asked / (start + F.sqrt(start * start + 2 * (end - start) * asked))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Plan the mix: one row per document with ``doc_id, source, size, source_size, target, repeats,
    taken, positions``.

    A document's ``place`` is the number of its source's words before it in a fixed random order. The mix
    walks that order again and again until it has the target, so a document's ``repeats`` is the number
    of rounds that reach its middle. Documents are taken whole, so a source misses its target by at most
    half a document. ``positions`` has the training time, from 0 to 1, of each use of the document: that
    at which the source's demand reaches the use's middle.
    Null text has size 0; null sources form one source of their own; documents without words are never
    taken. Equal documents keep one row each. An empty table gives an empty plan.
    """
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    ).withColumn("dice", F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(2**40)))
    sized = stored(sized.withColumn("range", (F.col("dice") / F.lit(2**40 // RANGES)).cast("int")), "mix-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.select("source", "range", F.coalesce(F.sum("words").over(by_range), F.lit(0)).alias("base"))
    bases = bases.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target", "start", "end")
    inside = Window.partitionBy("source", "range").orderBy("dice", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("d").join(bases.alias("b"), F.expr("d.source <=> b.source AND d.range = b.range")).select(
        "doc_id", "d.source", "size", "source_size", "target", "start", "end", (F.col("base") + F.col("within")).alias("place")
    )
    rounds = F.ceil((F.col("target") - F.col("place") - F.col("size") / 2) / F.greatest("source_size", F.lit(1)))
    repeats = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(MOST_REPEATS), rounds))).otherwise(0).cast("int")
    planned = joined.withColumn("repeats", repeats).withColumn("taken", F.col("repeats") * F.col("size"))
    share = lambda n: (F.col("place") + n * F.col("source_size") + F.col("size") / 2) / F.greatest("target", F.lit(1.0))
    due = lambda n: due_time(F.least(share(n), F.lit(1.0)), F.col("start"), F.col("end"))
    uses = F.filter(F.array(*map(F.lit, range(MOST_REPEATS))), lambda n: n < F.col("repeats"))
    return planned.withColumn("positions", F.transform(uses, due)).drop("place", "start", "end")


def training_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents as training reads them: repeated as the mix says and range-sorted by position.

    Keeps the columns of ``docs``. Every repeat has its own position, a whole round after the last.
    """
    plan = mix(docs, id_column, text_column, source_column).where("repeats > 0")
    positions = plan.select(F.col("doc_id").alias("__id"), F.explode("positions").alias("__position"))
    joined = docs.join(positions, docs[id_column] == F.col("__id"))
    return joined.repartitionByRange("__position", "__id").sortWithinPartitions("__position", "__id").select(*[docs[c] for c in docs.columns])
