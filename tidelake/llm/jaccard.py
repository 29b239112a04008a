"""Link documents whose word n-grams overlap, and find the groups that the links connect.

Candidates come from a pigeonhole argument on the universe of n-grams. A hash deals all n-grams into
segments. Two sets that differ in at most h n-grams agree in at least one of h + 1 segments, so sets that
share no segment need no comparison. How many segments there are depends on a band of set sizes. Half as
many segments do where one n-gram may differ in a segment, which is then indexed whole and with each n-gram
left out. Each band is indexed in the way that takes fewer keys; leaving one out pays at low thresholds.

Comparing all sets that share a segment would write out all pairs of a large group of near copies. Instead
each is compared with one leader. If all link with the leader, the group is connected and done. Otherwise
the members are compared in blocks, by what each doesn't share with the leader: those few differences give
the overlap of any two members, so a block needs no full sets and only tells which members it connects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import STEP, buffer_of, mixed, slices, windows_of, words_of
from tidelake.llm.tables import connected_groups, discard, stored

#: Ratio between the largest and smallest set size of a band.
BAND = 1.15
#: Members of a group that are compared at once with as many others.
BLOCK = 1000
#: The index is matched in so many turns, by ranges of its keys, to shuffle the keys of only one at a time.
TURNS = 4
KEYS = [f"keys_{turn}" for turn in range(TURNS)]
#: Bits of the filter that picks the texts to compare: 2 MB, however many documents there are.
FILTER_BITS = 2**24
STARTS = np.array([turn * 2**64 // TURNS for turn in range(TURNS)], np.uint64)


@lru_cache(maxsize=4096)
def band_plan(band: int, percent: int) -> tuple[int, int, bool]:
    """How sets of a band are indexed: segments, differences allowed in all, whether one may be left out.

    The band holds the smaller sets of a pair; the larger ones are at most 100 / percent times as large.
    """
    largest = band_sizes(band)[1]
    differ = largest * (100 - percent) // percent
    size = band_sizes(band)[0]
    spare = math.ceil(3 * (differ + 1) * math.exp(-size / (differ + 1)))
    whole, halved = differ + 1 + spare, differ // 2 + 1
    one_out = halved + size < whole  # index keys of a set
    return (halved if one_out else whole), differ, one_out


@lru_cache(maxsize=4096)
def band_sizes(band: int) -> tuple[int, int]:
    """Smallest and largest set size of a band."""
    return math.ceil(BAND**band), math.ceil(BAND ** (band + 1)) - 1


def band_of(size: int) -> int:
    band = int(math.log(size) / math.log(BAND))
    while band_sizes(band)[0] > size:
        band -= 1
    while band_sizes(band)[1] < size:
        band += 1
    return band


def segment_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a sorted set: for its own band, and for those of smaller sets it can link with."""
    keys = []
    values = mixed(items ^ STEP)
    for band in range(band_of(max(1, -(-len(items) * percent // 100))), band_of(len(items)) + 1):
        if band_sizes(band)[0] > band_sizes(band)[1]:
            continue
        segments, differ, one_out = band_plan(band, percent)
        segment = (items >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sums, here = np.add.reduceat(values, starts), segment[starts]
        salt = np.uint64(band + 1) * np.uint64(0xD6E8FEB86659FD93)
        empty = segments - len(here)
        if one_out:
            lacking = np.repeat(sums, np.diff(starts, append=len(items))) - values
            sums, here = np.concatenate([sums, lacking]), np.concatenate([here, segment])
        # Linked sets agree in segments - differ places; with fewer empty ones, one of those isn't empty.
        if empty and (one_out or empty >= segments - differ):
            missing = np.setdiff1d(np.arange(segments, dtype=np.uint64), here)
            sums, here = np.concatenate([sums, np.zeros(len(missing), np.uint64)]), np.concatenate([here, missing])
        keys.append(mixed(sums + mixed(here + salt)))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes per text; a text of fewer words is one n-gram, one without any is empty."""
    hashes, first = words_of(*buffer_of(texts), lower=True)
    grams = windows_of(hashes, words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(windows_of(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).astype(np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat.view(np.int64)))


def _indexed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"), words)
            whole = np.array([[s.sum(dtype=np.uint64), mixed(s ^ STEP).sum(dtype=np.uint64)] for s in sets]).view(np.int64)
            columns = [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1])]
            keys = [segment_keys(s, percent) if len(s) else s for s in sets]
            cuts = [[*np.searchsorted(k, STARTS), len(k)] for k in keys]
            columns += [_lists([k[c[t] : c[t + 1]] for k, c in zip(keys, cuts, strict=True)]) for t in range(TURNS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", *KEYS])


def filter_place() -> Column:
    """The filter bit of an id, from 1."""
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that are set for all ``ids``, and by chance for a few others."""
    place = filter_place()
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((-(-FILTER_BITS // 2**15), 2**12), np.uint8)
    for row in found.collect():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _sets(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.column("place").to_numpy() - 1
        batch = batch.filter(pa.array((wanted[place >> 3] >> (place & 7) & 1).astype(bool)))
        if not batch.num_rows:
            continue
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), _lists(shingle_sets(part.column("text"), words))], ["id", "items"])


def compare(member: np.ndarray, leader: np.ndarray, percent: int) -> tuple[bool, np.ndarray]:
    """Whether two sorted sets link, and the items that only one of them has."""
    at = np.minimum(np.searchsorted(leader, member), len(leader) - 1)
    common = leader[at] == member
    only_leader = np.ones(len(leader), bool)
    only_leader[at[common]] = False
    differences = np.concatenate([member[~common], leader[only_leader]])
    shared = int(common.sum())
    return 100 * shared >= percent * (shared + len(differences)), differences


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked, sizes, differences = [], [], []
        for a, b in zip(batch.column("items"), batch.column("leader_items"), strict=True):
            member = a.values.to_numpy().view(np.uint64)
            link, rest = compare(member, b.values.to_numpy().view(np.uint64), percent)
            linked.append(link)
            sizes.append(len(member))
            differences.append(rest)
        columns = [batch.column("id"), batch.column("leader"), pa.array(linked), pa.array(sizes, pa.int64()), _lists(differences)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "leader", "linked", "size", "differences"])


def connected_in_block(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Which members of a group are connected by links among themselves: ``a``, and the first of its like ``b``."""
    ids, sizes = members["id"].to_numpy(), members["size"].to_numpy()
    lists = members["differences"].to_list()
    lengths = np.array([len(x) for x in lists])
    items, item, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), lengths)
    several = counts[item] > 1
    order = np.argsort(item[several], kind="stable")
    row, item = row[several][order], np.unique(item[several][order], return_inverse=True)[1]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    for begin in range(0, int(item.max(initial=-1)) + 1, 2 * BLOCK):
        a, b = np.searchsorted(item, [begin, begin + 2 * BLOCK])
        has = np.zeros((len(ids), 2 * BLOCK), np.float32)
        has[row[a:b], item[a:b] - begin] = 1
        overlap += has @ has.T
    total = sizes[:, None] + sizes
    shared = (total - lengths[:, None] - lengths) / 2 + overlap
    links = 100 * shared >= percent * (total - shared)
    first = np.arange(len(ids))
    while True:
        nearer = np.where(links, first, len(ids)).min(1)
        nearer = np.minimum(nearer, first)[np.minimum(nearer, first)]
        if (nearer == first).all():
            break
        first = nearer
    joined = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})


def link_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id``.

    Words are lower-cased (A to Z) and split at white space. Two documents link when their sets of distinct
    n-grams of ``words`` words have at least ``percent`` % in common. ``component_id`` is the smallest id
    that links lead to, the document's own included. Null texts and texts without words link with nothing.
    Equal sets are compared once.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    keys = ", ".join(f"{k} array<long>" for k in KEYS)
    indexed = stored(
        docs.mapInArrow(partial(_indexed, words=words, percent=percent), f"id long, n_shingles long, set_a long, set_b long, {keys}"),
        "ngram-index",
    )
    sizes = stored(indexed.drop(*KEYS), "ngram-sizes")
    firsts = sizes.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first"))
    firsts = stored(firsts, "ngram-sets")
    once = firsts.select(F.col("first").alias("id")).hint("merge")  # it grows with the corpus: never broadcast
    in_turns = []
    for keys in KEYS:
        keyed = indexed.where("n_shingles > 0").select("id", keys).join(once, "id", "left_semi").select("id", F.explode(keys).alias("key"))
        leader = F.first("id").over(Window.partitionBy("key").orderBy("id"))
        in_turns.append(stored(keyed.select("id", leader.alias("leader")).where("id <> leader").distinct(), "ngram-pairs"))
    discard(indexed)
    pairs = stored(reduce(DataFrame.unionByName, in_turns).distinct(), "ngram-pairs")
    discard(*in_turns)
    # Few texts are in a pair. The filter picks them where they are read, so that no text is shuffled.
    wanted = id_filter(pairs.select("id").union(pairs.select("leader")))
    chosen = docs.withColumn("place", filter_place()).mapInArrow(partial(_sets, words=words, wanted=wanted), "id long, items array<long>")
    involved = stored(chosen, "ngram-involved")
    sets = involved.dropDuplicates(["id"])
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("items").alias("leader_items")), "leader")
    compared = stored(
        both.mapInArrow(partial(_compared, percent=percent), "id long, leader long, linked boolean, size long, differences array<long>"),
        "ngram-compared",
    )
    discard(pairs, involved)
    counts = compared.groupBy("leader").agg(F.count("*").alias("n"), F.min("linked").alias("all")).where("n > 1 AND NOT all")
    blocks = F.floor((F.col("n") - 1) / BLOCK).cast("int") + 1
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = compared.join(counts.select("leader", blocks.alias("blocks")), "leader").withColumn("own", own).withColumn("other", other)
    in_blocks = members.groupBy("leader", F.least("own", "other"), F.greatest("own", "other"))
    among = in_blocks.applyInPandas(partial(connected_in_block, percent=percent), "a long, b long")
    with_leader = compared.where("linked").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    grouped = connected_groups(with_leader.unionByName(among))
    discard(compared)
    same = ["set_a", "set_b", "n_shingles"]
    classes = firsts.join(grouped.withColumnRenamed("id", "first"), "first", "left").select(*same, F.coalesce("group", "first").alias("group"))
    found = sizes.join(classes, same, "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("group", "id").alias("component_id"))
    found = stored(found, "ngram-groups")
    discard(sizes, firsts)
    return found
