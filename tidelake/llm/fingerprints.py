"""Near copies by SimHash: fingerprints in trees keyed by bit distance, and the groups that links connect.

A fingerprint has 64 bits; texts link when theirs differ in few. In a BK-tree, each child hangs on its
parent by an edge that carries their distance. A search around a fingerprint at distance d from a node only
follows edges from d - radius to d + radius, because all else is too far by the triangle inequality.

One tree of all fingerprints would have to be everywhere, and it grows with the corpus. The fingerprints are
therefore dealt into many small trees. Two that differ in at most two bits agree in at least six of their
eight bytes, so each goes to one tree for each choice of six bytes. The other two bytes leave room for at
most 65,536 fingerprints, which bounds every tree whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import slices
from tidelake.llm.grouped import group_starts, spread, whole_groups
from tidelake.llm.tables import connected_groups, stored

SEED = 42
BYTES = 8
#: Searches in progress that are compared with their nodes at once.
FRONTIER = 1_000_000
#: Words whose n-grams are hashed at once.
WORDS_AT_ONCE = 100_000
#: Edges of a node are numbered node * EDGES + distance; distances end at 64.
EDGES = 256


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a text's word n-grams, repeats included; zero without words."""
    found = (text or "").encode().lower().split()
    size = min(words, len(found))
    grams = len(found) - size + 1 if found else 0
    ones = np.zeros(64, np.int64)
    for begin in range(0, grams, WORDS_AT_ONCE):
        part = found[begin : min(begin + WORDS_AT_ONCE, grams) + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = [0, *ends.tolist()]
        stops = (ends[size - 1 :] - 1).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > grams, bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            prints = np.array([simhash(t.as_py(), words) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "bits"])


class Forest:
    """One BK-tree per group of distinct fingerprints, all grown level by level at the same time."""

    def __init__(self, bits: np.ndarray, roots: np.ndarray):
        self.bits = bits
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        waiting = np.flatnonzero(roots != np.arange(len(bits)))
        node = roots[waiting]
        while len(waiting):
            edge = node * EDGES + np.bitwise_count(bits[waiting] ^ bits[node])
            taken, first, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            node, waiting = waiting[first][of][rest], waiting[rest]
        order = np.argsort(np.concatenate(edges))
        self.edges, self.children = np.concatenate(edges)[order], np.concatenate(children)[order]

    def within(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and an earlier member of its tree that differ in at most ``radius`` bits."""
        open_searches = [(queries[i : i + FRONTIER], roots[i : i + FRONTIER]) for i in range(0, len(queries), FRONTIER)]
        while open_searches:
            query, node = open_searches.pop()
            distance = np.bitwise_count(self.bits[query] ^ self.bits[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edges, node * EDGES + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * EDGES + distance + radius, "right")
            # A node has at most 64 edges, so a slice of the frontier grows to a bounded number of searches.
            for begin in range(0, len(query), FRONTIER // 16):
                part = slice(begin, begin + FRONTIER // 16)
                source, edge = spread(low[part], (high - low)[part])
                if len(source):
                    open_searches.append((query[part][source], self.children[edge]))


def first_reached(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``0 .. size - 1`` reaches over links between ``a`` and ``b``."""
    first = np.arange(size)
    while True:
        nearer = first.copy()
        np.minimum.at(nearer, a, first[b])
        np.minimum.at(nearer, b, first[a])
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["choice", "shared"]):
        starts = group_starts([table["choice"], table["shared"]])
        sizes = np.diff(starts, append=table.num_rows)
        several = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        bits = table["bits"].to_numpy()[several].view(np.uint64)
        ids = table["id"].to_numpy()[several]
        roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = list(Forest(bits, roots).within(np.arange(len(bits)), roots, radius))
        if pairs:
            a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
            first = first_reached(len(bits), a, b)
            joined = first != np.arange(len(bits))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[first[joined]])], ["a", "b"])


def fingerprint_groups(docs: DataFrame, words: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint and group of each document: ``doc_id, fingerprint, component_id``.

    Words are lower-cased (A to Z) and split at white space; each n-gram of ``words`` words counts as often
    as it stands in the text, and a text of fewer words is one n-gram. Documents link when their fingerprints
    differ in at most ``radius`` bits (2 at most); ``component_id`` is the smallest id that links lead to, the
    document's own included. Null texts and texts without words have fingerprint zero and link like any
    other. Equal fingerprints are searched once; other columns of ``docs`` are not read.
    """
    if not 0 <= radius <= 2:
        raise ValueError("six of eight bytes are sure to agree only up to two differing bits")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(texts.mapInArrow(partial(_fingerprinted, words=words), "id long, bits long"), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("id")), "fingerprints-distinct")
    masks = [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(BYTES), BYTES - 2)]
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("shared")) for i, m in enumerate(masks)))
    dealt = distinct.select("id", "bits", F.explode(choices).alias("tree")).select("tree.*", "id", "bits")
    trees = dealt.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
    links = trees.mapInArrow(partial(_linked, radius=radius), "a long, b long")
    groups = connected_groups(links)
    classes = distinct.join(groups, "id", "left").select("bits", F.coalesce("group", "id").alias("component_id"))
    return prints.join(classes, "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
