"""Fingerprint groups against all pairs."""

import random

import numpy as np
import xxhash

from tidelake.llm import fingerprints

WORDS = 3


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Made-up texts with few edits, odd ones, and extra columns named like the result's."""
    monkeypatch.setattr(fingerprints, "WORDS_AT_ONCE", 50)
    dice = random.Random(3)
    base = [f"w{dice.randrange(500)}" for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "Ünï códe 日本 x", "a b c", "A  b\tc", "long " * 5000]
    for _ in range(80):
        copy = list(base)
        for _ in range(dice.randrange(4)):
            copy[dice.randrange(300)] = f"e{dice.randrange(900)}"
        texts.append(" ".join(copy))
    rows = [(i, t, "x", i) for i, t in enumerate(texts + texts[:12])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, bits long").repartition(4)
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows}
    groups = slow_groups(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.fingerprint_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len({groups[i] for i in range(10, 90)}) < 80


def test_trees_find_every_near_member(monkeypatch):
    monkeypatch.setattr(fingerprints, "FRONTIER", 64)
    dice = np.random.default_rng(2)
    bits = np.unique(dice.integers(0, 2**12, 900).astype(np.uint64))
    roots = np.where(np.arange(len(bits)) < 300, 0, 300)
    found = set()
    for a, b in fingerprints.Forest(bits, roots).within(np.arange(len(bits)), roots, 2):
        found |= set(zip(a.tolist(), b.tolist(), strict=True))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    assert found == {(a, b) for a, b in zip(*np.nonzero(near), strict=True) if b < a and roots[a] == roots[b]}


def test_empty_table(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
