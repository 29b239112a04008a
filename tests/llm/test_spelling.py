"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidelake.llm import spelling


def near_words(words: set) -> dict[str, set]:
    """Words that are equal once one letter is blanked out or left out."""
    near, blanked = {w: set() for w in words}, defaultdict(list)
    for word in words:
        for i in range(len(word)):
            blanked[word[:i] + "?" + word[i + 1 :]].append(word)
            shorter = word[:i] + word[i + 1 :]
            if shorter in near:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in blanked.values():
        for word in alike:
            near[word].update(v for v in alike if v != word)
    return near


def slow_variants(texts: list) -> set:
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = near_words(set(counts))
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("together", [50_000, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, together):
    """Made-up words over few letters, so that many are near each other, and odd texts."""
    monkeypatch.setattr(spelling, "INDEXED_TOGETHER", together)
    monkeypatch.setattr(spelling, "SEARCHED_TOGETHER", 37)
    dice = random.Random(8)
    words = ["".join(dice.choices("abéÉB", k=dice.choice([4, 5, 5, 6, 7, 8]))) for _ in range(250)]
    texts = [dice.choice([" ", "1", ", ", "-"]).join(dice.choices(words, k=dice.randrange(30))) for _ in range(300)]
    texts += [None, "", "x" * 3000, " ".join(["x" * 3001] * 3), " ".join(["x" * 3000] * 9), "日本日本日本 " * 4, "ÿÿÿÿÿÀ " * 5, "÷×÷×÷ " * 3]
    texts += ["steps " * 3, "stepz " * 6, "stepzz " * 12, "stopzz " * 24]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n long").repartition(3)
    found = spelling.group_variants(docs).collect()
    assert {tuple(r) for r in found} == slow_variants(texts)
    assert len(found) == len({r["word"] for r in found}) > 100


def test_small_groups_share_indexes_of_bounded_size(monkeypatch):
    """Made-up words in groups of ten: a task that is dealt very many of them never indexes all at once."""
    sizes, index = [], spelling.PrefixIndex
    monkeypatch.setattr(spelling, "PrefixIndex", lambda words, held: sizes.append(len(held)) or index(words, held))
    rows = [{"half": i // 10, "part": 0, "word": f"{i:07}", "n": 3, "held": True, "asks": i % 100 == 0} for i in range(120_000)]
    found = list(spelling._searched(iter(pa.Table.from_pylist(rows).to_batches(5_000))))
    assert sum(sizes) == len(rows) and max(sizes) <= 50_000 and sum(b.num_rows for b in found) > 0


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).isEmpty()
