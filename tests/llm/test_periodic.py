"""Periodic runs against a search of every start and period."""

import random

import pytest

from tidelake.llm import periodic


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    found, spans = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and (start, length) not in spans:
                spans.add((start, length))
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def slow_collapse(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed: int, count: int) -> list:
    dice, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(dice.randrange(5)):
            words += [dice.choice("abc") for _ in range(dice.randrange(12))]
            period = [dice.choice("abcdefghij"[: dice.choice([1, 2, 10])]) for _ in range(dice.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 70]))]
            words += (period * 7)[: int(len(period) * dice.uniform(3, 7))]
        texts.append(dice.choice(["", " ", "\n"]) + dice.choice([" ", "  ", "\t\n"]).join(words))
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_a_full_search(spark, seed):
    texts = made_up_texts(seed, 120) + [None, "", " ", "one", "é " * 9, "x" * 99, "a a " * 8, "a b " * 20000]
    rows = [(i, t, "s", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, score long").repartition(3)
    found = {r["doc_id"]: r for r in periodic.find_runs(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _, score in rows:
        words = (text or "").encode().split()
        expected = slow_runs([*words]) if len(words) < 9999 else [(0, 40000, 2)]
        row = found[i]
        assert [tuple(r) for r in row["runs"]] == expected, text
        assert (row["n_words"], row["score"]) == (len(words), score)
        assert row["collapsed"] == slow_collapse([w.decode() for w in words], expected)


def test_empty_table(spark):
    assert periodic.find_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
