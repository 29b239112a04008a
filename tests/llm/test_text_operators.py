"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

import hashlib
import os
from pathlib import Path
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelake.llm import curriculum, jaccard, jobs, language, lines, neighbours, pieces, quality, repeats, token_counts, token_files
from tidelake.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "a", "one two", "x " * 3000, "é ü 日本 😀 ▁ ok\x00", "same line\nsame line\n same line", "  two  blanks \n next"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(count: int) -> list[str]:
    """Made-up texts for the test: one base text with up to five random edits each."""
    dice = random.Random(4)
    words = [f"w{dice.randrange(900)}" for _ in range(160)]
    texts = []
    for _ in range(count):
        copy = list(words)
        for _ in range(dice.randrange(6)):
            at = dice.randrange(len(copy))
            copy[at : at + dice.randrange(2)] = [f"e{dice.randrange(10**6)}"]
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + near_copies(60) + ODD[4:7] + [" ".join(f"u{i}-{k}" for k in range(40)) for i in range(5)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def ngrams(text: str, n: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(zip(*(words[k:] for k in range(n)))) if len(words) >= n else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (3, 50)])
def test_groups_equal_all_pairs(docs, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    sets = {i: ngrams(t, words) for i, t in texts_of(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in jaccard.link_groups(docs, words, percent).collect()}
    assert found == {i: (group[i], len(sets[i])) for i in sets}


def test_texts_to_compare_are_picked_without_a_shuffle(docs, monkeypatch):
    plans, stored = {}, jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda frame, name: plans.update({name: frame._jdf.queryExecution().toString()}) or stored(frame, name))
    jaccard.link_groups(docs)
    assert "MapInArrow" in plans["ngram-involved"] and "Exchange" not in plans["ngram-involved"].split("Physical Plan")[1].split("InMemoryRelation")[0]


def test_repeats_equal_a_scan_of_all_strings(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        expected[i] = sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(docs).collect()} == expected


def test_pieces_decode_to_the_text(docs):
    model = tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs.select("doc_id", "text"), model), model)
    assert texts_of(decoded) == texts_of(docs)


def test_token_counts_equal_the_library(docs, monkeypatch):
    import sentencepiece

    monkeypatch.setattr(token_counts, "CHUNK", 64)
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    machine = token_counts.Transducer(tokenizer("piece_bpe_32k.model"))
    for text in texts_of(docs).values():
        assert machine.tokens(text) == len(model.encode(text))
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), tokenizer("piece_bpe_32k.model"))
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {i: len(model.encode(t)) for i, t in texts_of(docs).items()}


def test_token_files_hold_the_library_ids(docs):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    found = {r["doc_id"]: r for r in token_files.read_token_files(token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"))).collect()}
    for i, text in sorted(texts_of(docs).items()):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_once_whatever_marks_follow():
    """Made-up texts of letters, marks and white space; the end-of-text string in one of nine stands for such a string in real text."""
    dice, encoder = random.Random(3), token_files.WordEncoder(tokenizer("byte_bpe_50k.json"))
    signs = [*"aZé×÷ñя5²½_'’“…s t\n\n\r\t  .,*-\x00\x1c\x85\xa0\u1680\u2003\u200b\u202f\u3000日ไท한😀\u0301҂", "'s", "'ll", " the", "don't"]
    texts = ["".join(dice.choices(signs if i % 9 else [*signs, "<|endoftext|>"], k=dice.randrange(25))) for i in range(20_000)]
    ids, starts = encoder.encode(pa.array([*texts, None, ""]))
    for k, text in enumerate([*texts, "", ""]):
        assert ids[starts[k] : starts[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.known.clear()
    encoder.encode(pa.array(["word word. word, word! word"]))
    assert set(encoder.known) == {"word", " word", ".", ",", "!"}


def test_fuzzy_lines_keep_their_first_occurrence(spark):
    line = " ".join(f"word{k * k} of" for k in range(120))
    rows = [(1, f"{line}\nfirst own line here"), (2, f"{line.upper()}!\n***"), (3, line.replace("word81", "other")), (4, None), (5, "")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: rows[0][1], 2: "***", 3: "", 4: None, 5: ""}


def test_lines_with_few_other_words_are_found_at_any_length(spark):
    """Made-up lines of 8 to 40 words, and copies with one word in eight replaced."""
    dice = random.Random(5)
    rows = []
    for i in range(400):
        words = [f"w{dice.randrange(10**5):05}" for _ in range(8 + i % 33)]
        copy = list(words)
        for at in dice.sample(range(len(words)), len(words) // 8):
            copy[at] = f"e{dice.randrange(10**5):05}"
        rows += [(i, " ".join(words)), (1000 + i, " ".join(copy))]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    gone = {r["doc_id"] for r in found.collect()}
    assert min(gone) >= 1000 and len(gone) >= 0.95 * 400


def test_chains_of_alike_lines_keep_one(spark, monkeypatch):
    """Made-up lines in chains of three whose ends are not alike, all in the same blocks."""
    monkeypatch.setattr(lines, "block_keys", lambda sketch, turn: F.array(F.lit(turn).cast("long")))
    dice, rows = random.Random(6), []
    for i in range(20):
        words, others = (["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(20)] for _ in range(2))
        chain = [others[:edits] + words[edits:] for edits in (0, 4, 8)]
        rows += [(3 * i + k, " ".join(line)) for k, line in enumerate(chain)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("n_removed = 0").collect()} == set(range(0, 60, 3))


def test_very_long_lines_have_a_sketch(spark):
    line = " ".join(chr(0x4E00 + k * k % 20011) for k in range(33000))
    found = lines.sketches(spark.createDataFrame([(1, 0, line)], "id long, line int, content string"))
    assert found.where("sketch IS NOT NULL").count() == 1


def test_lines_of_any_length_are_alike_by_edits(spark):
    """Made-up lines with the same word pairs in another order, and one with few other words."""
    words = [f"w{k}" for k in range(20_400)]
    texts = [words, words[10_200:] + words[:10_200], [w if k % 50 else "other" for k, w in enumerate(words)]]
    letters = spark.createDataFrame([tuple(map(" ".join, texts))], "a string, b string, c string").select(*(lines.in_letters(F.col(c)).alias(c) for c in "abc"))
    assert tuple(letters.select(lines.alike(F.col("a"), F.col("b")), lines.alike(F.col("a"), F.col("c"))).first()) == (False, True)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}") for i in range(2000)] + [(5000, None, None), (5001, "w", None)]
    plan = curriculum.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(plan) == len(rows) and (plan.taken <= 3 * plan["size"]).all()
    by_source = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source.target.sum() - plan["size"].sum()) < 1e-6
    assert (by_source.target <= 3 * by_source["size"] + 1e-9).all() and ((by_source.taken - by_source.target).abs() <= 7).all()


def test_neighbours_reach_their_recall(spark):
    dice = np.random.default_rng(1)
    vectors = dice.standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1600, [0.0] * 16), (1700, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(near.vec_id))
    assert set(found.query_id) == set(range(0, 1500, 100)) and hits >= 0.9 * 150


def test_language_and_quality_on_held_out_documents(spark, small_tables):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_tables), "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(small_tables), "sf0.01", "labels.parquet"))
    found = language.identify_language(docs.withColumn("out", language.is_held_out()), language.train_network(docs))
    assert found.where("out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    judged = quality.judge_quality(docs, labels).join(labels, "doc_id")
    shares = {r["quality"]: r["k"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert shares[1] > 0.9 and shares[0] < 0.2


def test_feature_range_covers_all_rows(spark):
    dice = np.random.default_rng(3)
    rows = dice.integers(0, 50, (300, len(quality.STATISTICS)))
    low, high = quality.feature_range(spark.createDataFrame(rows.tolist(), list(quality.STATISTICS)))
    every = quality.features(rows)
    assert np.allclose(low, every.min(0)) and np.allclose(high, every.max(0))


def test_all_labelled_documents_set_the_threshold(spark):
    """Made-up texts of random words, those labelled bad with more symbols; more than a sample would hold."""
    word = "concat(substr(sha(string(id * 99 + k)), 1, 3 + hash(id, k) % 3), repeat('%', int(pmod(hash(k, id), 20) < 1 + id % 3 * pmod(hash(id), 5))))"
    docs = spark.range(25_000, numPartitions=4).selectExpr("id as doc_id", f"concat_ws(' ', transform(sequence(1, 40), k -> {word})) as text")
    judged = quality.judge_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 3 < 2) as quality")).where("NOT base_failed").toPandas()
    good, length = judged["doc_id"] % 3 < 2, judged["path_length"]
    best, threshold = 0, -np.inf
    for cut in np.unique(length[~good]):
        lost, caught = (length[good] <= cut).mean(), (length[~good] <= cut).mean()
        if lost <= quality.GOOD_LOST and caught - lost > best:
            best, threshold = caught - lost, cut
    assert len(judged) > 20_000 and best > 0 and (judged["kept"] == (length > threshold)).all()


def test_lines_without_spaces_and_clashing_columns(spark):
    """Made-up lines: Chinese letters, one long word, and a copy of each with one letter in ten replaced."""
    dice, rows = random.Random(8), []
    for first, count in ((0x4E00, 3000), (0x61, 26)):
        line = [chr(first + dice.randrange(count)) for _ in range(60)]
        copy = [("\u4dff" if first > 0x3000 else "9") if k % 10 == 5 else c for k, c in enumerate(line)]
        rows += [(len(rows), "".join(line), 7, "own"), (len(rows) + 1, "".join(copy) + "\n\nanother line", 7, "own")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, id int, score string")).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found] == [0, 1, 0, 2] and {(r["id"], r["score"]) for r in found} == {(7, "own")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = tokenizer("piece_bpe_32k.model")
    results = [
        jaccard.link_groups(none), repeats.remove_repeats(none), lines.remove_repeated_lines(none), curriculum.mix(none), curriculum.training_order(none),
        quality.judge_quality(none, labels), language.identify_language(none, language.train_network(none)), token_counts.count_tokens(none, model),
        pieces.encode_pieces(none, model), token_files.read_token_files(token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"))),
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert all(r.isEmpty() for r in results)


def test_only_results_stay_on_disk(spark, docs):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "tidelake"
    before = set(folder.iterdir()) if folder.exists() else set()
    groups, shortened = jaccard.link_groups(docs), lines.remove_repeated_lines(docs)
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before}
    assert left <= {"ngram-groups", "repeated-lines", "links"}
    assert groups.count() == shortened.count() == docs.count()


def test_mixed_sources_say_when_training_reads_each_document(spark, small_tables):
    found = jobs.mixed_sources(spark, small_tables).collect()
    assert all(len(r["positions"]) * r["size"] == r["taken"] for r in found)
    first = [r["positions"][0] for r in found if r["positions"]]
    assert first == sorted(first) and 0 < first[0] and first[-1] <= 1
    uses = sorted((position, r["doc_id"]) for r in found for position in r["positions"])
    read = curriculum.training_order(jobs.table(spark, small_tables, "documents")).select("doc_id").collect()
    assert [r["doc_id"] for r in read] == [doc_id for _, doc_id in uses]
