"""Jobs that apply the corpus operators to whole tables.

Each job takes a session and the folder of the input tables and returns one row per document (or per
query and neighbour). Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import (
    curriculum,
    fingerprints,
    jaccard,
    language,
    lines,
    neighbours,
    periodic,
    pieces,
    quality,
    repeats,
    spelling,
    token_counts,
    token_files,
)

CONTEXT_TOKENS = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document when nine tenths of shared three-word sequences make a link."""
    return jaccard.link_groups(table(spark, tables_dir, "documents"), words=3, percent=90)


def documents_in_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model)
    return pieces.decode_pieces(encoded, model).withColumn("n_pieces", F.size("token_ids"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the quality verdict of every document."""
    return quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that learns from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    network = language.train_network(docs)
    held_out = docs.select("doc_id", "text", language.is_held_out().alias("held_out"))
    return language.identify_language(held_out, network)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes that stand earlier are removed."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents")).drop("kept")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat, or nearly repeat, an earlier line."""
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def tokenized_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokenized corpus as memory-mapped files and report each document as read from them."""
    docs = table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when training takes each document, and its source's target; in the order of first use."""
    plan = curriculum.mix(table(spark, tables_dir, "documents"))
    plan = plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "positions")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint, and the group that fingerprints of two differing bits connect."""
    return fingerprints.fingerprint_groups(table(spark, tables_dir, "documents"), words=3, radius=2)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all documents, with the common spelling that each rare one stands for."""
    return spelling.group_variants(docs)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the longest, and digests of all runs and of the text without them."""
    found = periodic.find_runs(docs.select("doc_id", "text"))
    # The longest run comes first; of equally long ones, that with the smallest start, then period.
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short")))
    longest = F.array_max(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("run.back")).alias("start"),
        "run.length",
        (-F.col("run.short")).alias("period"),
        F.expr("1000 * run.length div -run.short").alias("exponent_milli"),
        F.sha2(F.concat_ws("", "lines"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
