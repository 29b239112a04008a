"""Search-index bulk requests.

A bulk request body is newline-delimited JSON: an action line such as ``{"index":{"_index":"users"}}``
directly followed by the document line. Each output row carries both lines, so a file boundary can
never separate an action from its document. Posting the files to the search cluster is a deployment
step outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# JSON writer options: keep nulls as JSON null and timestamps to the microsecond.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_index_actions(df: DataFrame, index: str) -> DataFrame:
    """Wrap each row as ``(_index, _source)``: the target index and the row as a struct."""
    return df.select(F.lit(index).alias("_index"), F.struct(*[F.col(c) for c in df.columns]).alias("_source"))


def bulk_lines(actions: DataFrame) -> DataFrame:
    """One text row per document: the action line, a newline, then the document line."""
    action = F.to_json(F.struct(F.struct(F.col("_index").alias("_index")).alias("index")))
    document = F.to_json(F.col("_source"), JSON_OPTIONS)
    return actions.select(F.concat(action, F.lit("\n"), document).alias("value"))


def write_bulk_index(actions: DataFrame, path: str, batch_size: int = 1000) -> int:
    """Write bulk-request files of at most ``batch_size`` documents each; returns documents written.

    No document ids are sent, so posting the same files twice indexes the documents twice.
    """
    seen = Observation("bulk_documents")
    lines = bulk_lines(actions).observe(seen, F.count(F.lit(1)).alias("documents"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", str(batch_size)).text(path)
    return int(seen.get["documents"])


def read_bulk_files(spark, path: str, schema: str) -> DataFrame:
    """Parse written bulk files back into ``_index`` and the document's fields (for checks and replays).

    Whole files are read so line order is kept (a file holds at most one batch of documents), and
    each action line is paired with the document line after it within the file's own row.
    """
    whole = spark.read.text(path, wholetext=True).filter(F.length("value") > 0)
    files = whole.select(F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("lines"))
    lines = F.col("lines")
    pairs = F.transform(F.sequence(F.lit(0), F.floor(F.size(lines) / 2) - 1),
                        lambda i: F.struct(lines[i * 2].alias("action"), lines[i * 2 + 1].alias("document")))
    docs = files.select(F.explode(pairs).alias("p"))
    return docs.select(F.get_json_object("p.action", "$.index._index").alias("_index"),
                       F.from_json("p.document", schema).alias("d")).select("_index", "d.*")
