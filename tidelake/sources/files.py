"""File and lake-table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Header CSV with no type inference: every column is a string and empty fields are null.

    ``options`` go straight to Spark's CSV reader (``multiLine``, ``escape`` and so on).
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset (the raw zone); filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Current contents of a curated table addressed by path (``delta`` needs its jar)."""
    return spark.read.format(format).load(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named input table of a folder of Parquet tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files; a single ``.parquet`` file streams via its folder.

    The schema is taken from the table's footers, since file streams need it up front.
    """
    from tidelake.sinks.files import is_file

    schema = spark.read.parquet(path).schema
    folder, glob = path.rstrip("/"), None
    if is_file(spark, folder):
        # One file cannot be streamed: stream its folder, filtered to the file's name.
        folder, glob = folder.rsplit("/", 1) if "/" in folder else (".", folder)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
