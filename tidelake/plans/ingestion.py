"""Batch ingestion flows: header CSV to a curated table, database to raw zone, and the scheduled
database -> raw -> curated -> database flow.

Sources and targets of the database flows are :class:`~tidelake.sources.jdbc.TableRef` values, so
the flows run against a JDBC database in production and against lake tables where none is
reachable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidelake.functions.names import normalize_columns
from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.files import create_parquet, overwrite_parquet, overlaps, overwrite_table
from tidelake.sinks.jdbc import write_jdbc
from tidelake.sources.files import read_csv, read_table
from tidelake.sources.jdbc import Split, TableRef


def csv_to_table(spark: SparkSession, source: str, target: str, format: str = "parquet", **csv_options) -> DataFrame:
    """Header CSV -> normalised column names -> overwrite the curated table; returns the table.

    Every value stays text; names that collide after normalisation fail before anything is written.
    """
    use_utc(spark)
    df = normalize_columns(read_csv(spark, source, **csv_options))
    overwrite_table(df, target, format)
    return read_table(spark, target, format)


def jdbc_to_raw(spark: SparkSession, source: TableRef, target: str, split: Split | None = None) -> DataFrame:
    """Full copy of a database table into the raw zone as Parquet, names normalised, types unchanged."""
    use_utc(spark)
    df = normalize_columns(source.read(spark, split))
    overwrite_parquet(df, target)
    return spark.read.parquet(target)


def rental_customers_to_raw(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """:func:`jdbc_to_raw` of the rental customer table of a tables folder, split on customer_id."""
    source = TableRef.lake(f"{tables_dir.rstrip('/')}/rental_customers.parquet")
    return jdbc_to_raw(spark, source, f"{new_work_dir(spark, 'jdbc_to_raw', out)}/customers",
                       split=Split("customer_id", 4))


def _write_ref(df: DataFrame, target: TableRef) -> None:
    if target.format == "jdbc":
        props = {k: v for k, v in target.options.items() if k not in ("url", "dbtable")}
        write_jdbc(df, target.options["url"], target.options["dbtable"], props, truncate=True)
    else:
        overwrite_table(df, target.location, target.format)


def extract_transform_load(spark: SparkSession, source: TableRef, raw_root: str, curated: str, target: TableRef,
                           curated_format: str = "parquet", split: Split | None = None) -> DataFrame:
    """One run of the scheduled flow; returns the target table's rows after the load.

    * extract: the source table, written once to a new raw path for this run;
    * transform: the raw data with normalised names overwrites the curated table;
    * load: the curated table overwrites the target table.

    A target that is, holds or lies inside an input (the source, the raw zone or the curated table) is
    refused, since overwriting it would delete that input; so is a curated table that overlaps the source.
    """
    use_utc(spark)
    if any(overlaps(target.location, used) for used in (source.location, raw_root, curated)):
        raise ValueError(f"refusing to load into {target.location}: it overlaps an input of the flow")
    if overlaps(curated, source.location) or overlaps(curated, raw_root):
        raise ValueError(f"refusing to overwrite {curated}: it overlaps an input of the flow")
    raw = f"{raw_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    create_parquet(source.read(spark, split), raw)
    overwrite_table(normalize_columns(spark.read.parquet(raw)), curated, curated_format)
    _write_ref(read_table(spark, curated, curated_format), target)
    return target.read(spark)


def rental_customers_flow(spark: SparkSession, tables_dir: str, runs: int = 2,
                          out: str | None = None) -> DataFrame:
    """The scheduled flow over the rental customer table of a tables folder, run ``runs`` times."""
    work = new_work_dir(spark, "extract_transform_load", out)
    source = TableRef.lake(f"{tables_dir.rstrip('/')}/rental_customers.parquet")
    target = TableRef.lake(f"{work}/target")
    result = None
    for _ in range(runs):
        result = extract_transform_load(spark, source, f"{work}/raw", f"{work}/curated", target)
    return result


# Reference SQL (DuckDB): the flows copy their source unchanged apart from column names.
CSV_TO_TABLE_SQL = "SELECT * FROM match_results"
JDBC_TO_RAW_SQL = "SELECT * FROM rental_customers"
EXTRACT_TRANSFORM_LOAD_SQL = "SELECT * FROM rental_customers"
