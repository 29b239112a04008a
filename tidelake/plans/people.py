"""Jobs over the people table: appended loads, repeated rows, maintenance and keyword search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.maintenance.compaction import load_history
from tidelake.maintenance.upkeep import TableUpkeep
from tidelake.operators.running import running_aggregate
from tidelake.operators.transforms import filter_keywords, hash_bucket
from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.files import append_partitions, split_by_bucket
from tidelake.sources.files import table

# The two cities searched for in addresses.
SEARCH_CITIES = ("eindhoven", "utrecht")
BUCKETS = 2


def people_load_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (name, address, email; nulls equal) found under two or more load ids.

    Grouping keys compare nulls as equal; a hot row is collapsed by map-side partial aggregation.
    """
    people = table(spark, tables_dir, "people")
    return people.groupBy("name", "address", "email").agg(
        F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("rows"),
        F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"),
    ).filter(F.col("loads") >= 2)


def customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each database customer with the address of the same person in the newest people load that has one.

    The same person has the same name and, but for upper and lower case, the same email. ``addresses``
    counts the person's distinct addresses. People are reduced to one row per person before the join, so
    repeated loads don't multiply.
    """
    person = [F.lower("email").alias("person_email"), F.col("name").alias("person_name")]
    known = table(spark, tables_dir, "people").filter("address IS NOT NULL AND email IS NOT NULL AND name IS NOT NULL")
    found = known.groupBy(*person).agg(
        F.max(F.struct("load_id", "address")).alias("newest"), F.count_distinct("address").alias("addresses")
    )
    customers = table(spark, tables_dir, "rental_customers").select(
        "customer_id", F.lower("email").alias("person_email"),
        F.concat("first_name", F.lit(" "), "last_name").alias("person_name"),
    )
    return customers.join(found, ["person_email", "person_name"], "left").select(
        "customer_id", "newest.address", "newest.load_id", F.coalesce("addresses", F.lit(0)).alias("addresses")
    )


def append_loads(batches: DataFrame, target: str, staging: str, load_column: str = "load_id") -> DataFrame:
    """Append each load as its own batch, in ascending load order, then report the table after each.

    All loads are first written to ``staging`` by one job, a partition for each. Every append then checks the
    batch's schema against the table and moves the load's files there; rows already present are appended
    again. Returns ``load_id, rows_loaded, rows_total``.
    """
    spark = batches.sparkSession
    batches.hint("rebalance", load_column).write.mode("overwrite").partitionBy(load_column).parquet(staging)
    staged = spark.read.schema(batches.schema).parquet(staging).where(F.col(load_column).isNotNull())
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    # Loads arrive in order, a partition at a time, rather than all at once on the driver.
    loads = staged.select(load_column, folder.alias("folder")).distinct().orderBy(load_column).toLocalIterator()
    if not append_partitions(spark, (r["folder"] for r in loads), batches.schema, target, load_column):
        # No loads: nothing was appended and the table does not exist yet.
        return spark.createDataFrame([], f"{load_column} {batches.schema[load_column].dataType.simpleString()}, "
                                         "rows_loaded bigint, rows_total bigint")
    # Partition folders give back the load id as text-inferred INT; restore the batch's type.
    load_type = batches.schema[load_column].dataType
    appended_table = batches.sparkSession.read.parquet(target)
    appended_table = appended_table.withColumn(load_column, F.col(load_column).cast(load_type))
    report = load_history(appended_table, load_column)
    return report.select(load_column, "rows_loaded", "rows_total")


def append_and_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the people table load by load into a new table and report its size after each load."""
    use_utc(spark)
    work = new_work_dir(spark, "append_and_report", out)
    return append_loads(table(spark, tables_dir, "people"), f"{work}/people", f"{work}/incoming")


def maintain_and_search(spark: SparkSession, table_path: str, work: str, as_of=None,
                        keywords: tuple[str, ...] = SEARCH_CITIES, buckets: int = BUCKETS,
                        keys: tuple[str, ...] = ("name",), column: str = "address") -> DataFrame:
    """Compact a table and list what vacuum may delete, then bucket rows by ``keys`` and keep those whose ``column`` names a keyword.

    It can be run again and again on the same ``work`` folder: each run merges the small files that have come
    since, and lists under ``work/expired`` the files that any run replaced more than 168 hours before. The result is written as one sub-table per bucket (``id=<n>`` partitions)
    and returned as read back from there, with the table's columns followed by ``id``.
    """
    use_utc(spark)
    upkeep = TableUpkeep(table_path, f"{work}/upkeep")
    now = as_of or dt.datetime.now(dt.timezone.utc)
    upkeep.run(spark, now)
    upkeep.expired(spark, now).write.mode("overwrite").parquet(f"{work}/expired")
    rows = upkeep.read(spark)
    found = filter_keywords(hash_bucket(rows, list(keys), buckets), column, list(keywords))
    out = split_by_bucket(found, "id", new_work_dir(spark, "by_bucket"))
    return out.select(*rows.columns, F.col("id").cast("bigint").alias("id"))


def load_size_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: its rows, the mean rows of all earlier loads, and the ratio of the two.

    A load far below the earlier mean points at a broken or partial extract. Earlier means come
    from chunked running sums over the loads in id order.
    """
    people = table(spark, tables_dir, "people")
    per_load = people.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
    sums = running_aggregate(per_load, [], "load_id", "rows", "sum", include_current=False, output="__rows_before")
    counted = running_aggregate(sums, [], "load_id", F.lit(1), "sum", include_current=False, output="__loads_before")
    mean = F.when(F.col("__loads_before") > 0, F.col("__rows_before") / F.col("__loads_before"))
    return counted.select("load_id", "rows", mean.alias("earlier_mean"), (F.col("rows") / mean).alias("ratio"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the people table.
# ---------------------------------------------------------------------------------------------

PEOPLE_LOAD_DUPLICATES_SQL = """
SELECT name, address, email, count(DISTINCT load_id) AS loads, count(*) AS rows,
       min(load_id) AS first_load, max(load_id) AS last_load
FROM people GROUP BY name, address, email HAVING count(DISTINCT load_id) >= 2
"""

MAINTAIN_AND_SEARCH_SQL = """
SELECT load_id, name, address, email, ('0x' || substr(md5(coalesce(name, '')), 1, 15))::BIGINT % 2 AS id
FROM people WHERE contains(lower(address), 'eindhoven') OR contains(lower(address), 'utrecht')
"""

APPEND_AND_REPORT_SQL = """
SELECT load_id, count(*) AS rows_loaded, sum(count(*)) OVER (ORDER BY load_id) AS rows_total
FROM people GROUP BY load_id
"""

LOAD_SIZE_DRIFT_SQL = """
WITH p AS (SELECT load_id, count(*) AS rows FROM people GROUP BY load_id),
w AS (SELECT load_id, rows,
        avg(rows) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean FROM p)
SELECT load_id, rows, earlier_mean, rows / earlier_mean AS ratio FROM w
"""

CUSTOMER_ADDRESSES_SQL = """
SELECT c.customer_id, arg_max(p.address, (p.load_id, p.address)) AS address, max(p.load_id) AS load_id,
       count(DISTINCT p.address) AS addresses
FROM rental_customers c LEFT JOIN people p
  ON lower(p.email) = lower(c.email) AND p.name = c.first_name || ' ' || c.last_name AND p.address IS NOT NULL
GROUP BY c.customer_id
"""
