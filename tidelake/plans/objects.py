"""Jobs over an object store: inventory, duplicates, JSON and CSV objects, landing into the lake.

The store is a DataFrame of ``bucket, object_key, size, modified_at, content`` (see
``tidelake.sources.objects``); here it is the ``bucket_objects`` table of a tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.files import overwrite_table
from tidelake.sinks.landing import land_files as land_objects
from tidelake.sources.files import table
from tidelake.sources.objects import is_hidden, list_objects as list_bucket, read_json_objects as read_json_docs

LANDING_BUCKET = "landing"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "bucket_objects")


def bucket_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and top-level folder: objects, bytes, empty and hidden objects, latest change."""
    objs = _store(spark, tables_dir).select("bucket", "object_key", "size", "modified_at")
    folder = F.when(F.col("object_key").contains("/"), F.substring_index("object_key", "/", 1)).otherwise(F.lit(""))
    return objs.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_objects"),
        F.count(F.when(is_hidden("object_key"), 1)).alias("hidden_objects"),
        F.max("modified_at").alias("last_modified"),
    )


def duplicate_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more non-empty objects with byte-identical content, to reclaim space.

    Objects are keyed by SHA-256 digest and size; only digests and names are shuffled, never the
    content. Member names are sorted within each group.
    """
    objs = _store(spark, tables_dir).filter(F.col("size") > 0).select(
        F.sha2("content", 256).alias("sha256"), F.octet_length("content").cast("bigint").alias("size"),
        F.concat_ws("/", "bucket", "object_key").alias("name"),
    )
    groups = objs.groupBy("sha256", "size").agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("name")).alias("objects")
    )
    return groups.filter(F.col("copies") >= 2).select("sha256", "size", "copies", "objects")


def json_schema_profile(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """One merged schema over all JSON documents of a bucket, as field paths with their types.

    Used to declare the reading schema of a bucket's documents. Every valid document is split on
    the executors into its object fields and array elements, down to the deepest level that any
    document has (``$.profile.emails[]``; a first pass finds that depth); each path's values are merged
    with ``schema_of_variant_agg``, a mergeable aggregate, so a path's type is the least type holding
    all its values. Output: ``path, type, documents`` (documents holding the path); the row for ``$`` is
    the merged schema of whole documents. Invalid documents are skipped.
    """
    docs = read_json_docs(_store(spark, tables_dir), bucket).filter("valid")
    depth = docs.agg(F.max(_nesting(F.col("doc")))).first()[0] or 0
    entries = docs.select("object_key", F.struct(F.lit("$").alias("path"), F.col("doc").alias("value")).alias("entry"))
    profile = _profile(entries, min(depth, LEVELS_AT_ONCE - 1))
    # A path has one depth, so deeper levels add rows of their own. They start from stored values, which keeps the plan small.
    while depth >= LEVELS_AT_ONCE:
        depth -= LEVELS_AT_ONCE
        below = new_work_dir(spark, "json_levels")
        entries.select("object_key", F.explode(_variant_levels(F.col("entry"), LEVELS_AT_ONCE)[-1]).alias("entry")).write.parquet(below)
        entries = spark.read.parquet(below)
        profile = profile.unionByName(_profile(entries, min(depth, LEVELS_AT_ONCE - 1)))
    return profile


#: Levels of nesting that one pass over the documents reaches.
LEVELS_AT_ONCE = 8


def _profile(entries: DataFrame, depth: int) -> DataFrame:
    """The type and number of documents of each path, from the given entries to ``depth`` levels below them."""
    paths = entries.select("object_key", F.explode(F.concat(*_variant_levels(F.col("entry"), depth))).alias("p"))
    return paths.groupBy(F.col("p.path").alias("path")).agg(
        F.schema_of_variant_agg(F.col("p.value")).alias("type"), F.count_distinct("object_key").alias("documents")
    )


_PATH_VALUE = "array<struct<path:string,value:variant>>"


def _children(e: F.Column) -> F.Column:
    """``(path, value)`` of an object's fields (``path.key``) and an array's elements (``path[]``)."""
    fields = F.transform(
        F.map_entries(F.try_variant_get(e["value"], "$", "map<string,variant>")),
        lambda kv: F.struct(F.concat(e["path"], F.lit("."), kv["key"]).alias("path"), kv["value"].alias("value")),
    )
    elements = F.transform(
        F.try_variant_get(e["value"], "$", "array<variant>"),
        lambda v: F.struct(F.concat(e["path"], F.lit("[]")).alias("path"), v.alias("value")),
    )
    empty = F.array().cast(_PATH_VALUE)
    return F.concat(F.coalesce(fields, empty), F.coalesce(elements, empty))


def _nesting(doc: F.Column) -> F.Column:
    """How many objects and arrays lie inside each other at the document's deepest place."""
    unescaped = F.replace(F.replace(F.to_json(doc), F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    brackets = F.regexp_replace(F.regexp_replace(unescaped, '"[^"]*"', ""), r"[^\[\]{}]+", "")
    steps = F.transform(F.split(brackets, ""), lambda c: F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0))

    def deeper(so_far: F.Column, step: F.Column) -> F.Column:
        now = so_far["now"] + step
        return F.struct(now.alias("now"), F.greatest(so_far["most"], now).alias("most"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), deeper, lambda r: r["most"])


def _variant_levels(entry: F.Column, depth: int) -> list[F.Column]:
    """Per level, from the entry itself to ``depth`` levels below it, an array of ``(path, value)``."""
    levels = [F.array(entry)]
    for _ in range(depth):
        levels.append(F.flatten(F.transform(levels[-1], _children)))
    return levels


def list_objects(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Objects of one bucket, recursively, with sizes and modification times."""
    return list_bucket(_store(spark, tables_dir), bucket)


def read_json_objects(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Each ``.json`` object of a bucket parsed as one document, with its name and validity."""
    return read_json_docs(_store(spark, tables_dir), bucket)


def land_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy every object byte for byte into the lake and return the raw table of names and checksums."""
    target = target or new_work_dir(spark, "land_files")
    return land_objects(_store(spark, tables_dir), target)


def contact_document_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Contact fields from parsed JSON documents (plus ``keep``); fields of the wrong JSON type are null."""
    d = F.col("doc")

    def typed(path: str, kind: str, cast: str) -> F.Column:
        field = F.try_variant_get(d, path, "variant")
        return F.when(F.schema_of_variant(field) == F.lit(kind), F.try_variant_get(d, path, cast))

    def number(path: str) -> F.Column:
        kind = F.schema_of_variant(F.try_variant_get(d, path, "variant"))
        is_num = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        return F.when(is_num, F.try_variant_get(d, path, "double"))

    tags_kind = F.schema_of_variant(F.try_variant_get(d, "$.tags", "variant"))
    tags_ok = tags_kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    return docs.select(
        "object_key", *keep,
        typed("$.username", "STRING", "string").alias("username"),
        typed("$.profile.first_name", "STRING", "string").alias("first_name"),
        typed("$.profile.last_name", "STRING", "string").alias("last_name"),
        typed("$.profile.emails[0]", "STRING", "string").alias("email"),
        typed("$.active", "BOOLEAN", "boolean").alias("active"),
        number("$.score").alias("score"),
        F.when(tags_ok, F.try_variant_get(d, "$.tags", "array<string>")).alias("tags"),
    )


def json_objects_to_contacts(spark: SparkSession, tables_dir: str, bucket: str = LANDING_BUCKET,
                             prefix: str = "contacts/", out: str | None = None) -> DataFrame:
    """Contact JSON documents of a bucket as table rows; other documents go to quarantine.

    Writes the contacts table and a quarantine table of the keys of empty, malformed and
    non-object documents, and returns the contacts table.
    """
    docs = read_json_docs(_store(spark, tables_dir), bucket).filter(F.col("object_key").startswith(prefix))
    is_object = F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    reason = F.when(~F.col("valid"), F.lit("malformed")).when(~is_object, F.lit("not_object"))
    rows = contact_document_rows(docs.withColumn("reason", reason), keep=("bucket", "reason"))
    route = F.when(F.col("reason").isNull(), F.lit("contacts")).otherwise(F.lit("quarantine"))
    # One pass routes every document: route=contacts is the contacts table, route=quarantine holds
    # the keys and reasons of documents that are not JSON objects.
    out = f"{new_work_dir(spark, 'json_objects_to_contacts', out)}/routed_documents"
    routed = rows.withColumn("route", route)
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    contacts = spark.read.schema(routed.schema).parquet(out).filter(F.col("route") == "contacts")
    return contacts.select("object_key", "username", "first_name", "last_name", "email", "active", "score", "tags")


# Header of the contact CSV objects.
CSV_COLUMNS = ("username", "first_name", "last_name", "email")


def parse_csv_objects(objs: DataFrame, columns: tuple[str, ...] = CSV_COLUMNS) -> DataFrame:
    """Rows of header CSV objects: one row per non-blank data line, fields as text.

    Each object's text is split into lines and each line parsed with ``from_csv`` (double quotes
    enclose fields and are removed; an empty field is null), so objects are parsed in parallel
    wherever they sit, and the header line is dropped by its position.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    lines = objs.select(
        "bucket", "object_key",
        F.posexplode(F.split(F.col("content").cast("string"), r"\r?\n")).alias("line_no", "line"),
    )
    data = lines.filter((F.col("line_no") > 0) & (F.trim("line") != ""))
    parsed = data.select("bucket", "object_key", F.from_csv("line", schema, {"mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("bucket", "object_key", *[F.col("r")[c].alias(c) for c in columns])


def csv_objects_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``.csv`` object of the store read as header CSV, unioned into one table of text columns."""
    objs = _store(spark, tables_dir).filter(F.col("object_key").endswith(".csv"))
    return parse_csv_objects(objs)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the object table.
# ---------------------------------------------------------------------------------------------

BUCKET_INVENTORY_SQL = """
SELECT bucket, CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) ELSE '' END AS folder,
       count(*) AS objects, sum(size) AS bytes, count(*) FILTER (WHERE size = 0) AS empty_objects,
       count(*) FILTER (WHERE regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[_.]')) AS hidden_objects,
       max(modified_at) AS last_modified
FROM bucket_objects GROUP BY ALL
"""

DUPLICATE_OBJECTS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content) AS size, count(*) AS copies,
       list_sort(list(bucket || '/' || object_key)) AS objects
FROM bucket_objects WHERE size > 0
GROUP BY sha256(content), octet_length(content) HAVING count(*) >= 2
"""

LIST_OBJECTS_SQL = """
SELECT bucket, object_key, size, modified_at FROM bucket_objects WHERE bucket = 'landing'
"""

LAND_FILES_SQL = """
SELECT bucket, object_key, octet_length(content) AS length, sha256(content) AS sha256, content FROM bucket_objects
"""

JSON_OBJECTS_TO_CONTACTS_SQL = """
WITH d AS (SELECT object_key, CASE WHEN json_valid(txt) THEN txt::JSON END AS j
           FROM (SELECT object_key, try(decode(content)) AS txt FROM bucket_objects
                 WHERE bucket = 'landing' AND starts_with(object_key, 'contacts/') AND ends_with(object_key, '.json'))),
o AS (SELECT * FROM d WHERE json_type(j) = 'OBJECT')
SELECT object_key,
  CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
  CASE WHEN json_type(j, '$.profile.first_name') = 'VARCHAR' THEN json_extract_string(j, '$.profile.first_name') END AS first_name,
  CASE WHEN json_type(j, '$.profile.last_name') = 'VARCHAR' THEN json_extract_string(j, '$.profile.last_name') END AS last_name,
  CASE WHEN json_type(j, '$.profile.emails[0]') = 'VARCHAR' THEN json_extract_string(j, '$.profile.emails[0]') END AS email,
  CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.active') AS BOOLEAN) END AS active,
  CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.score') AS DOUBLE) END AS score,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY'
        AND len(list_filter(json_extract(j, '$.tags[*]'), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
       THEN json_extract_string(j, '$.tags[*]') END AS tags
FROM o
"""
