"""Jobs over a lake file listing: commit history, storage by state, vacuum list, small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.maintenance.files import small_file_report as small_files, storage_summary, table_versions as versions
from tidelake.maintenance.packing import compaction_plan as plan_compaction
from tidelake.maintenance.vacuum import vacuum_files
from tidelake.maintenance.versions import restorable_versions as versions_after_vacuum
from tidelake.session import use_utc
from tidelake.sources.files import table

VACUUM_AS_OF = "2026-03-16 00:00:00"
RETENTION_HOURS = 168
TARGET_FILE_BYTES = 134_217_728


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "lake_files")


def table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's commit history rebuilt from its files: files and bytes added per version."""
    return versions(_files(spark, tables_dir))


def lake_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: live, retired and never-committed files and bytes, and the latest version."""
    return storage_summary(_files(spark, tables_dir))


def vacuum_lake(spark: SparkSession, tables_dir: str, as_of: str = VACUUM_AS_OF,
                retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Dry run of vacuum over every table: the files that left their table before the retention."""
    return vacuum_files(_files(spark, tables_dir), as_of, retention_hours, dry_run=True)


def small_file_report(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per table with live files: small live files and the file count compaction would leave."""
    return small_files(_files(spark, tables_dir), target_bytes)


def restorable_versions(spark: SparkSession, tables_dir: str, as_of: str = VACUUM_AS_OF,
                        retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Which earlier versions of each table can still be read after a vacuum, and which have lost files."""
    return versions_after_vacuum(_files(spark, tables_dir), as_of, retention_hours)


def compaction_plan(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Which small files of each table to merge with each other."""
    return plan_compaction(_files(spark, tables_dir), target_bytes)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the lake file listing.
# ---------------------------------------------------------------------------------------------

TABLE_VERSIONS_SQL = """
SELECT table_path, added_version, count(*) AS files_added, sum(length) AS bytes_added, max(modified_at) AS committed_at,
       count(*) FILTER (WHERE retired_at IS NULL) AS still_live
FROM lake_files WHERE added_version IS NOT NULL GROUP BY ALL
"""

LAKE_STORAGE_SUMMARY_SQL = """
SELECT table_path,
  count(*) FILTER (WHERE added_version IS NOT NULL AND retired_at IS NULL) AS live_files,
  coalesce(sum(length) FILTER (WHERE added_version IS NOT NULL AND retired_at IS NULL), 0) AS live_bytes,
  count(*) FILTER (WHERE added_version IS NOT NULL AND retired_at IS NOT NULL) AS retired_files,
  coalesce(sum(length) FILTER (WHERE added_version IS NOT NULL AND retired_at IS NOT NULL), 0) AS retired_bytes,
  count(*) FILTER (WHERE added_version IS NULL) AS orphan_files,
  coalesce(sum(length) FILTER (WHERE added_version IS NULL), 0) AS orphan_bytes,
  max(added_version) AS latest_version
FROM lake_files GROUP BY table_path
"""

VACUUM_LAKE_SQL = """
SELECT path, table_path, length, coalesce(retired_at, modified_at) AS reference_time FROM lake_files
WHERE NOT (added_version IS NOT NULL AND retired_at IS NULL)
  AND coalesce(retired_at, modified_at) < TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 168 HOUR
"""

SMALL_FILE_REPORT_SQL = """
SELECT table_path, count(*) AS live_files, sum(length) AS live_bytes,
       count(*) FILTER (WHERE length < 134217728) AS small_files,
       greatest(1, CAST(ceil(sum(length) / 134217728.0) AS BIGINT)) AS planned_files
FROM lake_files WHERE added_version IS NOT NULL AND retired_at IS NULL GROUP BY table_path
"""

RESTORABLE_VERSIONS_SQL = """
WITH f AS (SELECT * FROM lake_files WHERE added_version IS NOT NULL),
v AS (SELECT table_path, added_version AS version, max(modified_at) AS committed_at FROM f GROUP BY ALL),
m AS (SELECT v.*, f.length, f.path,
             coalesce(f.retired_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 168 HOUR, false) AS lost
      FROM v LEFT JOIN f ON f.table_path = v.table_path AND f.added_version <= v.version
                        AND (f.retired_at IS NULL OR f.retired_at > v.committed_at))
SELECT table_path, version, committed_at, count(path) AS files, coalesce(sum(length), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE path IS NOT NULL AND lost) AS lost_files, lost_files = 0 AS restorable
FROM m GROUP BY ALL
"""
