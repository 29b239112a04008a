"""Vacuum: find (and optionally delete) files that left their table longer ago than the retention.

A live file is never selected. For any other file the reference time is ``retired_at``, or
``modified_at`` for a file no commit added. Using the retirement time, not the modification time,
matters: an old file that compaction has just replaced must survive the retention period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.maintenance.files import is_live
from tidelake.sinks.files import location_column, same_location


def vacuum_candidates(files: DataFrame, as_of, retention_hours: int = 168) -> DataFrame:
    """Files whose reference time is strictly more than ``retention_hours`` before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(retention_hours))
    reference = F.coalesce(F.col("retired_at"), F.col("modified_at"))
    return (
        files.filter(~F.coalesce(is_live(), F.lit(False)))
        .select("path", "table_path", "length", reference.alias("reference_time"))
        .filter(F.col("reference_time") < cutoff)
    )


def check_live_sets(files: DataFrame, candidates: DataFrame) -> None:
    """Refuse to vacuum a table whose live set is empty (a broken listing would delete everything)."""
    live_tables = files.filter(is_live()).select("table_path").distinct()
    empty = candidates.select("table_path").distinct().join(live_tables, "table_path", "left_anti")
    bad = empty.limit(5).collect()
    if bad:
        raise ValueError(f"refusing to vacuum tables with no live files: {[r.table_path for r in bad]}")


def _delete_partition(rows):
    from pyarrow import fs

    for row in rows:
        path = row["path"]
        uri = "file://" + path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path
        filesystem, local = fs.FileSystem.from_uri(uri)
        info = filesystem.get_file_info(local)
        if info.type == fs.FileType.File:
            filesystem.delete_file(local)


def vacuum_files(files: DataFrame, as_of, retention_hours: int = 168, dry_run: bool = True,
                 owned_root: str | None = None) -> DataFrame:
    """List the files to vacuum; without ``dry_run``, delete exactly those files.

    A dry run lists the candidates of every table. Deletion runs on the executors, one task per
    partition of the listing; it is refused for a table whose live set is empty (a broken listing
    would otherwise delete the whole table) and allowed only for files under ``owned_root``, a
    folder the calling job wrote itself. Returns the listing.
    """
    candidates = vacuum_candidates(files, as_of, retention_hours)
    if not dry_run:
        check_live_sets(files, candidates)
        if not owned_root:
            raise ValueError("deleting files needs owned_root, the folder this job wrote")
        root = same_location(owned_root) + "/"
        outside = candidates.filter(~location_column("path").startswith(root)).limit(1).collect()
        if outside:
            raise ValueError(f"refusing to delete {outside[0].path}: outside {owned_root}")
        candidates.select("path").foreachPartition(_delete_partition)
    return candidates
