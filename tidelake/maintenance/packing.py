"""Plan which small files of a table to merge, leaving files of the target size alone.

Files are packed from small to large: a file that would take a group over the target opens the next one. If
a group stays under half the target, the file after it is larger than half, and so are all that follow. So
each run leaves at most one group under half. Folders with many files are packed in parts, and the groups
that the parts leave under half are then packed like files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.maintenance.files import is_live

#: Files of one folder that are packed in one go.
PACKED_TOGETHER = 100_000


def packed(lengths: np.ndarray, target: int) -> np.ndarray:
    """Group numbers for lengths in ascending order, such that no group exceeds the target."""
    ends, starts = np.cumsum(lengths), [0]
    while starts[-1] < len(lengths):
        before = ends[starts[-1] - 1] if starts[-1] else 0
        starts.append(max(int(np.searchsorted(ends, before + target, "right")), starts[-1] + 1))
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def folder_of(path: str) -> F.Column:
    """The path before its last '/', or '' without one."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)


def compaction_plan(files: DataFrame, target_bytes: int = 134_217_728) -> DataFrame:
    """One row per live file below the target, with the group it is merged into and that group's size.

    Groups never cross a folder, so partitions stay apart. No group exceeds the target, and at most one
    of each folder stays under half of it. A group of one file needs no rewriting.
    """
    small = files.where(is_live() & (F.col("length") < target_bytes)).select("path", "table_path", folder_of("path").alias("folder"), "length")
    folder = ["table_path", "folder"]
    parts = small.groupBy(*folder).agg(F.ceil(F.count("*") / PACKED_TOGETHER).alias("parts"))
    dealt = small.join(parts, folder).withColumn("part", F.pmod(F.xxhash64("path"), "parts")).drop("parts")

    def pack_files(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "path"], ignore_index=True)
        # Numbers of different parts never meet.
        rows["pack"] = packed(rows["length"].to_numpy(), target_bytes) + rows["part"] * 2**32
        rows["pack_bytes"] = rows.groupby("pack")["length"].transform("sum")
        return rows.drop(columns="part")

    def pack_groups(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pack_bytes", "pack"], ignore_index=True)
        rows["merged"] = -1 - packed(rows["pack_bytes"].to_numpy(), target_bytes)
        return rows[[*folder, "pack", "merged"]]

    packs = dealt.groupBy(*folder, "part").applyInPandas(pack_files, "path string, table_path string, folder string, length bigint, pack bigint, pack_bytes bigint")
    under_half = packs.where(F.col("pack_bytes") * 2 < target_bytes).select(*folder, "pack", "pack_bytes").distinct()
    merged = under_half.groupBy(*folder).applyInPandas(pack_groups, "table_path string, folder string, pack bigint, merged bigint")
    grouped = packs.join(merged, [*folder, "pack"], "left").withColumn("merge_group", F.coalesce("merged", "pack"))
    group = Window.partitionBy(*folder, "merge_group")
    return grouped.select(
        "path", *folder, "length", "merge_group", F.count("*").over(group).alias("group_files"), F.sum("length").over(group).alias("group_bytes")
    )
