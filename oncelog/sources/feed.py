"""Feed sources: folders of source files and the rows they hold.

A source is one folder of files.  ``source_files`` lists each file (id, full
path, format, the time it became visible) and ``feed_rows`` holds the rows with
the id of the file they arrived in.  A source's rows are the feed rows of the
files under its folder, without the ``file_id`` bookkeeping column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_ID = "file_id"


def source_folder(path: Column | str) -> Column:
    """The folder of a file path: everything before its last ``/``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def normalize_folder(folder: str) -> str:
    """A folder path without trailing slashes, as :func:`source_folder` gives it."""
    return folder.rstrip("/")


def list_sources(source_files: DataFrame) -> DataFrame:
    """One row per source folder with its file count and arrival span."""
    return source_files.groupBy(source_folder("path").alias("source")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def default_source(source_files: DataFrame) -> str:
    """The first source folder in name order (a one-row result)."""
    row = list_sources(source_files).agg(F.min("source").alias("s")).first()
    if row is None or row["s"] is None:
        raise ValueError("no source files are listed")
    return row["s"]


def files_of(source_files: DataFrame, folder: str) -> DataFrame:
    """The listing rows of the files directly under ``folder``."""
    return source_files.where(source_folder("path") == F.lit(normalize_folder(folder)))


def source_rows(
    feed_rows: DataFrame, source_files: DataFrame, folder: str, keep_file_id: bool = False
) -> DataFrame:
    """Every row of every file of one source, repeats kept, values unchanged.

    A left-semi join on ``file_id``: the listing side is one row per file, so
    adaptive execution broadcasts it when small and shuffles otherwise; the
    feed side is never duplicated.
    """
    files = files_of(source_files, folder).select(FILE_ID)
    rows = feed_rows.join(files, FILE_ID, "left_semi")
    return rows if keep_file_id else rows.drop(FILE_ID)


def rate_limit_batches(files: DataFrame, k: int) -> DataFrame:
    """Micro-batches of at most ``k`` files in the order files became visible.

    Files are ranked from 0 by ``arrived_at``, then ``path``; batch
    ``floor(rank / k)``.  The window runs per source folder, whose listing is
    small next to its rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(source_folder("path")).orderBy("arrived_at", "path")
    ranked = files.withColumn("rank", (F.row_number().over(w) - 1).cast("bigint"))
    return ranked.withColumn("batch_id", F.floor(F.col("rank") / F.lit(k)).cast("bigint"))
