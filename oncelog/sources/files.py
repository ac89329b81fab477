"""Staging rows into a source folder that a running stream watches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_files(rows: DataFrame, folder: str, k: int = 2) -> None:
    """Add ``rows`` to ``folder`` as at most ``k`` new Parquet files.

    Earlier files are never touched.  Spark writes into a hidden temporary
    folder and moves finished files in at commit, and a file stream ignores
    hidden paths, so a reader never sees a half-written file.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows.repartition(k).write.mode("append").parquet(folder)
