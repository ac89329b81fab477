"""Work tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncelog.sinks.storage import work_dir


def store(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write rows to a new table under the shared checkpoint folder and read it.

    Later jobs start from the files, also after executors were lost.
    """
    path = f"{work_dir(rows.sparkSession, name)}/table"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
