"""How long source rows take to reach a topic, watched as two streams.

Both streams are joined on the record's value within the time that a row may
take.  Neither has to keep pace with the other: a row waits in Spark's state
store for its record, and a record for its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Batches' folders hold the rows seen, by file, and the rows that arrived.
SEEN = "file_id long, rows long"
ARRIVED = "file_id long, row_id string, delay long"


def arrivals(rows: DataFrame, records: DataFrame, limit: str, lateness: str | None = None) -> DataFrame:
    """``file_id, row_id, delay`` for each row and record of the same value, at most ``limit`` apart.

    ``rows`` has ``file_id, row_id, arrived_at, value`` and ``records`` has
    ``value, appended_at``.  ``delay`` is in microseconds.  With ``lateness``,
    rows and records that come later than that behind the newest of their
    stream are dropped, which bounds the state.
    """
    # Values are long; their digests keep the state small.
    rows = rows.select("file_id", "row_id", "arrived_at", F.sha2("value", 256).alias("digest"))
    records = records.select(F.sha2("value", 256).alias("record_digest"), "appended_at")
    if lateness is not None:
        rows, records = rows.withWatermark("arrived_at", lateness), records.withWatermark("appended_at", lateness)
    in_time = F.expr(f"appended_at >= arrived_at and appended_at <= arrived_at + interval {limit}")
    delay = F.unix_micros("appended_at") - F.unix_micros("arrived_at")
    joined = rows.join(records, (F.col("digest") == F.col("record_digest")) & in_time)
    return joined.select("file_id", F.col("row_id").cast("string").alias("row_id"), delay.alias("delay"))


def watch_delays(
    files: DataFrame, rows: DataFrame, records: DataFrame, out_dir: str, limit: str = "12 hours", lateness: str | None = None
) -> DataFrame:
    """``file_id, rows, in_time, overdue, longest_delay`` for each of ``files``, after both streams' new input.

    A row's delay is the time to the earliest record of its value.
    ``longest_delay`` is in seconds, null for a file without a row in time.
    Call it again with the same ``out_dir`` to go on with what came since.
    """
    spark = rows.sparkSession

    def follow(stream: DataFrame, name: str, by_file: bool) -> None:
        def write(batch: DataFrame, batch_id: int) -> None:
            found = batch.groupBy("file_id").agg(F.count("*").alias("rows")) if by_file else batch
            found.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

        query = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/{name}-checkpoint")
        query.trigger(availableNow=True).start().awaitTermination()

    follow(rows.select("file_id"), "seen", True)
    follow(arrivals(rows, records, limit, lateness), "arrived", False)
    seen = spark.read.schema(SEEN).parquet(f"{out_dir}/seen").groupBy("file_id").agg(F.sum("rows").alias("rows"))
    arrived = spark.read.schema(ARRIVED).parquet(f"{out_dir}/arrived")
    first = arrived.groupBy("file_id", "row_id").agg(F.min("delay").alias("delay"))
    in_time = first.groupBy("file_id").agg(F.count("*").alias("in_time"), F.max("delay").alias("longest"))
    found = files.select("file_id").join(seen, "file_id", "left").join(in_time, "file_id", "left")
    total, arrived_rows = F.coalesce("rows", F.lit(0)), F.coalesce("in_time", F.lit(0))
    return found.select(
        "file_id",
        total.alias("rows"),
        arrived_rows.alias("in_time"),
        (total - arrived_rows).alias("overdue"),
        F.floor(F.col("longest") / 1_000_000).alias("longest_delay"),
    )
