"""Planning a copy of a topic into one with another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.functions.codec import JSON_READ_OPTIONS, is_json_object
from oncelog.functions.routing import partition_of
from oncelog.operators.placement import align_partitions, with_positions


def copy_plan(records: DataFrame, topic: str, n: int) -> DataFrame:
    """Every record of one topic at its place in the new, empty ``topic`` of ``n`` partitions.

    All records of a ``record_id`` share a partition, oldest first.  Records
    without one (foreign or null values) go where a null key goes.  The order,
    by timestamp and then old place, is total, so a repeated copy plans the same.
    """
    record_id = F.from_json("value", "record_id bigint", JSON_READ_OPTIONS)["record_id"]
    key = F.when(is_json_object("value"), record_id)
    routed = records.select(
        F.lit(topic).alias("topic"),
        partition_of(key, n).alias("partition"),
        "key",
        "value",
        "timestamp",
        F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"),
    )
    placed = with_positions(align_partitions(routed, n), F.col("timestamp"), F.col("old_partition"), F.col("old_offset"))
    return placed.withColumn("offset", F.col("position"))
