"""Bringing a topic back in line with its source after another writer took offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.operators.placement import KEY, offsets_lookup
from oncelog.sinks.delivery import BatchResult, deliver_batch
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable, collect_offsets, end_offsets


def rows_lacking(encoded: DataFrame, records: DataFrame) -> DataFrame:
    """``_key, value`` rows whose value the records hold less often, as often as the counts differ."""
    held = records.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("held"))
    wanted = encoded.groupBy(KEY, "value").agg(F.count("*").alias("wanted"))
    lacking = F.col("wanted") - F.coalesce("held", F.lit(0))
    return (
        wanted.join(held, "value", "left")
        .where(lacking > 0)
        .select(KEY, "value", F.explode(F.sequence(F.lit(1), lacking)).alias("copy"))
        .drop("copy")
    )


def redeliver_missing(
    log: LogTable, ledger: Ledger, encoded: DataFrame, topic: str, topics: DataFrame, batch_id: int = 0
) -> BatchResult:
    """Append the source's rows that the topic lacks, as one batch after its end.

    Only records below the batch's stored starts count as held, so a repair
    that stopped part-way plans the same batch again.  Each new repair takes a new
    ``batch_id``.
    """
    starts, origin = ledger.pin(
        topic, batch_id, lambda: collect_offsets(end_offsets(log.records(topic), topics, topic), "end_offset")
    )
    before = log.records(topic).where(F.col("offset") < offsets_lookup(starts))
    return deliver_batch(rows_lacking(encoded, before), topic, batch_id, starts, log, origin)
