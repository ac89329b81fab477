"""Totals per account, kept up to date from a topic read as a stream.

Each micro-batch adds only what it changes: a record's new amount, and its old
one with the sign turned, also when the record moved to another account or was
deleted.  Of a record's changes the latest counts, so replayed, repeated and
outdated ones add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncelog.operators.replica import current_state, latest_changes, topic_changes
from oncelog.sinks.log_table import LogTable

CHANGES = "record_id long, created_at timestamp, value string, batch long"
TOTALS = "account_id long, records long, amounts long, amount decimal(38,2), batch long"


def _contributions(changes: DataFrame, sign: int) -> DataFrame:
    """What the records' latest changes add to their accounts, or take away."""
    own = lambda column: (column * F.lit(sign)).alias
    present = F.col("amount").isNotNull().cast("long")
    return current_state(changes).select(
        "account_id", F.lit(sign).cast("long").alias("records"), own(present)("amounts"), own(F.col("amount"))("amount")
    )


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("records", "amounts", "amount")]


def follow_totals(log: LogTable, topic: str, totals_dir: str) -> DataFrame:
    """``account_id, records, amount`` after what the topic gained since the last call with this ``totals_dir``.

    Accounts without records are left out; ``amount`` is null where no record
    has one.  Records without an account form a group.  A batch writes folders
    named by its number and looks only at earlier ones, so a repeated batch
    replaces its own rows.
    """
    spark = log.spark

    def add(batch: DataFrame, batch_id: int) -> None:
        new = latest_changes(batch).persist()
        kept = spark.read.schema(CHANGES).parquet(f"{totals_dir}/changes") if batch_id else spark.createDataFrame([], CHANGES)
        old = kept.where(F.col("batch") < batch_id).drop("batch").join(new.select("record_id"), "record_id", "left_semi")
        delta = _contributions(old.union(new), 1).union(_contributions(old, -1)).groupBy("account_id").agg(*_sums())
        delta.write.mode("overwrite").parquet(f"{totals_dir}/totals/batch={batch_id}")
        new.write.mode("overwrite").parquet(f"{totals_dir}/changes/batch={batch_id}")
        new.unpersist()

    query = topic_changes(log, topic).writeStream.foreachBatch(add).option("checkpointLocation", f"{totals_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    totals = spark.read.schema(TOTALS).parquet(f"{totals_dir}/totals").groupBy("account_id").agg(*_sums())
    amount = F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,2)").alias("amount")
    return totals.where("records > 0").select("account_id", "records", amount)
