"""Keyed stream dedup: each key is delivered only the first time it appears.

Spark's ``dropDuplicates`` keeps whichever row of a new key it meets first in
a micro-batch, which differs between replays.  Here a ``foreachBatch`` target
keeps the row with the smallest encoded value, and the table it writes is
also the record of the keys delivered so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncelog.operators.keys import dedup_by_key
from oncelog.sinks.storage import count_entries, has_files, make_dirs, read_text, write_text_once

BATCH, ATTEMPT = "_batch", "_attempt"
#: How many equally large tables of delivered keys are merged into one.
MERGED = 10


class FirstDeliveryTable:
    """``foreachBatch`` target that keeps each non-null key only at its first batch.

    Every attempt at a batch writes its own folder under ``<root>/rows``; the
    attempt counts once ``<root>/commits/<batch>`` names it, so a crash leaves
    rows that no reader sees and a replayed batch adds nothing.  Rows with a null
    key are all kept.

    Each batch reads the keys delivered before from a few tables: those of the last
    batches, and merged ones of 10, 100, ... batches.  So every key is written
    again only as often as the number of batches has digits.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, exclude: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.key, self.exclude = spark, root.rstrip("/"), schema, key, exclude
        make_dirs(spark, f"{self.root}/commits")
        # Tables that hold the keys of so many batches each, in order.
        self.delivered: list[tuple[int, str]] = []

    def rows(self) -> DataFrame:
        """The rows of all committed batches."""
        if not has_files(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], self.schema)
        commits = self.spark.read.text(f"{self.root}/commits").select(F.col("value").alias(ATTEMPT))
        written = StructType([*self.schema.fields]).add(BATCH, "long").add(ATTEMPT, "string")
        rows = self.spark.read.schema(written).parquet(f"{self.root}/rows")
        return rows.join(commits, ATTEMPT, "left_semi").select(*self.schema.names)

    def _merge(self, rows: DataFrame, batches: int) -> tuple[int, str]:
        """Write the keys of so many batches to one table."""
        path = f"{self.root}/keys/{uuid.uuid4().hex}"
        rows.select(self.key).where(F.col(self.key).isNotNull()).write.parquet(path)
        return batches, path

    def _keys(self, tables: list[tuple[int, str]]) -> DataFrame:
        schema = StructType([self.schema[self.key]])
        if not tables:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[path for _, path in tables])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commit = f"{self.root}/commits/{batch_id}"
        if read_text(self.spark, commit) is not None:
            return
        committed = count_entries(self.spark, f"{self.root}/commits")
        if committed != sum(batches for batches, _ in self.delivered):
            # An earlier run or another writer committed the others.
            self.delivered = [self._merge(self.rows(), committed)]
        attempt = uuid.uuid4().hex
        fresh = dedup_by_key(batch, self.key, self.exclude).join(self._keys(self.delivered), self.key, "left_anti")
        path = f"{self.root}/rows/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        fresh.select(*self.schema.names).write.parquet(path)
        write_text_once(self.spark, commit, attempt)
        self.delivered.append((1, path))
        while len(last := self.delivered[-MERGED:]) == MERGED and last[0][0] == last[-1][0]:
            self.delivered[-MERGED:] = [self._merge(self._keys(last), MERGED * last[0][0])]


def dedup_to_table(
    stream: DataFrame, key: str, root: str, checkpoint: str, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Drain the stream into a :class:`FirstDeliveryTable` under ``root`` and read it."""
    table = FirstDeliveryTable(stream.sparkSession, root, stream.schema, key, exclude)
    query = (
        stream.writeStream.foreachBatch(table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.rows()
