"""Publishing a table that is replaced as a whole: its changes go to a topic, each exactly once.

A snapshot is stored before its changes are delivered, and counts as
published once they verified.  A call that died in between is finished
from the stored snapshot, whatever the table holds by then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from oncelog.operators.changes import table_changes
from oncelog.operators.placement import KEY
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable
from oncelog.sinks.storage import newest_number, read_text, write_text_once
from oncelog.streaming.sink import ExactlyOnceSink


class TablePublication:
    """The snapshots of one table under ``root``, and the topic that gets their changes.

    ``<root>/taken/<n>`` names the folder of the n-th snapshot and
    ``<root>/published/<n>`` marks it as published.  Older snapshots stay.
    """

    def __init__(self, spark: SparkSession, root: str, log: LogTable, topic: str, key: str, partitions: int):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.sink = ExactlyOnceSink(log, Ledger(spark, self.root), topic, KEY, partitions, exclude=(KEY,))

    def _newest(self, state: str) -> int:
        return newest_number(self.spark, f"{self.root}/{state}")

    def _snapshot(self, n: int) -> DataFrame:
        return self.spark.read.parquet(read_text(self.spark, f"{self.root}/taken/{n}"))

    def _take(self, table: DataFrame) -> int:
        folder, n = f"{self.root}/snapshots/{uuid.uuid4().hex}", self._newest("taken") + 1
        table.write.parquet(folder)
        if not write_text_once(self.spark, f"{self.root}/taken/{n}", folder):
            raise RuntimeError(f"snapshot {n} was taken concurrently")
        return n

    def _mark_published(self, n: int) -> None:
        write_text_once(self.spark, f"{self.root}/published/{n}", "")

    def _finish(self) -> None:
        """Deliver the changes of the newest snapshot, unless it is published."""
        taken, published = self._newest("taken"), self._newest("published")
        if taken == published:
            return
        new = self._snapshot(taken)
        old = self._snapshot(published) if published >= 0 else new.limit(0)
        self.sink(table_changes(old, new, self.key), taken)
        self._mark_published(taken)

    def start_from(self, table: DataFrame) -> None:
        """Take ``table`` as published already, for readers that have a copy of it."""
        if self._newest("taken") >= 0:
            raise ValueError("snapshots of this table were published before")
        self._mark_published(self._take(table))

    def publish(self, table: DataFrame) -> None:
        """Append a record for each row that differs from the snapshot published last."""
        self._finish()
        self._take(table)
        self._finish()
