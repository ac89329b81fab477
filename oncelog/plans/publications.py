"""Jobs that fill new topics of a log table from tables or from other topics.

The log table is ``log_dir``, by default a new folder under the session's
checkpoint root.  Repeating a job on the same folder appends only what its
topics lack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.operators.documents import nest_rows
from oncelog.operators.topic_copy import copy_plan
from oncelog.plans.context import delivery_topics
from oncelog.sinks.delivery import deliver_batch, deliver_prepared, prepare_plan
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import RECORD_COLUMNS, LogTable
from oncelog.sinks.storage import work_dir
from oncelog.sources.tables import Tables


def copy_topic_to_more_partitions(
    spark: SparkSession, tables_dir: str, topic: str | None = None, partitions: int = 16, log_dir: str | None = None
) -> DataFrame:
    """A topic (default: every delivery topic) copied to ``<topic>.v2``, which has more partitions.

    Returns the copied records with their old places.
    """
    t = Tables(spark, tables_dir)
    log = LogTable(spark, log_dir or work_dir(spark, "copies")).create()
    copies = []
    for name in [topic] if topic else delivery_topics(t.log_topics):
        target, starts = f"{name}.v2", dict.fromkeys(range(partitions), 0)
        plan = copy_plan(t.log_records.where(F.col("topic") == F.lit(name)), target, partitions)
        batch = prepare_plan(plan, target, 0, starts)
        try:
            deliver_prepared(batch, log)
        finally:
            batch.release()
        copies.append(plan.select(*RECORD_COLUMNS, "old_partition", "old_offset"))
    return reduce(DataFrame.unionByName, copies)


def publish_order_documents(
    spark: SparkSession, tables_dir: str, partitions: int = 8, log_dir: str | None = None
) -> DataFrame:
    """Every order with its lines as one document of the topic ``orders.documents``."""
    t = Tables(spark, tables_dir)
    root = log_dir or work_dir(spark, "documents")
    log, ledger, topic = LogTable(spark, f"{root}/log").create(), Ledger(spark, f"{root}/checkpoint"), "orders.documents"
    starts, origin = ledger.pin(topic, 0, lambda: dict.fromkeys(range(partitions), 0))
    documents = nest_rows(t.orders, t.lineitem, "o_orderkey", "l_orderkey", "l_linenumber", "lines")
    deliver_batch(documents, topic, 0, starts, log, origin, spread=True)
    return log.records(topic).select(*RECORD_COLUMNS)
