"""Exactly-once delivery of Spark tables and streams into a partitioned append-only log.

Every row of a batch gets a target partition (a hash of its key), a place in a
fixed order inside that partition, and therefore an offset that can be computed
before anything is written.  A retried batch recomputes the same offsets,
compares them with what the log already holds and appends only the missing
suffix, so each row lands exactly once.

Subpackages:

* ``functions`` - column-level building blocks: key routing, the JSON record
  codec and the offset-document format.
* ``sources`` - feed sources, their files, streaming readers and job settings.
* ``sinks`` - the Parquet log table, the ledger of pinned start offsets and an
  optional Kafka topic writer.
* ``operators`` - DataFrame transformations: planning, skipping, verifying,
  reconciling, log checks and profiles.
* ``streaming`` - the exactly-once ``foreachBatch`` sink and the job runner.
* ``plans`` - complete jobs over a folder of tables, each ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
