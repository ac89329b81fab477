"""Offset documents: the stored start offsets of one topic for one batch.

A document is ``{"<topic>":{"<partition>":<next offset>,...}}`` (the shape
Spark's Kafka source takes as ``startingOffsets``) and lives at
``<checkpoint>/kafka-target-topic-<topic>-offsets/<batch id>``.  Member order
is not defined.  A document that is empty or cut short does not parse; a job
treats it as absent and captures the offsets again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncelog.functions.codec import is_json_object

OFFSET_DOC_SCHEMA = "map<string,map<string,bigint>>"


def batch_id_of(path: Column | str) -> Column:
    """The batch id: the integer after the last ``/`` of a document path."""
    path = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(path, r"/([0-9]+)/?$", 1)
    return F.when(digits != "", digits.cast("bigint"))


def topic_of_ledger_path(path: Column | str) -> Column:
    """The topic named by a path ``.../kafka-target-topic-<topic>-offsets/...``."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(path, r"kafka-target-topic-(.*)-offsets", 1)
    return F.when(name != "", name)


def _document_map(content: Column) -> Column:
    """The parsed document, or null unless it is a well-formed offset document of one topic."""
    parsed = F.from_json(content, OFFSET_DOC_SCHEMA, {"mode": "PERMISSIVE"})
    well_formed = (
        (F.size(parsed) == 1)
        & F.forall(F.map_values(parsed), lambda m: m.isNotNull() & (F.size(m) >= 1))
        & F.forall(
            F.map_values(parsed),
            lambda m: F.forall(F.map_keys(m), lambda k: k.rlike("^[0-9]+$"))
            & F.forall(F.map_values(m), lambda v: v.isNotNull()),
        )
    )
    return F.when(F.coalesce(is_json_object(content) & well_formed, F.lit(False)), parsed)


def parse_offset_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its path facts and the parsed offsets, if any.

    ``docs`` holds ``path``, ``content`` and ``modified_at`` (the columns of a
    ledger listing).  Adds ``batch_id``, ``path_topic``, ``offsets`` (a
    ``map<string,map<string,bigint>>`` or null) and ``parsable``.
    """
    offsets = _document_map(F.col("content"))
    return docs.select(
        "path",
        "content",
        "modified_at",
        batch_id_of("path").alias("batch_id"),
        topic_of_ledger_path("path").alias("path_topic"),
        offsets.alias("offsets"),
    ).withColumn("parsable", F.col("offsets").isNotNull() & F.col("batch_id").isNotNull())


def explode_offsets(parsed: DataFrame) -> DataFrame:
    """Rows of ``path, topic, batch_id, partition, start_offset, modified_at``.

    One row per parsable document, topic and partition it lists.
    """
    topics = parsed.where("parsable").select(
        "path", "batch_id", "modified_at", F.explode("offsets").alias("topic", "parts")
    )
    return topics.select(
        "path",
        "topic",
        "batch_id",
        F.explode("parts").alias("partition", "start_offset"),
        "modified_at",
    ).withColumn("partition", F.col("partition").cast("int"))


def offsets_document(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """Aggregate expression building ``{"topic":{"p":offset,...}}`` for one topic.

    Use inside ``groupBy(topic).agg(...)``; partitions are listed in ascending
    order and written as decimal strings.
    """
    topic = F.col(topic) if isinstance(topic, str) else topic
    partition = F.col(partition) if isinstance(partition, str) else partition
    offset = F.col(offset) if isinstance(offset, str) else offset
    entries = F.sort_array(F.collect_list(F.struct(partition.alias("p"), offset.alias("o"))))
    inner = F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["p"].cast("string"), e["o"]))
    )
    return F.to_json(F.create_map(F.first(topic), inner))
