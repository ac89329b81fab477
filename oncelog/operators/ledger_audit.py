"""Analyses of stored offset documents (a ledger listing: ``path, content, modified_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncelog.functions.offset_docs import explode_offsets, offsets_document, parse_offset_documents


def offsets_from_json(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: one row per parsable document and partition, and the
    documents that do not parse (empty, cut short or of another shape)."""
    parsed = parse_offset_documents(docs)
    rows = explode_offsets(parsed).select("path", "topic", "batch_id", "partition", "start_offset")
    rejected = parsed.where(~F.col("parsable")).select("path", "content", "modified_at")
    return rows, rejected


def offsets_to_json(ends: DataFrame) -> DataFrame:
    """One document per topic from its end offsets (``topic, partition, end_offset``)."""
    return ends.groupBy("topic").agg(offsets_document("topic", "partition", "end_offset").alias("offsets_json"))


def _next_batch(entries: DataFrame) -> DataFrame:
    """Adds the topic's next higher parsable batch id to each batch id."""
    batches = entries.select("topic", "batch_id", "modified_at").distinct()
    w = Window.partitionBy("topic").orderBy("batch_id")
    return batches.withColumn("next_batch", F.lead("batch_id").over(w)).withColumn(
        "next_modified_at", F.lead("modified_at").over(w)
    )


def ledger_history(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """Per topic, batch and partition: its start and how many records followed it.

    ``next_start`` is the partition's start in the topic's next parsable
    batch, or its current end offset after the last one.  Windows run per
    topic over one row per batch, a tiny fraction of the data.
    """
    entries = explode_offsets(parse_offset_documents(docs))
    nexts = _next_batch(entries).select("topic", "batch_id", "next_batch")
    following = entries.select(
        "topic", F.col("batch_id").alias("next_batch"), "partition", F.col("start_offset").alias("_next_start")
    )
    joined = (
        entries.join(nexts, ["topic", "batch_id"])
        .join(following, ["topic", "next_batch", "partition"], "left")
        .join(ends.select("topic", "partition", F.col("end_offset").alias("_end")), ["topic", "partition"], "left")
    )
    next_start = F.when(F.col("next_batch").isNull(), F.col("_end")).otherwise(
        F.coalesce("_next_start", "_end")
    )
    return joined.select(
        "topic", "batch_id", "partition", "start_offset",
        next_start.alias("next_start"),
        (next_start - F.col("start_offset")).alias("records"),
    )


def ledger_validation(docs: DataFrame, topics: DataFrame) -> DataFrame:
    """Status of every document: ``empty``, ``unparsable``, ``wrong_topic``, ``backwards`` or ``ok``."""
    parsed = parse_offset_documents(docs)
    blank = F.regexp_replace(F.coalesce("content", F.lit("")), r"\s", "") == ""
    topic_keys = F.map_keys("offsets")
    single = F.when(F.size(topic_keys) == 1, topic_keys[0])
    inner = F.when(F.col("parsable"), F.element_at("offsets", single))
    base = parsed.select(
        "path",
        F.col("path_topic").alias("topic"),
        "batch_id",
        "parsable",
        blank.alias("_blank"),
        single.alias("_doc_topic"),
        inner.alias("_parts"),
    )
    # A document goes backwards when a partition's offset is below the one in
    # the topic's previous parsable batch.
    mine = explode_offsets(parsed).join(
        parsed.select("path", F.col("path_topic").alias("_pt")), "path"
    ).where(F.col("topic") == F.col("_pt"))
    batches = mine.select("_pt", "batch_id").distinct()
    prev = batches.withColumn("prev_batch", F.lag("batch_id").over(Window.partitionBy("_pt").orderBy("batch_id")))
    before = mine.select(F.col("_pt"), F.col("batch_id").alias("prev_batch"), "partition", F.col("start_offset").alias("_prev"))
    back = (
        mine.join(prev, ["_pt", "batch_id"])
        .join(before, ["_pt", "prev_batch", "partition"])
        .where(F.col("start_offset") < F.col("_prev"))
        .select("path")
        .distinct()
        .withColumn("_back", F.lit(True))
    )
    n = topics.select(F.col("topic"), F.col("partitions").alias("_n"))
    out = base.join(back, "path", "left").join(n, "topic", "left")
    status = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("parsable") | F.col("_doc_topic").isNull(), F.lit("unparsable"))
        .when(~F.col("_doc_topic").eqNullSafe(F.col("topic")), F.lit("wrong_topic"))
        .when(F.coalesce("_back", F.lit(False)), F.lit("backwards"))
        .otherwise(F.lit("ok"))
    )
    parts = F.when(F.col("parsable") & F.col("_parts").isNotNull(), F.size("_parts"))
    return out.select(
        "path", "topic", "batch_id", status.alias("status"),
        parts.cast("int").alias("partitions"),
        (parts < F.col("_n")).alias("fewer_than_topic"),
    )


def partition_count_check(docs: DataFrame, topics: DataFrame) -> DataFrame:
    """Topics whose partition count differs from what their latest stored batch used."""
    entries = explode_offsets(parse_offset_documents(docs))
    per_batch = entries.groupBy("topic", "batch_id").agg(F.count(F.lit(1)).alias("_parts"))
    latest = per_batch.groupBy("topic").agg(F.max(F.struct("batch_id", "_parts")).alias("_l"))
    t = topics.select("topic", "partitions")
    first_current = (
        per_batch.join(t, "topic")
        .where(F.col("_parts") == F.col("partitions"))
        .groupBy("topic")
        .agg(F.min("batch_id").alias("first_batch_with_current"))
    )
    out = t.join(latest, "topic", "left").join(first_current, "topic", "left")
    lp = F.col("_l._parts").cast("int")
    return out.select(
        "topic", "partitions", lp.alias("ledger_partitions"),
        (F.col("partitions") != lp).alias("changed"),
        "first_batch_with_current",
    )


def batch_throughput(history: DataFrame, docs: DataFrame) -> DataFrame:
    """Per topic and batch: records delivered and rate until the next parsable batch."""
    entries = explode_offsets(parse_offset_documents(docs))
    timing = _next_batch(entries)
    per_batch = history.groupBy("topic", "batch_id").agg(F.sum("records").alias("records"))
    seconds = (F.unix_timestamp("next_modified_at") - F.unix_timestamp("modified_at")).cast("bigint")
    out = per_batch.join(timing, ["topic", "batch_id"]).select(
        "topic", "batch_id", F.col("records").cast("bigint"), seconds.alias("seconds")
    )
    return out.withColumn(
        "rows_per_second",
        F.when(F.col("seconds").isNotNull() & (F.col("seconds") != 0), F.col("records") / F.col("seconds")),
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Per topic (named by path), the highest batch id and whether that document parses."""
    parsed = parse_offset_documents(docs)
    return parsed.groupBy(F.col("path_topic").alias("topic")).agg(
        F.max(F.struct("batch_id", "parsable")).alias("_l")
    ).select("topic", F.col("_l.batch_id").alias("batch_id"), F.col("_l.parsable").alias("parsable"))
