"""The ledger: start offsets pinned per topic and micro-batch.

Before a batch writes anything, the target's end offsets are captured and
stored as an offset document under the job's checkpoint:
``<checkpoint>/kafka-target-topic-<topic>-offsets/<batch id>``.  Every retry
of that batch reads the same document back, so it computes the same offsets.

A document is written to a temporary file and renamed into place, as Spark's
own checkpoint logs are, and counts only when its content parses: a document
cut short by a crash is captured again, which is safe because nothing of
that batch was written yet.  A complete document is never overwritten.
Documents are kept as history: they are one short line per batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.functions.offset_docs import explode_offsets, parse_offset_documents
from oncelog.sinks.storage import path_exists, read_text, write_text_once

LEDGER_LISTING = "path string, content string, modified_at timestamp"


def document_json(topic: str, offsets: dict[int, int]) -> str:
    """``{"topic":{"0":12,"1":7}}`` with partitions in ascending order."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}}, separators=(",", ":"))


def parse_document(content: str | None, topic: str) -> dict[int, int] | None:
    """The offsets a stored document lists for ``topic``, or ``None``.

    Parsed with the same rules as :func:`parse_offset_documents`, on the
    driver: the document is one short line.
    """
    if content is None or not content.strip():
        return None
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    if not isinstance(doc, dict) or len(doc) != 1 or not isinstance(doc.get(topic), dict) or not doc[topic]:
        return None
    out = {}
    for p, o in doc[topic].items():
        if not str(p).isdigit() or not isinstance(o, int) or isinstance(o, bool):
            return None
        out[int(p)] = o
    return out


class Ledger:
    """Pinned start offsets under one checkpoint directory."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.spark = spark
        self.root = checkpoint_dir.rstrip("/")

    def document_path(self, topic: str, batch_id: int) -> str:
        return f"{self.root}/kafka-target-topic-{topic}-offsets/{int(batch_id)}"

    def documents(self) -> DataFrame:
        """Every stored document as ``path, content, modified_at``.

        Reads one file per batch (``.../kafka-target-topic-<topic>-offsets/<batch id>``)
        and also a directory per batch holding Spark-written part files, as
        other writers of this format may leave them.  ``path`` ends with the
        batch id either way, as in an offset-file listing.
        """
        pattern = f"{self.root}/kafka-target-topic-*-offsets/*"
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], LEDGER_LISTING)
        try:
            raw = self.spark.read.text(pattern, wholetext=True)
        except Exception as e:  # no document written yet
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], LEDGER_LISTING)
            raise
        return raw.select(
            F.regexp_replace(F.col("_metadata.file_path"), r"/part-[^/]*$", "").alias("path"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )

    def _candidates(self, topic: str, batch_id: int):
        """The document path of a batch, then the paths of its recaptures."""
        base = self.document_path(topic, batch_id)
        yield base
        i = 1
        while True:
            yield f"{base}.{i}"
            i += 1

    def read(self, topic: str, batch_id: int) -> dict[int, int] | None:
        """The stored starts of one batch, or ``None`` if none are complete.

        A document cut short by a crash is left where it is; its batch's
        recaptured starts live beside it as ``<batch id>.1``, ``.2``, ...  The
        first complete one counts.
        """
        for path in self._candidates(topic, batch_id):
            content = read_text(self.spark, path)
            if content is None:
                return None
            got = parse_document(content, topic)
            if got is not None:
                return got

    def store(self, topic: str, batch_id: int, offsets: dict[int, int]) -> None:
        """Write one batch's document; refuses to replace a complete one.

        Incomplete documents are kept; the new one takes the next free name.
        """
        if self.read(topic, batch_id) is not None:
            raise RuntimeError(f"starts of batch {batch_id} for {topic} are already stored")
        for path in self._candidates(topic, batch_id):
            if read_text(self.spark, path) is None:
                if write_text_once(self.spark, path, document_json(topic, offsets)):
                    return
                raise RuntimeError(f"starts of batch {batch_id} for {topic} were stored concurrently")

    def pin(
        self, topic: str, batch_id: int, capture: Callable[[], dict[int, int]]
    ) -> tuple[dict[int, int], str]:
        """The batch's starts and whether they were ``stored`` or ``captured``.

        On the first attempt the target's end offsets are captured, stored,
        and read back; every later attempt reads the stored document.
        """
        stored = self.read(topic, batch_id)
        if stored is not None:
            return stored, "stored"
        self.store(topic, batch_id, capture())
        again = self.read(topic, batch_id)
        if again is None:
            raise RuntimeError(f"starts of batch {batch_id} for {topic} could not be stored")
        return again, "captured"

    def _position_path(self, topic: str, batch_id: int) -> str:
        return f"{self.root}/batch-ends/{topic}/{int(batch_id)}"

    def store_position(self, topic: str, batch_id: int, segments: int, ends: dict[int, int]) -> None:
        """Keep where a finished batch left its topic: the topic's appends so far and its end offsets."""
        document = json.dumps({"segments": segments, "ends": document_json(topic, ends)})
        write_text_once(self.spark, self._position_path(topic, batch_id), document)

    def position(self, topic: str, batch_id: int) -> tuple[int, dict[int, int]] | None:
        """What :meth:`store_position` kept for the batch, if anything."""
        content = read_text(self.spark, self._position_path(topic, batch_id))
        if content is None:
            return None
        stored = json.loads(content)
        return stored["segments"], parse_document(stored["ends"], topic) or {}

    def schema_path(self, topic: str, batch_id: int) -> str:
        return f"{self.root}/batch-schemas/{topic}/{int(batch_id)}"

    def pin_schema(self, topic: str, batch_id: int, schema_json: str) -> str:
        """The source schema a batch was first planned with; stores it the first time.

        A retry compares its own schema with this one: records encoded from
        a different schema would not match the ones already written.
        """
        path = self.schema_path(topic, batch_id)
        stored = read_text(self.spark, path)
        if stored is None:
            write_text_once(self.spark, path, schema_json)
            stored = read_text(self.spark, path)
        return stored

    def latest(self, topic: str) -> tuple[int, dict[int, int]] | None:
        """The highest batch id with complete starts for ``topic``, and those starts."""
        rows = explode_offsets(parse_offset_documents(self.documents())).where(
            F.col("topic") == F.lit(topic)
        )
        top = rows.agg(F.max("batch_id").alias("b")).first()
        if top is None or top["b"] is None:
            return None
        b = top["b"]
        got = {r["partition"]: r["start_offset"] for r in rows.where(F.col("batch_id") == b).collect()}
        return b, got
