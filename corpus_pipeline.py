"""Prepares a document collection for language model training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written and read back before the next one.  ``docs`` has the columns of
``documents``; all stages but the last keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from oncelog.llm.tables import store
from oncelog.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are in no known language."""
    return language_id.keep_identified(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that many documents of the same source have."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, and the text that they decode to."""
    encoded = byte_bpe.round_trip(docs, byte_bpe.ranks_file())
    return encoded.select("doc_id", "source", "lang", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
