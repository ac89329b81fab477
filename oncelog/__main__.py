"""Run the delivery job from a JSON settings file.

    python -m oncelog settings.json

The file holds one job's settings under the same names as a settings table
row, plus where the log table lives and the partition count of each topic::

    {
      "name": "feed-to-records",
      "source_format": "parquet",
      "options": {"path": "s3a://bucket/feed/", "maxFilesPerTrigger": "200"},
      "explicit_infer_schema": true,
      "id_column": "record_id",
      "target_topic": "feed.records",
      "bootstrap_servers": "unused",
      "checkpoint_dir": "s3a://bucket/checkpoints/feed",
      "log_path": "s3a://bucket/log",
      "topics": {"feed.records": 64}
    }

The job runs until the input present at start is delivered, then prints a
one-line JSON summary: batches, and the topic's end offsets before and after.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import SparkSession

from oncelog.sinks.log_table import LogTable
from oncelog.sources.configs import IngestConfig
from oncelog.streaming.job import run_ingest

REQUIRED = ["source_format", "explicit_infer_schema", "id_column", "target_topic",
            "bootstrap_servers", "checkpoint_dir", "log_path", "topics"]


def config_from_settings(settings: dict) -> IngestConfig:
    missing = [k for k in REQUIRED if settings.get(k) in (None, "")]
    if missing:
        raise ValueError(f"settings miss {', '.join(missing)}")
    options = {str(k).strip().lower(): str(v).strip() for k, v in (settings.get("options") or {}).items()}
    return IngestConfig(
        config_id=int(settings.get("config_id", 0)),
        name=settings.get("name", "delivery"),
        source_format=str(settings["source_format"]).strip().lower(),
        options=options,
        explicit_infer_schema=bool(settings["explicit_infer_schema"]),
        id_column=settings["id_column"],
        target_topic=settings["target_topic"],
        bootstrap_servers=settings["bootstrap_servers"],
        checkpoint_dir=settings["checkpoint_dir"],
    )


def main(argv: list[str] | None = None) -> dict:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        raise SystemExit("usage: python -m oncelog settings.json")
    with open(args[0]) as fh:
        settings = json.load(fh)
    config = config_from_settings(settings)
    spark = SparkSession.builder.appName(config.name).getOrCreate()
    topics = spark.createDataFrame(
        [(t, int(n)) for t, n in settings["topics"].items()], "topic string, partitions int"
    )
    log = LogTable(spark, settings["log_path"]).create()
    run = run_ingest(spark, config, log, topics)
    summary = {
        "job": config.name,
        "topic": run.topic,
        "batches": [b.batch_id for b in run.batches],
        "ends_before": {str(p): o for p, o in sorted(run.ends_before.items())},
        "ends_after": {str(p): o for p, o in sorted(run.ends_after.items())},
    }
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
