"""Choosing and checking a delivery job for a source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from oncelog.sources.configs import (
    IngestConfig,
    configs_for_source,
    load_configs,
    validate_ingest_configs,
)

log = logging.getLogger(__name__)


def known_topics(topics: DataFrame) -> set[str]:
    """Names of the target topics (one row per topic)."""
    return {r["topic"] for r in topics.select("topic").collect()}


def resolve_config(
    configs: DataFrame, topics: DataFrame, folder: str, rank: int | None = None
) -> IngestConfig:
    """The job to run for a source folder.

    By default the smallest ``config_id`` among the folder's jobs whose
    settings validate; with ``rank`` the folder's ``rank``-th job in id order
    (0-based), whose key, topic and source settings must be usable even if
    it leaves optional checks unset.
    """
    checked = {r["config_id"]: r for r in validate_ingest_configs(configs, topics).collect()}
    candidates = configs_for_source(load_configs(configs), folder)
    if rank is not None:
        if rank >= len(candidates):
            raise ValueError(f"source {folder} has only {len(candidates)} jobs")
        chosen = candidates[rank]
        if not chosen.target_topic or chosen.target_topic not in known_topics(topics):
            raise ValueError(f"job {chosen.config_id} names no known topic")
        if not chosen.id_column or not chosen.id_column.strip():
            raise ValueError(f"job {chosen.config_id} names no key column")
        return chosen
    for c in candidates:
        if checked[c.config_id]["valid"]:
            return c
    raise ValueError(f"source {folder} has no job whose settings are all set")


def unconfigured_sources(sources: DataFrame, configs: DataFrame, topics: DataFrame) -> list[str]:
    """Source folders without a usable job; reported, then skipped."""
    missing = []
    for r in sources.select("source").orderBy("source").collect():
        try:
            resolve_config(configs, topics, r["source"])
        except ValueError as e:
            log.warning("skipping source %s: %s", r["source"], e)
            missing.append(r["source"])
    return missing
