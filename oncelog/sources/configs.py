"""Delivery job settings.

A job is configured by a source (a Spark format and reader options), a target
topic and its brokers, a checkpoint directory and the key column.  None of the
settings has a default.  Option names match regardless of case and values are
trimmed, as Spark's own option maps do; ``maxFilesPerTrigger`` bounds how many
files one micro-batch takes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_SETTINGS = [
    "source_format",
    "explicit_infer_schema",
    "id_column",
    "target_topic",
    "bootstrap_servers",
    "checkpoint_dir",
]


def _blank(c: str):
    col = F.col(c)
    if c == "explicit_infer_schema":
        return col.isNull()
    return col.isNull() | (F.trim(col.cast("string")) == "")


def option_map(options: str = "options"):
    """Reader options as a map with lower-cased names and trimmed values.

    A name given twice keeps its last value, as a reader's option map does.
    """
    entries = F.transform(
        F.col(options),
        lambda o: F.struct(F.lower(F.trim(o["name"])).alias("k"), F.trim(o["value"]).alias("v")),
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries) + 1), lambda later: later["k"] == e["k"]
        ),
    )
    return F.map_from_entries(last)


def validate_ingest_configs(configs: DataFrame, topics: DataFrame) -> DataFrame:
    """Check each job setting, normalize it and flag targets shared by jobs.

    ``missing`` lists, in order, required settings that are null or blank, and
    ``target_topic`` also when no such topic exists.  ``shared_topic`` is true
    when another valid job writes to the same topic, which would make two
    writers race for the same offsets.
    """
    known = topics.select(F.col("topic").alias("_known_topic")).distinct()
    with_topic = configs.join(known, configs["target_topic"] == known["_known_topic"], "left")
    flags = [
        F.when(
            _blank(c) | (F.col("_known_topic").isNull() if c == "target_topic" else F.lit(False)),
            F.lit(c),
        )
        for c in REQUIRED_SETTINGS
    ]
    opts = option_map()
    checked = with_topic.select(
        "config_id",
        "target_topic",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("missing"),
        F.lower(F.trim("source_format")).alias("source_format"),
        F.element_at(opts, F.lit("maxfilespertrigger")).alias("_mfpt"),
    ).withColumn("valid", F.size("missing") == 0)
    w = Window.partitionBy("target_topic")
    valid_users = F.sum(F.col("valid").cast("int")).over(w)
    return checked.select(
        "config_id",
        "valid",
        "missing",
        "source_format",
        F.expr("try_cast(_mfpt AS int)").alias("max_files_per_trigger"),
        ((valid_users - F.col("valid").cast("int")) > 0).alias("shared_topic"),
    )


@dataclass(frozen=True)
class IngestConfig:
    """One delivery job's settings, normalized."""

    config_id: int
    name: str
    source_format: str
    options: dict[str, str] = field(default_factory=dict)
    explicit_infer_schema: bool | None = None
    id_column: str | None = None
    target_topic: str | None = None
    bootstrap_servers: str | None = None
    checkpoint_dir: str | None = None

    @property
    def path(self) -> str | None:
        return self.options.get("path")

    @property
    def max_files_per_trigger(self) -> int | None:
        v = self.options.get("maxfilespertrigger")
        return int(v) if v not in (None, "") else None

    def reader_options(self) -> dict[str, str]:
        """Options for ``DataStreamReader.options`` / ``DataFrameReader.options``."""
        names = {
            "maxfilespertrigger": "maxFilesPerTrigger",
            "pathglobfilter": "pathGlobFilter",
            "maxfileage": "maxFileAge",
            "latestfirst": "latestFirst",
        }
        return {names.get(k, k): v for k, v in self.options.items() if k != "path"}

    def key_column(self, columns: list[str]) -> str:
        """The source column the key setting names (case and padding ignored)."""
        if self.id_column is None or not self.id_column.strip():
            raise ValueError(f"config {self.config_id} has no id_column")
        wanted = self.id_column.strip().lower()
        for c in columns:
            if c.lower() == wanted:
                return c
        raise ValueError(f"config {self.config_id}: no column {self.id_column!r} in {columns}")

    def with_locations(self, path: str | None = None, checkpoint_dir: str | None = None) -> IngestConfig:
        """The same job pointed at other source and checkpoint locations."""
        opts = dict(self.options)
        if path is not None:
            opts["path"] = path
        return replace(
            self,
            options=opts,
            checkpoint_dir=checkpoint_dir if checkpoint_dir is not None else self.checkpoint_dir,
        )

    def is_complete(self) -> bool:
        values = [
            self.source_format,
            self.explicit_infer_schema,
            self.id_column,
            self.target_topic,
            self.bootstrap_servers,
            self.checkpoint_dir,
        ]
        return all(v is not None and (not isinstance(v, str) or v.strip()) for v in values)


def load_configs(configs: DataFrame) -> list[IngestConfig]:
    """Job settings as objects, in ``config_id`` order.

    Settings are a handful of rows per source, so they are collected.
    """
    rows = configs.select("*", option_map().alias("_opts")).orderBy("config_id").collect()
    out = []
    for r in rows:
        out.append(
            IngestConfig(
                config_id=r["config_id"],
                name=r["name"],
                source_format=(r["source_format"] or "").strip().lower(),
                options=dict(r["_opts"] or {}),
                explicit_infer_schema=r["explicit_infer_schema"],
                id_column=r["id_column"],
                target_topic=r["target_topic"],
                bootstrap_servers=r["bootstrap_servers"],
                checkpoint_dir=r["checkpoint_dir"],
            )
        )
    return out


def configs_for_source(configs: list[IngestConfig], folder: str) -> list[IngestConfig]:
    """The jobs whose ``path`` option is ``folder`` (trailing slashes ignored)."""
    want = folder.rstrip("/")
    return [c for c in configs if c.path is not None and c.path.rstrip("/") == want]


def default_config(configs: list[IngestConfig], folder: str, known_topics: set[str]) -> IngestConfig | None:
    """The smallest-id job for ``folder`` whose settings are all set and valid."""
    for c in configs_for_source(configs, folder):
        if c.is_complete() and c.target_topic in known_topics:
            return c
    return None
