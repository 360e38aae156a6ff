"""Ingestion job settings, loaded from a TOML file and keyword arguments."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, field, fields
from typing import Any, Self

from pyspark.sql import SparkSession

from millrace.arguments import require_one_of
from millrace.files import FileSystem

KEEP_RULES = ("first", "latest")
SCOPES = ("table", "batch")


@dataclass(frozen=True)
class IngestSettings:
    """Source, deduplication and sink settings for an ingestion job.

    Attributes:
        log: ``kafka://host:port`` or the path to a Parquet archive of the log.
        topic: The topic to read.
        table: The target path, or the database table name if ``database_url`` is set.
        job_folder: The job's checkpoint folder. Defaults to ``job`` inside a Parquet target.
        feed: The feed type used to parse messages: ``events``, ``user_events`` or ``api_events``.
        key: The deduplication key columns. Defaults to the feed's key.
        columns: The non-key columns to store. Defaults to the feed's columns.
        keep: Whether to keep the ``first`` or the ``latest`` message for each key.
        scope: Whether to deduplicate across the whole ``table`` or only within each micro-``batch``.
        remember: The minimum retention of deduplication state, such as ``2 days``, for jobs keyed on the payload. By
            default the state never expires and grows by one fingerprint per row.
        start: The starting offsets for a new job: ``latest``, ``earliest`` or an ISO timestamp.
        rewind: Whether to ignore the checkpoint and reprocess from the earliest offsets.
        max_per_batch: The maximum number of messages (Kafka) or files (archive) per micro-batch.
        time_unit: The unit of ``/Date(n)/`` timestamps: ``seconds`` or ``milliseconds``.
        log_options: Additional options for the Kafka source.
        database_url: The JDBC URL of the target database.
        database_properties: The JDBC connection properties.
        column_types: The SQL column types to use if the job creates the database table.
        rows_per_insert: The JDBC insert batch size.
    """

    log: str
    topic: str
    table: str
    job_folder: str | None = None
    feed: str = "events"
    key: Sequence[str] = ()
    columns: Sequence[str] = ()
    keep: str = "first"
    scope: str = "table"
    remember: str | None = None
    start: str = "latest"
    rewind: bool = False
    max_per_batch: int | None = None
    time_unit: str = "seconds"
    log_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    database_url: str | None = field(default=None, repr=False)
    database_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_types: Mapping[str, str] = field(default_factory=dict)
    rows_per_insert: int = 50

    def __post_init__(self) -> None:
        require_one_of(KEEP_RULES, keep=self.keep)
        require_one_of(SCOPES, scope=self.scope)
        if self.database_url and not self.job_folder:
            raise ValueError(
                "a job that writes to a database needs a job_folder for its position"
            )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        settings_file: str | None = None,
        defaults: Mapping[str, Any] | None = None,
        **arguments: Any,
    ) -> Self:
        """Merge ``defaults``, ``settings_file`` and non-``None`` arguments, in increasing order of precedence."""
        values = dict(defaults or {}) | (
            read_settings(spark, settings_file) if settings_file else {}
        )
        values |= {
            name: value for name, value in arguments.items() if value is not None
        }
        if unknown := values.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        required = {
            setting.name
            for setting in fields(cls)
            if setting.default is setting.default_factory is MISSING
        }
        if missing := required - values.keys():
            raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
        return cls(**values)


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a TOML file from any file system accessible to the session."""
    return tomllib.loads(FileSystem(spark, path).read_text(path))
