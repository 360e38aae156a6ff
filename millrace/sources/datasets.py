"""Input datasets for the named jobs, each stored as a Parquet file or directory named ``<name>.parquet``."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from millrace.arguments import require_at_least, require_one_of
from millrace.files import FileSystem

# Default limit on files per micro-batch, for streams that do not set their own.
MAX_FILES_SETTING = "spark.millrace.maxFilesPerBatch"

_TINY_FILE_BYTES = 1 << 19
_MIN_BYTES_PER_TASK = 1 << 22

_BATCH_RANGES_SCHEMA = (
    "consumer STRING, topic STRING, partition_id BIGINT, txid BIGINT, attempt INT, start_offset BIGINT,"
    " next_offset BIGINT, saved_at TIMESTAMP, deployment STRING, broker STRUCT<host: STRING, port: INT>"
)

SCHEMAS = {
    "age_feed": "user_id BIGINT, age INT, arrived_at TIMESTAMP",
    "batch_ranges": _BATCH_RANGES_SCHEMA,
    "city_feed": "user_id BIGINT, city STRING, arrived_at TIMESTAMP",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "failover_ranges": _BATCH_RANGES_SCHEMA,
    "follower_lists": "account STRING, followers ARRAY<STRING>",
    "gender_feed": "user_id BIGINT, gender STRING, arrived_at TIMESTAMP",
    "message_log": (
        "topic STRING, partition_id BIGINT, log_offset BIGINT, arrived_at TIMESTAMP, msg_key BINARY, payload BINARY"
    ),
    "metric_batches": "txid BIGINT, attempt INT, user_id BIGINT, metric STRING, units BIGINT, amount DECIMAL(12,2)",
    "metric_state": (
        "user_id BIGINT, metric STRING, n_rows BIGINT, sum_units BIGINT, sum_amount DECIMAL(18,2), txid BIGINT,"
        " prev_n_rows BIGINT, prev_sum_units BIGINT, prev_sum_amount DECIMAL(18,2)"
    ),
    "post_feed": "post_id BIGINT, posted_at TIMESTAMP, poster STRING, sentence STRING, url STRING",
    "rank_updates": (
        "update_id BIGINT, reported_at TIMESTAMP, ranker STRING, item STRING, item_count BIGINT, window_seconds INT"
    ),
    "rpc_requests": "request_id BIGINT, requested_at TIMESTAMP, service STRING, args STRING",
    "word_stream": "txid BIGINT, partition_id BIGINT, log_offset BIGINT, emitted_at TIMESTAMP, word STRING",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` under ``data_dir``."""
    require_one_of(SCHEMAS, name=name)
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset with its declared schema. Set ``spread`` to repartition before expensive per-row work."""
    path = dataset_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a dataset with its declared schema. Set ``spread`` to repartition before expensive per-row work."""
    path = dataset_path(data_dir, name)
    df = read_parquet_stream(spark, path, SCHEMAS[name])
    return repartition_for_parallelism(df, path) if spread else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file input across all cores if its scan would leave at least half of them idle.

    A scan task reads at least one row group and a few megabytes. Directories and large files with enough row groups
    are already read in parallel, and tiny files do not justify a shuffle, so these are returned unchanged.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    cores = spark.sparkContext.defaultParallelism
    if not fs.is_file(path) or (size := fs.size(path)) < _TINY_FILE_BYTES:
        return df
    scan_tasks = min(fs.row_groups(path), math.ceil(size / _MIN_BYTES_PER_TASK))
    return df.repartition(cores) if 2 * scan_tasks <= cores else df


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, with at most ``max_files`` per micro-batch."""
    # By default Spark ignores files over a week older than the newest one, which could skip restored or moved files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    limit = spark.conf.get(MAX_FILES_SETTING, None) if max_files is None else max_files
    if limit is not None:
        require_at_least(1, max_files=int(limit))
        reader = reader.option("maxFilesPerTrigger", limit)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return reader.parquet(path)
