"""Exports for downstream consumers: delimited text for bulk loads, partitioned Parquet and a daily log archive."""

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    lit,
    regexp_replace,
    split,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.arguments import require_one_of
from millrace.files import FileSystem
from millrace.sinks.table import Table
from millrace.sources.datasets import SCHEMAS

DELIMITERS = ("|", "\t", ",", ";")
_NULL_FIELD = r"\N"


class DelimitedTable:
    """UTF-8 text files with one record per line, in the SQL ``COPY`` text format.

    Null is written as ``\\N``. Backslashes, delimiters, line breaks and byte order marks are written as octal escapes,
    so every string round-trips and large files can be split at any line break.

    The ``current/part-*`` files under ``path`` always form exactly one complete export. Previous exports are moved to
    ``_replaced``, which readers ignore, and must be deleted manually.
    """

    def __init__(self, spark: SparkSession, path: str, delimiter: str = "|"):
        require_one_of(DELIMITERS, delimiter=delimiter)
        self.spark = spark
        self.path = path.rstrip("/")
        self.delimiter = delimiter
        self.current = f"{self.path}/current"
        self._files = FileSystem(spark, path)
        self._escapes = [
            (char, "".join(f"\\{byte:03o}" for byte in char.encode()))
            for char in ("\\", delimiter, "\n", "\r", "\N{BYTE ORDER MARK}")
        ]

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the export with ``df`` and read it back. A failed write leaves the previous export intact."""
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        fields = [self._escaped(_cast_to_string(field)) for field in df.schema]
        df.select(concat_ws(self.delimiter, *fields)).write.text(staging_path)
        self._files.create_text(f"{staging_path}/_schema.json", df.schema.json())
        self._files.swap_in(staging_path, self.current, f"{self.path}/_replaced")
        return self.read()

    def read(self) -> DataFrame:
        """Read the current export using its saved schema."""
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"{self.current}/_schema.json"))
        )
        records = self.spark.read.text(self.current).select(
            split("value", f"\\{self.delimiter}").alias("fields")
        )
        values = [
            self._unescaped(col("fields")[position]) for position in range(len(schema))
        ]
        return records.select(
            *(
                value.cast(field.dataType).alias(field.name)
                for value, field in zip(values, schema)
            )
        )

    def _escaped(self, value: Column) -> Column:
        for char, escape in self._escapes:
            value = F.replace(value, lit(char), lit(escape))
        return coalesce(value, lit(_NULL_FIELD))

    def _unescaped(self, field: Column) -> Column:
        value = when(field != _NULL_FIELD, field)
        for char, escape in reversed(self._escapes):
            value = F.replace(value, lit(escape), lit(char))
        return value


class PartitionedTable(Table):
    """A Parquet table partitioned by a string column, so that reads of a single value can prune partitions.

    Partition names combine a sanitized prefix of the value with its hash, and the original value is stored in the
    files. Empty, very long and case-variant values therefore round-trip on any file system. Writes do not shuffle, so
    a skewed value is written by all tasks.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def read_one(self, value: str | None) -> DataFrame:
        """Return the rows matching ``value``, scanning only its partitions."""
        literal = lit(value).cast("string")
        df = self._with_division(
            self.folders(), StructType.fromJson(self._current().schema)
        )
        partition_df = df.filter(col("division") == _partition_name(literal)).drop(
            "division"
        )
        return partition_df.filter(col(self.column).eqNullSafe(literal))

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.select(
            "*", _partition_name(col(self.column)).alias("division")
        ).write.partitionBy("division").parquet(path)

    def _read_files(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self._with_division(paths, schema).drop("division")

    def _with_division(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        read_schema = StructType(list(schema)).add("division", "string")
        return reduce(
            DataFrame.unionByName,
            [self.spark.read.schema(read_schema).parquet(path) for path in paths],
        )


class DatedArchive:
    """An archive of log messages with all their columns, partitioned by ``log_day`` and then by topic.

    Archiving a day again overwrites its entire partition and moves the old files to ``_replaced``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = FileSystem(spark, path)

    def replace_days(self, messages: DataFrame) -> None:
        """Overwrite only the day partitions present in ``messages``."""
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df = messages.withColumn("division", _partition_name(col("topic")))
        df.hint("rebalance", "log_day", "division").write.partitionBy(
            "log_day", "division"
        ).parquet(staging_path)
        for name in self._files.names(staging_path):
            if name.startswith("log_day="):
                self._files.swap_in(
                    f"{staging_path}/{name}",
                    f"{self.path}/{name}",
                    f"{self.path}/_replaced",
                )
        self._files.remove_folder(staging_path)

    def read(self) -> DataFrame:
        """Return the archived messages with their ``log_day``. Filtering on that column prunes partitions."""
        schema = f"{SCHEMAS['message_log']}, log_day DATE, division STRING"
        return self.spark.read.schema(schema).parquet(self.path).drop("division")


def _cast_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    if isinstance(field.dataType, BinaryType) or not isinstance(
        field.dataType, AtomicType
    ):
        raise ValueError(f"{field.simpleString()} cannot be exported as text")
    return col(field.name).cast("string")


def _partition_name(value: Column) -> Column:
    sanitized_prefix = regexp_replace(substring(value, 1, 40), "[^A-Za-z0-9]", "_")
    return concat_ws("-", sanitized_prefix, F.hex(xxhash64(value)))
