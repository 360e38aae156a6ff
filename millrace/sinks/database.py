"""JDBC sink with exactly-once batch writes.

Executors insert into a staging table in parallel. A single database transaction then copies the rows into the target
and records their batch IDs in the ``<table>_loads`` ledger, so the data and its ledger entry commit atomically. The
SQL is portable across PostgreSQL and Derby.
"""

import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import BinaryType, IntegralType, StringType

from millrace.arguments import require_at_least
from millrace.functions.times import floor_div
from millrace.operators.ordered import with_sequential_ids
from millrace.scratch import materialize, create_scratch_folder, temporary_results
from millrace.session import is_local_mode
from millrace.sinks.table import Batch

URL_SETTING = "spark.millrace.database.url"

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_BATCH_COLUMNS = ["load_writer", "load_batch"]
_WRITER_TYPE = "VARCHAR(1000)"
_STAGING_ATTEMPTS = 3

# SQLSTATE codes for an undefined table or schema in PostgreSQL and Derby.
_UNKNOWN_TABLE_STATES = ("3F000", "42P01", "42X05", "42Y07")

# Keep Derby's log out of the working directory, and serialize bulk writers using table locks with no wait timeout.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connect(self, spark: SparkSession) -> JavaObject:
        """Open a driver-side JDBC connection for executing SQL statements, not for transferring rows."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if class_name := self.properties.get("driver"):
            # Classes added with --jars are visible only to the thread's context class loader.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            return (
                java.lang.Class.forName(class_name, True, loader)
                .newInstance()
                .connect(self.url, properties)
            )
        return java.sql.DriverManager.getConnection(self.url, properties)


def session_database(spark: SparkSession, folder: str | None = None) -> Database:
    """Return the database configured on the session, falling back to embedded Derby in local mode.

    Derby stores its files in ``folder``, which must be local and defaults to a new scratch folder.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    location = (
        urlparse(folder or create_scratch_folder(spark, "database"))
        if is_local_mode(spark)
        else None
    )
    if location is None or location.scheme not in ("", "file"):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    for name, value in _EMBEDDED_SETTINGS.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    return Database(f"jdbc:derby:{location.path}/derby;create=true")


class DatabaseTable:
    """A relational table with key and value columns matched by name, created if it does not exist.

    ``column_types`` overrides the SQL types used at creation, as in ``{"page": "VARCHAR(200)"}``, and
    ``connections`` limits how many tasks connect to the database concurrently. A new table is indexed on its key
    columns, excluding string and binary keys with no declared length.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        keys: Sequence[str],
        values: Sequence[str],
        rows_per_insert: int = 50,
        connections: int = 8,
        column_types: Mapping[str, str] | None = None,
    ):
        require_at_least(1, rows_per_insert=rows_per_insert, connections=connections)
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.spark = spark
        self.database = database
        self.name = name
        self.keys = list(keys)
        self.columns = [*keys, *values]
        self.rows_per_insert = rows_per_insert
        self.connections = connections
        self.column_types = dict(column_types or {})
        self._ledger = f"{name}_loads"

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self._has_table(self.name)

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been loaded."""
        if not self._has_table(self._ledger):
            return False
        matches_batch = (col("load_writer") == batch.writer) & (
            col("load_batch") == batch.number
        )
        return not self._read(self._ledger).filter(matches_batch).isEmpty()

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned on the first integer key (the leading index column).

        Without an integer key, partitions by the length of a string key, which costs one table scan per connection.
        """
        df = self._read(self.name)
        if integer_keys := self._keys_of_type(df, IntegralType):
            key = _quote_columns(integer_keys[:1])
            lo, hi = self._read(
                f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {self.name}) span"
            ).first()
            return self._read_ranges(
                self.name, integer_keys[0], lo or 0, hi or 0, self.connections
            ).select(self.columns)
        if string_keys := self._keys_of_type(df, StringType):
            partition_expr = f"MOD(COALESCE(LENGTH({_quote_columns(string_keys[:1])}), 0), {self.connections})"
            df = self._read(
                self.name,
                predicates=[f"{partition_expr} = {i}" for i in range(self.connections)],
            )
        return df.select(self.columns)

    def fetch(self, lookup_df: DataFrame, keys_per_fetch: int = 50) -> DataFrame:
        """Return the rows matching the keys in ``lookup_df``, pushing the join down to the database.

        Executors write the keys to a staging table, and each query joins up to ``keys_per_fetch`` of them to the table.
        """
        require_at_least(1, keys_per_fetch=keys_per_fetch)
        keys = with_sequential_ids(lookup_df.select(self.keys).distinct(), "load_batch")
        keys = materialize(
            keys.withColumn("load_batch", floor_div("load_batch", keys_per_fetch)),
            "wanted-keys",
        )
        n_fetches = max(math.ceil(keys.count() / keys_per_fetch), 1)
        columns = ", ".join(f"t.{_quote_columns([name])}" for name in self.columns)
        with self._staged(keys, indexed=["load_batch"]) as staging:
            query = f'SELECT {columns}, s."load_batch" FROM {staging} s, {self.name} t WHERE {self._same_key(keys)}'
            matched_df = self._read_ranges(
                f"({query}) hits", "load_batch", 0, n_fetches, n_fetches
            )
            return materialize(
                matched_df.coalesce(self.connections).select(self.columns),
                "fetched-rows",
            )

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Insert ``df`` unless ``batch`` is already loaded; return the rows inserted."""
        return self._write_batch(df, batch, replace_keys=False)

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Upsert ``df`` (one row per key) unless ``batch`` is already loaded; return the rows written."""
        return self._write_batch(df, batch, replace_keys=True)

    def append_batches(
        self,
        df: DataFrame,
        writer: str,
        batch_id: str,
        rows_per_transaction: int = 2_000_000,
    ) -> None:
        """Insert batches identified by the ``writer`` and ``batch_id`` columns, skipping any already loaded.

        Each batch loads atomically regardless of size, but a failure may leave only some batches committed. Batches
        are grouped into transactions of about ``rows_per_transaction`` rows, which limits the work lost to a rollback.
        """
        require_at_least(1, rows_per_transaction=rows_per_transaction)
        pending_df = self._labelled(df, col(writer), col(batch_id))
        if self._has_table(self._ledger):
            pending_df = pending_df.join(
                self._read(self._ledger), _BATCH_COLUMNS, "left_anti"
            )
        with temporary_results(self.spark):
            for chunk in _split_into_chunks(
                materialize(pending_df, "pending-batches"), rows_per_transaction
            ):
                self._load(chunk, replace_keys=False)

    def _write_batch(
        self, df: DataFrame, batch: Batch | None, replace_keys: bool
    ) -> DataFrame:
        batch = batch or Batch(uuid.uuid4().hex, 0)
        if self.holds(batch):
            return df.select(self.columns).limit(0)
        batch_df = materialize(
            self._labelled(df, lit(batch.writer), lit(batch.number)), "database-batch"
        )
        self._load(batch_df, replace_keys)
        return batch_df.select(self.columns)

    def _labelled(self, df: DataFrame, writer: Column, batch_id: Column) -> DataFrame:
        return df.select(
            *self.columns,
            writer.alias("load_writer"),
            batch_id.cast("bigint").alias("load_batch"),
        )

    def _load(self, df: DataFrame, replace_keys: bool) -> None:
        """Load ``df`` in one transaction. It must include the batch columns and is evaluated several times."""
        self._create_tables(df)
        columns = _quote_columns(self.columns)
        batch_cols = _quote_columns(_BATCH_COLUMNS)
        with self._staged(
            df, self._indexed(df) if replace_keys else []
        ) as staging, self._transaction() as stmt:
            stmt.execute(
                f"INSERT INTO {self._ledger} ({batch_cols}) SELECT DISTINCT {batch_cols} FROM {staging}"
            )
            if replace_keys:
                match_query = f"SELECT 1 FROM {staging} s WHERE {self._same_key(df)}"
                stmt.execute(f"DELETE FROM {self.name} t WHERE EXISTS ({match_query})")
            stmt.execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
            )

    def _same_key(self, df: DataFrame) -> str:
        """Build the join condition, null-safe only for keys containing nulls, since plain equality can use an index."""
        null_counts = df.agg(
            *(count_if(col(key).isNull()) for key in self.keys)
        ).first()
        conditions = []
        for key, n_nulls in zip(self.keys, null_counts):
            column = _quote_columns([key])
            both_null = (
                f" OR (s.{column} IS NULL AND t.{column} IS NULL)" if n_nulls else ""
            )
            # Some databases ignore trailing spaces when comparing strings.
            is_string = isinstance(df.schema[key].dataType, StringType)
            same_length = (
                f" AND LENGTH(s.{column}) = LENGTH(t.{column})" if is_string else ""
            )
            conditions.append(f"(s.{column} = t.{column}{same_length}{both_null})")
        return " AND ".join(conditions)

    def _keys_of_type(self, df: DataFrame, *types: type) -> list[str]:
        return [key for key in self.keys if isinstance(df.schema[key].dataType, types)]

    def _indexed(self, df: DataFrame) -> list[str]:
        """Return the indexable key columns, integer keys first."""
        unbounded_keys = set(self._keys_of_type(df, StringType, BinaryType)) - set(
            self.column_types
        )
        ordered_keys = dict.fromkeys(
            [*self._keys_of_type(df, IntegralType), *self.keys]
        )
        return [key for key in ordered_keys if key not in unbounded_keys]

    def _create_index(self, table: str, columns: Sequence[str]) -> None:
        if columns:
            with self._transaction() as stmt:
                stmt.execute(
                    f"CREATE INDEX keys_{uuid.uuid4().hex} ON {table} ({_quote_columns(columns)})"
                )

    def _create_tables(self, df: DataFrame) -> None:
        if not self.exists():
            self._insert(df.select(self.columns).limit(0), self.name)
            self._create_index(self.name, self._indexed(df))
        if not self._has_table(self._ledger):
            with self._transaction() as stmt:
                stmt.execute(
                    f'CREATE TABLE {self._ledger} ("load_writer" {_WRITER_TYPE} NOT NULL, "load_batch" BIGINT NOT NULL,'
                    f" PRIMARY KEY ({_quote_columns(_BATCH_COLUMNS)}))"
                )

    @contextmanager
    def _staged(self, df: DataFrame, indexed: Sequence[str]) -> Iterator[str]:
        """Write ``df`` to a new staging table with an index on ``indexed``, yield its name and drop it on exit.

        If an executor is lost just after committing, Spark retries the task and inserts duplicates. A row count check
        detects this, and staging is retried with a new table.
        """
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
            try:
                self._insert(df, staging)
                if (
                    self._read(
                        f"(SELECT COUNT(*) AS n FROM {staging}) counted"
                    ).first()[0]
                    == expected_count
                ):
                    self._create_index(staging, indexed)
                    yield staging
                    return
            finally:
                if self._has_table(staging):
                    with self._transaction() as stmt:
                        stmt.execute(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        types = {"load_writer": _WRITER_TYPE, **self.column_types}
        column_ddl = ", ".join(
            f"`{name}` {types[name]}" for name in df.columns if name in types
        )
        writer = df.write.options(
            batchsize=self.rows_per_insert, numPartitions=self.connections
        )
        if column_ddl:
            writer = writer.option("createTableColumnTypes", column_ddl)
        writer.jdbc(self.database.url, table, properties=dict(self.database.properties))

    def _read(
        self, table: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        # Without a fetch size, some JDBC drivers load a task's entire result set at once.
        properties = {"fetchsize": "1000", **self.database.properties, **options}
        return self.spark.read.jdbc(
            self.database.url, table, predicates=predicates, properties=properties
        )

    def _read_ranges(
        self,
        table: str,
        column: str,
        lower_bound: int,
        upper_bound: int,
        n_partitions: int,
    ) -> DataFrame:
        """Read equal-width ranges of an integer column. The outer ranges are unbounded; the first includes nulls."""
        bounds = {"lowerBound": str(lower_bound), "upperBound": str(upper_bound)}
        return self._read(
            table, partitionColumn=column, numPartitions=str(n_partitions), **bounds
        )

    def _has_table(self, table: str) -> bool:
        connection = self.database.connect(self.spark)
        try:
            connection.createStatement().execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _UNKNOWN_TABLE_STATES:
                return False
            raise
        finally:
            connection.close()
        return True

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        connection = self.database.connect(self.spark)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _split_into_chunks(df: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Split ``df`` into chunks of about ``chunk_size`` rows, hashing on the batch columns so that no batch is split."""
    n_chunks = math.ceil(df.count() / chunk_size)
    if n_chunks <= 1:
        yield df
        return
    chunked_df = df.withColumn(
        "load_group", pmod(xxhash64(*_BATCH_COLUMNS), lit(n_chunks))
    )
    chunked_df = materialize(
        chunked_df.hint("rebalance", "load_group"),
        "load-groups",
        partition_by="load_group",
    )
    for chunk_id in range(n_chunks):
        yield chunked_df.filter(col("load_group") == chunk_id).drop("load_group")


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in columns)
