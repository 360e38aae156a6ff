"""Shared test helpers."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.sources.datasets import SCHEMAS, read_parquet_stream

START = datetime(2024, 2, 29, 23, 0, tzinfo=UTC)
_file_numbers = count()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, the base time of all synthetic data."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timezone-aware timestamps and flattened structs."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*(column.to_pylist() for column in table.flatten().columns)))


def add_file(folder: Path, rows: Sequence[tuple], schema: str) -> None:
    """Atomically add a Parquet file to ``folder`` so that a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / ".draft")
    (folder / ".draft").rename(folder / f"{next(_file_numbers):06d}.parquet")


def run_duckdb_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the initial physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Run checks in a thread pool, one session each, since single-threaded query planning dominates small jobs."""
    # PySpark starts the callback server for its first stream, but that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda check, *args: pool.submit(check, spark.newSession(), *args)
        pool.shutdown(cancel_futures=True)


def selected_cases(request: pytest.FixtureRequest) -> list:
    """Return the ``case`` parameter of each selected test in the requesting module."""
    module_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [
        item.callspec.params["case"]
        for item in module_items
        if "case" in item.callspec.params
    ]


class FileStreamSource:
    """A directory-backed streaming source for tests that reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir(parents=True)

    def deliver(self, *rows: tuple) -> DataFrame:
        """Write ``rows`` to a new file and return the streaming DataFrame."""
        add_file(self.folder, rows, self.schema)
        return self.stream()

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, str(self.folder), self.schema, max_files=1
        )
