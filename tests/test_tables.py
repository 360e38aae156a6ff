"""Tests for table sinks: atomic and idempotent writes, upserts, compaction and exports."""

import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from millrace.operators.counts import add_up
from millrace.sinks import table as table_module
from millrace.sinks.exports import DELIMITERS, DelimitedTable, PartitionedTable
from millrace.sinks.table import Batch, KeyedTable, Table
from tests.support import (
    timestamp_at,
    to_multiset,
    executed_plan,
    make_df,
    session_settings,
)

SCHEMA = "key STRING, n BIGINT"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\\N",
    "\\",
    "\\174",
    "\\134",
    "a|b,c;d\te",
    '"q"',
    "a\r\nb\r",
    "null",
    "NULL",
    "x" * 70_000,
]
EDGE_CASE_STRINGS += [
    "\N{BYTE ORDER MARK}x",
    "\N{GRINNING FACE}",
    "\x00",
    "a/b=c",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
]


def test_replayed_batch_is_skipped_and_returns_original_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(make_df(spark, [("a", 1)], SCHEMA), Batch("job", 0))
    table.append(make_df(spark, [("b", 2)], SCHEMA), Batch("job", 1))
    reopened = Table(spark, str(tmp_path))
    assert reopened.append(
        make_df(spark, [("x", 9)], SCHEMA), Batch("job", 0)
    ).collect() == [("a", 1)]
    assert reopened.before(Batch("job", 0)) is None
    assert reopened.before(Batch("job", 1)).collect() == [("a", 1)]
    reopened.append(make_df(spark, [("c", 3)], SCHEMA), Batch("another job", 0))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_append_resolves_columns_by_name(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(make_df(spark, [("a", 1)], SCHEMA))
    table.append(make_df(spark, [(2, "b")], "n INT, key STRING"))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="columns"):
        table.append(make_df(spark, [("c", 3)], "key STRING, m BIGINT"))


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    updates_df = make_df(spark, [("a", 2), ("c", 3)], SCHEMA).repartition(2)
    failing_df = updates_df.withColumn(
        "n", when(col("n") == 3, raise_error("disk full")).otherwise(col("n"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, Batch("job", 0), remove=table.read())
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]
    table.upsert(updates_df, Batch("job", 0))
    assert sorted(table.read().collect()) == [("a", 2), ("b", 1), ("c", 3)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("merge", [None, add_up])
def test_upserts_and_deletes_match_dict_reference_across_compactions(
    spark, tmp_path, monkeypatch, merge
):
    monkeypatch.setattr(table_module, "PARTS_PER_LEVEL", 3)
    rng = random.Random(5)
    keys = [None, "", *"abcdef"]
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], merge), {}
    for _ in range(13):
        updates = {key: rng.randrange(100) for key in rng.sample(keys, 3)}
        deleted_keys = rng.sample(keys, rng.choice([0, 2]))
        deletes_df = (
            make_df(spark, list(zip(deleted_keys)), "key STRING")
            if deleted_keys
            else None
        )
        table.upsert(make_df(spark, list(updates.items()), SCHEMA), remove=deletes_df)
        expected = {key: n for key, n in expected.items() if key not in deleted_keys}
        expected |= {
            key: n + (expected.get(key, 0) if merge else 0)
            for key, n in updates.items()
        }
        assert to_multiset(table.read()) == Counter(expected.items())
    assert len(table.folders()) <= 5
    assert table.unused_folders() and not set(table.unused_folders()) & set(
        table.folders()
    )
    table.compact()
    assert len(table.folders()) == 1 and to_multiset(table.read()) == Counter(
        expected.items()
    )


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    (previous_writer := Table(spark, str(tmp_path))).replace(spark.range(1))
    preexisting_folder = Path(previous_writer.folders()[0])
    with session_settings(spark, {table_module.KEPT_VERSIONS_SETTING: 3}):
        table = Table(spark, str(tmp_path))
    versions = [table.replace(spark.range(n), Batch("job", n)) for n in range(10)]
    assert len(list((tmp_path / "data").iterdir())) == 4 and preexisting_folder.is_dir()
    assert [version.count() for version in versions[-3:]] == [7, 8, 9]
    assert table.before(Batch("job", 9)).count() == 8


@pytest.mark.parametrize("delimiter", DELIMITERS)
def test_delimited_export_round_trips_losslessly(spark, tmp_path, delimiter):
    rows = [
        (text, n, timestamp_at(n + 0.5), Decimal("1.50") if n else None)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = make_df(
        spark, rows, "text STRING, n INT, time TIMESTAMP, amount DECIMAL(5,2)"
    ).repartition(len(rows))
    assert to_multiset(
        DelimitedTable(spark, str(tmp_path), delimiter).replace(df)
    ) == Counter(rows)


def test_delimited_export_preserves_timestamps_in_ambiguous_dst_hour(spark, tmp_path):
    rows = [(datetime(2024, 10, 27, hour, 30, tzinfo=UTC),) for hour in (0, 1)]
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        DelimitedTable(spark, str(tmp_path)).replace(
            make_df(spark, rows, "time TIMESTAMP")
        )
    assert to_multiset(DelimitedTable(spark, str(tmp_path)).read()) == Counter(rows)


@pytest.mark.parametrize("schema", ["data BINARY", "items ARRAY<INT>"])
def test_delimited_export_rejects_unsupported_types(spark, tmp_path, schema):
    with pytest.raises(ValueError, match="cannot be exported"):
        DelimitedTable(spark, str(tmp_path)).replace(make_df(spark, [], schema))


def test_delimited_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    DelimitedTable(spark, str(tmp_path)).replace(make_df(spark, [("old", 0)], SCHEMA))
    export = DelimitedTable(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="disk full"):
        export.replace(
            spark.range(1).select(raise_error("disk full").cast("string").alias("key"))
        )
    assert export.read().collect() == [("old", 0)]
    export.replace(make_df(spark, [("a|b", 1), ("", None)], SCHEMA))
    files = list((tmp_path / "current").glob("part-*"))
    assert sorted(line for file in files for line in file.read_text().splitlines()) == [
        "a\\174b|1",
        "|\\N",
    ]
    assert (
        spark.read.text(str(tmp_path), recursiveFileLookup=True).count()
        == export.read().count()
        == 2
    )


def test_partitioned_table_preserves_values_and_prunes_partitions(spark, tmp_path):
    rows = [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS)]
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.append(make_df(spark, rows[:9], SCHEMA))
    table.append(make_df(spark, rows[9:], SCHEMA))
    assert to_multiset(table.read()) == Counter(rows)
    for row in rows:
        assert table.read_one(row[0]).collect() == [row]
    assert "PartitionFilters: [isnotnull(division" in executed_plan(
        table.read_one("null")
    )
