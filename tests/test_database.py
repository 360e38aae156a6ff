"""Tests for the JDBC sink, using a Derby database embedded in the test Spark process."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from millrace.operators.words import count_words
from millrace.sinks.database import Database, DatabaseTable, session_database
from millrace.sinks.table import Batch
from millrace.streaming.job import UpsertJob
from tests.support import FileStreamSource, to_multiset, make_df

SCHEMA = "id BIGINT, text STRING"


@pytest.fixture
def table(spark):
    return DatabaseTable(
        spark,
        session_database(spark),
        "notes",
        keys=["id"],
        values=["text"],
        rows_per_insert=2,
    )


def test_append_is_idempotent_and_binds_columns_by_name(spark, table):
    rows = [(1, "x" * 50_000), (2, None), (-3, ""), (None, "\N{GRINNING FACE}")]
    table.append(make_df(spark, rows, SCHEMA), Batch("job", 0))
    table.append(make_df(spark, rows, SCHEMA), Batch("job", 0))
    table.append(
        make_df(spark, [("late", True, 9)], "text STRING, extra BOOLEAN, id BIGINT"),
        Batch("job", 1),
    )
    assert to_multiset(table.read()) == Counter([*rows, (9, "late")])


def test_append_batches_skips_committed_batches(spark, table):
    schema = f"consumer STRING, txid BIGINT, {SCHEMA}"
    table.append_batches(
        make_df(spark, [("a", 1, 1, "first")], schema), "consumer", "txid"
    )
    overlapping_df = make_df(
        spark, [("a", 1, 1, "again"), ("a", 2, 2, "new"), ("b", 1, 3, "other")], schema
    )
    table.append_batches(overlapping_df, "consumer", "txid")
    table.append_batches(overlapping_df, "consumer", "txid")
    assert sorted(table.read().collect()) == [(1, "first"), (2, "new"), (3, "other")]


def test_append_batches_commits_whole_batches_and_resumes_after_failure(
    spark, table, monkeypatch
):
    df = spark.range(60).selectExpr(
        "'job' AS consumer", "id div 5 AS txid", "id", "string(id div 5) AS text"
    )
    original_load = table._load
    should_fail = iter([False, True])

    def fail_on_second_load(chunk_df, replace_keys):
        if next(should_fail, False):
            raise OSError("connection lost")
        original_load(chunk_df, replace_keys)

    monkeypatch.setattr(table, "_load", fail_on_second_load)
    with pytest.raises(OSError, match="connection lost"):
        table.append_batches(df, "consumer", "txid", rows_per_transaction=20)
    batch_sizes = Counter(row.text for row in table.read().collect())
    assert 0 < len(batch_sizes) < 12 and set(batch_sizes.values()) == {5}
    table.append_batches(df, "consumer", "txid", rows_per_transaction=20)
    assert to_multiset(table.read()) == to_multiset(df.select("id", "text"))


def test_streaming_aggregate_upserts_into_database(spark, tmp_path):
    types = {"word": "VARCHAR(20)"}
    sink = DatabaseTable(
        spark, session_database(spark), "counts", ["word"], ["n"], column_types=types
    )
    source = FileStreamSource(spark, tmp_path / "in", "sentence STRING")
    for sentence in ("a b", "b c"):
        UpsertJob(spark, str(tmp_path / "job"), ["word"], sink).run(
            count_words(source.deliver((sentence,)), "sentence")
        )
    assert sorted(sink.read().collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_constraint_violation_rolls_back_batch_and_allows_retry(spark, table):
    table.append(make_df(spark, [(1, "kept")], SCHEMA), Batch("job", 0))
    with table._transaction() as sql:
        sql.execute('ALTER TABLE notes ADD CONSTRAINT positive CHECK ("id" > 0)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.append(
            make_df(spark, [(2, "fine"), (-1, "refused")], SCHEMA), Batch("job", 1)
        )
    assert table.read().collect() == [(1, "kept")]
    assert not table.holds(Batch("job", 1))
    table.append(make_df(spark, [(2, "fine")], SCHEMA), Batch("job", 1))
    assert sorted(table.read().collect()) == [(1, "kept"), (2, "fine")]
    user_tables_df = spark.read.jdbc(table.database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    assert sorted(row.TABLENAME for row in user_tables_df.collect()) == [
        "NOTES",
        "NOTES_LOADS",
    ]


def test_task_retry_adds_no_duplicates(spark, table, monkeypatch):
    table.append(make_df(spark, [], SCHEMA), Batch("job", 0))
    original_insert = table._insert
    should_duplicate = iter([True])

    def duplicate_row_on_first_insert(df, table_name):
        original_insert(
            df.union(df.limit(1)) if next(should_duplicate, False) else df, table_name
        )

    monkeypatch.setattr(table, "_insert", duplicate_row_on_first_insert)
    table.append(make_df(spark, [(1, "a"), (2, "b")], SCHEMA), Batch("job", 1))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_upsert_updates_inserts_and_ignores_replayed_batch(spark, table):
    initial_df = make_df(spark, [(1, "old"), (2, "stays"), (None, "old")], SCHEMA)
    table.upsert(initial_df, Batch("job", 0))
    table.upsert(
        make_df(spark, [(1, "new"), (3, "added"), (None, "new")], SCHEMA),
        Batch("job", 1),
    )
    table.upsert(initial_df, Batch("job", 0))
    assert to_multiset(table.read()) == Counter(
        [(1, "new"), (2, "stays"), (3, "added"), (None, "new")]
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="table name"):
        DatabaseTable(
            spark, Database("jdbc:none"), "notes; DROP TABLE notes", ["id"], []
        )
    with pytest.raises(ValueError, match="rows_per_insert"):
        DatabaseTable(
            spark, Database("jdbc:none"), "notes", ["id"], [], rows_per_insert=0
        )


def test_database_repr_omits_credentials():
    # Dummy password, used only in tests.
    assert "made-up" not in repr(
        Database("jdbc:none?password=made-up", {"password": "made-up"})
    )


def test_jdbc_driver_class_is_configurable(spark):
    database = Database(
        session_database(spark).url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    table = DatabaseTable(spark, database, "archive.notes", ["id"], ["text"])
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    assert table.read().collect() == [(1, "a")]


USAGE_SCHEMA = "metric STRING, id BIGINT, n BIGINT, other INT"


@pytest.fixture
def usage(spark):
    types = {"metric": "VARCHAR(20)"}
    return DatabaseTable(
        spark,
        session_database(spark),
        "totals",
        ["metric", "id"],
        ["n", "other"],
        column_types=types,
    )


def test_created_table_is_indexed_and_fetches_only_requested_keys(spark, usage):
    usage.append(
        make_df(
            spark,
            [(metric, i, 1, 1) for metric in ("m", "m ") for i in [None, *range(20)]],
            USAGE_SCHEMA,
        )
    )
    connection = usage.database.connect(spark)
    index_info = connection.getMetaData().getIndexInfo(
        None, None, "TOTALS", False, False
    )
    indexed_columns = []
    while index_info.next():
        indexed_columns.append(index_info.getString("COLUMN_NAME"))
    connection.close()
    assert indexed_columns == ["id", "metric"]

    lookup_keys = [
        ("m", 3),
        ("m", 3),
        ("m ", 4),
        ("m", None),
        ("M", 5),
        ("m", 99),
        ("m", 6),
    ]
    matched_df = usage.fetch(
        make_df(spark, lookup_keys, "metric STRING, id BIGINT"), keys_per_fetch=2
    )
    assert to_multiset(matched_df.select("metric", "id")) == Counter(
        [("m", 3), ("m ", 4), ("m", None), ("m", 6)]
    )
