"""Tests for user-defined functions and external scripts."""

import uuid
from collections import Counter
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, greatest, lit, nullif

from millrace.operators import custom
from millrace.operators.custom import BatchFunction, Combiner, Reducer
from millrace.operators.external import split_with_script
from millrace.streaming.job import AppendJob
from millrace.streaming.reducing import OrderedReduction
from tests.support import FileStreamSource, timestamp_at, to_multiset, make_df


def test_flat_map_and_filter_preserve_input_columns_on_stream(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "in", "id INT, text STRING").deliver(
        (1, "abc"), (2, ""), (3, None)
    )
    letters_df = custom.flat_map_rows(
        stream,
        ["text"],
        lambda row: enumerate(row["text"] or ""),
        "at INT, letter STRING",
    )
    filtered_df = custom.filter_rows(
        letters_df, ["letter"], lambda row: row["letter"] != "b"
    )
    result_df = AppendJob(spark, str(tmp_path / "job")).run(filtered_df).table.read()
    assert sorted(result_df.collect()) == [(1, "abc", 0, "a"), (1, "abc", 2, "c")]


def test_flat_map_round_trips_values_unchanged(spark):
    schema = "whole BIGINT, sparse BIGINT, real DOUBLE, text STRING, data BINARY, amount DECIMAL(5,2), time TIMESTAMP"
    rows = [
        (2**62 + 1, 2**62 + 1, 0.5, "\x00", b"\xff", Decimal("1.10"), timestamp_at(0)),
        (0, *[None] * 6),
    ]
    df = make_df(spark, rows, schema).coalesce(1)
    output_schema = ", ".join(f"copy_of_{name} {dtype}" for name, dtype in df.dtypes)
    result_df = custom.flat_map_rows(
        df, df.columns, lambda row: [tuple(row.values())], output_schema
    )
    assert to_multiset(result_df) == Counter(row * 2 for row in rows)


@pytest.mark.parametrize(("partitions", "keys_per_task"), [(1, 1_000), (5, 2)])
def test_combiner_is_independent_of_partitioning(
    spark, monkeypatch, partitions, keys_per_task
):
    monkeypatch.setattr(custom, "_KEYS_PER_TASK", keys_per_task)
    df = spark.range(1, 10, numPartitions=partitions).withColumn(
        "key", nullif(col("id") % 3, lit(0))
    )
    product_combiner = Combiner(
        "product BIGINT", lambda row: (row["id"],), lambda a, b: (a[0] * b[0],), (1,)
    )
    combined_df = custom.combine(
        df, ["key"], product_combiner, groups=make_df(spark, [(1,), (7,)], "key BIGINT")
    )
    assert to_multiset(combined_df) == Counter([(1, 28), (2, 80), (None, 162), (7, 1)])


@pytest.mark.parametrize(
    "join",
    [None, lambda left, right: (left[0] + right[0],)],
    ids=["serial", "joinable"],
)
def test_reducer_processes_rows_in_order_regardless_of_arrival(
    spark, tmp_path, monkeypatch, join
):
    monkeypatch.setattr(custom, "_ROWS_PER_SLICE", 3)
    source = FileStreamSource(
        spark, tmp_path / "in", "key STRING, at INT, letter STRING"
    )
    reducer = Reducer(
        "spelled STRING", ("",), lambda state, row: (state[0] + row["letter"],), join
    )
    for keyed_letters, null_key_letters in (("dba", "ba"), ("fe", "c"), ("cg", "d")):
        source.deliver(
            *(("k", ord(x), x) for x in keyed_letters),
            *((None, ord(x), x) for x in null_key_letters),
        )
    job = OrderedReduction(spark, str(tmp_path / "job"), ["key"], ["at"], reducer).run(
        source.stream()
    )
    assert to_multiset(job.results()) == Counter([("k", "abcdefg"), (None, "abcd")])


@pytest.mark.parametrize("values_per_share", [3, 100_000])
def test_run_per_batch_merges_bounded_shards_into_one_result(
    spark, monkeypatch, values_per_share
):
    monkeypatch.setattr(custom, "_VALUES_PER_SHARE", values_per_share)
    df = spark.range(600).select(
        (col("id") % 2).alias("txid"), greatest("id", lit(400)).alias("value")
    )
    batch_fn = BatchFunction(
        "n_values INT, n_rows INT, largest_share INT",
        start=Counter,
        step=lambda acc, row, count: acc + Counter({row["value"]: count}),
        finish=lambda acc: (len(acc), acc.total(), len(acc)),
        merge=lambda left, right: (
            left[0] + right[0],
            left[1] + right[1],
            max(left[2], right[2]),
        ),
    )
    results = sorted(custom.run_per_batch(df, ["txid"], ["value"], batch_fn).collect())
    assert [row[:3] for row in results] == [(0, 100, 300), (1, 101, 300)]
    assert all(row.largest_share <= values_per_share for row in results)


def write_shell_script(directory, body: str) -> str:
    script = directory / f"{uuid.uuid4().hex}.sh"
    script.write_text(body)
    return str(script)


def test_split_supports_non_python_scripts(spark, tmp_path):
    script = write_shell_script(
        tmp_path, """while read -r line; do echo '["x","y"]'; done"""
    )
    words_df = split_with_script(
        make_df(spark, [(1, "a\nb"), (2, None)], "id INT, text STRING"),
        "text",
        script,
        ["sh"],
    )
    assert words_df.collect() == [(1, "x"), (1, "y")]


def test_modified_script_is_reloaded(spark, tmp_path):
    script = tmp_path / "split.sh"
    df = make_df(spark, [("a",)], "text STRING")
    for word in ("old", "new"):
        script.write_text(f"""echo '["{word}"]'""")
        assert split_with_script(df, "text", str(script), ["sh"]).collect() == [(word,)]


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ("echo '[]'; echo '[]'; echo boom >&2; exit 3", "exited with 3: boom"),
        ("echo '[]'", "gave 1 answers to 2 texts"),
        ("echo '[]'; echo nonsense", "MALFORMED_RECORD"),
        ("echo '[]'; echo", "must answer with JSON arrays"),
        ("exec sleep 60", "timed out"),
    ],
)
def test_script_error_fails_job(spark, tmp_path, body, complaint):
    df = spark.range(2, numPartitions=1).select(col("id").cast("string").alias("text"))
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        split_with_script(
            df, "text", write_shell_script(tmp_path, body), ["sh"], timeout=3
        ).collect()
