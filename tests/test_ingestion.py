"""Tests for ingesting, tailing and publishing a log. All messages, including malformed ones, are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, concat, raise_error

from millrace.cli import main
from millrace.files import FileSystem
from millrace.settings import IngestSettings
from millrace.sinks.database import session_database
from millrace.sinks.table import Table
from millrace.sources.datasets import SCHEMAS
from millrace.sources.logs import Subscription, from_kafka
from millrace.streaming import relay
from millrace.streaming.ingestion import Ingestion, PageViewIngestion, ingest
from millrace.streaming.job import AppendJob
from millrace.streaming.relay import publish, tail
from tests.support import FileStreamSource, timestamp_at, to_multiset, make_df


def message(
    offset: int, payload: str | None, topic: str = "clicks", partition: int = 0
) -> tuple:
    return (
        topic,
        partition,
        offset,
        timestamp_at(offset),
        None,
        None if payload is None else payload.encode(),
    )


def make_event(event_type: str, user_id: int = 1) -> str:
    return json.dumps({"userId": user_id, "eventType": event_type})


def collect_event_types(job: Ingestion) -> list[str]:
    return sorted(row.event_type or "?" for row in job.read().collect())


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log", SCHEMAS["message_log"])


@pytest.fixture(params=["parquet", "database"])
def run(request, spark, log, tmp_path):
    """Return a callable that runs the same ingestion job on each call, writing to a Parquet or database sink."""
    settings = {
        "log": str(log.folder),
        "topic": "clicks",
        "start": "earliest",
        "table": str(tmp_path / "table"),
    }
    if request.param == "database":
        settings |= {"table": "clicks", "job_folder": str(tmp_path / "job")}
        settings["database_url"] = session_database(spark).url
    return lambda **overrides: ingest(spark, **(settings | overrides))


def test_restart_is_incremental_and_rewind_adds_no_duplicates(log, run):
    log.deliver(
        message(0, make_event("a")),
        message(1, make_event("a")),
        message(2, "broken"),
        message(3, None),
    )
    log.deliver(message(4, make_event("b")), message(0, make_event("x"), topic="other"))
    assert (
        str(run(max_per_batch=1).report) == "4 messages, 1 duplicates, 1 parse failures"
    )
    log.deliver(message(5, make_event("a")), message(6, make_event("c")))
    assert str(run().report) == "2 messages, 1 duplicates, 0 parse failures"
    assert str(run(rewind=True).report) == "6 messages, 6 duplicates, 1 parse failures"
    log.deliver(message(7, make_event("c")), message(8, make_event("d")))
    job = run()
    assert str(job.report) == "2 messages, 1 duplicates, 0 parse failures"
    assert collect_event_types(job) == ["?", "a", "b", "c", "d"]


def test_progress_logs_report_consistent_cumulative_counts(log, run, caplog):
    for offset, event_type in ((0, "a"), (2, "b"), (4, "c")):
        log.deliver(
            message(offset, make_event(event_type)),
            message(offset + 1, make_event(event_type)),
        )
    with caplog.at_level("INFO", "millrace.streaming.ingestion"):
        run(max_per_batch=1)
    lines = [
        line.partition(": ")[2] for line in caplog.messages if "after batch" in line
    ]
    assert lines == [
        f"{2 * n} messages, {n} duplicates, 0 parse failures" for n in (1, 2, 3)
    ]


def test_starting_at_latest_offsets_skips_backlog_until_rewind(log, run):
    log.deliver(message(0, make_event("old")))
    assert collect_event_types(run(start="latest")) == []
    log.deliver(
        message(1, make_event("new")),
        message(0, make_event("new partition"), partition=1),
    )
    assert collect_event_types(run(start="latest")) == ["new", "new partition"]
    assert collect_event_types(run(start="latest", rewind=True)) == [
        "new",
        "new partition",
        "old",
    ]


@pytest.mark.parametrize("moment", ["before the write", "after the write"])
def test_failed_batch_is_written_exactly_once(log, run, monkeypatch, moment):
    original_apply = Ingestion.apply

    def failing_apply(job, batch_df, batch):
        if moment == "after the write":
            original_apply(job, batch_df, batch)
        raise OSError("connection lost")

    log.deliver(message(0, make_event("a")), message(1, make_event("b")))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(Ingestion, "apply", failing_apply)
        run()
    log.deliver(message(2, make_event("a")), message(3, make_event("c")))
    assert collect_event_types(run()) == ["a", "b", "c"]


@pytest.mark.parametrize(
    ("keep", "winner"), [("first", "earliest"), ("latest", "newest")]
)
def test_dedup_by_key_uses_log_order_not_arrival_order(log, run, keep, winner):
    for offset, event_type in (
        (5, "middle"),
        (9, "newest"),
        (1, "earliest"),
        (6, "another"),
    ):
        log.deliver(message(offset, make_event(event_type)))
    job = run(feed="user_events", key=["user_id"], keep=keep, max_per_batch=1)
    assert job.read().collect() == [(1, make_event(winner))]


def test_batch_scope_deduplicates_only_within_each_batch(log, run):
    log.deliver(message(0, make_event("a")), message(1, make_event("a")))
    log.deliver(message(2, make_event("a")))
    assert collect_event_types(run(scope="batch", max_per_batch=1)) == ["a", "a"]


@pytest.mark.parametrize(
    ("remember", "expected"),
    [("1 day", ["a", "b"]), ("1 millisecond", ["a", "a", "b"])],
)
def test_payloads_are_deduplicated_only_within_retention_period(
    spark, log, tmp_path, remember, expected
):
    settings = {
        "log": str(log.folder),
        "topic": "clicks",
        "start": "earliest",
        "table": str(tmp_path / "table"),
    }
    # The second message has a much earlier arrival time than the first, but must not be dropped as late data.
    for offset, event_type in ((10**6, "a"), (0, "b"), (5, "a")):
        log.deliver(
            message(offset, make_event(event_type)),
            message(offset + 1, make_event(event_type)),
        )
        job = ingest(spark, remember=remember, **settings)
    assert collect_event_types(job) == expected


def test_cli_arguments_override_settings_file(spark, log, tmp_path, capsys):
    log.deliver(message(0, make_event("a")), message(0, make_event("b"), topic="other"))
    config_path = tmp_path / "ingest.toml"
    config_path.write_text(
        f'log = "{log.folder}"\ntopic = "clicks"\ntable = "{tmp_path}/table"\nstart = "earliest"\n'
    )
    main(["ingest", "--settings", str(config_path), "--topic", "other"])
    assert "1 messages" in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/table").read().collect() == [
        (make_event("b"), "b")
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"topic": None}, "missing settings: topic"),
        ({"topics": "t"}, "unknown settings: topics"),
        ({"feed": "other"}, "feed must be one of"),
        ({"start": "middle"}, "start must be one of"),
        ({"remember": "1 day", "feed": "api_events"}, "remember applies only"),
        ({"database_url": "jdbc:none"}, "job_folder"),
    ],
)
def test_rejects_invalid_settings(spark, tmp_path, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        ingest(
            spark, **({"log": "log", "topic": "t", "table": str(tmp_path)} | arguments)
        )


def test_settings_repr_omits_credentials():
    # Dummy password, used only in tests.
    assert "made-up" not in repr(
        IngestSettings(
            "log", "topic", "table", database_properties={"password": "made-up"}
        )
    )


def test_invalid_page_views_are_quarantined(spark, log, tmp_path):
    stream = log.deliver(
        message(0, '{"time":5,"pagename":"p"}'),
        message(1, '{"time":5}'),
        message(2, None),
    )
    job = PageViewIngestion(spark, str(tmp_path / "job")).run(stream)
    assert job.views.read().collect() == [(0, 0, 5, "anonymous", "p")]
    assert sorted(job.quarantine.read().collect()) == [
        (0, 1, "bad_pagename", '{"time":5}'),
        (0, 2, "not_json", None),
    ]


def test_tail_resumes_from_checkpoint(spark, log, tmp_path):
    command = [
        "tail",
        str(log.folder),
        "--topics",
        "clicks",
        "--start",
        "latest",
        "--output",
        str(tmp_path / "out"),
    ]
    for offset, text in enumerate(["before the start", "one", "two"]):
        log.deliver(message(offset, text), message(offset, text, topic="other"))
        main(command)
    assert sorted(
        row.message for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == ["one", "two"]


def test_tail_prints_each_message_once_across_restart(
    spark, log, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(relay, "_ROWS_PER_PAGE", 500)
    subscription = Subscription(str(log.folder), max_per_batch=1)
    log.deliver(*(message(offset, f"line\n{offset}") for offset in range(1_500)))
    for offset, n_batches in [(1_500, 2), (1_501, 1)]:
        log.deliver(message(offset, f"line\n{offset}"))
        query = tail(spark, subscription, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert len(query.recentProgress) == n_batches
    printed_messages = [
        json.loads(line)["message"] for line in capsys.readouterr().out.splitlines()
    ]
    assert Counter(printed_messages) == Counter(
        f"line\n{offset}" for offset in range(1_502)
    )


def test_checkpoint_rejects_changed_settings_until_rewind(spark, log, run, tmp_path):
    log.deliver(
        message(0, make_event("click")), message(0, make_event("view"), topic="views")
    )
    other_log = FileStreamSource(spark, tmp_path / "other", SCHEMAS["message_log"])
    run()
    for overrides in (
        {"topic": "views"},
        {"log": str(other_log.folder)},
        {"time_unit": "milliseconds"},
    ):
        with pytest.raises(ValueError, match="belongs to"):
            run(**overrides)
    assert collect_event_types(run(topic="views", rewind=True)) == ["click", "view"]


def test_job_starts_from_timestamp(log, run):
    log.deliver(
        *(message(offset, make_event(str(offset))) for offset in range(4)),
        message(0, make_event("old"), partition=1),
    )
    assert collect_event_types(run(start=timestamp_at(2).isoformat())) == ["2", "3"]


def test_rejects_source_with_missing_log_columns(spark, tmp_path):
    (
        source := FileStreamSource(spark, tmp_path / "in", "topic STRING, value BINARY")
    ).deliver(("clicks", b"x"))
    with pytest.raises(ValueError, match="lacks partition_id"):
        Subscription(str(source.folder)).stream(spark, str(tmp_path / "checkpoint"))


def test_published_log_is_complete_and_streamable_after_failure_recovery(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", "key STRING, message STRING")
    sink_args = (str(tmp_path / "log"), "out", str(tmp_path / "checkpoint"))
    publish(source.deliver(("k", "a"), ("", "b")), *sink_args).awaitTermination()
    source.deliver((None, "c"), ("k", "d"), ("k", "e"))
    failing_stream = source.stream().withColumn(
        "message", concat("message", raise_error("no broker"))
    )
    with pytest.raises(StreamingQueryException, match="no broker"):
        publish(failing_stream, *sink_args).awaitTermination()
    original_move = FileSystem.move

    def fail_after_first_parquet_move(fs, src, dst):
        original_move(fs, src, dst)
        if dst.endswith(".parquet"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileSystem, "move", fail_after_first_parquet_move)
        publish(source.stream(), *sink_args).awaitTermination()
    publish(source.stream(), *sink_args).awaitTermination()
    with pytest.raises(ValueError, match="belongs to"):
        publish(source.stream(), sink_args[0], "another topic", sink_args[2])

    reader = AppendJob(spark, str(tmp_path / "copy"))
    consumed_df = reader.run(
        Subscription(sink_args[0], ["out"]).stream(spark, reader.checkpoint)
    ).table.read()
    expected = [(b"k", b"a"), (b"", b"b"), (None, b"c"), (b"k", b"d"), (b"k", b"e")]
    assert to_multiset(consumed_df.select("msg_key", "payload")) == Counter(expected)
    same_key_rows = (
        consumed_df.filter(col("msg_key") == b"k").orderBy("log_offset").collect()
    )
    assert [row.payload for row in same_key_rows] == [b"a", b"d", b"e"]
    assert len({row.partition_id for row in same_key_rows}) == 1
    for _, offsets in (
        consumed_df.groupBy("partition_id").agg(collect_list("log_offset")).collect()
    ):
        assert sorted(offsets) == list(range(len(offsets)))


def test_start_time_data_loss_policy_and_replay_bounds_map_to_kafka_options():
    subscription = Subscription(
        "kafka://one.invalid:9092", start="1970-01-01T01:00:02+01:00", fall_back=False
    )
    common_options = {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "failOnDataLoss": "true",
    }
    assert subscription.kafka_options() == common_options | {
        "subscribePattern": ".*",
        "startingTimestamp": "2000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert subscription.kafka_replay_options(
        [("a", 0, -5, 9), ("a", 2, 4, 6)]
    ) == common_options | {
        "assign": '{"a": [0, 2]}',
        "startingOffsets": '{"a": {"0": 0, "2": 4}}',
        "endingOffsets": '{"a": {"0": 9, "2": 6}}',
    }


def test_kafka_option_and_schema_mapping(spark):
    subscription = Subscription(
        "kafka://one.invalid:9092",
        ["a", "b"],
        "latest",
        500,
        {"failOnDataLoss": "false"},
    )
    assert subscription.kafka_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    log_df = from_kafka(
        make_df(spark, [(None, b"x", "clicks", 0, 4, timestamp_at(4))], schema)
    )
    assert log_df.dtypes == make_df(spark, [], SCHEMAS["message_log"]).dtypes
    assert to_multiset(log_df) == Counter([message(4, "x")])
