"""Tests for restart offsets, incremental extracts and backfills."""

from datetime import date

import pytest

from millrace.operators.messages import decode_messages
from millrace.operators.offsets import restart_positions
from millrace.plans.consumers import archive_log_by_day
from millrace.sinks.exports import DatedArchive
from millrace.sinks.table import Table
from millrace.sources.datasets import SCHEMAS
from millrace.sources.logs import Subscription
from millrace.streaming.catch_up import (
    IncrementalExtract,
    TimedSubscribers,
    backfill_events,
)
from tests.support import FileStreamSource, timestamp_at, make_df


def make_message_log(spark, payloads: dict[int, str]):
    rows = [
        ("t", 0, offset, timestamp_at(0), None, text.encode())
        for offset, text in payloads.items()
    ]
    return make_df(spark, rows, SCHEMAS["message_log"])


def make_positions(spark, *rows):
    return make_df(
        spark,
        rows,
        "consumer STRING, topic STRING, partition_id BIGINT, position BIGINT",
    )


def offsets(messages_df) -> list[int]:
    return sorted(row.log_offset for row in messages_df.collect())


def test_resolves_restart_offsets(spark):
    log_df = make_message_log(spark, {0: "a", 99: "b"})
    saved_offsets = {"zero": 0, "near": 50, "done": 100, "ahead": 101, "negative": -1}
    positions_df = make_positions(
        spark,
        ("elsewhere", "t", 7, 5),
        *((consumer, "t", 0, offset) for consumer, offset in saved_offsets.items()),
    )

    def collect_start_offsets(**options):
        rows = restart_positions(log_df, positions_df, **options).collect()
        return {row.consumer: (row.reason, row.start_offset) for row in rows}

    expected = {
        consumer: ("saved", offset) for consumer, offset in saved_offsets.items()
    } | {"elsewhere": ("no_position", 100)}
    expected |= dict.fromkeys(["ahead", "negative"], ("out_of_range", 0))
    assert collect_start_offsets() == expected
    assert collect_start_offsets(max_behind=50) == expected | dict.fromkeys(
        ["zero", "negative"], ("too_far_behind", 100)
    )
    assert collect_start_offsets(max_behind=50, from_start=True) == dict.fromkeys(
        expected, ("forced", 0)
    )


def test_incremental_extract_reads_only_new_messages(spark, tmp_path):
    extract = IncrementalExtract(spark, str(tmp_path))
    initial_positions_df = make_positions(spark, ("c", "t", 0, 1))
    payloads = {0: "read", 1: "a", 5: "b"}
    assert offsets(
        extract.run(make_message_log(spark, payloads), initial_positions_df)
    ) == [1, 5]
    assert (
        offsets(extract.run(make_message_log(spark, payloads), initial_positions_df))
        == []
    )
    assert offsets(
        extract.run(make_message_log(spark, payloads | {6: "c"}), initial_positions_df)
    ) == [6]
    assert extract.positions.read().collect() == [("c", "t", 0, 7)]


def test_new_consumer_starts_from_its_own_offset(spark, tmp_path):
    extract = IncrementalExtract(spark, str(tmp_path))
    log_df = make_message_log(spark, {0: "a", 1: "b"})
    extract.run(log_df, make_positions(spark, ("old", "t", 0, 0)))
    extracted_df = extract.run(
        log_df, make_positions(spark, ("old", "t", 0, 0), ("new", "t", 0, 1))
    )
    assert extracted_df.select("consumer", "log_offset").collect() == [("new", 1)]


def test_extract_is_exactly_once_when_offset_commit_fails(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("power cut")

    failing_extract = IncrementalExtract(spark, str(tmp_path))
    initial_positions_df = make_positions(spark, ("c", "t", 0, 0))
    monkeypatch.setattr(failing_extract.positions, "replace", fail_commit)
    with pytest.raises(OSError, match="power cut"):
        failing_extract.run(make_message_log(spark, {0: "a"}), initial_positions_df)
    resumed_extract = IncrementalExtract(spark, str(tmp_path))
    for _ in range(2):
        resumed_extract.run(
            make_message_log(spark, {0: "a", 1: "b"}), initial_positions_df
        )
    assert offsets(resumed_extract.messages.read()) == [0, 1]


def test_backfill_is_idempotent(spark, tmp_path):
    messages_df = decode_messages(
        make_message_log(
            spark,
            {0: '{"eventType":"lost"}', 1: "resent", 2: "resent", 3: "not yet due"},
        )
    )
    ranges_df = make_df(
        spark,
        [("c", "t", 0, 1, 0, 2, 3, timestamp_at(0), None, None)],
        SCHEMAS["batch_ranges"],
    )
    target_table = Table(spark, str(tmp_path))
    assert backfill_events(messages_df, ranges_df, target_table).count() == 1
    assert backfill_events(messages_df, ranges_df, target_table).count() == 0
    assert target_table.read().collect() == [("c", '{"eventType":"lost"}', "lost")]


def test_subscribers_fall_back_to_start_time_once_then_resume(spark, tmp_path, caplog):
    source = FileStreamSource(spark, tmp_path / "log", SCHEMAS["message_log"])
    source.deliver(
        *(
            ("t", 0, offset, timestamp_at(second), None, None)
            for offset, second in [(5, 0), (6, 9), (8, 1)]
        )
    )
    positions_df = make_positions(
        spark, ("saved", "t", 0, 8), ("expired", "t", 0, 4), ("new", "t", 7, 0)
    )

    def run_subscribers(**options):
        job = TimedSubscribers(spark, str(tmp_path / "job"), timestamp_at(5), **options)
        return job.follow(Subscription(str(source.folder)), positions_df, positions_df)

    with pytest.raises(ValueError, match="outside the log"):
        run_subscribers(fall_back=False)
    assert (
        run_subscribers().fallbacks().collect() == [("expired", "t", 0, 4, 6)]
        and "from offset 4 to 6" in caplog.text
    )
    source.deliver(("t", 0, 9, timestamp_at(2), None, None))
    assert sorted(
        run_subscribers().messages.read().select("reason", "log_offset").collect()
    ) == [
        *(
            (reason, offset)
            for reason in ("no_position", "out_of_range")
            for offset in (6, 8, 9)
        ),
        ("saved", 8),
        ("saved", 9),
    ]


def test_rearchiving_overwrites_only_requested_day(spark, tmp_path):
    # The synthetic data starts an hour before midnight, and the message at offset 7 arrived before the one at offset 5.
    source = FileStreamSource(
        spark, tmp_path / "message_log.parquet", SCHEMAS["message_log"]
    )
    archive_dir = str(tmp_path / "archive")
    source.deliver(
        *(
            ("t", 0, offset, timestamp_at(second), None, b"\xff")
            for offset, second in [(1, 0), (5, 3_600), (7, 10)]
        )
    )
    leap_day = date(2024, 2, 29)
    next_day = date(2024, 3, 1)
    manifest_df = archive_log_by_day(spark, str(tmp_path), folder=archive_dir)
    assert sorted(manifest_df.collect()) == [
        ("t", 0, leap_day, 1, 5, 1, 0, 1),
        ("t", 0, next_day, 5, 8, 2, 0, 2),
    ]

    source.deliver(
        ("t", 0, 2, timestamp_at(1), None, None),
        ("t", 0, 9, timestamp_at(3_700), b"key", None),
    )
    manifest_df = archive_log_by_day(
        spark, str(tmp_path), folder=archive_dir, days=["2024-03-01"]
    )
    assert manifest_df.collect() == [("t", 0, next_day, 5, 10, 3, 3, 2)]
    assert offsets(DatedArchive(spark, archive_dir).read()) == [1, 5, 7, 9]
