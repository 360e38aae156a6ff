"""Tests for offset and audit reports on a small synthetic log, with hand-computed expected rows."""

from collections import Counter

import pytest

from millrace.operators import audits, offsets
from millrace.sources.datasets import SCHEMAS
from tests.support import timestamp_at, to_multiset, make_df


@pytest.fixture
def log(spark):
    """Build a log with offsets 0-3 and 6-9 in partition 0 and 10-16 in partition 1, where offset N arrives at second N."""
    positions = [(0, offset) for offset in (0, 1, 2, 3, 6, 7, 8, 9)] + [
        (1, offset) for offset in range(10, 17)
    ]
    return make_df(
        spark,
        [
            ("t", *position, timestamp_at(position[1]), None, None)
            for position in positions
        ],
        SCHEMAS["message_log"],
    )


def read(
    partition,
    txid,
    start_offset,
    next_offset,
    attempt=0,
    saved=99,
    deployment="blue",
    port=1,
):
    return (
        "c",
        "t",
        partition,
        txid,
        attempt,
        start_offset,
        next_offset,
        timestamp_at(saved),
        deployment,
        ("host", port),
    )


def make_batch_ranges(spark, *rows):
    return make_df(spark, rows, SCHEMAS["batch_ranges"])


def test_consumer_lag_is_end_offset_minus_committed_offset(spark, log):
    ranges = make_batch_ranges(
        spark,
        read(0, 1, 0, 8),
        read(0, 2, 0, 9),
        read(0, 2, 0, 3, attempt=1),
        read(1, 1, 10, 19),
    )
    assert to_multiset(
        offsets.consumer_lag(log, offsets.committed_offsets(ranges))
    ) == Counter(
        [
            ("c", "t", 0, 0, 10, 3, 7),
            ("c", "t", 1, 10, 17, 19, -2),
            ("c", "t", None, 10, 27, 22, 5),
        ]
    )


def test_lag_history_uses_end_offsets_as_of_commit_time(spark, log):
    first_batch = [read(0, 1, 0, 2, saved=5), read(1, 1, 10, 10, saved=5)]
    second_batch = [read(0, 2, 2, 7, saved=12), read(1, 2, 10, 11, saved=12)]
    history = offsets.lag_history(
        log, make_batch_ranges(spark, *first_batch, *second_batch)
    )
    assert sorted(history.collect()) == [("c", "t", 1, 1, 2, 2), ("c", "t", 2, 2, 5, 3)]


def test_lag_history_distinguishes_commits_within_one_second(spark):
    arrival_seconds = [0.1, 0.25, 0.3, 0.5, 0.6, 0.8, 0.999999, 1, 2.5]
    messages = [
        ("t", 0, offset, timestamp_at(second), None, None)
        for offset, second in enumerate(arrival_seconds)
    ]
    commits = [
        read(0, txid, 0, 0, saved=second)
        for txid, second in enumerate([0.05, 0.25, 0.55, 0.75, 1, 3])
    ]
    history = offsets.lag_history(
        make_df(spark, messages, SCHEMAS["message_log"]),
        make_batch_ranges(spark, *commits),
    )
    assert sorted(history.select("txid", "total_lag").collect()) == [
        (1, 2),
        (2, 4),
        (3, 5),
        (4, 8),
        (5, 9),
    ]


def test_coverage_audit_counts_messages_not_offsets_for_latest_attempts_only(
    spark, log
):
    ranges = make_batch_ranges(
        spark,
        read(0, 1, 0, 9),
        read(0, 1, 1, 3, attempt=1),
        read(0, 2, 2, 7),
        read(0, 3, 8, 9),
    )
    assert offsets.coverage_audit(log, ranges).collect() == [("c", "t", 0, 9, 2, 4, 1)]


def test_retry_drift_handles_added_and_dropped_partitions(spark, log):
    partition_added = [
        read(0, 1, 0, 4),
        read(0, 1, 1, 4, attempt=1),
        read(1, 1, 10, 17, attempt=1),
    ]
    partition_dropped = [
        read(0, 2, 6, 8, attempt=2),
        read(1, 2, 10, 13, attempt=2),
        read(1, 2, 10, 17, attempt=3),
    ]
    ranges = make_batch_ranges(
        spark,
        *partition_added,
        *partition_dropped,
        read(0, 2, 6, 9, attempt=7),
        read(0, 3, 9, 10),
    )
    assert sorted(offsets.retry_drift(log, ranges).collect()) == [
        ("c", "t", 1, 3, 1, 7),
        ("c", "t", 2, 2, 3, 1),
    ]


def test_deployment_or_broker_changes_are_classified_by_offset_delta(spark):
    ranges = make_batch_ranges(
        spark,
        read(0, 1, 0, 2),
        read(0, 2, 3, 4),
        read(0, 3, 4, 6, deployment=None),
        read(0, 4, 1, 2, deployment=None, port=2),
        read(0, 5, 7, 9),
    )
    assert sorted(
        row[3:] for row in offsets.find_deployment_or_broker_changes(ranges).collect()
    ) == [
        (3, True, False, 0, "resumed"),
        (4, False, True, -5, "rewound"),
        (5, True, True, 5, "skipped"),
    ]


def test_log_gaps_are_detected_per_partition(log):
    assert offsets.log_gaps(log).collect() == [("t", 0, 4, 6)]


def test_throughput_mean_includes_empty_intervals(spark):
    df = make_df(
        spark,
        [(timestamp_at(second),) for second in [1] * 11 + [15, 19.9]],
        "time TIMESTAMP",
    )
    assert to_multiset(audits.throughput(df, [], "time")) == Counter(
        [(timestamp_at(5), 11, 11, 2.2, 2), (timestamp_at(20), 2, 13, 0.65, 0)]
    )


def test_duplicate_audit_counts_resends_in_their_arrival_hour(spark):
    rows = [
        ("a", "click", timestamp_at(0)),
        ("a", "click", timestamp_at(5)),
        ("{", None, timestamp_at(9)),
    ]
    rows += [("{", None, timestamp_at(3_600)), ("b", "view", timestamp_at(3_601))]
    audit = audits.duplicate_audit(
        make_df(spark, rows, "message STRING, event_type STRING, arrived_at TIMESTAMP")
    )
    assert to_multiset(audit) == Counter(
        [(timestamp_at(0), 3, 2, 1, 1), (timestamp_at(3_600), 2, 1, 1, 1)]
    )


def test_key_audit_reports_distinct_payloads_lost_to_coarse_dedup_key(spark):
    payloads = make_df(
        spark, [(1, 3), (1, 1), (None, 1), (None, 2)], "user INT, copies BIGINT"
    )
    audit = audits.key_audit(payloads, {"user": ["user"]})
    assert sorted(audit.collect()) == [("payload", 7, 4, 3, 0), ("user", 7, 2, 5, 2)]


def test_lateness_reports_exact_99th_percentile(spark):
    delays = [-0.5, *[10] * 196, 300, 301, 9_000]
    df = make_df(
        spark,
        [("k", timestamp_at(0), timestamp_at(delay)) for delay in delays],
        "key STRING, own TIMESTAMP, came TIMESTAMP",
    )
    assert audits.lateness(df, ["key"], "own", "came").collect() == [
        ("k", 200, 1, 2, 300, 9_000)
    ]
