"""Tests that counts stay correct when batches are replayed or retried."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from millrace.operators.counts import explode_with_running_count
from millrace.operators.words import count_words, phrase_totals
from millrace.streaming.counting import BucketDeltas, GlobalCount, LiveHistogram
from millrace.streaming.job import AppendJob, UpsertJob
from millrace.streaming.resends import ResendCounts
from tests.support import FileStreamSource, timestamp_at, to_multiset, make_df

MEASUREMENTS_SCHEMA = "txid BIGINT, attempt INT, key STRING, units INT"


def test_batch_replay_does_not_change_counts_or_histogram(spark, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "txid BIGINT, partition_id BIGINT, log_offset BIGINT, word STRING",
    )
    batches = {1: "ash ash ash ash elm elm fir", 2: "ash ash elm", 3: "elm elm elm oak"}
    for txid in (1, 2, 2, 3, 1):
        source.deliver(
            *(
                (txid, n % 2, txid * 31 + n // 2, word)
                for n, word in enumerate(batches[txid].split())
            )
        )
    job = LiveHistogram(spark, str(tmp_path / "histogram"), "word", width=3).run(
        source.stream()
    )
    expected_counts = [
        (2, "ash", 6, 4),
        (3, "elm", 6, 3),
        (1, "fir", 1, None),
        (3, "oak", 1, None),
    ]
    assert to_multiset(job.counts.read()) == Counter(expected_counts)
    assert sorted(job.buckets.read().collect()) == [(3, 0, 2), (3, 1, 0), (3, 2, 2)]
    assert (
        job.seen.read().columns == ["txid", "partition_id", "block", "bits"]
        and job.seen.read().count() == 6
    )
    deltas_df = (
        BucketDeltas(spark, str(tmp_path / "deltas"), "word", width=3)
        .run(source.stream())
        .deltas.read()
    )
    assert sorted(deltas_df.groupBy("bucket").sum("delta").collect()) == [
        (0, 2),
        (1, 0),
        (2, 2),
    ]
    assert GlobalCount(spark, str(tmp_path / "total")).run(
        source.stream()
    ).total().collect() == [(3, 14)]


def test_counts_accumulate_after_late_records_from_old_batch(spark, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "txid BIGINT, partition_id BIGINT, log_offset BIGINT, word STRING",
    )
    source.deliver((1, 0, 0, "ash"), (2, 0, 1, "ash"), (3, 0, 2, "ash"))
    source.deliver((1, 1, 0, "ash"))
    job = LiveHistogram(spark, str(tmp_path / "job"), "word", width=5).run(
        source.deliver((4, 0, 3, "ash"))
    )
    assert job.counts.read().select("txid", "word", "n", "prev_n").collect() == [
        (4, "ash", 5, 4)
    ]
    assert sorted(job.buckets.read().collect()) == [(4, 0, 0), (4, 1, 1)]


def test_large_explode_produces_consecutive_running_counts(spark):
    exploded_df = explode_with_running_count(
        make_df(spark, [(0, 3), (3, 50_000)], "earlier BIGINT, copies BIGINT")
    )
    summary_df = exploded_df.agg(
        *(
            agg_func("running_count")
            for agg_func in (F.min, F.max, count, count_distinct)
        )
    )
    assert summary_df.first() == (1, 50_003, 50_003, 50_003)


def test_each_request_is_processed_once_using_current_counts(spark, tmp_path):
    sentence_source = FileStreamSource(spark, tmp_path / "sentences", "sentence STRING")
    request_source = FileStreamSource(
        spark, tmp_path / "requests", "request_id BIGINT, args STRING"
    )
    count_job = UpsertJob(spark, str(tmp_path / "counter"), ["word"])
    for request_id in (1, 2):
        count_job.run(count_words(sentence_source.deliver(("up and up",)), "sentence"))
        request_job = AppendJob(
            spark,
            str(tmp_path / "service"),
            lambda requests_df: phrase_totals(requests_df, count_job.table.read()),
        )
        request_job.run(request_source.deliver((request_id, "up down up and")))
    assert sorted(request_job.table.read().collect()) == [(1, 5), (2, 10)]


def test_counts_resends_across_batches_and_skips_null_topic_or_message(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "topic STRING, message STRING, arrived_at TIMESTAMP"
    )
    job = ResendCounts(spark, str(tmp_path / "job"))
    assert job.run(source.deliver()).resent.read().collect() == []
    edge_case_rows = [
        ("a", "", timestamp_at(1)),
        ("a", None, timestamp_at(2)),
        (None, "x", timestamp_at(3)),
        ("a", "untimed", None),
    ]
    source.deliver(
        *edge_case_rows,
        *edge_case_rows,
        ("a", "x", timestamp_at(9)),
        ("b", "x", timestamp_at(4)),
    )
    source.deliver(
        ("a", "x", timestamp_at(5)),
        ("a", "", timestamp_at(7)),
        ("b", "once", timestamp_at(8)),
    )
    expected = [
        ("a", "", 3, timestamp_at(1), timestamp_at(7)),
        ("a", "x", 2, timestamp_at(5), timestamp_at(9)),
        ("a", "untimed", 2, None, None),
    ]
    assert to_multiset(job.run(source.stream()).resent.read()) == Counter(expected)
