"""Tests for sliding windows, elapsed time calculations and top-N rankings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, now, timestamp_seconds, when

from millrace.operators.ranking import merge_rankings, top_n, top_n_over_time
from millrace.operators.windows import (
    SlidingWindow,
    elapsed_since_nth,
    count_by_time_bucket,
)
from millrace.streaming.rankings import LatestRanking, RankingSnapshots
from millrace.streaming.trending import ClosedWindowTop, RollingCounts, RollingTop
from tests.support import (
    FileStreamSource,
    timestamp_at,
    to_multiset,
    make_df,
    session_settings,
)

TIMED_KEYS_SCHEMA = "key STRING, time TIMESTAMP"
UPDATES_SCHEMA = (
    "update_id BIGINT, reported_at TIMESTAMP, item STRING, item_count BIGINT"
)


def update(second: int, item: str | None, count: int | None) -> tuple:
    return second, timestamp_at(second), item, count


@pytest.mark.parametrize(
    ("slots", "rows_per_slot", "expected"),
    [
        # Expected count at each window end, or None if no row is emitted for the key.
        (2, [4, 1, 0, 0, 0, 2], [4, 5, 1, 0, None, 2, 2, 0, None, None]),
        (3, [4, 1, 0, 0, 0, 2], [4, 5, 5, 1, 0, 2, 2, 2, 0, None]),
        (4, [4, 1, 0, 0, 0, 2], [4, 5, 5, 5, 1, 2, 2, 2, 2, 0]),
        (2, [3, 2, 0, 0, 1], [3, 5, 2, 0, 1, 1, 0]),
        (3, [3, 2, 0, 0, 1], [3, 5, 5, 2, 1, 1, 1, 0]),
        (4, [3, 2, 0, 0, 1], [3, 5, 5, 5, 3, 1, 1, 1, 0]),
        (5, [3, 2, 0, 0, 1], [3, 5, 5, 5, 6, 3, 1, 1, 1, 0]),
    ],
)
def test_emits_zero_count_once_when_key_leaves_window(
    spark, slots, rows_per_slot, expected
):
    rows = [
        ("k", timestamp_at(slot * 10 + i * 3))
        for slot, row_count in enumerate(rows_per_slot)
        for i in range(row_count)
    ]
    slot_counts_df = count_by_time_bucket(
        make_df(spark, rows, TIMED_KEYS_SCHEMA), ["key"], "time", 10
    )
    window = SlidingWindow(slots * 10, 10)
    expected_rows = Counter(
        (timestamp_at(tick * 10), "k", count)
        for tick, count in enumerate(expected, start=1)
        if count is not None
    )
    assert (
        to_multiset(window.counts(slot_counts_df, ["key"], with_zeros=True))
        == expected_rows
    )
    assert to_multiset(window.counts(slot_counts_df, ["key"])) == Counter(
        row for row in expected_rows if row[2]
    )


def test_window_length_rounds_down_to_slide_multiple_and_initial_windows_are_partial(
    spark, tmp_path
):
    stream = FileStreamSource(spark, tmp_path / "in", TIMED_KEYS_SCHEMA).deliver(
        ("k", timestamp_at(5)),
        ("k", timestamp_at(10)),
        (None, timestamp_at(-50)),
        ("k", None),
    )
    job = RollingCounts(
        spark, str(tmp_path / "job"), "key", "time", SlidingWindow(29, 10)
    ).run(stream)
    assert to_multiset(job.with_actual_seconds()) == Counter(
        [
            (timestamp_at(10), "k", 1, 10),
            (timestamp_at(20), "k", 2, 20),
            (timestamp_at(30), "k", 1, 20),
        ]
    )


def test_late_rows_are_quarantined_and_excluded_from_rankings(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "in", TIMED_KEYS_SCHEMA).deliver(
        ("a", timestamp_at(0)), ("slow", timestamp_at(1)), ("slow", timestamp_at(2))
    )
    job = RollingTop(
        spark,
        str(tmp_path / "job"),
        "key",
        "time",
        SlidingWindow(6, 3),
        1,
        late=col("key") == "slow",
    )
    assert to_multiset(job.run(stream).rankings.read()) == Counter(
        [(timestamp_at(3), 1, "a", 1), (timestamp_at(6), 1, "a", 1)]
    )
    assert job.late_rows.read().count() == 2


def test_window_is_published_on_close_and_never_updated(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", TIMED_KEYS_SCHEMA)

    def run_and_get_rankings(*rows):
        job = ClosedWindowTop(
            spark,
            str(tmp_path / "job"),
            "key",
            "time",
            SlidingWindow(6, 3),
            n=1,
            wait=10,
        )
        return to_multiset(
            job.run(
                source.deliver(*((key, timestamp_at(second)) for key, second in rows))
            ).rankings.read()
        )

    assert run_and_get_rankings(("a", 0), ("a", 12)) == Counter()
    first_window_top = (timestamp_at(3), 1, "in time", 2)
    second_window_top = (timestamp_at(6), 1, "straggler", 3)
    assert run_and_get_rankings(("in time", 1), ("in time", 2), ("a", 13)) == Counter(
        [first_window_top]
    )
    assert run_and_get_rankings(*[("straggler", 2)] * 3, ("a", 16)) == Counter(
        [first_window_top, second_window_top]
    )


def test_late_rows_count_in_open_windows_or_are_quarantined_and_clock_skew_closes_no_windows(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", TIMED_KEYS_SCHEMA)
    one_year_seconds = 365 * 86_400
    job = ClosedWindowTop(
        spark, str(tmp_path / "job"), "key", "time", SlidingWindow(9, 3), n=9, wait=10
    )
    batches = [
        [("a", 0), ("b", 14), ("wrong clock", one_year_seconds)],
        [("wrong clock", one_year_seconds)],
        [("straggler", 1), ("straggler", 1), ("b", 19)],
        [("too late", 2), ("last window", 3), ("b", 22)],
    ]
    for batch in batches:
        job.run(source.deliver(*((key, timestamp_at(second)) for key, second in batch)))
    expected_overlap_rows = [
        (timestamp_at(window_end), *entry)
        for window_end in (6, 9)
        for entry in [(1, "straggler", 2), (2, "a", 1)]
    ]
    assert to_multiset(job.rankings.read()) == Counter(
        [
            (timestamp_at(3), 1, "a", 1),
            *expected_overlap_rows,
            (timestamp_at(12), 1, "last window", 1),
        ]
    )
    assert to_multiset(job.late_rows.read()) == Counter([("too late", timestamp_at(2))])
    assert job.slots.read().agg(F.sum("n")).first()[0] == sum(map(len, batches)) - 1


def test_elapsed_since_nth_handles_skewed_keys(spark):
    id_col = col("id")
    key_col = when(id_col % 2 == 0, -1).otherwise(id_col % 400)
    df = spark.range(4_000).select(
        "id", key_col.alias("key"), timestamp_seconds("id").alias("time")
    )
    elapsed_df = elapsed_since_nth(
        df, ["key"], "time", "id", 3, timestamp_seconds(lit(0))
    )
    expected = Counter(
        (row_id, min(row_id, 1_200 if row_id % 2 else 6)) for row_id in range(4_000)
    )
    assert to_multiset(elapsed_df.select("id", "elapsed_seconds")) == expected


@pytest.mark.parametrize("places", [1, 2, 5, 9])
def test_elapsed_since_nth_uses_lagged_row_or_falls_back_to_start_time(spark, places):
    seconds = [1.5, 3, 3, 10.25, 15, 21, 28.9]
    df = make_df(
        spark,
        [("k", timestamp_at(second), row_id) for row_id, second in enumerate(seconds)],
        f"{TIMED_KEYS_SCHEMA}, id INT",
    )
    elapsed_df = elapsed_since_nth(
        df, ["key"], "time", "id", places, lit(timestamp_at(0))
    )
    expected = [
        int(current - lagged)
        for current, lagged in zip(seconds, [0] * places + seconds)
    ]
    assert [
        row.elapsed_seconds for row in elapsed_df.orderBy("id").collect()
    ] == expected


def test_merge_rankings_replaces_counts_drops_zeros_and_preserves_extra_columns(spark):
    updates = [
        update(1, "a", 9),
        update(2, "a", 2),
        update(3, "c", 2),
        update(4, "b", 7),
        update(5, "b", 0),
    ]
    merged_df = merge_rankings(
        make_df(
            spark,
            [*updates, *updates, update(6, "c", -1), update(7, "d", 1)],
            UPDATES_SCHEMA,
        ),
        n=2,
    )
    assert merged_df.select("place", "item", "item_count", "update_id").collect() == [
        (1, "a", 2, 2),
        (2, "c", 2, 3),
    ]


def test_item_reenters_top_n_and_invalid_updates_are_rejected(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", UPDATES_SCHEMA)
    job = LatestRanking(spark, str(tmp_path / "job"), n=1)
    assert (
        job.run(source.deliver(update(1, "a", 5), update(2, "b", 9)))
        .ranking.read()
        .first()
        .item
        == "b"
    )
    job.run(
        source.deliver(
            update(3, "b", 1),
            update(0, "b", 50),
            update(4, None, 7),
            update(5, "a", -1),
        )
    )
    assert job.ranking.read().first().item == "a"
    assert sorted(row.reason for row in job.rejected.read().collect()) == [
        "negative_count",
        "no_item",
    ]


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark):
    df = spark.range(300).select(
        (col("id") % 2).alias("group"), "id", (col("id") % 7).alias("n")
    )
    expected = to_multiset(top_n(df, 20, "n", "id", per=["group"]))
    with session_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 5}):
        assert to_multiset(top_n(df, 20, "n", "id", per=["group"])) == expected


def reference_rankings(counts: dict[tuple[int, str], int], n: int) -> Counter:
    latest_counts, expected = {}, Counter()
    for tick in sorted({tick for tick, _ in counts}):
        latest_counts |= {
            item: count
            for (update_tick, item), count in counts.items()
            if update_tick == tick
        }
        top_items = sorted(
            (-count, item) for item, count in latest_counts.items() if count
        )[:n]
        expected.update(
            (tick, rank, item, -negated_count)
            for rank, (negated_count, item) in enumerate(top_items, start=1)
        )
    return expected


@pytest.mark.parametrize(
    "ticks", [[7], range(-16, 16), range(33), range(0, 10**9, 10**7)]
)
def test_top_n_over_time_matches_reference_implementation(spark, ticks):
    rng = random.Random(len(ticks))
    counts = {
        (rng.choice(ticks), rng.choice("abcdefghijkl")): rng.randrange(5)
        for _ in range(150)
    }
    df = make_df(
        spark,
        [(*key, count) for key, count in counts.items()],
        "tick BIGINT, item STRING, n BIGINT",
    )
    assert to_multiset(top_n_over_time(df, 3, "n", "item")) == reference_rankings(
        counts, 3
    )


def test_snapshots_match_reference_for_long_stream_with_late_updates(spark, tmp_path):
    rng, source, counts = (
        random.Random(3),
        FileStreamSource(spark, tmp_path / "in", UPDATES_SCHEMA),
        {},
    )
    for hour in (0, 2, 4, 6, 1, 8):
        batch = {
            (hour * 3_600 + rng.randrange(5), rng.choice("abcdefgh")): rng.randrange(4)
            for _ in range(6)
        }
        source.deliver(*(update(*key, count) for key, count in batch.items()))
        counts |= batch
    job = RankingSnapshots(spark, str(tmp_path / "job"), n=3, every=1).run(
        source.stream()
    )
    assert to_multiset(job.snapshots.read()) == Counter(
        (timestamp_at(tick + 1), *rest) for tick, *rest in reference_rankings(counts, 3)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda spark, job_dir: SlidingWindow(length=5, slide=3),
        lambda spark, job_dir: SlidingWindow(length=5, slide=0),
        lambda spark, job_dir: RollingTop(
            spark, job_dir, "key", "time", SlidingWindow(), n=0
        ),
        lambda spark, job_dir: ClosedWindowTop(
            spark, job_dir, "key", "time", SlidingWindow(), n=1, wait=-1
        ),
        lambda spark, job_dir: LatestRanking(spark, job_dir, n=-1),
        lambda spark, job_dir: RankingSnapshots(spark, job_dir, n=0),
        lambda spark, job_dir: RankingSnapshots(spark, job_dir, every=0),
        lambda spark, job_dir: merge_rankings(make_df(spark, [], UPDATES_SCHEMA), n=0),
        lambda spark, job_dir: elapsed_since_nth(
            make_df(spark, [], UPDATES_SCHEMA), [], "reported_at", "update_id", 0, now()
        ),
    ],
)
def test_out_of_range_parameters_raise_value_error(spark, tmp_path, make):
    with pytest.raises(ValueError, match="must be at least"):
        make(spark, str(tmp_path))
