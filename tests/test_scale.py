"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    lpad,
    octet_length,
    sequence,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from millrace.functions.times import add_seconds
from millrace.operators.assembly import MultiwayIntervalJoin
from millrace.operators.cascade import compute_hop_distances
from millrace.operators.chains import materialize_with_skew_estimate
from millrace.operators.counts import count_by_key
from millrace.operators.dedup import first_per_key
from millrace.operators.horizon import MAX_GROUP_ROWS
from millrace.operators.joins import lookup
from millrace.operators.offsets import missed_messages, replay_ranges, unread_messages
from millrace.operators.ordered import balanced_blocks
from millrace.operators.ranking import top_n
from millrace.operators.reach import exact_reach, reach_growth, sharded_edges
from millrace.plans import events, ingestion
from millrace.scratch import materialize
from millrace.sinks.database import DatabaseTable
from millrace.sinks.table import KeyedTable
from millrace.sources.datasets import SCHEMAS, read_table
from millrace.streaming.horizon import HorizonDedup
from millrace.streaming.job import get_column_bounds
from millrace.streaming.resends import ResendCounts
from tests.support import (
    FileStreamSource,
    add_file,
    timestamp_at,
    to_multiset,
    executed_plan,
    make_df,
    session_settings,
    written_plans,
)

FOLLOWER_LISTS_SCHEMA = "account STRING, followers ARRAY<STRING>"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
PARSING_JOBS = [
    events.extract_api_events,
    events.page_view_rejects,
    events.daily_active_users,
    events.event_lateness_report,
]


@pytest.mark.parametrize("job", PARSING_JOBS)
def test_json_is_parsed_once_in_jvm_with_topic_filter_pushdown(spark, sample_data, job):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1_000,
        },
    ):
        plan = executed_plan(job(spark, str(sample_data)))
    assert plan.count("parseJson") == 1
    assert "EqualTo(topic," in plan
    assert "msg_key" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("file", "is_shuffled"),
    [("documents.parquet", True), ("documents.parquet/part", False)],
)
def test_read_table_repartitions_single_row_group_file_but_not_directory(
    spark, sample_data, tmp_path, file, is_shuffled
):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(
        pq.read_table(sample_data / "documents.parquet"),
        tmp_path / file,
        compression="none",
    )
    plan = executed_plan(
        read_table(spark, str(tmp_path), "documents", spread=True).select("doc_id")
    )
    assert ("Exchange" in plan) == (
        is_shuffled and spark.sparkContext.defaultParallelism > 1
    )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).select(
        (col("id") % 2).alias("group"), "id", col("id").alias("n")
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(top_n(df, 3, "n", "id", per=["group"])),
    )
    assert "TakeOrderedAndProject" in executed_plan(top_n(df, 3, "n", "id"))


def test_first_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial",
        executed_plan(first_per_key(df, ["key"], ["id"])),
    )


def test_balanced_blocks_splits_only_hot_keys(spark):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5_000)
    )
    block_counts = df.groupBy("key").agg(
        count_distinct(balanced_blocks(df, "id", only_hot=["key"])).alias("n")
    )
    [(hot_key, n_blocks)] = block_counts.filter("n > 0").collect()
    assert hot_key is None and n_blocks > 8


def test_balanced_blocks_splits_rows_with_same_timestamp(spark):
    df = spark.range(60_000).withColumn(
        "time", when(col("id") % 2 == 0, 5).otherwise(col("id") * 1_000)
    )
    block_sizes = df.groupBy(balanced_blocks(df, "time", "id")).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 60_000 / 8


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", greatest(col("id") % 1_000, lit(900))
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with session_settings(spark, NO_BROADCAST | small_partition_conf):
        plan = executed_plan(
            lookup(df, count_by_key(df, ["key"]), ["key"]).agg(
                F.sum(col("n") + col("id"))
            )
        )
    assert "skew=true" in plan


def test_binned_range_join_handles_large_offset_gap(spark):
    partition_cols = [lit("t").alias("topic"), lit(0).alias("partition_id")]
    offset = when(col("id") < 200_000, col("id")).otherwise(col("id") + 2**36)
    log = spark.range(400_000).select(*partition_cols, offset.alias("log_offset"))
    bound_cols = [offset.alias("start_offset"), (offset + 4).alias("next_offset")]
    ranges = spark.range(0, 400_000, 4).select(*partition_cols, *bound_cols)
    full_range = make_df(
        spark, [("t", 0, -5, 2**63 - 1)], "t STRING, p INT, start BIGINT, next BIGINT"
    )
    with session_settings(spark, NO_BROADCAST):
        assert replay_ranges(log, ranges.union(full_range)).count() == 800_000


@pytest.fixture
def task_bytes(spark, monkeypatch) -> int:
    """Lower the target bytes per task so that a few megabytes of text need more tasks than there are cores."""
    size = 1_000_000 // max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(
        "millrace.operators.offsets._TEXT_BYTES_PER_TASK", size, raising=False
    )
    return size


def max_bytes_per_task(df, text_col: str) -> int:
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        F.sum(octet_length(text_col)).alias("size")
    )
    return partition_sizes.agg(F.max("size")).first()[0]


@pytest.mark.parametrize(
    ("n_messages", "n_consumers", "length"),
    [(8_000, 1, 500), (2_000, 4, 500), (2_000, 1, 2_000)],
)
def test_missed_messages_bounds_bytes_per_task(
    spark, task_bytes, n_messages, n_consumers, length
):
    position_cols = [
        lit("t").alias("topic"),
        lit(0).alias("partition_id"),
        col("id").alias("log_offset"),
    ]
    # Only the last message is consumed, and it is a resend of the first.
    message_col = lpad((col("id") % n_messages).cast("string"), length, "0").alias(
        "message"
    )
    ranges = [
        (str(n), "t", 0, 1, 0, n_messages, 2**63 - 1, timestamp_at(0), None, None)
        for n in range(n_consumers)
    ]
    messages = spark.range(n_messages + 1).select(*position_cols, message_col)
    missed = missed_messages(messages, make_df(spark, ranges, SCHEMAS["batch_ranges"]))
    assert max_bytes_per_task(missed, "message") < 2 * task_bytes
    expected_payloads = [str(n).zfill(length) for n in range(1, n_messages)]
    assert to_multiset(missed) == Counter(
        (str(n), payload) for n in range(n_consumers) for payload in expected_payloads
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_missed_messages_deduplicates_within_bins_before_payload_shuffle(
    spark, settings
):
    schema = "topic STRING, partition_id BIGINT, log_offset BIGINT, message STRING"
    messages = make_df(
        spark, [("t", 0, n, ["a", "a ", None][n % 3]) for n in range(1_000)], schema
    )
    ranges = make_df(
        spark,
        [("c", "t", 0, 1, 0, 999, 1_000, timestamp_at(0), None, None)],
        SCHEMAS["batch_ranges"],
    )
    with session_settings(spark, settings | {"spark.sql.adaptive.enabled": False}):
        missed = missed_messages(messages, ranges)
        plan_nodes = re.findall(
            r"(Exchange|HashAggregate|Join)(.*)", executed_plan(missed)
        )
    assert [name for name, _ in plan_nodes[2:6]] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Join",
    ]
    assert "_bin" in plan_nodes[3][1] and missed.collect() == [("c", "a ")]


def test_database_batch_dedup_bounds_bytes_per_task(
    spark, tmp_path, monkeypatch, task_bytes
):
    log = [
        ("api_events", 0, n, timestamp_at(0), None, str(n).zfill(1_000).encode())
        for n in range(2_000)
    ]
    ranges = [
        (consumer, "api_events", 0, 1, 0, 0, 2_000, timestamp_at(0), None, None)
        for consumer in "ab"
    ]
    for name, rows in {"message_log": log, "batch_ranges": ranges}.items():
        add_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
    original_append_batches = DatabaseTable.append_batches
    task_sizes = []

    def measure_and_append(table, df, *args):
        task_sizes.append(max_bytes_per_task(df, "event_object"))
        original_append_batches(table, df, *args)

    monkeypatch.setattr(DatabaseTable, "append_batches", measure_and_append)
    assert ingestion.load_event_batches_database(spark, str(tmp_path)).count() == 4_000
    assert max(task_sizes) < 2 * task_bytes


@pytest.mark.parametrize(("n_stars", "reach"), [(1, 100_001), (3, 200_001)])
def test_high_degree_posters_are_sharded_and_not_exploded_per_url(
    spark, n_stars, reach
):
    followers = sequence(col("id") * 50_000 + 1, col("id") * 50_000 + 100_000).cast(
        "array<string>"
    )
    high_degree_accounts = spark.range(n_stars).select(
        col("id").cast("string").alias("account"), followers.alias("followers")
    )
    follower_lists = high_degree_accounts.union(
        make_df(spark, [("minor", ["1", str(reach - 1), "new"])], FOLLOWER_LISTS_SCHEMA)
    )
    assert (
        count_by_key(sharded_edges(follower_lists), ["poster", "shard"])
        .agg(F.max("n"))
        .first()[0]
        <= 1_024
    )

    # Exploding one high-degree poster's followers for each of these URLs would produce ten billion rows.
    posters = explode(lit([*map(str, range(n_stars)), "minor"])).alias("poster")
    reach_by_url = exact_reach(
        spark.range(100_000).select(col("id").alias("url"), posters),
        follower_lists,
        ["url"],
    )
    assert reach_by_url.drop("url").distinct().collect() == [
        (n_stars + 1, reach, n_stars * 100_000 + 3)
    ]


def test_reach_growth_matches_set_based_reference_across_poster_tiers(
    spark, monkeypatch
):
    monkeypatch.setattr("millrace.operators.reach._PEER_FOLLOWERS", 8)
    monkeypatch.setattr("millrace.operators.reach._MAX_PEERS", 2)
    rng = random.Random(0)
    followers = {str(n): list(map(str, rng.sample(range(40), 3 * n))) for n in range(8)}
    posts = [
        (url, rng.randrange(4), str(rng.randrange(9)))
        for url in range(150)
        for _ in range(url % 7)
    ]
    expected = Counter()
    for url, step in {post[:2] for post in posts}:
        previous_audience, current_audience = (
            {
                follower
                for post_url, post_step, poster in posts
                if post_url == url and post_step <= end
                for follower in followers.get(poster, [])
            }
            for end in (step - 1, step)
        )
        expected[
            url, step, len(current_audience - previous_audience), len(current_audience)
        ] = 1
    edges = materialize(
        sharded_edges(make_df(spark, list(followers.items()), FOLLOWER_LISTS_SCHEMA)),
        "edges",
    )
    growth = reach_growth(
        make_df(spark, posts, "url INT, step INT, poster STRING"),
        edges,
        ["url"],
        "step",
    )
    assert to_multiset(growth) == expected


@pytest.mark.parametrize(
    ("max_followed", "n_shuffles"),
    [(100_000, 1), (0, 2)],
    ids=["ordinary", "hot follower"],
)
def test_exact_reach_matches_set_based_reference_and_limits_follower_shuffles(
    spark, monkeypatch, max_followed, n_shuffles
):
    monkeypatch.setattr("millrace.operators.reach._PEER_FOLLOWERS", 8)
    monkeypatch.setattr("millrace.operators.reach._MAX_PEERS", 2)
    monkeypatch.setattr("millrace.operators.reach._MAX_FOLLOWED", max_followed)
    rng = random.Random(1)
    followers = {str(n): list(map(str, rng.sample(range(40), 3 * n))) for n in range(8)}
    follower_lists = [
        *followers.items(),
        ("7", [None, *followers["7"][:5]]),
        ("8", None),
        (None, ["1", "stray"]),
    ]
    posters = {
        url: rng.choices([*followers, "8", "unknown", None], k=1 + url % 6)
        for url in range(100)
    }
    posters[None] = ["1", "1", "6", "7"]
    expected = Counter()
    for url, names in posters.items():
        audiences = [followers.get(name, []) for name in set(names) - {None}]
        expected[
            url, len(audiences), len(set().union(*audiences)), sum(map(len, audiences))
        ] = 1
    posts = make_df(
        spark,
        [(url, name) for url, names in posters.items() for name in names],
        "url INT, poster STRING",
    )

    with session_settings(spark, NO_BROADCAST), written_plans() as plans:
        assert (
            to_multiset(
                materialize(
                    exact_reach(
                        posts,
                        make_df(spark, follower_lists, FOLLOWER_LISTS_SCHEMA),
                        ["url"],
                    ),
                    "reach",
                )
            )
            == expected
        )
    # Skip the first plan, which builds the edges.
    shuffle_keys = re.findall(r"Exchange hashpartitioning(.*)", "".join(plans[1:]))
    assert sum("follower#" in keys for keys in shuffle_keys) == n_shuffles


def test_interval_join_distributes_hot_key_across_tasks(spark):
    interval_join = MultiwayIntervalJoin(
        {side: ["user", "time"] for side in "abc"}, "time", 30
    )
    hot_key_df = spark.range(60).select(
        lit(1).alias("user"), timestamp_millis("id").alias("time")
    )
    with session_settings(spark, NO_BROADCAST):
        joined_df = interval_join.combinations(
            interval_join.tagged(dict.fromkeys("abc", hot_key_df))
        )
        rows_per_task = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 60**3 and max(rows_per_task) < 60**3 / 3


def test_one_to_one_sequential_and_parallel_paths_match_on_large_group(spark):
    interval_join = MultiwayIntervalJoin(
        {side: ["user", "time"] for side in "ab"}, "time", 30
    )
    side = when(F.hash("id") % 3 == 0, "a").otherwise("b").alias("side")
    df = spark.range(20_000).select(
        lit(1).alias("user"), side, timestamp_seconds(col("id") * 9).alias("time")
    )
    sequential_df, parallel_df = (
        materialize(interval_join.one_to_one(df, limit), "outcomes")
        for limit in (20_000, 1)
    )
    assert to_multiset(interval_join.records(sequential_df)) == to_multiset(
        interval_join.records(parallel_df)
    )
    assert to_multiset(interval_join.leftovers(sequential_df)) == to_multiset(
        interval_join.leftovers(parallel_df)
    )


def test_replay_pushes_down_offset_bounds_and_empty_backlog_skips_scan(
    spark, sample_data
):
    log = read_table(spark, str(sample_data), "message_log")
    topic, partition, offset = log.select("topic", "partition_id", "log_offset").first()
    schema = "consumer STRING, topic STRING, partition_id BIGINT, start_offset BIGINT, next_offset BIGINT"
    ranges = make_df(spark, [("c", topic, partition, offset, offset + 9)], schema)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        backlog_ranges = ranges.withColumnRenamed("next_offset", "end_offset")
        for messages in (
            replay_ranges(log, ranges),
            unread_messages(log, backlog_ranges),
        ):
            plan = executed_plan(messages)
            assert (
                f"EqualTo(topic,{topic})" in plan
                and f"LessThanOrEqual(log_offset,{offset + 8})" in plan
            )
    assert "FileScan" not in executed_plan(
        unread_messages(log, ranges.withColumn("end_offset", col("start_offset")))
    )


def test_balanced_blocks_computes_boundaries_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    balanced_blocks(spark.range(5_000).mapInArrow(count_rows, "id BIGINT"), "id")
    assert rows_read.value == 5_000


def test_hop_distances_cover_every_node_in_long_cycle(spark):
    follower_lists = make_df(
        spark,
        [(str(n), [str((n + 1) % 20)]) for n in range(20)],
        "account STRING, followers ARRAY<STRING>",
    )
    distances = compute_hop_distances(
        make_df(spark, [("x", "0")], "url STRING, poster STRING"),
        follower_lists,
        ["url"],
    )
    assert sorted((row.hops, row.account) for row in distances.collect()) == [
        (n, str(n)) for n in range(20)
    ]


def test_hop_distances_support_more_urls_than_fit_in_one_bitmask(spark):
    follower_lists = make_df(
        spark,
        [(str(n), [str(n // 2), None]) for n in range(150)],
        "account STRING, followers ARRAY<STRING>",
    )
    distances = compute_hop_distances(
        make_df(spark, [(n, str(n)) for n in range(150)], "url INT, poster STRING"),
        follower_lists,
        ["url"],
    )
    assert to_multiset(distances) == Counter(
        (n, str(n >> hops), hops)
        for n in range(150)
        for hops in range(n.bit_length() + 1)
    )


def test_key_filter_is_pushed_down_to_every_keyed_table_part(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["time"])
    for n in range(3):
        table.upsert(make_df(spark, [(timestamp_at(n), n)], "time TIMESTAMP, n INT"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            executed_plan(table.read().filter(col("time") >= timestamp_at(2))).count(
                "GreaterThanOrEqual(time,"
            )
            == 3
        )


def test_lookback_filter_from_batch_bounds_is_pushed_down(spark, tmp_path):
    stored_df = KeyedTable(spark, str(tmp_path), ["time"]).upsert(
        make_df(spark, [(timestamp_at(0),)], "time TIMESTAMP")
    )
    recent_df = stored_df.filter(
        col("time") >= add_seconds(get_column_bounds(stored_df, "time").low, -600)
    )
    assert "GreaterThanOrEqual(time," in executed_plan(recent_df)


def test_horizon_dedup_shuffles_payloads_once(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )
    job = HorizonDedup(spark, str(tmp_path / "job"), ["key"], "time", ["id"], 600)
    with session_settings(spark, NO_BROADCAST), written_plans() as plans:
        job.run(source.deliver(*((timestamp_at(n), n, str(n % 7)) for n in range(20))))
    # Expect one shuffle for the payloads and one for their keep/drop decisions.
    assert plans[-1].count("Exchange") == 2


@pytest.mark.parametrize(
    ("n_single", "n_copies"), [(0, 0), (0, 500), (200_000, 1), (200_000, 50_000)]
)
def test_skew_estimate_is_upper_bound_with_low_sensitivity_to_other_keys(
    spark, n_single, n_copies
):
    df = spark.range(n_single + n_copies).select(
        when(col("id") < n_single, col("id")).alias("key")
    )
    materialized_df, max_group_estimate = materialize_with_skew_estimate(
        df, ["key"], "rows"
    )
    assert materialized_df.count() == n_single + n_copies
    assert n_copies <= max_group_estimate <= 4 * n_copies + 10 * n_single**0.5


def test_horizon_dedup_counts_keys_only_when_skew_is_possible(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )
    job = HorizonDedup(spark, str(tmp_path / "job"), ["key"], "time", ["id"], 600)

    def runs_hot_key_detection(rows):
        with written_plans() as plans:
            job.run(source.deliver(*rows))
        return any("_hot" in plan for plan in plans)

    assert not runs_hot_key_detection(
        (timestamp_at(-1), n, str(n // 2)) for n in range(MAX_GROUP_ROWS + 1)
    )
    late_row, *duplicates = (
        (timestamp_at(n // 100), n, "same") for n in range(MAX_GROUP_ROWS + 1)
    )
    assert runs_hot_key_detection(duplicates)
    # A single late row causes all stored duplicates to be re-evaluated, which makes their key hot.
    assert runs_hot_key_detection([late_row])
    assert sorted(
        row.id for row in job.kept().filter(col("key") == "same").collect()
    ) == [0, 60_100]


def test_resend_counts_scans_counts_and_payloads_separately_once_each(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "topic STRING, message STRING, arrived_at TIMESTAMP"
    )
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": 1_000}
    ), written_plans() as plans:
        ResendCounts(spark, str(tmp_path / "job")).run(
            source.deliver(*(("a", str(n % 7), timestamp_at(n)) for n in range(10)))
        )
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plans[-1])
    assert len(pushed_filters) == 2
    assert (
        "IsNotNull(message)" in pushed_filters[0]
        and "IsNotNull(n_deliveries)" in pushed_filters[1]
    )
    assert "BuildLeft" not in plans[-1], "the texts are broadcast"
