"""Tests comparing approximate aggregations with exact counts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, sequence

from millrace.functions.sketches import distinct_sketch
from millrace.operators.reach import approx_reach
from millrace.operators.visitors import VisitorSketches, approx_visitor_counts
from millrace.plans import audiences, trending
from millrace.streaming.trending import HeavyHitters
from tests.made_up import generate_datasets, write_datasets
from tests.support import FileStreamSource, to_multiset, make_df, run_duckdb_sql

EXACT_SQL = {
    audiences.approx_page_visitors: audiences.EXACT_PAGE_VISITORS_SQL,
    audiences.visitor_sketch_rollup: audiences.EXACT_VISITOR_ROLLUP_SQL,
    audiences.approx_url_reach: audiences.EXACT_URL_REACH_SQL,
    trending.approx_rolling_active_users: trending.EXACT_ROLLING_ACTIVE_USERS_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_data")
    return write_datasets(tmp_path_factory.mktemp("odd"), generate_datasets(seed=1))


def index_by_key(rows) -> dict:
    rows = list(to_multiset(rows).elements())
    values_by_key = {row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.06 * n + 3
        assert (estimates[key] == 0) == (n == 0)


@pytest.mark.parametrize("job", EXACT_SQL, ids=lambda job: job.__name__)
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, job):
    assert_close(
        index_by_key(job(spark, str(data_dir))),
        index_by_key(run_duckdb_sql(data_dir, EXACT_SQL[job])),
    )


def test_high_cardinality_sketch_is_accurate_and_compact(spark):
    views_df = spark.range(400_000).select(
        lit("home").alias("page_name"), (col("id") % 300_000).alias("visitor")
    )
    assert_close(index_by_key(approx_visitor_counts(views_df)), {("home",): 300_000})
    sketch_sizes = views_df.agg(
        *(length(distinct_sketch("visitor", precision)) for precision in (8, 13))
    ).first()
    assert sketch_sizes[0] < 400 < sketch_sizes[1] < 8_400


@pytest.mark.parametrize("precision", [3, 22])
def test_rejects_out_of_range_precision(spark, precision):
    with pytest.raises(ValueError, match="precision"):
        distinct_sketch("visitor", precision)


def test_reach_counts_empty_string_followers_and_ignores_nulls(spark):
    posts_df = make_df(
        spark, [("x", "a"), ("y", "b"), ("z", None)], "url STRING, poster STRING"
    )
    followers_df = make_df(
        spark, [("a", [""]), ("b", [None])], "account STRING, followers ARRAY<STRING>"
    )
    assert index_by_key(approx_reach(posts_df, followers_df, ["url"])) == {
        ("x",): 1,
        ("y",): 0,
        ("z",): 0,
    }


def test_reach_is_within_tolerance_with_and_without_follower_skew(spark):
    id_ranges = [
        ("star", 1, 50_000),
        ("twin", 1, 50_000),
        ("rival", 25_001, 75_000),
        ("minor", 49_901, 50_100),
    ]
    followers_col = sequence("first", "last").cast("array<string>").alias("followers")
    followers_df = make_df(
        spark, id_ranges, "account STRING, first INT, last INT"
    ).select("account", followers_col)
    post_rows = [(name, poster) for name, *_ in id_ranges for poster in ("star", name)]
    posts_df = make_df(spark, post_rows, "url STRING, poster STRING")
    exact = {
        ("star",): 50_000,
        ("twin",): 50_000,
        ("rival",): 75_000,
        ("minor",): 50_100,
    }
    assert_close(index_by_key(approx_reach(posts_df, followers_df, ["url"])), exact)


def test_visitor_sketch_merge_is_idempotent(spark, tmp_path):
    schema = "page_name STRING, visitor STRING, view_second INT"
    sketches = VisitorSketches(spark, str(tmp_path))
    first_day_df = make_df(spark, [("p", "1", 0), ("p", "2", 5), ("q", "2", 9)], schema)
    sketches.add(first_day_df)
    sketches.add(make_df(spark, [("p", "2", 86_400), ("p", "3", 86_401)], schema))
    initial_counts = index_by_key(sketches.rollup())
    sketches.add(first_day_df)
    assert index_by_key(sketches.rollup()) == initial_counts
    assert (
        initial_counts["p", None],
        initial_counts["q", None],
        initial_counts[None, None],
    ) == (3, 1, 3)


def assert_frequent(estimates: dict, exact: dict, one_in: int) -> None:
    threshold = sum(exact.values()) / one_in
    assert {key for key, n in exact.items() if n > 2 * threshold} <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= threshold
        assert exact[key] - threshold <= estimate <= exact[key]


def test_frequent_words(spark, data_dir):
    exact = run_duckdb_sql(data_dir, trending.EXACT_WORD_COUNTS_SQL)
    assert_frequent(
        index_by_key(trending.approx_frequent_words(spark, str(data_dir))),
        index_by_key(exact),
        one_in=1_000,
    )


def test_heavy_hitters_detects_slow_growing_key_after_summary_reaches_capacity(
    spark, tmp_path
):
    rng = random.Random(1)
    source = FileStreamSource(spark, tmp_path / "in", "word STRING")
    batches = [[f"early{n}" for n in range(25)] * 12]
    batches += [
        ["steady"] * 11 + [f"rare{rng.random()}" for _ in range(15)] for _ in range(14)
    ]
    for words in batches:
        source.deliver(*zip(words))
    job = HeavyHitters(spark, str(tmp_path / "job"), "word", capacity=20).run(
        source.stream()
    )
    estimates = index_by_key(job.frequent(one_in=10))
    assert job.summary.read().count() == 22
    assert estimates.keys() == {("steady",)}
    assert_frequent(
        estimates, Counter((word,) for words in batches for word in words), one_in=10
    )
