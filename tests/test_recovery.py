"""Recovery tests: streaming jobs interrupted after each write must produce the same tables as uninterrupted runs."""

import os
import random

import pytest
from pyspark.sql.functions import col

from millrace.files import FileSystem
from millrace.operators.assembly import MultiwayIntervalJoin
from millrace.operators.custom import Reducer
from millrace.operators.messages import decode_messages
from millrace.operators.windows import SlidingWindow
from millrace.operators.words import count_words
from millrace.sources.datasets import SCHEMAS
from millrace.streaming.audience import ReachGrowth
from millrace.streaming.counting import GlobalCount
from millrace.streaming.horizon import HorizonDedup
from millrace.streaming.job import AppendJob, UpsertJob
from millrace.streaming.rankings import LatestRanking
from millrace.streaming.trending import ClosedWindowTop, RollingCounts, RollingTop
from tests.made_up import generate_datasets
from tests.support import START, FileStreamSource, make_df

DATA = generate_datasets(seed=4)
WINDOW = SlidingWindow(9, 3)
ASSEMBLY = MultiwayIntervalJoin(
    {"f": ["user_id", "arrived_at"], "m": ["user_id", "arrived_at"]}, "arrived_at", 30
)
CONCAT_REDUCER = Reducer(
    "spelled STRING", ("",), lambda state, row: (f"{state[0]}/{row['word']}",)
)


def identity(stream):
    return stream


def tag_sides_by_gender(stream):
    return stream.filter(col("gender").isin("f", "m")).select(
        "user_id", col("gender").alias("side"), "arrived_at"
    )


def make_reach_growth_job(spark, folder):
    return ReachGrowth(
        spark, folder, make_df(spark, DATA["follower_lists"], SCHEMAS["follower_lists"])
    )


def top_up_to_batch(spark, folder, txid):
    return RollingTop(
        spark, folder, "word", "emitted_at", WINDOW, 1, late=col("txid") > txid
    )


def test_job_creates_tables_on_empty_source_and_resumes_with_new_data(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "txid BIGINT, partition_id BIGINT, log_offset BIGINT"
    )
    job = GlobalCount(spark, str(tmp_path / "job"))
    assert job.run(source.stream()).total().collect() == []
    assert job.run(source.deliver((1, 0, 0), (2, 0, 1))).total().collect() == [(2, 2)]


def test_job_folder_rejects_different_job_or_settings(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "in", SCHEMAS["word_stream"]).stream()
    folder = str(tmp_path / "job")
    RollingCounts(spark, folder, "word", "emitted_at", WINDOW).run(stream)
    for other_job in (
        GlobalCount(spark, folder),
        RollingCounts(spark, folder, "word", "emitted_at", SlidingWindow(6, 3)),
    ):
        with pytest.raises(ValueError, match="belongs to"):
            other_job.run(stream)


@pytest.mark.parametrize(
    ("dataset", "make_job", "settings"),
    [
        ("rank_updates", LatestRanking, [(10,), (3,)]),
        (
            "word_stream",
            HorizonDedup,
            [
                (["word"], "emitted_at", [tiebreaker], 5)
                for tiebreaker in ("log_offset", "txid")
            ],
        ),
        (
            "word_stream",
            ClosedWindowTop,
            [("word", "emitted_at", WINDOW, 1, delay) for delay in (5, 6)],
        ),
        ("word_stream", top_up_to_batch, [(1,), (2,)]),
    ],
)
def test_restart_rejects_changes_to_settings_that_affect_results(
    spark, tmp_path, dataset, make_job, settings
):
    stream = FileStreamSource(spark, tmp_path / "in", SCHEMAS[dataset]).stream()
    folder = str(tmp_path / "job")
    make_job(spark, folder, *settings[0]).start(stream).awaitTermination()
    with pytest.raises(ValueError, match="belongs to"):
        make_job(spark, folder, *settings[1]).start(stream)


def test_restored_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "word STRING")
    AppendJob(spark, str(tmp_path / "job")).run(source.deliver(("recent",)))
    source.deliver(("restored",))
    os.utime(max(source.folder.iterdir()), (START.timestamp(), START.timestamp()))
    result_df = (
        AppendJob(spark, str(tmp_path / "job")).run(source.stream()).table.read()
    )
    assert sorted(result_df.collect()) == [("recent",), ("restored",)]


def test_running_job_processes_new_files(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "sentence STRING")
    job = UpsertJob(spark, str(tmp_path / "job"), ["word"])
    query = job.start(
        count_words(source.deliver(("a b",)), "sentence"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        source.deliver(("b",))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.table.read().collect()) == [("a", 1), ("b", 2)]
