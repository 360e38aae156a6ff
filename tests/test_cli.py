"""Tests for the CLI's list and run commands and the README examples."""

import re
from pathlib import Path

import pytest

from millrace.catalog import discover_jobs
from millrace.cli import main
from millrace.sinks.table import Table
from millrace.sources.datasets import SCHEMAS
from tests.support import add_file, timestamp_at

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_listed_with_its_purpose(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    for name, job in discover_jobs().items():
        assert re.search(rf"{name} +{re.escape(job.purpose)}", stdout)
        assert f"`{name}`" in README


def test_output_option_writes_result_to_parquet(spark, sample_data, tmp_path):
    main(["run", "top_words", str(sample_data), "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_job_accepts_settings_as_cli_options(spark, sample_data, tmp_path):
    main(
        [
            "run",
            "top_words",
            str(sample_data),
            "--top",
            "3",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    main(
        [
            "run",
            "restart_positions",
            str(sample_data),
            "--from-start",
            "--output",
            str(tmp_path / "starts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "starts")).select(
        "reason"
    ).distinct().collect() == [("forced",)]


@pytest.mark.parametrize(
    ("job", "options", "complaint"),
    [
        ("rolling_top_words", "--length 5", "length must be at least 6"),
        ("rolling_top_words", "--top 0", "must be at least 1"),
        ("elapsed_since_nth_update", "--places 0", "places must be at least 1"),
        (
            "assemble_three_sides",
            "--fields user_id height",
            "no side has the output fields",
        ),
    ],
)
def test_rejects_invalid_options(spark, sample_data, job, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        main(["run", job, str(sample_data), *options.split()])


def test_streaming_job_resumes_from_checkpoint(spark, tmp_path):
    posts_dir = tmp_path / "post_feed.parquet"
    command = [
        "run",
        "word_count_stream",
        str(tmp_path),
        "--folder",
        str(tmp_path / "job"),
    ]
    add_file(posts_dir, [(1, timestamp_at(0), "p", "a b", None)], SCHEMAS["post_feed"])
    main(command)
    # Corrupt the processed file to verify that the job never reads it again.
    next(posts_dir.iterdir()).write_text("no longer Parquet")
    add_file(posts_dir, [(2, timestamp_at(1), "p", "b", None)], SCHEMAS["post_feed"])
    main([*command, "--output", str(tmp_path / "counts")])
    assert sorted(spark.read.parquet(str(tmp_path / "counts")).collect()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_ingestion_job_reads_topic_and_table_from_settings_file(spark, tmp_path):
    log_rows = [
        (topic, 0, 0, timestamp_at(0), None, b'{"userId":%d}' % user_id)
        for user_id, topic in enumerate(["api_events", "clicks"])
    ]
    add_file(tmp_path / "message_log.parquet", log_rows, SCHEMAS["message_log"])
    (tmp_path / "own.toml").write_text(
        f'topic = "clicks"\ntable = "{tmp_path}/table"\n'
    )
    main(
        [
            "run",
            "ingest_user_events",
            str(tmp_path),
            "--settings-file",
            str(tmp_path / "own.toml"),
        ]
    )
    assert Table(spark, f"{tmp_path}/table").read().collect() == [(1, '{"userId":1}')]


@pytest.mark.parametrize(
    "example",
    re.findall(r"```python\n(.*?)```", README, re.DOTALL),
    ids=["job", "operator"],
)
def test_readme_examples_run(spark, sample_data, tmp_path, capsys, example):
    exec(
        example,
        {"spark": spark, "data_dir": str(sample_data), "job_folder": str(tmp_path)},
    )
    assert "only showing top 20 rows" in capsys.readouterr().out
