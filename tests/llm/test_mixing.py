from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm.mixing import plan_curriculum, training_order
from millrace.llm.recipe import sharpening_schedule
from tests.llm.corpus import make_documents, kept_its_columns, uses_python_udf


def make_source_documents(spark, rows):
    return make_documents(
        spark,
        [(doc_id, None, source, n) for doc_id, source, n in rows],
        ", source string, n bigint",
    )


def make_schedule(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weights array<double>")


def test_training_order_tracks_cumulative_schedule_weights(spark):
    curves = {
        "early": [2.0, 0.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "hill": [1.0, 3.0, 1.0],
    }
    knots = [0, 0.25, 1]
    times = np.linspace(0, 1, 4001)
    docs = make_source_documents(
        spark, [(i, source, 1 + i % 7) for source in curves for i in range(400)]
    )
    plan = plan_curriculum(
        docs, make_schedule(spark, *curves.items()), col("n"), knots=knots
    )
    ordered_df = training_order(plan)
    rows = ordered_df.collect()

    assert [row.position for row in rows] == sorted(row.position for row in rows)
    cumulative_weights = {
        source: np.interp(times, knots, weights).cumsum()
        for source, weights in curves.items()
    }
    scale = (
        3
        * rows[0].source_size
        / sum(curve[-1] for curve in cumulative_weights.values())
    )
    for source, curve in cumulative_weights.items():
        for step in range(0, 4001, 250):
            sampled_size = sum(
                row.n
                for row in rows
                if row.source == source and row.position <= times[step]
            )
            assert sampled_size == pytest.approx(curve[step] * scale, abs=5)
    assert all(map(kept_its_columns, rows)) and not uses_python_udf(ordered_df)


def test_redistributes_budget_above_epoch_caps_and_handles_edge_cases(spark):
    rows = [
        (1, "tiny", 10),
        (2, None, 50),
        (2, None, 50),
        (None, None, 20),
        (3, "blank", 0),
        (4, "blank", None),
    ]
    rows += [(5, "unlisted", 70), *((10 + i, "large", 10) for i in range(100))]
    weights = make_schedule(
        spark,
        *(
            (source, [1.0, 1.0])
            for source in ("tiny", None, "blank", "large", "absent")
        ),
    )
    plan = plan_curriculum(
        make_source_documents(spark, rows), weights, col("n")
    ).collect()
    reversed_input_plan = plan_curriculum(
        make_source_documents(spark, rows[::-1]), weights, col("n")
    ).collect()

    targets = {"tiny": 30, None: 360, "blank": 0, "unlisted": 0, "large": 810}
    assert len(plan) == len(rows) and {
        row.source: row.target for row in plan
    } == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in plan if row.source == source)
        for source in targets
    } == targets
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in plan
    )
    assert Counter(map(repr, plan)) == Counter(map(repr, reversed_input_plan))


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    docs = make_source_documents(spark, [(1, "a", 5 << 32), (2, "a", 0)])
    plan = plan_curriculum(
        docs,
        make_schedule(spark, ("a", [0.0, 1.0])),
        col("n"),
        budget=1e15,
        max_epochs=2,
    )
    actual = (
        training_order(plan, keep_unused=True)
        .select("doc_id", "epoch", "position")
        .collect()
    )
    assert actual == [
        (2, None, None),
        (1, 0, pytest.approx(0.25**0.5)),
        (1, 1, pytest.approx(0.75**0.5)),
    ]


def test_sharpening_schedule_assigns_weights_in_source_name_order(spark):
    docs = make_source_documents(
        spark, [(0, source, 1) for source in (None, "b", "é", "B", "", "b")]
    )
    mean_weights = {
        row.source: sum(row.weights) / 2 for row in sharpening_schedule(docs).collect()
    }
    assert mean_weights == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


def test_ranks_thousands_of_sources_across_blocks(spark):
    names = sorted(
        f"{prefix}{i}" for prefix in ("", "é", "https://", "x" * 40) for i in range(500)
    )
    actual = (
        sharpening_schedule(
            make_source_documents(spark, [(0, name, 1) for name in names])
        )
        .orderBy("source")
        .collect()
    )
    assert [(row.source, sum(row.weights) / 2) for row in actual] == [
        (name, i % 3 + 1) for i, name in enumerate(names)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_source_documents(spark, [])
    assert training_order(
        plan_curriculum(docs, sharpening_schedule(docs), col("n"))
    ).isEmpty()


@pytest.mark.parametrize(
    "curves", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [None], [[1.0, 1.0], [1.0, 1.0]]]
)
def test_rejects_invalid_schedule(spark, curves):
    with pytest.raises(ValueError, match="source 'a'"):
        plan_curriculum(
            make_source_documents(spark, []),
            make_schedule(spark, *(("a", curve) for curve in curves)),
            col("n"),
        )
