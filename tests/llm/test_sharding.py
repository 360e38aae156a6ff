from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import make_documents, kept_its_columns, uses_python_udf


def collect_shard_assignments(spark, *weight_lists):
    return (
        spark.range(20_000)
        .select(*(rendezvous_shard(col("id"), weights) for weights in weight_lists))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(row[0] for row in collect_shard_assignments(spark, [1, 0, 2, 5]))
    assert [counts[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], abs=0.01
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    rows = collect_shard_assignments(
        spark, [1] * 8, [1] * 9, [1, 1, 0, 1, 1, 1, 1, 1], [3] + [1] * 7
    )
    assert {after_add for before, after_add, _, _ in rows if after_add != before} == {8}
    assert sum(after_add != before for before, after_add, _, _ in rows) / len(
        rows
    ) == pytest.approx(1 / 9, abs=0.01)
    assert {
        before for before, _, after_remove, _ in rows if after_remove != before
    } == {2}
    assert {
        after_reweight
        for before, _, _, after_reweight in rows
        if after_reweight != before
    } == {0}


def test_shard_assignment_is_independent_of_key_type(spark):
    shard_cols = [
        rendezvous_shard(col("id").cast(dtype), [1] * 5)
        for dtype in ("int", "bigint", "string")
    ]
    assert all(
        len(set(row)) == 1 for row in spark.range(200).select(*shard_cols).collect()
    )


def test_slots_are_contiguous_and_deterministic_with_null_and_hot_keys(spark):
    rows = (
        [(i, "own") for i in range(300)]
        + [(7, f"hot {i}") for i in range(150)]
        + [(None, None)] * 3
    )
    docs_df = make_documents(spark, [*rows, (300, "long " * 200_000)])
    sharded_df = assign_shards(docs_df, "doc_id", [1] * 4, ties=["text"])
    actual = sharded_df.collect()
    repartitioned = assign_shards(
        docs_df.repartition(7), "doc_id", [1] * 4, ties=["text"]
    ).collect()
    assert (
        len(actual) == 454
        and Counter(actual) == Counter(repartitioned)
        and all(map(kept_its_columns, actual))
    )
    for shard, row_count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(row_count)
        )
    assert len({row.shard for row in actual if row.doc_id == 7}) == 1
    assert not uses_python_udf(sharded_df)


def test_replaces_existing_shard_column_on_empty_input(spark):
    sharded_df = assign_shards(
        spark.createDataFrame([], "key int, Shard string"), "key", [1]
    )
    assert (
        sharded_df.dtypes == [("key", "int"), ("shard", "int"), ("slot", "bigint")]
        and sharded_df.isEmpty()
    )


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)
