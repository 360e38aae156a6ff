"""Tests comparing order-dependent operators with pure Python references, on both default and hot-key paths."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from millrace.operators import chains
from millrace.operators.assembly import MultiwayIntervalJoin
from millrace.operators.horizon import MAX_GROUP_ROWS, mark_first_within_ttl
from millrace.operators.ordered import (
    aggregate_as_of,
    balanced_blocks,
    aggregate_preceding,
)
from millrace.plans.profiles import ALL_SIDES, assemble_three_sides_once
from millrace.streaming.assembling import OneToOneJoin
from millrace.streaming.horizon import HorizonDedup
from tests.made_up import generate_datasets, write_datasets
from tests.support import (
    FileStreamSource,
    timestamp_at,
    to_multiset,
    make_df,
    session_settings,
)


@pytest.fixture(
    params=[1_000, 40, 0],
    ids=["no hot key", "one hot key", "all keys hot, in tiny stretches"],
)
def max_group(request, monkeypatch):
    if request.param == 0:
        monkeypatch.setattr(chains, "NODES_PER_STRETCH", 3)
    return request.param


def test_preceding_and_as_of_aggregates_match_reference(spark):
    rng = random.Random(1)
    keys = ["hot", "hot", "b", None]
    facts = [
        (rng.choice(keys), rng.randrange(-20, 20), n, rng.choice([1, 5, None]))
        for n in range(150)
    ]
    df = make_df(spark, facts, "key STRING, at BIGINT, id BIGINT, value BIGINT")
    aggregations = {"total": (F.sum, "value"), "highest": (F.max, "value")}

    def compute_expected(key, in_range):
        values = [
            fact[3]
            for fact in facts
            if fact[0] == key and in_range(fact[1:3]) and fact[3] is not None
        ]
        return (sum(values), max(values)) if values else (None, None)

    preceding_df = aggregate_preceding(
        df, ["key"], ["at", "id"], balanced_blocks(df, "at", "id"), **aggregations
    )
    assert to_multiset(preceding_df) == Counter(
        (*fact, *compute_expected(fact[0], fact[1:3].__gt__)) for fact in facts
    )

    probes = [
        (key, time) for key in ("hot", "unknown", None) for time in range(-22, 22, 3)
    ] * 2
    as_of_df = aggregate_as_of(
        make_df(spark, probes, "key STRING, at BIGINT"),
        df,
        ["key"],
        "at",
        **aggregations,
    )
    assert to_multiset(as_of_df) == Counter(
        (key, time, *compute_expected(key, (time + 1,).__gt__)) for key, time in probes
    )


@pytest.mark.parametrize("nodes_per_stretch", [100, 2_000, 250_000])
def test_long_chain_is_fully_traversed(spark, monkeypatch, nodes_per_stretch):
    monkeypatch.setattr(chains, "NODES_PER_STRETCH", nodes_per_stretch)
    edges = spark.range(30_000).selectExpr(
        "'k' AS key", "id AS node", "id + 7 AS target"
    )
    assert sorted(
        row.node for row in chains.traverse_chains(edges, ["key"]).collect()
    ) == list(range(0, 30_000, 7))


def test_mark_first_within_ttl_matches_reference(spark, max_group):
    rng = random.Random(2)
    rows = sorted(
        (
            timestamp_at(rng.randrange(60) * 5),
            n,
            rng.choice(["hot", "hot", "hot", "", None]),
        )
        for n in range(100)
    )
    last_kept_at, expected = {}, []
    for time, n, key in rows:
        is_kept = (
            key not in last_kept_at or (time - last_kept_at[key]).total_seconds() > 20
        )
        expected.append((time, n, key, is_kept))
        if is_kept:
            last_kept_at[key] = time
    marked_df = mark_first_within_ttl(
        make_df(spark, rows, "time TIMESTAMP, id INT, key STRING"),
        ["key"],
        "time",
        ["id"],
        20,
        max_group,
    )
    assert to_multiset(marked_df) == Counter(expected)


def test_horizon_dedup_deduplicates_hot_key_across_batches(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )
    source.deliver(
        *((timestamp_at(n // 100), n, "same") for n in range(MAX_GROUP_ROWS + 1))
    )
    source.deliver((timestamp_at(1_201), -1, "same"))
    job = HorizonDedup(spark, str(tmp_path / "job"), ["key"], "time", ["id"], 600).run(
        source.stream()
    )
    assert to_multiset(job.kept()) == Counter(
        [(timestamp_at(0), 0, "same"), (timestamp_at(601), 60_100, "same")]
    )


def test_horizon_dedup_drops_duplicates_within_ttl_and_recomputes_on_late_data(
    spark, tmp_path
):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )

    def run_and_get_kept_ids(*seconds):
        stream = source.deliver(
            *((timestamp_at(second), second, "same") for second in seconds)
        )
        job = HorizonDedup(
            spark, str(tmp_path / "job"), ["key"], "time", ["id"], 600
        ).run(stream)
        return sorted(row.id for row in job.kept().collect())

    assert run_and_get_kept_ids(100, 400) == [100]
    assert run_and_get_kept_ids(700, 701) == [100, 701]
    assert run_and_get_kept_ids(99) == [99, 700]


def test_horizon_dedup_handles_empty_batches_null_keys_and_identical_rows(
    spark, tmp_path
):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )
    job = HorizonDedup(spark, str(tmp_path / "job"), ["key"], "time", ["id"], 600)
    assert job.run(source.deliver()).kept().collect() == []
    expected = [
        (timestamp_at(0), 1, None),
        (timestamp_at(0), 2, ""),
        (timestamp_at(601), 3, None),
    ]
    duplicates = [(timestamp_at(600), 4, None), (timestamp_at(0), 5, "")]
    assert to_multiset(
        job.run(source.deliver(*duplicates, *expected, *expected)).kept()
    ) == Counter(expected)


def test_horizon_dedup_ttl_is_unaffected_by_dst_transition(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "time TIMESTAMP, id INT, key STRING"
    )
    job = HorizonDedup(
        spark, str(tmp_path / "job"), ["key"], "time", ["id"], seconds=86_400
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        job.run(source.deliver((datetime(2024, 3, 30, 12, 30, tzinfo=UTC), 1, "same")))
        job.run(source.deliver((datetime(2024, 3, 31, 12, 0, tzinfo=UTC), 2, "same")))
    assert [row.id for row in job.kept().collect()] == [1]


def make_assembly_inputs(n_sides: int) -> tuple[MultiwayIntervalJoin, str, list[tuple]]:
    """Return an interval join with one value column per side, plus the schema and rows of its tagged input."""
    rng = random.Random(n_sides)
    sides = "zyx"[:n_sides]
    interval_join = MultiwayIntervalJoin(
        {side: ["id", side, "time"] for side in sides}, "time", 10
    )
    rows = set()
    for _ in range(110):
        side, value = rng.choice(sides), rng.choice([1, 2, None])
        values = [value if other == side else None for other in sides]
        rows.add(
            (
                rng.choice([1, 1, 1, 2, 3, None]),
                side,
                *values,
                timestamp_at(rng.randrange(40) * 5),
            )
        )
    schema = f"id INT, side STRING, {', '.join(f'{side} INT' for side in sides)}, time TIMESTAMP"
    return interval_join, schema, sorted(rows, key=repr)


def reference_one_to_one_join(
    sides: list[str], rows: list[tuple], within: int = 10
) -> tuple[Counter, Counter]:
    matched = Counter()
    unmatched = Counter()
    pending_by_key = {}
    for row in sorted(
        rows,
        key=lambda row: (
            row[-1],
            sides.index(row[1]),
            [x for x in row[2:-1] if x is not None],
        ),
    ):
        if row[0] is None:
            unmatched[(*row, "no_id")] += 1
            continue
        pending = pending_by_key.setdefault(row[0], {})
        if any(
            (row[-1] - member[-1]).total_seconds() > within
            for member in pending.values()
        ):
            unmatched.update((*member, "expired") for member in pending.values())
            pending.clear()
        if pending.setdefault(row[1], row) is not row:
            unmatched[(*row, "same_side")] += 1
        elif len(pending) == len(sides):
            matched[make_joined_record([pending.pop(side) for side in sides])] += 1
    unmatched.update(
        (*member, "expired")
        for pending in pending_by_key.values()
        for member in pending.values()
    )
    return matched, unmatched


def make_joined_record(members: list[tuple]) -> tuple:
    times = [member[-1] for member in members]
    return (
        members[0][0],
        *(member[2 + n] for n, member in enumerate(members)),
        *times,
        min(times),
        max(times),
    )


@pytest.mark.parametrize("n_sides", [2, 3])
def test_one_to_one_join_matches_reference(spark, n_sides, max_group):
    interval_join, schema, rows = make_assembly_inputs(n_sides)
    expected_matched, expected_unmatched = reference_one_to_one_join(
        list(interval_join.own), rows
    )
    result = interval_join.one_to_one(make_df(spark, rows, schema), max_group)
    assert (
        expected_matched
        and to_multiset(interval_join.records(result)) == expected_matched
    )
    assert (
        to_multiset(interval_join.leftovers(result).drop("waiting_since"))
        == expected_unmatched
    )


@pytest.mark.parametrize("delivery", ["by time", "by side"])
def test_streaming_three_way_one_to_one_join_matches_reference_across_restarts(
    spark, tmp_path, delivery
):
    interval_join, schema, rows = make_assembly_inputs(3)
    rows.sort(key=lambda row: row[-1] if delivery == "by time" else row[1])
    source = FileStreamSource(spark, tmp_path / "in", schema)
    for start in range(0, len(rows), 22):
        job = OneToOneJoin(spark, str(tmp_path / "job"), interval_join).run(
            source.deliver(*rows[start : start + 24])
        )
    actual = to_multiset(job.assembled()), to_multiset(
        job.dead_letters.read().drop("waiting_since")
    )
    assert actual == reference_one_to_one_join(list(interval_join.own), rows)


def test_three_way_profile_join_matches_reference(spark, tmp_path):
    feeds = {
        name: rows
        for name, rows in generate_datasets(seed=1).items()
        if name.removesuffix("_feed") in ALL_SIDES
    }
    tagged_rows = {
        (user, side, *(value if other == side else None for other in ALL_SIDES), time)
        for side in ALL_SIDES
        for user, value, time in feeds[f"{side}_feed"]
    }
    expected_matched, _ = reference_one_to_one_join(
        ALL_SIDES, list(tagged_rows), within=30
    )
    result = assemble_three_sides_once(spark, str(write_datasets(tmp_path, feeds)))
    assert expected_matched and to_multiset(result) == Counter(
        (*record[:4], *record[-2:]) for record in expected_matched
    )


def test_interval_join_combinations_match_reference(spark):
    interval_join, schema, rows = make_assembly_inputs(3)
    candidates = product(
        *(
            [row for row in rows if row[1] == side and row[0] is not None]
            for side in interval_join.own
        )
    )
    records = [
        make_joined_record(members)
        for members in candidates
        if len({member[0] for member in members}) == 1
    ]
    expected = Counter(
        record for record in records if (record[-1] - record[-2]).total_seconds() <= 10
    )
    assert (
        to_multiset(interval_join.combinations(make_df(spark, rows, schema)))
        == expected
    )


@pytest.mark.parametrize(
    ("sides", "fields", "complaint"),
    [
        (
            {"a": ["id", "x", "t"], "b": ["id", "y", "t"]},
            ["x", "height"],
            "no side has the output fields",
        ),
        ({"a": ["x", "t"], "b": ["y", "t"]}, None, "in common"),
        (
            {"a": ["id", "x", "t"], "b": ["id", "x", "t"], "c": ["id", "t"]},
            None,
            "all sides or to one",
        ),
        ({"a": ["id", "t"]}, None, "sides must be at least 2"),
    ],
)
def test_interval_join_rejects_invalid_config(sides, fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        MultiwayIntervalJoin(sides, "t", 30, fields)
