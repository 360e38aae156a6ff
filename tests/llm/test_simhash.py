import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from millrace.llm.components import EDGE_SCHEMA, connected_components, local_components
from millrace.llm.simhash import (
    drop_near_duplicates,
    hamming_edges,
    near_duplicate_groups,
    with_simhash,
)
from millrace.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents,
    kept_its_columns,
    numbered,
    generate_text,
    split_words,
)

SEARCH_PARAMS = [(3, 999, 999), (3, 7, 999), (3, 5, 16), (6, 9, 4), (15, 20, 4)]


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def reference_simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of shingles",
        "SAME same Same sAME",
        generate_text(0, 200_000),
    ]
    for row in with_simhash(numbered(spark, texts)).collect():
        assert row.fingerprint == reference_simhash(row.text) and kept_its_columns(row)


@pytest.mark.parametrize(("radius", "tile_rows", "group_rows"), SEARCH_PARAMS)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, tile_rows, group_rows
):
    rng = random.Random(radius)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(450):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        hamming_edges(
            fingerprints_df, radius, tile_rows=tile_rows, group_rows=group_rows
        ).collect()
    )
    actual = reference_components(
        fingerprints, lambda a, b: (max(a, b), min(a, b)) in edges
    )
    assert actual == reference_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= radius
    )


def test_local_components_reduces_clique_to_star():
    left, right = np.triu_indices(300)
    assert local_components(left, right).to_pydict() == {
        "node": list(range(1, 300)),
        "root": [0] * 299,
    }


def test_chain_and_star_components_merge_across_arrow_batches(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        actual = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        ).collect()
    assert sorted(actual) == [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 200), 999]
    ]


def test_grouping_and_deduplication_handle_edge_cases(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (3, text + " more"),
        (None, text.upper()),
        (7, other_text),
        (7, generate_text(3, 50)),
    ]
    rows += [
        (8, None),
        (9, ""),
        (10, " \n"),
        (None, generate_text(4, 50)),
        *((100 + i, other_text) for i in range(500)),
    ]
    docs_df = make_documents(spark, rows)
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs_df).collect()
    )
    expected = [
        (5, 3),
        (5, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
        (10, 8),
        (None, None),
    ]
    assert groups == Counter(expected + [(100 + i, 7) for i in range(500)])

    deduped = drop_near_duplicates(docs_df.union(docs_df)).collect()
    assert Counter(row.doc_id for row in deduped) == {
        3: 1,
        7: 2,
        8: 1,
        None: 1,
    } and all(map(kept_its_columns, deduped))


def test_dropping_few_duplicates_preserves_partitioning_and_row_order(spark):
    docs_df = make_documents(
        spark, [(i, generate_text(i % 35, 40)) for i in range(40)]
    ).coalesce(1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == list(
            range(35)
        )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
