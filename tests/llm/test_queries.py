"""Validate the named corpus jobs on the sample data against SQL, the tokenizer libraries and the labels."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import queries, recipe
from millrace.llm.datasets import read_corpus, tokenizer_file
from tests.llm.corpus import reference_components, split_words
from tests.support import to_multiset, run_duckdb_sql

GUIDE = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text()
EXAMPLES = re.findall(r"```python\n(from .*?)```", GUIDE, re.DOTALL)


@pytest.fixture(scope="module")
def docs(sample_data):
    query = "SELECT * FROM documents LEFT JOIN '{}/labels.parquet' USING (doc_id) ORDER BY doc_id"
    return run_duckdb_sql(sample_data, query.format(sample_data)).to_pylist()


@pytest.fixture
def run(spark, sample_data, docs):
    """Return a function that runs a job and pairs each document with its result row."""
    return lambda job: list(
        zip(docs, sorted(job(spark, str(sample_data)).collect()), strict=True)
    )


def test_mix_meets_source_targets_within_half_max_document_size(run, sample_data):
    rows = [row for _, row in run(queries.curriculum_mix)]
    assert np.allclose(
        [row[:4] for row in rows],
        sorted(to_multiset(run_duckdb_sql(sample_data, queries.MIX_TARGETS_SQL))),
        1e-12,
    )
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(run):
    pairs = run(queries.rendezvous_shards)
    for doc, row in pairs:
        assert (row.size, row.text_crc32) == (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
        )
        assert row.grown_shard in (row.shard, 8)
    assert list(Counter(row.shard for _, row in pairs).values()) == pytest.approx(
        [len(pairs) / 8] * 8, rel=0.3
    )


def test_token_files_match_tokenizer_output(run):
    tokenizer = Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER_FILE))
    offset = 0
    for doc, row in run(queries.seekable_token_files):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        assert row == (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        offset += len(ids)


def test_bpe_matches_tiktoken_and_round_trips(run, library_bpe):
    for doc, row in run(queries.bpe_round_trip):
        ids = np.array(library_bpe.encode_ordinary(doc["text"]), "<u4")
        assert row[1:] == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )


def test_line_dedup_removes_duplicates_and_keeps_nearly_all_distinct_lines(run):
    pairs = run(queries.deduplicated_lines)
    before = {
        line
        for doc, _ in pairs
        for line in doc["text"].split("\n")
        if split_words(line)
    }
    after = Counter(
        line for _, row in pairs for line in row.text.split("\n") if split_words(line)
    )
    assert (
        set(after.values()) == {1}
        and after.keys() <= before
        and len(after) > 0.99 * len(before)
    )


def test_simhash_groups_match_all_pairs_comparison(run):
    rows = [row for _, row in run(queries.simhash_groups)]
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    assert all(row.fingerprint == f"{fingerprints[row.doc_id]:016x}" for row in rows)
    expected = reference_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_language_predictions_are_accurate_on_held_out_documents(run):
    pairs = run(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for _, row in pairs
    )
    assert (
        mean(row.lang_pred == doc["lang"] for doc, row in pairs if row.held_out) >= 0.99
    )


def test_quality_counts_match_sql_and_predictions_match_labels(run, sample_data):
    pairs = run(queries.quality_verdicts)
    assert Counter(row[:7] for _, row in pairs) == to_multiset(
        run_duckdb_sql(sample_data, queries.QUALITY_COUNTS_SQL)
    )
    assert all(
        row.kept == doc["quality"]
        for doc, row in pairs
        if doc["quality"] is not None and not row.base_failed
    )


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=["curriculum", "token files", "digests"]
)
def test_guide_operator_examples_run(spark, sample_data, tmp_path, example):
    docs = read_corpus(spark, str(sample_data)).replace("src0", "web", "source")
    pages = docs.selectExpr("source AS url", "text AS old_text", "text AS new_text")
    tables = {
        "docs": docs,
        "pages": pages,
        "wanted_ids": docs.select("doc_id").limit(3),
    }
    paths = {
        "output": f"{tmp_path}/out",
        "folder": str(tmp_path),
        "tokenizer_path": tokenizer_file(recipe.TOKENIZER_FILE),
    }
    exec(example, {"spark": spark, "F": F, **tables, **paths})
