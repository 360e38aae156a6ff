from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_columns,
    generate_text,
)

EXTRA_COLUMNS = ", lang string, source string, n_chars bigint"


def make_corpus(spark, rows):
    return make_documents(
        spark,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
        EXTRA_COLUMNS,
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = spark.createDataFrame(
        [(i, 1, 0) for i in range(0, 90, 2)], "doc_id bigint, quality int, toxic int"
    )
    labels.coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_pipeline_removes_low_quality_and_duplicate_text(spark, data_dir, library_bpe):
    clean = {
        i: f"{generate_text(i, 150)}\n{generate_text(1000 + i, 150)}" for i in range(90)
    }
    clean[90] = generate_text(90, 6000)
    # Synthetic defects: symbol noise, a too-short text, an exact duplicate, a near-duplicate and a line with a typo.
    dirty = {
        100: clean[1].replace(" ", " ### "),
        101: "too short",
        102: clean[2],
        103: clean[90] + " and more",
    }
    dirty[104] = f"{generate_text(3, 150)}x\n{generate_text(104, 150)}"
    rows = [(i, text, "a" if i < 80 else "b") for i, text in (clean | dirty).items()]
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    result = corpus_pipeline.run(spark, data_dir).collect()
    sample_counts = Counter(row.doc_id for row in result)
    expected = clean | {104: generate_text(104, 150)}
    assert all(
        row.token_ids == library_bpe.encode_ordinary(expected[row.doc_id])
        for row in result
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in result
    )
    # Source a has 24,000 of the 33,150 words and gets a third of the budget. Source b gets the rest, 2.4x its size.
    assert sum(sample_counts[i] for i in range(80)) == round(33_150 / 3 / 300)
    assert {sample_counts[i] for i in [*range(80, 91), 104]} <= {2, 3}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    rows = [(200 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(0, 50), None),
        (1, generate_text(1, 50), None),
        (1, generate_text(1, 50), None),
        (2, generate_text(2, 60_000), None),
    ]
    docs = make_corpus(spark, rows)
    result_df = stage(spark, docs, data_dir)
    empty_result_df = stage(spark, docs.limit(0), data_dir)
    actual = result_df.collect()
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )

    n_blank = 5
    expected_counts = {
        "quality_rules": 4,
        "simhash_near_dedup": len(rows) - n_blank,
        "source_mixing": len(rows) - n_blank,
    }
    assert len(actual) == expected_counts.get(name, len(rows))
    if name != "byte_level_bpe":
        assert result_df.dtypes == docs.dtypes and all(map(kept_its_columns, actual))
