"""Convert raw documents to token ids: quality filtering, line dedup, near-duplicate removal, curriculum mixing and BPE.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is materialized before the next stage reads it, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from millrace.llm import recipe
from millrace.llm.bpe import decode, encode_documents
from millrace.llm.columns import pack_columns, text_or_empty, unpack_columns, words
from millrace.llm.datasets import read_corpus, tokenizer_file
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.mixing import plan_curriculum, training_order
from millrace.llm.quality import fit_log_ratios, score_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.vocabulary import read_pieces
from millrace.scratch import materialize, temporary_results


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, empty or fail the quality rules. Trusted ids come from the ``labels`` dataset."""
    log_ratios = fit_log_ratios(
        docs, recipe.trusted_ids(read_corpus(spark, data_dir, "labels"))
    )
    return unpack_columns(
        score_quality(pack_columns(docs, text=col("text")), log_ratios).filter("kept"),
        {},
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line, recompute ``n_chars``, and drop documents that become empty."""
    deduped = dedup_lines(pack_columns(docs, doc_id=col("doc_id"), text=col("text")))
    retained = deduped.filter((col("n_removed") == 0) | (col("text") != ""))
    return unpack_columns(
        retained, {"text": col("text"), "n_chars": length("text").cast("bigint")}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash cluster (3-word shingles, linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs, radius=3, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and return the rows in training order."""
    packed = pack_columns(docs, doc_id=col("doc_id"), source=col("source"))
    plan = plan_curriculum(
        packed, recipe.sharpening_schedule(docs), size(words("row.text"))
    )
    return unpack_columns(training_order(plan), {})


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for null text) and whether they decode back to the exact text."""
    pieces = read_pieces(tokenizer_file(recipe.RANKS_FILE))
    texts = docs.select(
        "doc_id",
        "source",
        "text",
        sha2(text_or_empty("text"), 256).alias("text_sha256"),
    )
    return encode_documents(texts, pieces).select(
        "doc_id",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (sha2(decode("token_ids", pieces), 256) == col("text_sha256")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus(spark, sf_dir, spread=True)
    with temporary_results(spark):
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), name, outlive_block=stage is STAGES[-1][1]
            )
    return docs
