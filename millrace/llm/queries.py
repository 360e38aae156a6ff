"""Named corpus jobs over a folder of datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Some jobs have a DuckDB reference query for the exactly reproducible part of their output, used by the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from millrace.llm import recipe
from millrace.llm.bpe import decode, encode_documents
from millrace.llm.columns import words
from millrace.llm.datasets import read_corpus, tokenizer_file
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.mixing import plan_curriculum, training_order
from millrace.llm.quality import fit_log_ratios, score_quality
from millrace.llm.sharding import assign_shards, rendezvous_shard
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.token_files import list_documents, read_tokens, write_token_files
from millrace.llm.vocabulary import read_pieces
from millrace.scratch import materialize, create_scratch_folder

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the training order."""
    size = F.size(words("text")).alias("size")
    doc_sizes = materialize(
        read_corpus(spark, data_dir, spread=True).select("doc_id", "source", size),
        "sizes",
    )
    plan = plan_curriculum(
        doc_sizes, recipe.sharpening_schedule(doc_sizes), col("size")
    )
    first_epoch = training_order(plan, keep_unused=True).filter(
        coalesce("epoch", lit(0)) == 0
    )
    return first_epoch.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


# Compute a candidate level per source, assuming it is the first uncapped source. The actual level is the maximum.
MIX_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (3 * sum(source_size) OVER not_capped - 2 * sum(source_size) OVER ()) / sum(weight) OVER not_capped AS level
    FROM sources WINDOW not_capped AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def rendezvous_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, and report the shard it would map to if one more were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        records.withColumn("law", lit("key")), "doc_id", [1.0] * shards
    )
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [1.0] * (shards + 1))
    )


def seekable_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``folder``, read them back, and return each document's offset, token count and checksum."""
    folder = folder or create_scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus(spark, data_dir),
        folder,
        tokenizer_file(recipe.TOKENIZER_FILE, tokenizer_dir),
    )
    stored_tokens = read_tokens(list_documents(spark, folder), packed=True)
    n_tokens = floor(length("token_ids") / 4).alias("n_tokens")
    return stored_tokens.select(
        "doc_id", "start", n_tokens, crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    pieces = read_pieces(tokenizer_file(recipe.RANKS_FILE, tokenizer_dir))
    docs = read_corpus(spark, data_dir, spread=True).select("doc_id", "text")
    return encode_documents(docs, pieces, also_packed=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(decode("token_ids", pieces), 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus from each document."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component, using a Hamming radius of 3."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir, spread=True), radius=3, shingle_words=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split; the rest are ``held_out``."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir, spread=True).withColumn("held_out", is_held_out)
    model = fit_languages(
        docs.filter(~col("held_out")),
        read_pieces(tokenizer_file(recipe.RANKS_FILE, tokenizer_dir)),
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on count-based heuristics and its similarity to documents labelled as high quality."""
    docs = read_corpus(spark, data_dir, spread=True)
    log_ratios = fit_log_ratios(
        docs, recipe.trusted_ids(read_corpus(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(docs, log_ratios).select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


QUALITY_COUNTS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
lined AS (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM texts)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
