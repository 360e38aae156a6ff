"""Batch and streaming jobs for tokenization, word counts, count change logs and count lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from millrace.operators.histograms import count_histogram
from millrace.operators.ranking import top_n
from millrace.operators.words import (
    count_words,
    counts_at_request_time,
    phrase_totals,
    phrase_totals_at_request_time,
    tokenize_all_dialects,
)
from millrace.plans.inputs import filter_by_service
from millrace.plans.sql import words_sql
from millrace.scratch import create_scratch_folder
from millrace.sinks.table import KeyedTable
from millrace.sources.datasets import read_stream, read_table
from millrace.streaming.counting import (
    BucketDeltas,
    CountChanges,
    GlobalCount,
    LiveHistogram,
)
from millrace.streaming.job import AppendJob, UpsertJob
from millrace.streaming.numbering import RunningWordCounts

_POST_WORDS_SQL = f"""
post_words AS (SELECT posted_at, unnest({words_sql("sentence")}) AS word FROM post_feed),
word_counts AS (SELECT word, count(*) AS n FROM post_words GROUP BY word)"""

_CHANGES_SQL = """
batch_counts AS (
    SELECT txid, word, count(DISTINCT (partition_id, log_offset)) AS added
    FROM word_stream WHERE word IS NOT NULL GROUP BY ALL
),
totals AS (SELECT txid, word, (sum(added) OVER (PARTITION BY word ORDER BY txid))::BIGINT AS n FROM batch_counts),
changes AS (SELECT *, lag(n) OVER (PARTITION BY word ORDER BY txid) AS prev_n FROM totals)"""


def _upsert_word_counts(sentences: DataFrame, folder: str | None) -> KeyedTable:
    return (
        UpsertJob(sentences.sparkSession, folder, ["word"])
        .run(count_words(sentences, "sentence"))
        .table
    )


def _read_numbered_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "word_stream").drop("emitted_at")


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post into words and their positions using all three tokenizer dialects.

    The dialects differ in how they handle extra whitespace; see ``functions.text.words``. Posts are deduplicated first.
    """
    posts = (
        read_table(spark, data_dir, "post_feed")
        .select("post_id", "sentence")
        .distinct()
    )
    return tokenize_all_dialects(posts, "sentence")


TOKENIZE_SENTENCES_SQL = f"""
WITH posts AS (SELECT DISTINCT post_id, sentence FROM post_feed),
splits AS (
    SELECT post_id, 'keep_empty' AS dialect, string_split(sentence, ' ') AS pieces FROM posts
    UNION ALL SELECT post_id, 'drop_trailing', {words_sql("sentence")} FROM posts
    UNION ALL SELECT post_id, 'white_space', regexp_extract_all(sentence, '[^[:space:]]+') FROM posts
)
SELECT post_id, dialect, unnest(range(len(pieces)))::INT AS position, unnest(pieces) AS word FROM splits
"""


def top_words(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` most frequent words across all posts.

    Posts are not deduplicated. Ties are broken by word in ascending order.
    """
    return top_n(
        count_words(read_table(spark, data_dir, "post_feed"), "sentence"),
        top,
        "n",
        "word",
    )


TOP_WORDS_SQL = f"""WITH {_POST_WORDS_SQL}
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS place, word, n FROM word_counts QUALIFY place <= 10
"""


def word_count_histogram(
    spark: SparkSession, data_dir: str, *, width: int = 10
) -> DataFrame:
    """Build a histogram of word counts across the documents, by default with buckets 0-9, 10-19 and so on.

    A word's bucket is its count floor-divided by ``width``. Empty buckets are omitted.
    """
    word_counts = count_words(
        read_table(spark, data_dir, "documents", spread=True), "text"
    )
    return count_histogram(word_counts, width).withColumnRenamed("n_keys", "n_words")


WORD_COUNT_HISTOGRAM_SQL = f"""
WITH words AS (SELECT unnest({words_sql("text")}) AS word FROM documents)
SELECT n // 10 AS bucket, count(*) AS n_words FROM (SELECT count(*) AS n FROM words GROUP BY word) GROUP BY ALL
"""


def word_count_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain a table of cumulative word counts over the post stream.

    Text is split on single spaces and words are matched exactly. Each batch upserts only the counts that changed.
    """
    return _upsert_word_counts(read_stream(spark, data_dir, "post_feed"), folder).read()


WORD_COUNT_STREAM_SQL = f"WITH {_POST_WORDS_SQL} SELECT word, n FROM word_counts"


def merged_feed_word_count(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count words across two sentence streams, unioned by position because their column names differ."""
    posts = read_stream(spark, data_dir, "post_feed").select("sentence")
    conversations = read_stream(spark, data_dir, "conversations").select("text")
    return _upsert_word_counts(posts.union(conversations), folder).read()


MERGED_FEED_WORD_COUNT_SQL = f"""
WITH merged AS (SELECT sentence FROM post_feed UNION ALL SELECT text FROM conversations)
SELECT word, count(*) AS n FROM (SELECT unnest({words_sql("sentence")}) AS word FROM merged) GROUP BY word
"""


def running_word_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute a running count for each word occurrence in the post stream.

    Occurrences are ordered by post ID and position, regardless of arrival order. Empty tokens count as words.
    """
    job = RunningWordCounts(spark, folder, "sentence", order="post_id")
    return job.run(read_stream(spark, data_dir, "post_feed")).numbered()


RUNNING_WORD_COUNTS_SQL = """
WITH splits AS (SELECT post_id, string_split(sentence, ' ') AS pieces FROM post_feed),
words AS (SELECT post_id, unnest(range(len(pieces)))::INT AS position, unnest(pieces) AS word FROM splits)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY post_id, position) AS running_count FROM words
"""


def word_sum_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the sum of the stored word counts for each streamed phrase request.

    The counts are updated first. Words repeated in a request are counted each time, and unknown words contribute 0.
    """
    folder = folder or create_scratch_folder(spark, "word-sums")
    word_counts = _upsert_word_counts(
        read_stream(spark, data_dir, "post_feed"), f"{folder}/counts"
    )

    def compute_totals(requests: DataFrame) -> DataFrame:
        return phrase_totals(requests, word_counts.read())

    job = AppendJob(spark, f"{folder}/answers", compute_totals)
    return job.run(
        filter_by_service(read_stream(spark, data_dir, "rpc_requests"), "words")
    ).table.read()


WORD_SUM_REQUESTS_SQL = f"""WITH {_POST_WORDS_SQL},
asked AS (SELECT request_id, unnest({words_sql("args")}) AS word FROM rpc_requests)
SELECT request_id, coalesce(sum(n), 0)::BIGINT AS total
FROM rpc_requests LEFT JOIN asked USING (request_id) LEFT JOIN word_counts USING (word)
WHERE service = 'words' GROUP BY ALL
"""


def live_word_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cumulative count of each requested word as of the request time.

    Returns one row per request and distinct word. The count is null if the word had not been posted yet.
    """
    requests = filter_by_service(read_table(spark, data_dir, "rpc_requests"), "words")
    posts = read_table(spark, data_dir, "post_feed", spread=True)
    return counts_at_request_time(requests, posts, "sentence", "posted_at")


LIVE_WORD_LOOKUPS_SQL = f"""WITH {_POST_WORDS_SQL},
asked AS (
    SELECT DISTINCT request_id, requested_at, unnest({words_sql("args")}) AS word
    FROM rpc_requests WHERE service = 'words'
),
growing AS (SELECT DISTINCT word, posted_at, count(*) OVER (PARTITION BY word ORDER BY posted_at) AS n FROM post_words)
SELECT request_id, a.word, n FROM asked a ASOF LEFT JOIN growing g ON a.word = g.word AND a.requested_at >= g.posted_at
"""


def live_word_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the word counts for each phrase request as of the request time, simulating a live service."""
    requests = filter_by_service(read_table(spark, data_dir, "rpc_requests"), "words")
    posts = read_table(spark, data_dir, "post_feed", spread=True)
    return phrase_totals_at_request_time(requests, posts, "sentence", "posted_at")


LIVE_WORD_SUMS_SQL = f"""
WITH asked AS (SELECT request_id, unnest({words_sql("args")}) AS word FROM rpc_requests)
SELECT request_id, coalesce(sum(n), 0)::BIGINT AS total
FROM rpc_requests LEFT JOIN asked USING (request_id) LEFT JOIN ({LIVE_WORD_LOOKUPS_SQL}) USING (request_id, word)
WHERE service = 'words' GROUP BY ALL
"""


def exclaim_words(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Apply two chained transformations to the word stream, each appending three exclamation marks."""

    def append_suffix(df: DataFrame) -> DataFrame:
        return df.withColumn("word", concat("word", lit("!!!")))

    words = (
        read_stream(spark, data_dir, "word_stream")
        .transform(append_suffix)
        .transform(append_suffix)
    )
    output_df = words.select("partition_id", "log_offset", col("word").alias("shouted"))
    return AppendJob(spark, folder).run(output_df).table.read()


EXCLAIM_WORDS_SQL = (
    "SELECT partition_id, log_offset, word || '!!!!!!' AS shouted FROM word_stream"
)


def exclaim_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Echo the text of each streamed ``exclaim`` request with an exclamation mark appended."""
    requests = filter_by_service(
        read_stream(spark, data_dir, "rpc_requests"), "exclaim"
    )
    responses = requests.select("request_id", concat("args", lit("!")).alias("result"))
    return AppendJob(spark, folder).run(responses).table.read()


EXCLAIM_REQUESTS_SQL = "SELECT request_id, args || '!' AS result FROM rpc_requests WHERE service = 'exclaim'"


def global_count_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain an exactly-once global message count and return its value after each batch.

    Messages are deduplicated by partition and offset, so replayed batches do not change the count.
    """
    job = GlobalCount(spark, folder)
    return job.run(_read_numbered_words(spark, data_dir).drop("word")).history.read()


GLOBAL_COUNT_HISTORY_SQL = """
SELECT *, (sum(batch_messages) OVER (ORDER BY txid))::BIGINT AS total
FROM (SELECT txid, count(DISTINCT (partition_id, log_offset)) AS batch_messages FROM word_stream GROUP BY txid)
"""


def word_count_changes(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Emit a change log with the new and previous count of every word updated in each batch.

    Replayed messages are counted once. The previous count is null in a word's first batch.
    """
    job = CountChanges(spark, folder, "word")
    return job.run(_read_numbered_words(spark, data_dir)).changes.read()


WORD_COUNT_CHANGES_SQL = (
    f"WITH {_CHANGES_SQL} SELECT txid, word, n, prev_n FROM changes"
)


def bucket_deltas(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, width: int = 10
) -> DataFrame:
    """Convert word count changes into additions and retractions for incremental histogram updates.

    Emits +1 for a word's new bucket and -1 for its previous bucket, or nothing if the bucket is unchanged.
    """
    job = BucketDeltas(spark, folder, "word", width)
    return job.run(_read_numbered_words(spark, data_dir)).deltas.read()


BUCKET_DELTAS_SQL = f"""WITH {_CHANGES_SQL}
SELECT txid, word, n // 10 AS bucket, 1 AS delta FROM changes WHERE n // 10 IS DISTINCT FROM prev_n // 10
UNION ALL SELECT txid, word, prev_n // 10, -1 FROM changes WHERE n // 10 <> prev_n // 10
"""


def live_count_histogram(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, width: int = 10
) -> DataFrame:
    """Update word counts and their histogram idempotently, and return a histogram snapshot for each batch.

    Returns one row per batch and bucket. Buckets that become empty are retained with a count of 0.
    """
    job = LiveHistogram(spark, folder, "word", width)
    return (
        job.run(_read_numbered_words(spark, data_dir))
        .history.read()
        .withColumnRenamed("n_keys", "n_words")
    )


LIVE_COUNT_HISTOGRAM_SQL = f"""WITH {_CHANGES_SQL},
stays AS (
    SELECT n // 10 AS bucket, txid AS since, lead(txid) OVER (PARTITION BY word ORDER BY txid) AS until FROM changes
)
SELECT txid, bucket, count(*) FILTER (until IS NULL OR until > txid) AS n_words
FROM (SELECT DISTINCT txid FROM word_stream) JOIN stays ON since <= txid GROUP BY ALL
"""
