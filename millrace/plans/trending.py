"""Jobs that compute windowed counts and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from millrace.functions.sketches import DEFAULT_PRECISION
from millrace.functions.times import MINUTE, add_seconds
from millrace.operators import ranking
from millrace.operators.dedup import deduplicate_stream
from millrace.operators.messages import (
    UNKNOWN_ID,
    extract_api_events,
    extract_user_ids,
    valid_page_views,
)
from millrace.operators.windows import SlidingWindow, elapsed_since_nth
from millrace.plans.inputs import API_TOPIC, PAGE_TOPIC, read_topic_stream
from millrace.plans.sql import API_EVENTS_SQL, PAGE_VIEWS_SQL, slot_sql, window_ends_sql
from millrace.sources.datasets import read_stream, read_table
from millrace.streaming.rankings import LatestRanking, RankingSnapshots
from millrace.streaming.trending import (
    ClosedWindowTop,
    HeavyHitters,
    RollingCounts,
    RollingDistinct,
    RollingTop,
    SlotCounts,
)

FIVE_MINUTES = SlidingWindow(length=5 * MINUTE, slide=MINUTE)

_TIMED_WORDS_SQL = "timed AS (SELECT * FROM word_stream WHERE word IS NOT NULL AND emitted_at IS NOT NULL)"
_ACCEPTED_SQL = "accepted AS (SELECT DISTINCT * FROM rank_updates WHERE item IS NOT NULL AND item_count >= 0)"


def _read_timestamped_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "word_stream").select("emitted_at", "word")


def slot_word_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    seconds: int = MINUTE,
) -> DataFrame:
    """Count each word in the stream per one-minute tumbling window.

    Rows are bucketed by event time, however late they arrive. Rows with a null word or timestamp are skipped.
    """
    job = SlotCounts(spark, folder, "word", "emitted_at", seconds)
    return job.run(_read_timestamped_words(spark, data_dir)).slots.read()


SLOT_WORD_COUNTS_SQL = f"""WITH {_TIMED_WORDS_SQL}
SELECT to_timestamp({slot_sql("emitted_at", 60)}) AS slot_start, word, count(*) AS n FROM timed GROUP BY ALL
"""


def rolling_word_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    length: int = 5 * MINUTE,
    slide: int = MINUTE,
) -> DataFrame:
    """Count each word in five-minute windows sliding every minute, and report each window's actual duration.

    ``length`` and ``slide`` are in seconds. The first windows begin before the stream does, so they cover less time.
    """
    job = RollingCounts(
        spark, folder, "word", "emitted_at", SlidingWindow(length, slide)
    )
    return job.run(_read_timestamped_words(spark, data_dir)).with_actual_seconds()


ROLLING_WORD_COUNTS_SQL = f"""WITH {_TIMED_WORDS_SQL},
windowed AS (SELECT {window_ends_sql("emitted_at", 300, 60)} AS window_end, word FROM timed)
SELECT window_end, word, count(*) AS n,
    least(300, epoch(window_end) - (SELECT min({slot_sql("emitted_at", 60)}) FROM timed))::INT AS actual_seconds
FROM windowed GROUP BY window_end, word
"""


def rolling_counts_with_zeros(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    length: int = 9,
    slide: int = 3,
) -> DataFrame:
    """Count each word in nine-second windows sliding every three seconds, emitting one zero when it leaves the window.

    The zero lets a downstream ranking evict the word. No more rows are emitted for the word until it reappears.
    """
    job = RollingCounts(
        spark,
        folder,
        "word",
        "emitted_at",
        SlidingWindow(length, slide),
        with_zeros=True,
    )
    return job.run(_read_timestamped_words(spark, data_dir)).counts.read()


ROLLING_COUNTS_WITH_ZEROS_SQL = f"""WITH {_TIMED_WORDS_SQL},
windowed AS (SELECT {window_ends_sql("emitted_at", 9, 3)} AS window_end, word FROM timed)
SELECT window_end, word, count(*) AS n FROM windowed GROUP BY ALL
UNION ALL
SELECT *, 0 FROM (SELECT to_timestamp(epoch(window_end) + 3), word FROM windowed EXCEPT SELECT * FROM windowed)
"""


def rolling_top_words(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    length: int = 9,
    slide: int = 3,
    top: int = 5,
) -> DataFrame:
    """Rank the five most frequent words in nine-second windows sliding every three seconds.

    Ties are broken by word in ascending order. A late row updates the rankings of the windows it belongs to.
    """
    job = RollingTop(
        spark, folder, "word", "emitted_at", SlidingWindow(length, slide), n=top
    )
    return job.run(_read_timestamped_words(spark, data_dir)).rankings.read()


ROLLING_TOP_WORDS_SQL = f"""WITH {_TIMED_WORDS_SQL},
windowed AS (SELECT {window_ends_sql("emitted_at", 9, 3)} AS window_end, word FROM timed),
counts AS (SELECT window_end, word, count(*) AS n FROM windowed GROUP BY ALL)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word))::INT AS place, word, n
FROM counts QUALIFY place <= 5
"""


def closed_window_top_words(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    length: int = 9,
    slide: int = 3,
    top: int = 5,
    wait: int = 15 * MINUTE,
) -> DataFrame:
    """Emit each window's final top five words once, after a 15-minute watermark delay for late data.

    This is an append-only ``rolling_top_words`` for consumers that cannot handle updates. Windows in the stream's
    last ``wait`` seconds stay open until a later run with the same ``folder`` emits them. Words that arrive after all
    their windows have closed are written to the job's ``late`` table.
    """
    job = ClosedWindowTop(
        spark,
        folder,
        "word",
        "emitted_at",
        SlidingWindow(length, slide),
        n=top,
        wait=wait,
    )
    return job.run(_read_timestamped_words(spark, data_dir)).rankings.read()


CLOSED_WINDOW_TOP_WORDS_SQL = f"""
SELECT * FROM ({ROLLING_TOP_WORDS_SQL})
WHERE epoch_us(window_end) <= (
    SELECT max(micros) - 900000000 FROM (
        SELECT epoch_us(emitted_at) AS micros, floor(micros / 86400e6) AS day FROM word_stream WHERE word IS NOT NULL
        QUALIFY day <= floor(median(day) OVER ()) + 1
    )
)
"""


def trending_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    top: int = 5,
    late_after: int = 10 * MINUTE,
) -> DataFrame:
    """Rank the five most viewed pages in five-minute event-time windows sliding every minute.

    Views over ten minutes late go to a side output. Lateness is based on each view's own arrival time, so the result
    does not depend on micro-batch boundaries.
    """
    views = valid_page_views(read_topic_stream(spark, data_dir, PAGE_TOPIC)).select(
        "partition_id",
        "log_offset",
        "arrived_at",
        timestamp_seconds("view_second").alias("viewed_at"),
        "page_name",
    )
    is_late = col("arrived_at") > add_seconds("viewed_at", late_after)
    job = RollingTop(
        spark, folder, "page_name", "viewed_at", FIVE_MINUTES, n=top, late=is_late
    )
    return job.run(views).rankings.read().withColumnRenamed("n", "n_views")


TRENDING_PAGES_SQL = f"""WITH {PAGE_VIEWS_SQL},
windowed AS (
    SELECT {window_ends_sql("to_timestamp(view_second)", 300, 60)} AS window_end, page_name
    FROM views WHERE epoch_us(arrived_at) <= (view_second::BIGINT + 600) * 1000000
),
counts AS (SELECT window_end, page_name, count(*) AS n_views FROM windowed GROUP BY ALL)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n_views DESC, page_name))::INT AS place,
    page_name, n_views
FROM counts QUALIFY place <= 5
"""


def rolling_event_type_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse, deduplicate and count API events per type in sliding five-minute event-time windows.

    Events are deduplicated by message text. Those without an event time are skipped; late events are never dropped.
    """
    events = extract_api_events(read_topic_stream(spark, data_dir, API_TOPIC)).dropna(
        subset="event_time"
    )
    distinct_events = deduplicate_stream(
        events.select("message", "event_time", "event_type"), identity=["message"]
    )
    job = RollingCounts(spark, folder, "event_type", "event_time", FIVE_MINUTES)
    return (
        job.run(distinct_events.drop("message"))
        .counts.read()
        .withColumnRenamed("n", "n_events")
    )


ROLLING_EVENT_TYPE_COUNTS_SQL = f"""WITH {API_EVENTS_SQL},
distinct_events AS (SELECT DISTINCT message, event_time, event_type FROM api WHERE event_time IS NOT NULL),
windowed AS (SELECT {window_ends_sql("event_time", 300, 60)} AS window_end, event_type FROM distinct_events)
SELECT window_end, event_type, count(*) AS n_events FROM windowed GROUP BY ALL
"""


def approx_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate the number of distinct active users in five-minute windows sliding every minute.

    Windows are based on arrival time. Message counts are exact; messages without a user ID are skipped.
    """
    events = extract_user_ids(read_topic_stream(spark, data_dir, API_TOPIC)).filter(
        col("user_id") != UNKNOWN_ID
    )
    job = RollingDistinct(
        spark, folder, "user_id", "arrived_at", FIVE_MINUTES, precision
    )
    estimates = job.run(events.select("arrived_at", "user_id")).estimates()
    return estimates.withColumnsRenamed(
        {"n": "n_messages", "approx_distinct": "approx_users"}
    )


EXACT_ROLLING_ACTIVE_USERS_SQL = f"""WITH {API_EVENTS_SQL},
windowed AS (SELECT {window_ends_sql("arrived_at", 300, 60)} AS window_end, user_id FROM api WHERE user_id <> -1)
SELECT window_end, count(*) AS n_messages, count(DISTINCT user_id) AS n_users FROM windowed GROUP BY window_end
"""


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    one_in: int = 1_000,
) -> DataFrame:
    """Find heavy hitters, words that make up about 0.1% or more of the stream, using bounded memory.

    The frequency threshold is ``1 / one_in``. Words with at least twice that frequency are always reported, and words
    below the threshold never are. Frequencies may be underestimated by up to half the threshold.
    """
    job = HeavyHitters(spark, folder, "word", capacity=2 * one_in)
    return job.run(read_stream(spark, data_dir, "word_stream").select("word")).frequent(
        one_in
    )


EXACT_WORD_COUNTS_SQL = (
    "SELECT word, count(*) AS n FROM word_stream WHERE word IS NOT NULL GROUP BY word"
)


def elapsed_since_nth_update(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """For each update, compute the time elapsed since the same item's fifth preceding update.

    With fewer preceding updates, the table's earliest timestamp is used instead. Identical rows are deduplicated.
    """
    updates = read_table(spark, data_dir, "rank_updates").select(
        "update_id", "item", "reported_at"
    )
    start_time = updates.agg(F.min("reported_at")).scalar()
    deduplicated = updates.dropna(subset="item").distinct()
    return elapsed_since_nth(
        deduplicated, ["item"], "reported_at", "update_id", places, start_time
    ).drop("reported_at")


ELAPSED_SINCE_NTH_UPDATE_SQL = """
WITH updates AS (SELECT DISTINCT update_id, item, epoch_us(reported_at) AS micros FROM rank_updates)
SELECT update_id, item,
    (micros - coalesce(lag(micros, 5) OVER in_order, (SELECT min(micros) FROM updates))) // 1000000 AS elapsed_seconds
FROM updates WHERE item IS NOT NULL WINDOW in_order AS (PARTITION BY item ORDER BY micros, update_id)
"""


def rank_latest_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, top: int = 10
) -> DataFrame:
    """Maintain each ranker's top ten items from a stream of count updates, using each item's latest count.

    The latest count applies even if it is lower. Updates without an item or a valid count go to the ``rejected`` table.
    """
    job = LatestRanking(spark, folder, n=top, per=["ranker"])
    return (
        job.run(read_stream(spark, data_dir, "rank_updates"))
        .ranking.read()
        .drop(*ranking.UPDATE_ORDER)
    )


RANK_LATEST_COUNTS_SQL = f"""WITH {_ACCEPTED_SQL},
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY ranker, item ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT ranker, (row_number() OVER (PARTITION BY ranker ORDER BY item_count DESC, item))::INT AS place,
    item, item_count, window_seconds
FROM latest QUALIFY place <= 10
"""


def merge_rankings(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Merge all rankers' updates into a global top ten, using each item's latest count and dropping zeros.

    Each row includes the ranker and window length from the item's latest update.
    """
    merged = ranking.merge_rankings(read_table(spark, data_dir, "rank_updates"), top)
    return merged.select("place", "item", "item_count", "ranker", "window_seconds")


MERGE_RANKINGS_SQL = f"""WITH {_ACCEPTED_SQL},
latest AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY item ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY item_count DESC, item))::INT AS place, item, item_count, ranker, window_seconds
FROM latest WHERE item_count > 0 QUALIFY place <= 10
"""


def ranking_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    top: int = 10,
    every: int = 2,
) -> DataFrame:
    """Snapshot the global top ten every two seconds from a stream of count updates, keeping the history.

    Each interval with an update produces a snapshot, based on every item's latest count before the interval ends.
    """
    job = RankingSnapshots(spark, folder, n=top, every=every)
    return job.run(read_stream(spark, data_dir, "rank_updates")).snapshots.read()


RANKING_SNAPSHOTS_SQL = f"""WITH {_ACCEPTED_SQL},
stays AS (
    SELECT item, item_count, {slot_sql("reported_at", 2)} AS since,
        lead(since, 1, 9223372036854775807) OVER (PARTITION BY item ORDER BY reported_at, update_id) AS until
    FROM accepted
)
SELECT to_timestamp(tick + 2) AS tick_end,
    (row_number() OVER (PARTITION BY tick ORDER BY item_count DESC, item))::INT AS place, item, item_count
FROM (SELECT DISTINCT since AS tick FROM stays) JOIN stays ON since <= tick AND tick < until
WHERE item_count > 0 QUALIFY place <= 10
"""
