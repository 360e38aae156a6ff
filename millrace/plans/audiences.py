"""Audience measurement jobs: URL reach and distinct page visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.sketches import DEFAULT_PRECISION
from millrace.functions.times import HOUR, time_bucket_start
from millrace.operators import reach, visitors
from millrace.operators.cascade import compute_hop_distances
from millrace.operators.counts import count_by_key
from millrace.operators.dedup import deduplicate_stream
from millrace.operators.joins import lookup, semi_join
from millrace.operators.messages import valid_page_views
from millrace.operators.ranking import top_n
from millrace.operators.windows import SlidingWindow, count_by_time_bucket
from millrace.plans.inputs import (
    PAGE_TOPIC,
    filter_by_service,
    read_topic_messages,
    read_topic_stream,
)
from millrace.plans.sql import PAGE_VIEWS_SQL, slot_sql, window_ends_sql
from millrace.scratch import materialize, create_scratch_folder
from millrace.sinks.table import KeyedTable
from millrace.sources.datasets import read_stream, read_table
from millrace.streaming.audience import ReachGrowth
from millrace.streaming.job import AppendJob

_EDGES_SQL = """
listings AS (SELECT account AS poster, unnest(followers) AS follower FROM follower_lists),
edges AS (SELECT DISTINCT * FROM listings WHERE follower IS NOT NULL)"""

_REACH_SQL = f"""{_EDGES_SQL},
link_reach AS (
    SELECT url, count(DISTINCT poster) AS n_posters, count(DISTINCT follower) AS reach, count(follower) AS exposures
    FROM (SELECT DISTINCT url, poster FROM post_feed WHERE url IS NOT NULL) LEFT JOIN edges USING (poster) GROUP BY url
)"""


def _read_follower_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follower_lists", spread=True)


def _read_posts_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_feed").dropna(subset="url")


def _read_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_page_views(read_topic_messages(spark, data_dir, PAGE_TOPIC))


def follower_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the follower lists into an edge table with one row per list element.

    Duplicate and null elements are preserved, so the edges reflect the raw data.
    """
    return reach.follower_edges(read_table(spark, data_dir, "follower_lists"))


FOLLOWER_EDGES_SQL = "SELECT account, unnest(followers) AS follower FROM follower_lists"


def post_follower_lookup(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Enrich the post stream with each poster's follower count, or null for an unknown poster.

    An account may have several overlapping lists, so followers are deduplicated. Each post yields exactly one row.
    """
    counts = reach.follower_counts(
        _read_follower_lists(spark, data_dir)
    ).withColumnRenamed("account", "poster")
    counts = materialize(counts.dropna(subset="poster"), "follower-counts")
    job = AppendJob(spark, folder, lambda posts: lookup(posts, counts, ["poster"]))
    return job.run(
        read_stream(spark, data_dir, "post_feed").select("post_id", "poster")
    ).table.read()


POST_FOLLOWER_LOOKUP_SQL = """
WITH counts AS (
    SELECT account AS poster, len(list_distinct(flatten(list(coalesce(followers, []))))) AS n_followers
    FROM follower_lists GROUP BY account
)
SELECT post_id, poster, n_followers FROM post_feed LEFT JOIN counts USING (poster)
"""


def two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the followers that each requested URL reaches through its posters, with their path counts.

    Each pair of a post and a matching follower list entry is one path. The result has a row per URL and follower;
    ``url_reach_requests`` is much cheaper if only the audience sizes are needed.
    """
    requested = filter_by_service(
        read_table(spark, data_dir, "rpc_requests"), "reach"
    ).select(col("args").alias("url"))
    posts = semi_join(_read_posts_with_urls(spark, data_dir), requested, ["url"])
    return reach.audience_paths(posts, _read_follower_lists(spark, data_dir), ["url"])


TWO_HOP_AUDIENCE_SQL = f"""WITH {_EDGES_SQL}
SELECT url, follower, count(*) AS n_paths FROM post_feed JOIN listings USING (poster)
WHERE follower IS NOT NULL AND url IN (SELECT args FROM rpc_requests WHERE service = 'reach') GROUP BY ALL
"""


def url_reach_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Look up the reach (distinct followers of all posters) of each URL in the request stream.

    Reach is precomputed for all URLs at startup, so each micro-batch only does a lookup. Unknown URLs return 0.
    """
    url_reach = reach_all_urls(spark, data_dir).select("url", "reach")
    requests = filter_by_service(read_stream(spark, data_dir, "rpc_requests"), "reach")
    job = AppendJob(
        spark,
        folder,
        lambda batch_df: lookup(batch_df, url_reach, ["url"]).fillna(0, "reach"),
    )
    return job.run(requests.select("request_id", col("args").alias("url"))).table.read()


URL_REACH_REQUESTS_SQL = f"""WITH {_REACH_SQL}
SELECT request_id, args AS url, coalesce(reach, 0) AS reach
FROM rpc_requests LEFT JOIN link_reach ON args = link_reach.url WHERE service = 'reach'
"""


def reach_all_urls(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Precompute the exact reach of every posted URL and write it to a serving table.

    ``exposures`` sums the follower counts of a URL's posters, while ``reach`` counts distinct followers.
    """
    url_reach = reach.exact_reach(
        _read_posts_with_urls(spark, data_dir),
        _read_follower_lists(spark, data_dir),
        ["url"],
    )
    return KeyedTable(
        spark, folder or create_scratch_folder(spark, "link-reach"), ["url"]
    ).replace(url_reach)


REACH_ALL_URLS_SQL = f"WITH {_REACH_SQL} SELECT * FROM link_reach"


def approx_url_reach(
    spark: SparkSession, data_dir: str, *, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate the reach of every posted URL from a cardinality sketch of each poster's followers.

    The standard error is about 1.2% at the default ``precision``. The estimate is 0 only if the exact reach is 0.
    """
    return reach.approx_reach(
        _read_posts_with_urls(spark, data_dir),
        _read_follower_lists(spark, data_dir),
        ["url"],
        precision,
    )


EXACT_URL_REACH_SQL = f"WITH {_REACH_SQL} SELECT url, reach FROM link_reach"


def reach_growth_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track the hourly growth of each URL's reach from the post stream.

    There is one row for each hour in which the URL was posted. Late posts are attributed to their event-time hour.
    """
    job = ReachGrowth(spark, folder, _read_follower_lists(spark, data_dir))
    return job.run(read_stream(spark, data_dir, "post_feed")).reach.read()


REACH_GROWTH_STREAM_SQL = f"""WITH {_EDGES_SQL},
posts AS (SELECT url, {slot_sql("posted_at", 3600)} AS slot, poster FROM post_feed WHERE url IS NOT NULL),
first_reached AS (SELECT url, follower, min(slot) AS slot FROM posts JOIN edges USING (poster) GROUP BY url, follower),
gains AS (
    SELECT url, slot, count(follower) AS newly_reached
    FROM (SELECT DISTINCT url, slot FROM posts) LEFT JOIN first_reached USING (url, slot) GROUP BY ALL
)
SELECT url, to_timestamp(slot) AS hour_start, newly_reached,
    (sum(newly_reached) OVER (PARTITION BY url ORDER BY slot))::BIGINT AS reach
FROM gains
"""


def trending_url_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 3 * HOUR,
    slide: int = HOUR,
    top: int = 5,
) -> DataFrame:
    """Rank the five most posted URLs in a three-hour window that slides hourly, with their reach per window.

    Duplicate posts count once. Reach includes only followers of accounts that posted the URL within the window.
    """
    window = SlidingWindow(length, slide)
    join_keys = ["window_end", "url"]
    posts = _read_posts_with_urls(spark, data_dir)
    buckets = count_by_time_bucket(
        posts.select("post_id", "posted_at", "url").distinct(),
        ["url"],
        "posted_at",
        window.slide,
    )
    ranked = materialize(
        top_n(window.counts(buckets, ["url"]), top, "n", "url", per=["window_end"]),
        "top-links",
    )
    posters = posts.select(
        time_bucket_start("posted_at", window.slide).alias("slot_start"),
        "url",
        "poster",
    )
    url_reach = reach.exact_reach(
        semi_join(window.spread(posters), ranked, join_keys),
        _read_follower_lists(spark, data_dir),
        join_keys,
    )
    return ranked.join(url_reach, join_keys).select(
        "window_end", "place", "url", col("n").alias("n_posts"), "reach"
    )


TRENDING_URL_REACH_SQL = f"""WITH {_EDGES_SQL},
windowed AS (
    SELECT {window_ends_sql("posted_at", 10800, 3600)} AS window_end, post_id, url, poster
    FROM post_feed WHERE url IS NOT NULL
),
counts AS (
    SELECT window_end, url, count(DISTINCT post_id) AS n_posts, count(DISTINCT follower) AS reach
    FROM windowed LEFT JOIN edges USING (poster) GROUP BY ALL
)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n_posts DESC, url))::INT AS place,
    url, n_posts, reach
FROM counts QUALIFY place <= 5
"""


def cascade_reach(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Count the accounts that the five most shared URLs would reach at each hop if every follower reshared them.

    Posters are at hop 0. Each account counts once per URL, at its shortest distance. Traversal depth is unlimited.
    """
    posters = (
        _read_posts_with_urls(spark, data_dir)
        .select("url", "poster")
        .dropna()
        .distinct()
    )
    seeds = semi_join(
        posters, top_n(count_by_key(posters, ["url"]), top, "n", "url"), ["url"]
    )
    distances = compute_hop_distances(
        seeds, read_table(spark, data_dir, "follower_lists"), ["url"]
    )
    return count_by_key(distances, ["url", "hops"], "n_accounts")


CASCADE_REACH_SQL = f"""WITH RECURSIVE {_EDGES_SQL},
posters AS (SELECT DISTINCT url, poster FROM post_feed WHERE url IS NOT NULL AND poster IS NOT NULL),
most_shared AS (SELECT url FROM posters GROUP BY url ORDER BY count(*) DESC, url LIMIT 5),
reached (url, account, hops) USING KEY (url, account) AS (
    SELECT url, poster, 0 FROM posters SEMI JOIN most_shared USING (url)
    UNION ALL
    SELECT DISTINCT r.url, e.follower, r.hops + 1 FROM reached r JOIN edges e ON e.poster = r.account
    ANTI JOIN recurring.reached seen ON seen.url = r.url AND seen.account = e.follower
)
SELECT url, hops, count(*) AS n_accounts FROM reached GROUP BY ALL
"""


def distinct_page_visitors(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain a table of distinct page and visitor pairs from the page view stream.

    Each pair is appended when first seen. Visitors without a valid user id are recorded as ``anonymous``.
    """
    visits = valid_page_views(read_topic_stream(spark, data_dir, PAGE_TOPIC)).select(
        "page_name", "visitor"
    )
    return AppendJob(spark, folder).run(deduplicate_stream(visits)).table.read()


DISTINCT_PAGE_VISITORS_SQL = (
    f"WITH {PAGE_VIEWS_SQL} SELECT DISTINCT page_name, visitor FROM views"
)


def page_visitor_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Look up the exact distinct visitor count of each page in the request stream.

    All anonymous views count as one visitor. Unknown pages return 0.
    """
    counts = materialize(
        visitors.visitor_counts(_read_page_views(spark, data_dir)), "visitor-counts"
    )

    def lookup_visitor_counts(batch_df: DataFrame) -> DataFrame:
        return lookup(batch_df, counts, ["page_name"]).fillna(0, "n_visitors")

    requests = filter_by_service(
        read_stream(spark, data_dir, "rpc_requests"), "visitors"
    )
    job = AppendJob(spark, folder, lookup_visitor_counts)
    return job.run(
        requests.select("request_id", col("args").alias("page_name"))
    ).table.read()


PAGE_VISITOR_REQUESTS_SQL = f"""WITH {PAGE_VIEWS_SQL},
counts AS (SELECT page_name AS args, count(DISTINCT visitor) AS n FROM views GROUP BY ALL)
SELECT request_id, args AS page_name, coalesce(n, 0) AS n_visitors
FROM rpc_requests LEFT JOIN counts USING (args) WHERE service = 'visitors'
"""


def page_audience_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct signed-in visitors and compute their mean age, by page and gender.

    Uses each user's latest non-null gender and age. Users without a known gender are grouped under null.
    """
    genders = read_table(spark, data_dir, "gender_feed")
    ages = read_table(spark, data_dir, "age_feed")
    return visitors.audience_by_profile(
        _read_page_views(spark, data_dir), genders, ages
    )


PAGE_AUDIENCE_BY_PROFILE_SQL = f"""WITH {PAGE_VIEWS_SQL},
genders AS (
    SELECT user_id, last(gender ORDER BY arrived_at, gender) AS gender
    FROM gender_feed WHERE gender IS NOT NULL GROUP BY user_id
),
ages AS (SELECT user_id, last(age ORDER BY arrived_at, age) AS age FROM age_feed WHERE age IS NOT NULL GROUP BY user_id)
SELECT page_name, gender, count(*) AS n_visitors, avg(age) AS mean_age
FROM (SELECT DISTINCT page_name, user_id FROM views WHERE user_id IS NOT NULL)
LEFT JOIN genders USING (user_id) LEFT JOIN ages USING (user_id) GROUP BY ALL
"""


def approx_page_visitors(
    spark: SparkSession, data_dir: str, *, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate distinct visitors per page using bounded-memory cardinality sketches.

    Each page uses at most ``2 ** precision`` registers. The default gives a standard error of about 1.2%.
    """
    return visitors.approx_visitor_counts(_read_page_views(spark, data_dir), precision)


EXACT_PAGE_VISITORS_SQL = f"""WITH {PAGE_VIEWS_SQL}
SELECT page_name, count(DISTINCT visitor) AS n_visitors FROM views GROUP BY page_name
"""


def visitor_sketch_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Store a mergeable visitor sketch per page and day, and roll the sketches up across days and pages.

    A null day means all days and a null page means all pages. Merging the same views again is idempotent.
    """
    sketches = visitors.VisitorSketches(
        spark, folder or create_scratch_folder(spark, "visitor-sketches"), precision
    )
    sketches.add(_read_page_views(spark, data_dir))
    return sketches.rollup()


EXACT_VISITOR_ROLLUP_SQL = f"""WITH {PAGE_VIEWS_SQL},
dated AS (SELECT *, make_timestamp(view_second::BIGINT * 1000000)::DATE AS view_day FROM views)
SELECT page_name, view_day, count(DISTINCT visitor) AS n_visitors FROM dated GROUP BY CUBE (page_name, view_day)
"""
