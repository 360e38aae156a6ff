"""Jobs that build user profiles by joining separate attribute feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.assembly import MultiwayIntervalJoin, find_duplicate_join_keys
from millrace.sources.datasets import read_stream, read_table
from millrace.streaming.assembling import IntervalJoin, OneToOneJoin

TIMEOUT_SECONDS = 30
ALL_SIDES = ["gender", "age", "city"]
FULL_PROFILE = ("user_id", *ALL_SIDES, "started_at", "completed_at")

# Recursive CTE over each user's rows in order; ``waiting`` is the row already buffered when ``arrival`` is processed.
_WALK_SQL = """
sides AS (
    SELECT user_id, 1 AS side, gender, NULL::INT AS age, arrived_at FROM gender_feed
    UNION SELECT user_id, 2, NULL, age, arrived_at FROM age_feed
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY arrived_at, side, gender NULLS FIRST, age NULLS FIRST) AS step
    FROM sides WHERE user_id IS NOT NULL
),
walk AS (
    SELECT user_id, step AS arrival, NULL::BIGINT AS waiting FROM numbered WHERE step = 1
    UNION ALL
    SELECT k.user_id, n.step, CASE
        WHEN w.step IS NULL THEN if(epoch_us(n.arrived_at) - epoch_us(a.arrived_at) <= 30000000, a.step, NULL)
        WHEN w.side = a.side THEN if(epoch_us(n.arrived_at) - epoch_us(w.arrived_at) <= 30000000, w.step, NULL) END
    FROM walk k JOIN numbered a ON a.user_id = k.user_id AND a.step = k.arrival
    JOIN numbered n ON n.user_id = k.user_id AND n.step = k.arrival + 1
    LEFT JOIN numbered w ON w.user_id = k.user_id AND w.step = k.waiting
),
meetings AS (
    SELECT k.*, a.side <> w.side AS paired, coalesce(a.gender, w.gender) AS gender, coalesce(a.age, w.age) AS age,
        a.arrived_at AS completed_at
    FROM walk k JOIN numbered a ON a.user_id = k.user_id AND a.step = k.arrival
    JOIN numbered w ON w.user_id = k.user_id AND w.step = k.waiting
)"""


def _read_profile_sides(
    spark: SparkSession,
    data_dir: str,
    read: Callable[[SparkSession, str, str], DataFrame],
    sides: Sequence[str],
    timeout: int = TIMEOUT_SECONDS,
    fields: Sequence[str] | None = None,
) -> tuple[MultiwayIntervalJoin, DataFrame]:
    feeds = {side: read(spark, data_dir, f"{side}_feed") for side in sides}
    join_spec = MultiwayIntervalJoin(
        {side: feed.columns for side, feed in feeds.items()},
        "arrived_at",
        timeout,
        fields,
    )
    return join_spec, join_spec.tagged(feeds)


def _run_one_to_one_join(
    spark: SparkSession, data_dir: str, folder: str | None, timeout: int
) -> OneToOneJoin:
    fields = ["user_id", "gender", "age", "completed_at"]
    join_spec, stream = _read_profile_sides(
        spark, data_dir, read_stream, ["gender", "age"], timeout, fields
    )
    return OneToOneJoin(spark, folder, join_spec).run(stream)


def assemble_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Join the gender and age streams one-to-one on user ID within 30 seconds; each row matches at most once.

    A user can match again later. Identical rows are deduplicated. See ``unmatched_profile_rows`` for unmatched rows.
    """
    return _run_one_to_one_join(spark, data_dir, folder, timeout).assembled()


ASSEMBLE_PROFILES_SQL = f"""WITH RECURSIVE {_WALK_SQL}
SELECT user_id, gender, age, completed_at FROM meetings WHERE paired
"""


def unmatched_profile_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Collect unmatched rows from the one-to-one profile join in a dead-letter table, each with a reason.

    Reasons are ``no_id`` (null user ID), ``same_side`` (that side already had a buffered row) and ``expired``.
    """
    return (
        _run_one_to_one_join(spark, data_dir, folder, timeout)
        .dead_letters.read()
        .drop("waiting_since")
    )


UNMATCHED_PROFILE_ROWS_SQL = f"""WITH RECURSIVE {_WALK_SQL},
used AS (SELECT user_id, unnest([arrival, waiting]) AS step FROM meetings WHERE paired),
refused AS (SELECT user_id, arrival AS step, 'same_side' AS reason FROM meetings WHERE NOT paired)
SELECT user_id, ['gender', 'age'][side] AS side, gender, age, arrived_at, coalesce(reason, 'expired') AS reason
FROM numbered ANTI JOIN used USING (user_id, step) LEFT JOIN refused USING (user_id, step)
UNION ALL SELECT user_id, ['gender', 'age'][side], gender, age, arrived_at, 'no_id' FROM sides WHERE user_id IS NULL
"""


def assemble_three_sides(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    timeout: int = TIMEOUT_SECONDS,
    fields: Sequence[str] = FULL_PROFILE,
) -> DataFrame:
    """Join the three profile streams on user ID, emitting a record whenever all sides arrive within 30 seconds.

    Rows can match more than once, so a side that is sent twice with different values produces two records.
    """
    join_spec, stream = _read_profile_sides(
        spark, data_dir, read_stream, ALL_SIDES, timeout, fields
    )
    return IntervalJoin(spark, folder, join_spec).run(stream).assembled()


ASSEMBLE_THREE_SIDES_SQL = """
SELECT user_id, gender, age, city, least(g.arrived_at, a.arrived_at, c.arrived_at) AS started_at,
    greatest(g.arrived_at, a.arrived_at, c.arrived_at) AS completed_at
FROM (SELECT DISTINCT * FROM gender_feed) g JOIN (SELECT DISTINCT * FROM age_feed) a USING (user_id)
JOIN (SELECT DISTINCT * FROM city_feed) c USING (user_id)
WHERE epoch_us(completed_at) - epoch_us(started_at) <= 30000000
"""


def assemble_three_sides_once(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Join the three profile streams one-to-one, so a duplicate on one side never produces a second record.

    The first row from each side is used. If a match is still incomplete after ``timeout`` seconds, all its rows expire.
    """
    join_spec, stream = _read_profile_sides(
        spark, data_dir, read_stream, ALL_SIDES, timeout, FULL_PROFILE
    )
    return OneToOneJoin(spark, folder, join_spec).run(stream).assembled()


def duplicate_profile_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with more than one row on a join side, and report whether the values conflict.

    ``n_values`` is 1 if the duplicates have the same value, and higher if they differ. Null counts as a value.
    """
    return find_duplicate_join_keys(
        *_read_profile_sides(spark, data_dir, read_table, ALL_SIDES)
    )


DUPLICATE_PROFILE_SIDES_SQL = """
WITH sides AS (
    SELECT user_id, 'gender' AS side, gender AS sent FROM gender_feed
    UNION ALL SELECT user_id, 'age', age::VARCHAR FROM age_feed
    UNION ALL SELECT user_id, 'city', city FROM city_feed
)
SELECT user_id, side, count(*) AS n_rows, count(DISTINCT [sent]) AS n_values
FROM sides WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
