"""Who is reached when accounts post a link: the distinct followers of its posters.

``posts`` has a ``poster`` column and the ``keys`` that name an audience, such as the link, or the link and a window.
``lists`` has an ``account`` and an array of its ``followers``; an account may have several rows that overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from millrace.functions.sketches import DEFAULT_PRECISION, distinct_sketch
from millrace.functions.times import floor_div
from millrace.operators.chains import materialize_with_skew_estimate
from millrace.operators.counts import add_up, count_by_key
from millrace.operators.joins import lookup, semi_join
from millrace.operators.ranking import top_n
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

_FOLLOWERS_PER_SHARD = 1_024
_MAX_SHARDS = 4_096

# A key's peers are at most so many of its next largest posters, each with more than so many followers.
_MAX_PEERS = 16
_PEER_FOLLOWERS = 1_024

# Someone who follows more of the posters than this is listed too often for one task.
_MAX_FOLLOWED = 100_000


def follower_edges(lists: DataFrame) -> DataFrame:
    """Flatten the lists into one ``(account, follower)`` row per list element."""
    return lists.select("account", explode("followers").alias("follower"))


def follower_counts(lists: DataFrame) -> DataFrame:
    """Return ``account, n_followers`` for every account with a row; a follower counts once and null never."""
    edges = lists.select("account", explode_outer("followers").alias("follower"))
    return edges.groupBy("account").agg(count_distinct("follower").alias("n_followers"))


def sharded_edges(lists: DataFrame) -> DataFrame:
    """Return each distinct ``(poster, follower)`` with its number of ``listings`` and a ``shard``.

    An account has the more shards the more followers it has. A join on poster and shard therefore spreads the
    audience of a famous account over many tasks, and costs an ordinary account nothing.
    """
    seeded = lists.select(
        col("account").alias("poster"), F.hash("followers").alias("seed"), "followers"
    )
    elements = seeded.select(
        "poster", "seed", posexplode("followers").alias("position", "follower")
    )
    shard = pmod(
        col("seed") + floor_div("position", _FOLLOWERS_PER_SHARD), lit(_MAX_SHARDS)
    )
    return (
        elements.dropna(subset=["poster", "follower"])
        .groupBy("poster", "follower")
        .agg(F.min(shard).alias("shard"), count("*").alias("listings"))
    )


def audience_paths(
    posts: DataFrame, lists: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``keys, follower, n_paths``, where every post and every listing of a follower makes a path."""
    posters = materialize(count_by_key(posts, [*keys, "poster"], "n_posts"), "posters")
    edges, _ = _materialize_poster_edges(posters, lists)
    listed = _join_followers(posters, edges)
    return listed.groupBy(*keys, "follower").agg(
        F.sum(col("n_posts") * col("listings")).alias("n_paths")
    )


def exact_reach(posts: DataFrame, lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per key ``n_posters``, its exact ``reach``, and ``exposures``, which counts overlaps again."""
    edges, most_followed = _materialize_poster_edges(posts, lists)
    posters = _posters_with_follower_counts(posts, edges, keys, step=lit(0))
    own = posters.select(
        *keys,
        col("poster").isNotNull().cast("int").alias("n_posters"),
        col("n_followers").alias("exposures"),
    )
    gains = _incremental_reach(posters, edges, keys, most_followed).select(
        *keys, col("gain").alias("reach")
    )
    measures = ["n_posters", "reach", "exposures"]
    totals = add_up(own.unionByName(gains, allowMissingColumns=True), keys)
    return totals.fillna(0, measures).select(*keys, *measures)


def reach_growth(
    posts: DataFrame, edges: DataFrame, keys: Sequence[str], step: str
) -> DataFrame:
    """Return ``newly_reached`` and the ``reach`` so far at each value of the integer ``step`` that a key has.

    ``edges`` are stored ``sharded_edges``, which many calls can share.
    """
    posters = _posters_with_follower_counts(posts, edges, keys, col(step))
    all_steps = posts.select(*keys, col(step).alias("_step"), lit(0).alias("gain"))
    gains = add_up(
        _incremental_reach(posters, edges, keys).unionByName(all_steps),
        [*keys, "_step"],
    )
    # However often a link is posted, it has only one row per step by now.
    so_far = F.sum("gain").over(Window.partitionBy(*keys).orderBy("_step"))
    return gains.select(
        *keys,
        col("_step").alias(step),
        col("gain").alias("newly_reached"),
        so_far.alias("reach"),
    )


def approx_reach(
    posts: DataFrame,
    lists: DataFrame,
    keys: Sequence[str],
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate each key's reach by merging one small summary per poster, however many followers that stands for.

    Keys with the same posters, such as the many links of one famous account, share one merge. A set of posters is
    told by 128 bits of hash.
    """
    edges = follower_edges(lists).dropna().withColumnRenamed("account", "poster")
    sketch = distinct_sketch("follower", precision).alias("sketch")
    audiences = materialize(edges.groupBy("poster").agg(sketch), "audiences")
    posters = materialize(posts.select(*keys, "poster").distinct(), "posters")
    set_hash = struct(
        *(
            bit_xor(xxhash64(lit(half), "poster")).alias(half)
            for half in ("high", "low")
        )
    )
    sets = materialize(
        posters.groupBy(*keys).agg(set_hash.alias("_set")), "poster-sets"
    )

    examples = (
        sets.groupBy("_set")
        .agg(F.min(struct(*keys)).alias("key"))
        .select("_set", "key.*")
    )
    members = (
        lookup(posters, examples, keys)
        .filter(col("_set").isNotNull())
        .join(audiences, "poster")
    )
    merged = members.groupBy("_set").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reach")
    )
    return (
        lookup(sets, merged, ["_set"])
        .select(*keys, "approx_reach")
        .fillna(0, "approx_reach")
    )


def _materialize_poster_edges(
    posters: DataFrame, lists: DataFrame
) -> tuple[DataFrame, int]:
    """Store the ``sharded_edges`` of these posters, and estimate how many of them any one person follows at most.

    The lists of all other accounts are never flattened.
    """
    theirs = semi_join(
        lists, posters.select(col("poster").alias("account")), ["account"]
    )
    return materialize_with_skew_estimate(
        sharded_edges(theirs), ["follower"], "follower-edges"
    )


def _posters_with_follower_counts(
    posts: DataFrame, edges: DataFrame, keys: Sequence[str], step: Column
) -> DataFrame:
    """Store each key's distinct posters, with their first ``_step`` and ``n_followers``."""
    posters = posts.groupBy(*keys, "poster").agg(F.min(step).alias("_step"))
    return materialize(
        lookup(posters, count_by_key(edges, ["poster"], "n_followers"), ["poster"]),
        "sized-posters",
    )


def _join_followers(posters: DataFrame, edges: DataFrame) -> DataFrame:
    shards = posters.join(edges.select("poster", "shard").distinct(), "poster")
    # These few rows each become up to a shardful, so they must not be coalesced into few tasks for being small.
    dealt = shards.repartition(
        get_shuffle_partitions(shards.sparkSession), *shards.columns
    )
    return dealt.join(edges, ["poster", "shard"])


def _incremental_reach(
    posters: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    most_followed: int | None = None,
) -> DataFrame:
    """Return rows ``keys, _step, gain`` that add up to the number of people first reached at each step.

    Listing the followers of famous accounts for each of their links would dwarf everything else. So a key's most
    followed poster, its lead, is never listed: it brings its known number of followers. Its peers, the other famous
    posters, are listed once for all keys with the same lead and peers, which form a club. Only the remaining posters
    are listed for each key. Whoever is counted twice in this way is taken off again, at the later of the two steps.
    """
    followed = posters.dropna(subset="n_followers")
    # Beside each listed follower, a number stands in for the key. Once stored, it is the same for every reader.
    clubs = materialize(
        _build_poster_groups(followed, keys).withColumn(
            "_audience", monotonically_increasing_id()
        ),
        "clubs",
    )
    of_leads = clubs.select(*keys, "lead._step", col("lead.n_followers").alias("gain"))

    leader = col("lead.poster").alias("leader")
    leads = clubs.filter(col("has_company")).select(leader, "lead.poster")
    seats = clubs.select(
        leader, "club", posexplode("peers.poster").alias("seat", "poster")
    )
    famous = leads.unionByName(seats, allowMissingColumns=True).distinct()
    is_famous = (col("poster") == col("lead.poster")) | array_contains(
        "peers.poster", col("poster")
    )
    others = (
        lookup(followed, clubs, keys)
        .filter(~is_famous)
        .select(leader, "club", "_audience", "_step", "poster")
    )
    listed = _join_followers(
        others.unionByName(famous, allowMissingColumns=True), edges
    )
    overlaps = materialize(_count_overlaps(listed, most_followed), "overlaps")

    n = col("_n")
    lead_step = col("lead._step")
    peer_step = get("peers._step", col("seat"))
    entries = _entries(peer_step, n, lead_step, n * col("follows_lead").cast("int"))
    of_peers = clubs.join(overlaps.filter(col("_audience").isNull()), "club").select(
        *keys, entries
    )
    famous_step = least(when(col("follows_lead"), lead_step), peer_step)
    entries = _entries(
        col("_step"), n, famous_step, n * famous_step.isNotNull().cast("int")
    )
    return (
        clubs.join(overlaps, "_audience")
        .select(*keys, entries)
        .unionByName(of_peers)
        .unionByName(of_leads)
    )


def _count_overlaps(listed: DataFrame, most_followed: int | None) -> DataFrame:
    """Count the people of each club and each audience by their first step, first peer's seat, and ``follows_lead``.

    ``listed`` holds the followers of leads with only a ``leader``, those of peers with a ``club`` and ``seat`` too, and
    those of other posters with an ``_audience`` and ``_step``. One shuffle by follower and leader lets all three meet.
    Unless nobody follows very many of the posters, a person's rows are first reduced to one per audience and club.
    """
    person = ["follower", "leader"]
    entry = [*person, "club", "_audience"]
    if most_followed is None or most_followed > _MAX_FOLLOWED:
        listed = listed.groupBy(entry).agg(
            F.min("_step").alias("_step"), F.min("seat").alias("seat")
        )
    of_lead = col("club").isNull() & col("_audience").isNull()
    by_step = asc_nulls_last("_step")
    # In this order a lead's row comes first, and one sort serves all three windows.
    in_order = Window.partitionBy(person).orderBy("club", "_audience", by_step)
    firsts = (
        listed.withColumn("follows_lead", F.max(of_lead).over(in_order))
        .withColumn("seat", F.min("seat").over(Window.partitionBy(*person, "club")))
        .withColumn(
            "_number", row_number().over(Window.partitionBy(entry).orderBy(by_step))
        )
        .filter((col("_number") == 1) & ~of_lead)
    )
    return count_by_key(
        firsts, ["club", "_audience", "_step", "seat", "follows_lead"], "_n"
    )


def _build_poster_groups(followed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``lead``, its ``peers`` in order of their steps and, if it has any, a name for the ``club``."""
    is_lead = col("place") == 1
    is_peer = ~is_lead & (col("n_followers") > _PEER_FOLLOWERS)
    largest = top_n(followed, 1 + _MAX_PEERS, "n_followers", "poster", per=keys)
    famous = largest.groupBy(*keys).agg(
        F.max(when(is_lead, struct("poster", "_step", "n_followers"))).alias("lead"),
        sort_array(collect_list(when(is_peer, struct("_step", "poster")))).alias(
            "peers"
        ),
        F.max(~is_lead).alias("has_company"),
    )
    name = sha2(to_json(concat(array("lead.poster"), "peers.poster")), 256)
    return famous.withColumn("club", when(size("peers") > 0, unhex(name)))


def _entries(step: Column, n: Column, other_step: Column, n_twice: Column) -> Column:
    """Count ``n`` people at ``step``, and take off those that ``other_step`` counts too at the later of the two."""
    taken_off = struct(
        greatest(step, other_step).alias("_step"), (-n_twice).alias("gain")
    )
    return inline(array(struct(step.alias("_step"), n.alias("gain")), taken_off))
