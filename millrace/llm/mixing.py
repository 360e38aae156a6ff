"""Curriculum-based data mixing, with source weights that vary over the course of training.

Training time is normalised to [0, 1]. The integral of a source's weight gives its cumulative token demand. Each
source's documents are concatenated in the same random order every epoch, and a document's position is the time at which
demand reaches its token midpoint. When sorted by position, every interval of the stream follows the schedule.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.llm.columns import let, pack_columns, unpack_columns
from millrace.llm.joins import broadcast_if_small
from millrace.operators.ordered import aggregate_preceding
from millrace.scratch import materialize

# Each source's running token total is computed in up to 2 ** _BLOCK_BITS parallel blocks.
_BLOCK_BITS = 12
_MAX_BROADCAST_WEIGHTS = 500_000


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    *,
    knots: Sequence[float] = (0.0, 1.0),
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    ``schedule`` has one row per ``source``, with ``weights`` at each time in ``knots``, linearly interpolated between
    them. ``budget`` tokens (default: the corpus total) are allocated in proportion to each source's integrated weight.
    A source is capped at ``max_epochs`` times its size; any shortfall is redistributed to the other sources, and its
    own weight curve is scaled down uniformly. ``size`` is a document's token count.

    Returns every row with ``size``, ``source_size``, its source's ``target``, ``positions`` (one time per sample) and
    ``taken`` (size times sample count). Documents are never split, so a target is missed by at most half a document.

    Null is a valid source. Sources missing from the schedule have target 0, and documents with a null or zero size are
    never sampled. Rows with duplicate or null ids are treated as separate documents. Raises ``ValueError`` if the
    schedule has a duplicate source or lacks a finite, non-negative weight for any knot.
    """
    require_at_least(1, max_epochs=max_epochs)
    require_at_least(0, budget=budget or 0)
    if (
        len(knots) < 2
        or (knots[0], knots[-1]) != (0, 1)
        or any(a >= b for a, b in pairwise(knots))
    ):
        raise ValueError(f"knots must rise from 0 to 1, not {knots}")

    # Wrap the source in a struct to make the join key null-safe.
    df = pack_columns(
        docs,
        source=struct(col(source_column).alias("name")),
        id=col(id_column),
        size=greatest(size.cast("bigint"), lit(0)),
    )
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(_integrate_weights(schedule, knots), "source", "left"), "mix-sources"
    )
    sources = sources.withColumn("target", _capped_target(sources, budget, max_epochs))

    df = df.withColumn("draw", xxhash64(lit(seed), "id", "size"))
    block = shiftright("draw", 64 - _BLOCK_BITS)
    df = aggregate_preceding(
        df, ["source"], ["draw", "id", "size"], block, before=(F.sum, "size")
    )
    df = df.join(
        broadcast_if_small(
            sources, "mix-targets", _MAX_BROADCAST_WEIGHTS // len(knots)
        ),
        "source",
        "left",
    )

    midpoint = coalesce("before", lit(0)) + col("size") / 2
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda n: n * col("source_size") + midpoint,
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    output_columns["taken"] = col("size") * F.size(sampled)
    output_columns["positions"] = transform(
        sampled, lambda offset: _time_at_share(offset / col("target"), knots)
    )
    return unpack_columns(df, output_columns)


def training_order(
    plan: DataFrame, *, keep_unused: bool = False, id_column: str = "doc_id"
) -> DataFrame:
    """Explode the plan into one row per sample, with its ``epoch`` and ``position``, in training order.

    Rows are range-partitioned and sorted by position, then id, so output files should be read in filename order.
    With ``keep_unused``, each unsampled document also gets one row, with null epoch and position, which sorts first.
    """
    explode = posexplode_outer if keep_unused else posexplode
    samples = pack_columns(plan, id=col(id_column)).select(
        "*", explode("row.positions").alias("epoch", "position")
    )
    ordered = samples.repartitionByRange("position", "id").sortWithinPartitions(
        "position", "id"
    )
    return unpack_columns(
        ordered, {"epoch": col("epoch"), "position": col("position")}
    ).drop("positions")


def _integrate_weights(schedule: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Return each source's ``weights``, cumulative integral at each knot (``demand``) and total integral (``mass``)."""
    curves = schedule.select(
        struct(col("source").alias("name")).alias("source"),
        col("weights").cast("array<double>"),
    )
    weights = col("weights")
    is_valid = (F.size(weights) == len(knots)) & forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    validation = curves.groupBy("source").agg(
        ((count("*") == 1) & (count_if(is_valid) == 1)).alias("is_valid")
    )
    if invalid := validation.filter(~col("is_valid")).first():
        raise ValueError(
            f"source {invalid.source.name!r} needs one row of {len(knots)} finite weights of at least 0"
        )

    times = _knots_literal(knots)

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return array_append(
            acc,
            acc[i - 1] + (weights[i - 1] + weights[i]) / 2 * (times[i] - times[i - 1]),
        )

    demand = aggregate(
        sequence(lit(1), lit(len(knots) - 1)), array(lit(0.0)), add_trapezoid
    )
    return curves.withColumn("demand", demand).withColumn(
        "mass", element_at("demand", -1)
    )


def _capped_target(sources: DataFrame, budget: float | None, max_epochs: int) -> Column:
    """Return each source's token target: its mass times a shared scale factor, limited to its cap.

    Redistributing the shortfall of capped sources can cap others, so iterate until no more are capped (water-filling).
    """
    mass = coalesce("mass", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale, n_capped = 0.0, -1
    while True:
        is_capped = cap <= mass * scale
        totals = sources.agg(
            count_if(is_capped).alias("n_capped"),
            F.sum("source_size").alias("tokens"),
            F.sum(when(is_capped, cap).otherwise(0.0)).alias("capped_tokens"),
            F.sum(when(~is_capped, mass)).alias("open_mass"),
        ).first()
        if totals.n_capped <= n_capped or not totals.open_mass:
            return least(cap, mass * scale)
        n_capped = totals.n_capped
        scale = (
            (totals.tokens if budget is None else budget) - totals.capped_tokens
        ) / totals.open_mass


def _time_at_share(share: Column, knots: Sequence[float]) -> Column:
    """Return the time at which the row's source reaches ``share`` of its total demand. ``share`` must be positive."""
    times = _knots_literal(knots)
    weights = col("weights")
    demand = col("demand")
    target_demand = share * col("mass")

    def solve_in_interval(i: Column) -> Column:
        # Solve weight * t + slope * t ** 2 / 2 = remaining, in a form that is also valid when the slope is 0.
        slope = (weights[i + 1] - weights[i]) / (times[i + 1] - times[i])
        remaining = target_demand - demand[i]
        weight_at_target = sqrt(
            greatest(weights[i] ** 2 + 2 * slope * remaining, lit(0.0))
        )
        return times[i] + 2 * remaining / (weights[i] + weight_at_target)

    return let(
        F.size(F.filter(demand, lambda knot_demand: knot_demand < target_demand)) - 1,
        solve_in_interval,
    )


def _knots_literal(knots: Sequence[float]) -> Column:
    return lit([float(knot) for knot in knots])
