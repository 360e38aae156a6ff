"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key maps to the top-scoring shard.
Scores are independent, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from millrace.llm.columns import large_literal, let, pack_columns, unpack_columns
from millrace.operators.ordered import aggregate_preceding

# Each shard is split into up to 2 ** _BLOCK_BITS blocks so that its rows can be numbered in parallel.
_BLOCK_BITS = 10


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard index for ``key``. Keys are distributed across shards in proportion to ``weights``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening the key type
    does not change assignments. Null is treated as a regular key, and ties go to the higher shard index.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

        return array_max(
            transform(large_literal(list(weights), "array<double>"), score_shard)
        )["shard"]

    return let(xxhash64(lit(seed), key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    *,
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key, so each shard is shuffled deterministically. Records with the same key
    (including null) get the same shard but distinct slots; the tie-breaker columns in ``ties`` order them and
    distribute them across tasks.
    """
    packed = pack_columns(
        records,
        shard=rendezvous_shard(col(key), weights, seed),
        draw=xxhash64(lit(f"slot {seed}"), col(key).cast("string"), *ties),
        tie=struct(key, *ties),
    )
    block = shiftright("draw", 64 - _BLOCK_BITS)
    numbered = aggregate_preceding(
        packed, ["shard"], ["draw", "tie"], block, slot=(F.sum, lit(1))
    )
    return unpack_columns(
        numbered, {"shard": col("shard"), "slot": coalesce("slot", lit(0))}
    )
