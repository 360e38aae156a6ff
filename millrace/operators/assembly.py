"""Multiway interval joins that assemble records from separate inputs within a time limit."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from millrace.arguments import require_at_least
from millrace.functions.times import MICROS_PER_SECOND, floor_div
from millrace.operators.chains import (
    NODES_PER_STRETCH,
    apply_by_key_size,
    traverse_chains,
    number_rows,
)
from millrace.operators.counts import count_by_key
from millrace.operators.ordered import fixed_blocks, aggregate_preceding
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

MAX_GROUP_ROWS = 200_000

_ROWS_PER_CHUNK = 64
_SALT_BUCKETS = 256


class MultiwayIntervalJoin:
    """A join of two or more named ``sides``, given with their column names, within ``within`` seconds (inclusive).

    The join key is the columns common to all sides, except ``time``. Records contain the key, all other columns,
    each side's timestamp as ``<side>_at``, and ``started_at`` and ``completed_at``. ``fields`` selects the output
    columns from these; an unknown field raises ``ValueError``.

    The methods operate on tagged rows: the union of all sides, with a ``side`` column and nulls in the columns that
    belong to other sides.
    """

    def __init__(
        self,
        sides: Mapping[str, Sequence[str]],
        time: str,
        within: int,
        fields: Sequence[str] | None = None,
    ):
        require_at_least(2, sides=len(sides))
        require_at_least(0, within=within)
        self.time = time
        self.within = within
        self._within_micros = within * MICROS_PER_SECOND
        common = set.intersection(*map(set, sides.values()))
        self.keys = [
            name
            for name in next(iter(sides.values()))
            if name in common and name != time
        ]
        if time not in common or not self.keys:
            raise ValueError(
                f"all sides need the column {time!r} and at least one other in common"
            )
        self.own = {
            side: [name for name in columns if name not in common]
            for side, columns in sides.items()
        }
        self.values = [
            name for side_columns in self.own.values() for name in side_columns
        ]
        self.times = [f"{side}_at" for side in sides]
        self.columns = [
            *self.keys,
            *self.values,
            *self.times,
            "started_at",
            "completed_at",
        ]
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"a column must belong to all sides or to one, but records would have {self.columns}"
            )
        self.fields = list(fields or self.columns)
        if unknown := [name for name in self.fields if name not in self.columns]:
            raise ValueError(f"no side has the output fields {unknown}")

    def tagged(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        """Union one table or stream per side into tagged rows."""
        sides = [inputs[side].withColumn("side", lit(side)) for side in self.own]
        merged = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), sides
        )
        return merged.select(*self.keys, "side", *self.values, self.time)

    def taken_apart(self, records: DataFrame) -> DataFrame:
        """Split joined ``records`` back into their tagged rows."""
        sides = {
            side: records.select(
                *self.keys, *side_columns, col(f"{side}_at").alias(self.time)
            )
            for side, side_columns in self.own.items()
        }
        return self.tagged(sides)

    def combinations(self, rows: DataFrame, only_with: str | None = None) -> DataFrame:
        """Return a record for every combination of one row per side that shares a key and fits the time limit.

        Rows are joined on key and time bucket, so a hot key is spread over many tasks and rows far apart are never
        compared. Within a bucket, the first side is salted and the others are replicated only to the salts that occur,
        which also spreads bursts. ``only_with`` names a boolean column that must be true in at least one row per record.
        """
        time_micros = unix_micros(self.time)
        limit = self._within_micros
        width = 2 * limit + 1
        time_bucket = floor_div(time_micros, width)
        buckets_in_range = explode(
            sequence(
                floor_div(time_micros - limit, width),
                floor_div(time_micros + limit, width),
            )
        )
        sides = [
            rows.filter(col("side") == side).select(
                *self.keys,
                *side_columns,
                col(self.time).alias(f"{side}_at"),
                (col(only_with) if only_with else lit(True)).alias(f"_wanted_{side}"),
                (buckets_in_range if index else time_bucket).alias("_stretch"),
            )
            for index, (side, side_columns) in enumerate(self.own.items())
        ]
        join_keys = [*self.keys, "_stretch", "_salt"]
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        # A burst has few input rows but a large join fan-out, so Spark must not coalesce these partitions by size.
        joined = sides[0].withColumn(
            "_salt", pmod(xxhash64(*sides[0].columns), lit(_SALT_BUCKETS))
        )
        salts = joined.select(join_keys).distinct()
        joined = joined.repartition(n_partitions, *join_keys)
        for n_joined, side in enumerate(sides[1:], start=2):
            times = [unix_micros(time) for time in self.times[:n_joined]]
            replicated = side.join(salts, join_keys[:-1]).repartition(
                n_partitions, *join_keys
            )
            joined = joined.join(replicated, join_keys).filter(
                greatest(*times) - least(*times) <= limit
            )
        has_flagged_row = greatest(*(f"_wanted_{side}" for side in self.own))
        return self._with_span(joined.filter(has_flagged_row)).select(self.columns)

    def one_to_one(
        self, rows: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
    ) -> DataFrame:
        """Match tagged rows, using each at most once; read the outcomes with ``records`` and ``leftovers``.

        A key's rows are processed by time, then side, then value. If no match is pending, a row opens one. Rows from
        the missing sides are added to it, and the last of them completes the record. A row whose side is already in
        the pending match is rejected, and identical rows are deduplicated. Keys with more than ``max_group_rows`` rows
        are distributed over many tasks, with the same result.
        """
        side = array_position(lit(list(self.own)), col("side")).cast("int")
        row = struct(
            unix_micros(self.time).alias("_at"), side.alias("_side"), *self.values
        )
        nodes = rows.select(*self.keys, row.alias("row"))
        has_null_key = reduce(Column.__or__, (col(key).isNull() for key in self.keys))
        outcomes = apply_by_key_size(
            nodes.filter(~has_null_key),
            self.keys,
            max_group_rows,
            self._by_fold,
            self._by_links,
        )
        return outcomes.unionByName(
            self._set_aside(nodes.filter(has_null_key).distinct(), "no_id")
        )

    def records(self, outcomes: DataFrame) -> DataFrame:
        """Return the complete records among the outcomes of ``one_to_one``."""
        by_side = map_from_arrays(col("members._side"), col("members"))
        complete = outcomes.filter(col("reason").isNull()).select(
            *self.keys, by_side.alias("members")
        )
        columns = []
        for index, (side, side_columns) in enumerate(self.own.items(), start=1):
            member = col("members")[index]
            columns += [member[name].alias(name) for name in side_columns]
            columns.append(timestamp_micros(member["_at"]).alias(f"{side}_at"))
        return self._with_span(complete.select(*self.keys, *columns)).select(
            self.columns
        )

    def leftovers(self, outcomes: DataFrame) -> DataFrame:
        """Return the tagged rows that ``one_to_one`` left unmatched, with ``reason`` and ``waiting_since``.

        The reason is ``no_id`` for a null key, ``same_side`` for a rejected row and ``expired`` for a timed-out match.
        """
        unmatched = outcomes.filter(col("reason").isNotNull()).withColumn(
            "row", explode("members")
        )
        return unmatched.select(
            *self.keys,
            element_at(lit(list(self.own)), col("row._side")).alias("side"),
            *(col("row")[name].alias(name) for name in self.values),
            timestamp_micros("row._at").alias(self.time),
            "reason",
            when(
                col("reason") == "expired", timestamp_micros(array_min("members._at"))
            ).alias("waiting_since"),
        )

    def _with_span(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"started_at": least(*self.times), "completed_at": greatest(*self.times)}
        )

    def _set_aside(self, nodes: DataFrame, reason: str) -> DataFrame:
        return nodes.select(
            *self.keys, array("row").alias("members"), lit(reason).alias("reason")
        )

    def _by_fold(self, nodes: DataFrame) -> DataFrame:
        """Match each key's rows by folding over a sorted array, keeping the pending rows as state.

        A fold copies its whole state at every step, so each is limited to the outcomes of one small chunk. The first
        pass computes the pending rows at the start of each chunk, and the second folds each chunk from that state.
        """
        members_type = ArrayType(nodes.schema.toNullable()["row"].dataType)
        outcome_type = (
            StructType().add("members", members_type).add("reason", StringType())
        )
        no_pending = array().cast(members_type)

        def make_state(pending: Column, emitted: Column) -> Column:
            return struct(pending.alias("waiting"), emitted.alias("done"))

        def emit(state: Column, members: Column, reason: str | None) -> Column:
            return array_append(
                state["done"], struct(members, lit(reason)).cast(outcome_type)
            )

        def update_state(state: Column, row: Column) -> Column:
            pending = state["waiting"]
            singleton = array(row)
            extended = array_append(pending, row)
            is_expired = row["_at"] - get(pending, 0)["_at"] > self._within_micros
            is_duplicate_side = array_contains(pending["_side"], row["_side"])
            return (
                when(is_expired, make_state(singleton, emit(state, pending, "expired")))
                .when(
                    is_duplicate_side,
                    make_state(pending, emit(state, singleton, "same_side")),
                )
                .when(
                    size(pending) == len(self.own) - 1,
                    make_state(no_pending, emit(state, extended, None)),
                )
                .otherwise(make_state(extended, state["done"]))
            )

        def fold_chunk(
            start: Column, pending: Column, finish: Callable[[Column], Column]
        ) -> Column:
            indices = sequence(start, least(start + _ROWS_PER_CHUNK - 1, size("rows")))
            initial = make_state(pending, array().cast(ArrayType(outcome_type)))
            return aggregate(
                transform(indices, lambda i: element_at("rows", i)),
                initial,
                update_state,
                finish,
            )

        def append_pending(acc: Column, start: Column) -> Column:
            return array_append(
                acc,
                fold_chunk(start, element_at(acc, -1), lambda state: state["waiting"]),
            )

        def match_chunk(start: Column, pending: Column) -> Column:
            def finish(state: Column) -> Column:
                should_flush = (start + _ROWS_PER_CHUNK > size("rows")) & (
                    size(state["waiting"]) > 0
                )
                return when(
                    should_flush, emit(state, state["waiting"], "expired")
                ).otherwise(state["done"])

            return fold_chunk(start, pending, finish)

        groups = nodes.groupBy(*self.keys).agg(
            sort_array(collect_set("row")).alias("rows")
        )
        starts = sequence(lit(1), size("rows"), lit(_ROWS_PER_CHUNK))
        pending_at_starts = aggregate(
            F.slice(starts, 1, size(starts) - 1), array(no_pending), append_pending
        )
        return groups.select(
            *self.keys,
            inline(flatten(zip_with(starts, pending_at_starts, match_chunk))),
        )

    def _by_links(self, nodes: DataFrame) -> DataFrame:
        """Compute the candidate match that each row would open, then traverse the chain to select the actual ones.

        A complete match links to the row after its last member, and an incomplete one to the first after its deadline.
        """
        node, side = col("node"), col("row._side")
        numbered = materialize(
            number_rows(nodes.distinct(), self.keys, self._within_micros),
            "numbered-sides",
        )
        node_by_side = {
            f"next_{index}": when(side == index, node)
            for index in range(1, len(self.own) + 1)
        }
        next_by_side = {name: (F.min, value) for name, value in node_by_side.items()}
        candidates = aggregate_preceding(
            numbered,
            self.keys,
            [-node],
            fixed_blocks(-node, NODES_PER_STRETCH),
            **next_by_side,
        )
        next_nodes = array(
            *(coalesce(value, name) for name, value in node_by_side.items())
        )
        candidates = candidates.withColumn(
            "members", F.filter(next_nodes, lambda member: member < col("beyond"))
        )

        is_complete = size("members") == len(self.own)
        target = when(is_complete, array_max("members") + 1).otherwise(col("beyond"))
        selected = traverse_chains(
            candidates.select(*self.keys, "node", "members", target.alias("target")),
            self.keys,
        )
        assignments = selected.select(
            *self.keys, node.alias("wait"), is_complete.alias("complete"), "members"
        )
        assignments = assignments.withColumn("node", explode("members")).drop("members")

        reason = when(col("wait").isNull(), "same_side").when(
            ~col("complete"), "expired"
        )
        return (
            numbered.join(assignments, [*self.keys, "node"], "left")
            .groupBy(coalesce("wait", "node"), *self.keys, reason.alias("reason"))
            .agg(collect_list("row").alias("members"))
            .select(*self.keys, "members", "reason")
        )


def find_duplicate_join_keys(join: MultiwayIntervalJoin, rows: DataFrame) -> DataFrame:
    """Find keys with multiple tagged rows on a side, counting rows (``n_rows``) and distinct values (``n_values``)."""
    value_counts = count_by_key(
        rows.dropna(subset=join.keys), [*join.keys, "side", *join.values]
    )
    sides = value_counts.groupBy(*join.keys, "side").agg(
        F.sum("n").alias("n_rows"), count("*").alias("n_values")
    )
    return sides.filter(col("n_rows") > 1)
