"""Operators that apply user-defined Python functions to a DataFrame.

Spark handles partitioning, shuffling and sorting, and rows are transferred to Python through Arrow. User functions
receive each row as a dict and return tuples that match a DDL ``schema``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.functions.times import floor_div
from millrace.operators.counts import count_by_key
from millrace.operators.ordered import balanced_blocks, running_total
from millrace.scratch import materialize

Row = dict[str, Any]

_ROWS_PER_BATCH = 10_000
_KEYS_PER_TASK = 100_000
_ROWS_PER_SLICE = 5_000_000
_VALUES_PER_SHARE = 100_000


@dataclass(frozen=True)
class Combiner:
    """An aggregation defined by a per-row ``value``, an associative, commutative ``merge`` and an identity ``zero``."""

    schema: str
    value: Callable[[Row], tuple]
    merge: Callable[[tuple, tuple], tuple]
    zero: tuple


@dataclass(frozen=True)
class Reducer:
    """A fold over ordered rows, defined by an initial state ``first`` and an update function ``step(state, row)``.

    The optional ``join`` merges the partial states of two adjacent row ranges, which lets multiple tasks fold one key
    in parallel. Without it each step depends on the previous one, so a very large key is folded in sequential slices,
    with its state materialized between them.
    """

    schema: str
    first: tuple
    step: Callable[[tuple, Row], tuple]
    join: Callable[[tuple, tuple], tuple] | None = None


@dataclass(frozen=True)
class BatchFunction:
    """A stateful function that processes every row of a batch and emits one result at the end.

    ``start()`` creates a state of any type, ``step(state, row, copies)`` returns the updated state for a row that
    occurs ``copies`` times, and ``finish(state)`` returns the result. A batch may span most of the table, so it is
    processed in chunks, and ``merge`` combines two partial results in any order.
    """

    schema: str
    start: Callable[[], Any]
    step: Callable[[Any, Row, int], Any]
    finish: Callable[[Any], tuple]
    merge: Callable[[tuple, tuple], tuple]


def flat_map_rows(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[[Row], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Emit each row once per result of ``func``, with that result's fields appended. Supports streaming input.

    Only ``input_cols`` are serialized to Python.
    """
    results = _apply_row_udf(
        input_cols, lambda row: list(func(row)), ArrayType(StructType.fromDDL(schema))
    )
    return rows.select("*", inline(results))


def filter_rows(
    rows: DataFrame, input_cols: Sequence[str], predicate: Callable[[Row], bool]
) -> DataFrame:
    """Keep the rows whose ``input_cols`` satisfy ``predicate``. Supports streaming input."""
    return rows.where(
        _apply_row_udf(
            input_cols, lambda row: bool(predicate(row)), DataType.fromDDL("boolean")
        )
    )


def combine(
    rows: DataFrame,
    keys: Sequence[str],
    combiner: Combiner,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate rows by key. Keys in ``groups`` that have no rows are returned with the combiner's zero value.

    Each task pre-aggregates its rows, for a bounded number of keys at a time, so only partial aggregates are shuffled.
    """
    fields = StructType.fromDDL(combiner.schema)

    def combine_partition(partition_rows: Iterator[Row]) -> Iterator[tuple]:
        partials: dict[tuple, tuple] = {}
        for row in partition_rows:
            key = _row_values(row, keys)
            partials[key] = combiner.merge(
                partials.get(key, combiner.zero), combiner.value(row)
            )
            if len(partials) >= _KEYS_PER_TASK:
                yield from ((*key, *value) for key, value in partials.items())
                partials.clear()
        yield from ((*key, *value) for key, value in partials.items())

    schema = _build_output_schema(rows, keys, fields)
    partials_df = _map_tasks(rows, combine_partition, schema)
    if groups is not None:
        zero_cols = [
            lit(value).cast(field.dataType)
            for value, field in zip(combiner.zero, fields)
        ]
        partials_df = partials_df.union(groups.select(*keys, *zero_cols))
    return _map_groups(
        partials_df,
        keys,
        [],
        fields,
        lambda group: [
            reduce(combiner.merge, (_row_values(row, fields.names) for row in group))
        ],
    )


def reduce_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reducer: Reducer,
    prev_states: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's rows sorted by the integer ``order`` columns, resuming from any state in ``prev_states``."""
    fields = StructType.fromDDL(reducer.schema)

    def fold_group(group: Iterator[Row]) -> list[tuple]:
        state = None
        for row in group:
            if row.get("_state") is None:
                state = reducer.step(reducer.first if state is None else state, row)
            else:
                partial_state = _row_values(row["_state"], fields.names)
                state = (
                    partial_state
                    if state is None
                    else reducer.join(state, partial_state)
                )
        return [state]

    def pack_states(states: DataFrame) -> DataFrame:
        return states.select(*keys, "_block", struct(*fields.names).alias("_state"))

    def fold_by_key(
        df: DataFrame, block_order: Sequence[str], initial_states: DataFrame | None
    ) -> DataFrame:
        if initial_states is not None:
            df = df.unionByName(
                pack_states(initial_states.withColumn("_block", lit(-1))),
                allowMissingColumns=True,
            )
        return _map_groups(df, keys, ["_block", *block_order], fields, fold_group)

    block = balanced_blocks(rows, *order)
    if reducer.join:
        partial_states = _map_groups(
            rows.withColumn("_block", block),
            [*keys, "_block"],
            order,
            fields,
            fold_group,
        )
        return fold_by_key(pack_states(partial_states), [], prev_states)

    numbered = running_total(rows, keys, order, block, lit(1), "_block")
    sliced = numbered.withColumn(
        "_block", floor_div(col("_block") - 1, _ROWS_PER_SLICE)
    )
    slices = materialize(sliced, "slices", partition_by="_block")
    last_slice_id = slices.agg(F.max("_block")).first()[0] or 0
    for slice_id in range(last_slice_id):
        prev_states = materialize(
            fold_by_key(slices.where(col("_block") == slice_id), order, prev_states),
            "states",
        )
    return fold_by_key(slices.where(col("_block") == last_slice_id), order, prev_states)


def run_per_batch(
    rows: DataFrame,
    batch_keys: Sequence[str],
    distribute_by: Sequence[str],
    func: BatchFunction,
) -> DataFrame:
    """Apply ``func`` to each batch (rows grouped by ``batch_keys``) and return its keys and one result.

    Rows with the same ``distribute_by`` value go to the same chunk, and each chunk holds a bounded number of these
    values, so state size does not grow with the batch. Duplicate rows are counted before the shuffle, so a heavily
    repeated value arrives as a single row.
    """
    fields = StructType.fromDDL(func.schema)

    def process_chunks(partition_rows: Iterator[Row]) -> Iterator[tuple]:
        for key, batch in groupby(
            partition_rows, lambda row: _row_values(row, batch_keys)
        ):
            indexed_groups = enumerate(
                groupby(batch, lambda row: _row_values(row, distribute_by))
            )
            for _, chunk in groupby(
                indexed_groups,
                lambda indexed_group: indexed_group[0] // _VALUES_PER_SHARE,
            ):
                state = func.start()
                for row in chain.from_iterable(
                    group_rows for _, (_, group_rows) in chunk
                ):
                    state = func.step(state, row, row["_copies"])
                yield *key, *func.finish(state)

    def merge_partials(partials: Iterator[Row]) -> list[tuple]:
        return [
            reduce(func.merge, (_row_values(row, fields.names) for row in partials))
        ]

    shuffle_keys = [*batch_keys, *distribute_by]
    counts = (
        count_by_key(rows, rows.columns, "_copies")
        .repartition(*shuffle_keys)
        .sortWithinPartitions(*shuffle_keys)
    )
    partials_df = _map_tasks(
        counts, process_chunks, _build_output_schema(rows, batch_keys, fields)
    )
    return _map_groups(partials_df, batch_keys, [], fields, merge_partials)


def _row_values(row: Row, names: Sequence[str]) -> tuple:
    return tuple([row[name] for name in names])


def _build_output_schema(
    rows: DataFrame, keys: Sequence[str], fields: StructType
) -> StructType:
    return StructType([*(rows.schema[key] for key in keys), *fields]).toNullable()


def _to_python_rows(batch: pa.RecordBatch) -> Iterator[Row]:
    names = batch.schema.names
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy conversion when it yields the same values."""
    is_non_null_numeric = (
        pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    ) and not column.null_count
    if (
        is_non_null_numeric
        or pa.types.is_string(column.type)
        or pa.types.is_binary(column.type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _apply_row_udf(
    input_cols: Sequence[str], func: Callable[[Row], Any], return_type: DataType
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(row)
                for row in _to_python_rows(pa.RecordBatch.from_struct_array(batch))
            ],
            arrow_type,
        )

    return arrow_udf(process_batch, return_type)(struct(*input_cols))


def _map_tasks(
    rows: DataFrame,
    func: Callable[[Iterator[Row]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's rows, holding one Arrow batch in memory at a time."""
    arrow_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in _to_python_rows(batch))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return rows.mapInArrow(process_partition, schema)


def _map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: StructType,
    func: Callable[[Iterator[Row]], Iterable[tuple]],
) -> DataFrame:
    """Apply ``func`` to each group's rows, sorted by Spark, without loading the whole group into memory."""

    def process_groups(partition_rows: Iterator[Row]) -> Iterator[tuple]:
        for key, group in groupby(partition_rows, lambda row: _row_values(row, keys)):
            yield from ((*key, *result) for result in func(group))

    return _map_tasks(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        _build_output_schema(rows, keys, fields),
    )
