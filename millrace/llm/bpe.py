"""Byte-level BPE implemented with Spark's higher-order functions.

Encoding runs in three steps within one task, with no shuffle. First, a block of documents is packed into one row with
the distinct words that the task has not yet cached. Next, a fold over each word's bytes applies the ranked merges,
looked up in a map literal. Finally, the block is unpacked into documents using each word's token ids. Joining against
a corpus-wide word list instead would shuffle every word twice.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from millrace.arguments import require_at_least
from millrace.llm.batches import (
    binary_array,
    bytes_and_offsets,
    expand_codes,
    list_array,
    slice_by_size,
    text_slices,
    values_and_offsets,
)
from millrace.llm.columns import large_literal, let, text_or_empty
from millrace.llm.vocabulary import SPLIT_PATTERN, distinct_runs, require_all_bytes

# The fold is quadratic in word length. Longer words are rare and fall back to an equivalent heap-based merge.
MAX_NATIVE_WORD_BYTES = 1024

# The fold represents a word as an array of cells. Each packs three fields of this many bits: the rank of merging with
# the previous cell, its position, and its token id. The minimum cell is thus the best merge, leftmost on ties.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_NO_MERGE = _FIELD_MASK

# Spark map lookups are linear scans, so the rank map is split by key into this many buckets (a prime).
_BUCKETS = 16_381

# If the average word is longer than this, a task's word cache reaches its byte limit before its entry limit.
_CACHE_BYTES_PER_WORD = 32

_TOKEN_IDS_TYPE = ArrayType(IntegerType())

# Maps a bit-packed pair of token ids to its merge rank, which is also the merged token's id.
Merges = dict[int, int]


def encode_documents(
    docs: DataFrame,
    pieces: list[bytes],
    *,
    also_packed: bool = False,
    block_bytes: int = 1 << 24,
    remembered_words: int = 1 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text with ``token_ids``, pre-tokenizing with ``SPLIT_PATTERN`` and merging by rank in ``pieces``.

    All rows, including duplicates, are returned in input order. Null or empty text yields no ids, and there are no
    special tokens. ``also_packed`` adds ``packed_ids``, the same ids as concatenated little-endian 32-bit integers.

    A task clears its word cache once it exceeds ``remembered_words`` entries. Increasing this or ``block_bytes``
    reduces recomputation at the cost of memory and does not affect the ids.
    """
    require_at_least(1, block_bytes=block_bytes)
    require_at_least(0, remembered_words=remembered_words)
    byte_ids, merges = derive_merges(pieces)
    result_schema = StructType().add("token_ids", _TOKEN_IDS_TYPE)
    if also_packed:
        result_schema.add("packed_ids", BinaryType())
    replaced_columns = (text_column.lower(), *result_schema.names)
    alias_to_name = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    passthrough_aliases = [
        alias
        for alias, name in alias_to_name.items()
        if name.lower() not in replaced_columns
    ]
    text_alias = {name.lower(): alias for alias, name in alias_to_name.items()}[
        text_column.lower()
    ]
    input_df = docs.toDF(*alias_to_name).select(
        *passthrough_aliases, text_or_empty(text_alias).alias("text")
    )

    passthrough_fields = input_df.schema.fields[:-1]
    block_schema = (
        StructType()
        .add(
            "rows",
            ArrayType(StructType([*passthrough_fields]).add("runs", _TOKEN_IDS_TYPE)),
        )
        .add("run_words", ArrayType(_TOKEN_IDS_TYPE))
        .add("words", ArrayType(BinaryType()))
        .add("n_known", IntegerType())
    )
    blocks = input_df.mapInArrow(
        lambda batches: _build_blocks(batches, block_bytes, remembered_words),
        block_schema,
    )
    encoded_blocks = blocks.select(
        "n_known",
        "rows",
        "run_words",
        fold_merges(col("words"), byte_ids, merges).alias("word_ids"),
        F.filter("words", lambda word: length(word) > MAX_NATIVE_WORD_BYTES).alias(
            "long_words"
        ),
    )
    encoded_docs = encoded_blocks.mapInArrow(
        lambda batches: _unpack_blocks(batches, byte_ids, merges, also_packed),
        StructType([*passthrough_fields, *result_schema]),
    )
    return encoded_docs.toDF(
        *(alias_to_name[alias] for alias in passthrough_aliases), *result_schema.names
    )


def decode(token_ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Decode token ids to a binary value, or null if the array is null or contains an out-of-vocabulary id."""
    # Spark can only join arrays of strings. The round-trip cast through string preserves the bytes.
    vocab = large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    decoded = concat_ws(
        "", transform(token_ids, lambda token_id: get(vocab, token_id))
    ).cast("binary")
    all_in_vocab = (array_min(token_ids) >= 0) & (array_max(token_ids) < len(pieces))
    return when((size(token_ids) == 0) | all_in_vocab, decoded)


def derive_merges(pieces: list[bytes]) -> tuple[list[int], Merges]:
    """Return the token id of each byte and the merge table, which has exactly one id pair per multi-byte piece.

    Wherever a piece is formed, its bytes merge just as they would in isolation, so its final merge is always the same.
    """
    require_all_bytes(pieces)
    if len(pieces) >= _NO_MERGE:
        raise ValueError(f"a vocabulary must have fewer than {_NO_MERGE} pieces")
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    byte_ids = [ranks[bytes([value])] for value in range(256)]
    merges = {}
    for piece in sorted(ranks, key=len)[256:]:
        pair = merge_by_heap([byte_ids[value] for value in piece], merges)
        if len(pair) != 2:
            raise ValueError(f"no merges lead to the piece {piece!r}")
        merges[pair[0] << _FIELD_BITS | pair[1]] = ranks[piece]
    return byte_ids, merges


def fold_merges(words: Column, byte_ids: list[int], merges: Merges) -> Column:
    """Return the token ids of each word in a binary array, or null for words longer than ``MAX_NATIVE_WORD_BYTES``."""
    buckets = [{} for _ in range(_BUCKETS)]
    for pair, rank in merges.items():
        buckets[pair % _BUCKETS][pair] = rank
    byte_to_id = large_literal(byte_ids, "array<bigint>")

    def encode_words(rank_map: Column) -> Column:
        def pack_cell(
            previous_id: Column, position_bits: Column, token_id: Column
        ) -> Column:
            pair = shiftleft(previous_id, _FIELD_BITS).bitwiseOR(token_id)
            rank = coalesce(rank_map[pair % _BUCKETS][pair], lit(_NO_MERGE))
            return (
                shiftleft(rank, 2 * _FIELD_BITS)
                .bitwiseOR(position_bits)
                .bitwiseOR(token_id)
            )

        def encode_word(word: Column) -> Column:
            ids = transform(
                split(F.decode(word, "ISO-8859-1"), ""),
                lambda byte: byte_to_id[F.ascii(byte)],
            )
            return when(
                length(word) <= MAX_NATIVE_WORD_BYTES,
                let(ids, lambda bound: _apply_merges(bound, pack_cell)),
            )

        return transform(words, encode_word)

    return let(
        large_literal(buckets, "array<map<string,bigint>>").cast(
            "array<map<bigint,bigint>>"
        ),
        encode_words,
    )


def _apply_merges(
    ids: Column, pack_cell: Callable[[Column, Column, Column], Column]
) -> Column:
    """Repeatedly apply the lowest-rank merge until none remain, using one fold step per byte."""

    def merge_pair(cells: Column, min_cell: Column, left: Column) -> Column:
        merged_id = shiftright(min_cell, 2 * _FIELD_BITS)

        def update_cell(cell: Column, i: Column) -> Column:
            position_bits = cell.bitwiseAND(_FIELD_MASK << _FIELD_BITS)
            merged = pack_cell(
                _unpack_token_id(get(cells, left - 1)), position_bits, merged_id
            )
            return _if(
                i < left,
                cell,
                _if(
                    i == left,
                    merged,
                    _if(
                        i == left + 1,
                        pack_cell(merged_id, position_bits, _unpack_token_id(cell)),
                        cell,
                    ),
                ),
            )

        return transform(array_remove(cells, min_cell), update_cell)

    def merge_step(cells: Column, _: Column) -> Column:
        def try_merge(min_cell: Column) -> Column:
            left_index = array_position(cells, min_cell).cast("int") - 2
            return _if(
                min_cell >= _NO_MERGE << 2 * _FIELD_BITS,
                cells,
                let(left_index, lambda left: merge_pair(cells, min_cell, left)),
            )

        return let(array_min(cells), try_merge)

    unmerged = transform(
        ids,
        lambda token_id, i: pack_cell(
            get(ids, i - 1), shiftleft(i, _FIELD_BITS), token_id
        ),
    )
    return aggregate(
        ids,
        unmerged,
        merge_step,
        lambda cells: transform(cells, lambda cell: _unpack_token_id(cell).cast("int")),
    )


def _unpack_token_id(cell: Column) -> Column:
    return cell.bitwiseAND(_FIELD_MASK)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL ``if`` expression, which is much cheaper than ``F.when`` inside a higher-order function."""
    return call_function("if", condition, then, otherwise)


def merge_by_heap(ids: list[int], merges: Merges) -> list[int]:
    """Repeatedly apply the lowest-rank merge (leftmost on ties) until none remain, in O(n log n) time."""
    ids, end = [*ids, None], len(ids)
    next_index = list(range(1, end + 2))
    prev_index = list(range(-1, end))
    heap = []

    def get_rank(left: int) -> int | None:
        if ids[left] is not None and next_index[left] < end:
            return merges.get(ids[left] << _FIELD_BITS | ids[next_index[left]])
        return None

    changed = range(end)
    while True:
        for left in changed:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))
        if not heap:
            return [token_id for token_id in ids if token_id is not None]
        rank, left = heapq.heappop(heap)
        changed = ()
        if rank == get_rank(left):
            right = next_index[left]
            ids[left], ids[right] = rank, None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            changed = (prev_index[left], left)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, remembered_words: int
) -> Iterator[pa.RecordBatch]:
    cache = empty_cache = pa.array([], pa.large_binary())
    for batch in batches:
        for row_slice in slice_by_size(
            bytes_and_offsets(batch["text"])[1], block_bytes
        ):
            is_full = (
                len(cache) > remembered_words
                or cache.nbytes > remembered_words * _CACHE_BYTES_PER_WORD
            )
            block, cache = _pack_block(
                batch[row_slice], empty_cache if is_full else cache
            )
            # Release unused memory, which Arrow would otherwise retain while this worker waits for the fold.
            pa.default_memory_pool().release_unused()
            yield block


def _pack_block(
    docs: pa.RecordBatch, cached_words: pa.Array
) -> tuple[pa.RecordBatch, pa.Array]:
    """Pack a block of documents into one row and return it with the updated word cache.

    The row contains the documents as lists of runs, the runs as lists of word indices, and the distinct new words,
    whose indices continue after those of ``cached_words``.
    """
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    runs, doc_runs = distinct_runs(docs["text"])
    matches = (
        list(map(pretokenize, chunk.to_pylist()))
        for chunk in text_slices(runs, 1 << 18)
    )
    matches = pa.chunked_array(matches, pa.list_(pa.string())).combine_chunks()
    words = pa.concat_arrays(
        [cached_words, matches.flatten().cast(cached_words.type)]
    ).dictionary_encode()
    columns = {
        "rows": docs.drop_columns("text")
        .append_column("runs", doc_runs)
        .to_struct_array(),
        "run_words": list_array(
            words.indices[len(cached_words) :], matches.offsets.to_numpy()
        ),
        "words": pa.concat_arrays([words.dictionary[len(cached_words) :]]).cast(
            pa.binary()
        ),
    }
    row = pa.record_batch(
        {
            name: list_array(values, np.r_[0, len(values)])
            for name, values in columns.items()
        }
    )
    return (
        row.append_column("n_known", pa.array([len(cached_words)], pa.int32())),
        words.dictionary,
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
    byte_ids: list[int],
    merges: Merges,
    also_packed: bool,
) -> Iterator[pa.RecordBatch]:
    """Unpack a task's blocks, in their original order, into documents with token ids."""
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for n_cached, *block in zip(*batch.columns):
            rows, run_words, word_ids, long_words = (column.values for column in block)
            if len(long_words):
                fallback_ids = [
                    merge_by_heap([byte_ids[value] for value in word.as_py()], merges)
                    for word in long_words
                ]
                is_long = word_ids.is_null().to_numpy(zero_copy_only=False)
                indices = np.where(
                    is_long,
                    len(word_ids) + is_long.cumsum() - 1,
                    np.arange(len(word_ids)),
                )
                word_ids = pa.concat_arrays(
                    [word_ids, pa.array(fallback_ids, word_ids.type)]
                ).take(indices)
            cached_ids = pa.concat_arrays(
                [cached_ids[: n_cached.as_py()], word_ids.cast(cached_ids.type)]
            )
            run_ids = expand_codes(run_words, cached_ids)
            rows = pa.RecordBatch.from_struct_array(rows)
            for row_slice in slice_by_size(
                values_and_offsets(rows["runs"])[1], 1 << 19
            ):
                token_ids = expand_codes(rows["runs"][row_slice], run_ids)
                docs = (
                    rows[row_slice]
                    .drop_columns("runs")
                    .append_column("token_ids", token_ids)
                )
                yield (
                    docs.append_column("packed_ids", _pack_token_ids(token_ids))
                    if also_packed
                    else docs
                )
            pa.default_memory_pool().release_unused()


def _pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    ids, offsets = values_and_offsets(token_ids)
    return binary_array(
        ids.astype("<u4").view(np.uint8), 4 * offsets.astype(np.int64)
    ).cast(pa.binary())
