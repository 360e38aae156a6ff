"""Similarity digests from improbable features (Roussev 2010, "Data Fingerprinting with Similarity Digests").

Each 32-byte window is ranked by how rare its entropy is in the corpus. A window is selected as a feature if it is the
local minimum often enough. Selection depends only on nearby bytes, so it is unaffected by edits elsewhere in the text.
Features are inserted into a sequence of small Bloom filters, and digests are compared by the overlap of their set bits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.batches import binary_array, bytes_and_offsets, mix64, text_slices
from millrace.llm.columns import text_or_empty

WINDOW = 32
# A window becomes a feature if it is the rarest in at least this many runs of WINDOW consecutive windows.
MIN_WINS = 8

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# A window's entropy is log2(WINDOW) - sum(n * log2(n)) / WINDOW over its byte counts n. That sum, scaled by 8, is its
# entropy class (0 if all bytes differ). Classes below one bit of entropy are treated as padding and never selected.
_ENTROPY_TERMS = np.round(
    8 * np.arange(WINDOW + 1) * np.log2(np.arange(WINDOW + 1).clip(1))
).astype(np.int16)
N_CLASSES = int(_ENTROPY_TERMS[-1]) + 1
_FIRST_LOW_ENTROPY_CLASS = N_CLASSES - 8 * WINDOW
_UNRANKED = N_CLASSES

_SLICE_BYTES = 1 << 21
_CHUNK_BYTES = 1 << 16
_POSITION_BITS = 17


def fit_rarity_ranks(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Rank the entropy classes by corpus frequency, rarest first, breaking ties in favour of higher entropy.

    Digests are only comparable if built with the same ranks, so store the ranks with them. Null texts have no windows.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CLASSES + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch[0], _SLICE_BYTES):
                for _, classes in _window_classes(*bytes_and_offsets(texts)):
                    counts += np.bincount(
                        classes[WINDOW:-WINDOW], minlength=len(counts)
                    )
        yield pa.record_batch(
            [np.arange(N_CLASSES), counts[:N_CLASSES]], names=["entropy_class", "n"]
        )

    partial_counts = docs.select(text_or_empty(text_column)).mapInArrow(
        count_classes, "entropy_class bigint, n bigint"
    )
    totals = dict(partial_counts.groupBy("entropy_class").sum("n").collect())
    return np.argsort(
        np.argsort([totals.get(i, 0) for i in range(N_CLASSES)], stable=True)
    ).tolist()


def similarity_digest(text: Column | str, rarity: Sequence[int]) -> Column:
    """Compute the digest of a full text, using 256 bytes per 160 distinct features (about 5 KB of prose).

    The digest depends only on the text and ``rarity``. Null is treated as empty. A text with no features (e.g. under 32
    bytes) is hashed as a single feature, so it matches only exact duplicates. Rarity ties go to the earliest window.
    """
    if sorted(rarity) != list(range(N_CLASSES)):
        raise ValueError(f"rarity must rank the {N_CLASSES} entropy classes from 0")
    ranks = np.array([*rarity, _UNRANKED], np.int32)
    ranks[_FIRST_LOW_ENTROPY_CLASS:] = _UNRANKED

    @arrow_udf("binary")
    def digest_texts(texts: pa.Array) -> pa.Array:
        digests = [
            _build_bloom_filters(*_extract_features(chunk, ranks))
            for chunk in text_slices(texts, _SLICE_BYTES)
        ]
        return pa.chunked_array(digests, pa.binary()).combine_chunks()

    return digest_texts(text_or_empty(text))


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the containment of the smaller digest in the other, from 0 (chance overlap) to 1 (fully contained).

    The score is symmetric, 1 for equal digests, and null if either digest is null.
    """

    @arrow_udf("double")
    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [_compare_digests(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare_digests(left, right)


def _window_classes(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and window entropy classes, with ``WINDOW`` extra windows on either side.

    Windows that are not contained in a single text are assigned ``_UNRANKED``.
    """
    padded = np.pad(data, (WINDOW, 2 * WINDOW))
    is_out_of_bounds = np.pad(np.zeros(len(data), bool), WINDOW, constant_values=True)
    is_out_of_bounds[offsets[:, None] + np.arange(1, WINDOW)] = True
    term_deltas = np.diff(_ENTROPY_TERMS)
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk_out_of_bounds = is_out_of_bounds[
            start : start + _CHUNK_BYTES + 2 * WINDOW
        ]
        chunk = padded[start : start + len(chunk_out_of_bounds) + WINDOW - 1]
        # Rolling update: a byte's effect on the sum depends on the equal bytes in the window as it enters and exits.
        entry_counts, exit_counts = np.zeros((2, len(chunk)), np.uint8)
        for distance in range(1, WINDOW):
            is_equal = (chunk[distance:] == chunk[:-distance]).view(np.uint8)
            entry_counts[distance:] += is_equal
            exit_counts[:-distance] += is_equal
        sum_deltas = term_deltas.take(entry_counts)
        sum_deltas[WINDOW:] -= term_deltas.take(exit_counts[:-WINDOW])
        classes = sum_deltas.cumsum(dtype=np.int16)[WINDOW - 1 :]
        classes[chunk_out_of_bounds] = _UNRANKED
        yield start, classes


def feature_starts(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows that are the rolling minimum rank at least ``MIN_WINS`` times within their text."""
    starts = [np.zeros(0, np.int64)]
    for chunk_start, classes in _window_classes(data, offsets):
        minima = ranks.take(classes) << _POSITION_BITS | np.arange(
            len(classes), dtype=np.int32
        )
        for stride in 1 << np.arange(WINDOW.bit_length() - 1):
            minima = np.minimum(minima[:-stride], minima[stride:])
        is_selected = minima[MIN_WINS - 1 :] == minima[: 1 - MIN_WINS]
        is_selected[1:] &= minima[1 : 1 - MIN_WINS] != minima[:-MIN_WINS]
        rank, position = np.divmod(
            minima[np.flatnonzero(is_selected)].astype(np.int64), 1 << _POSITION_BITS
        )
        is_chunk_feature = (
            (rank != _UNRANKED)
            & (position >= WINDOW)
            & (position < len(classes) - WINDOW)
        )
        starts.append(chunk_start - WINDOW + position[is_chunk_feature])
    return np.concatenate(starts)


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct features, in order, with at least one per text."""
    data, offsets = bytes_and_offsets(texts)
    starts = feature_starts(data, offsets, ranks)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        for block in sliding_window_view(data, WINDOW)[starts].view("<u8").T:
            hashes = mix64(hashes ^ block)
    first_indices = np.sort(
        np.unique(hashes ^ mix64(rows.astype(np.uint64)), return_index=True)[1]
    )
    rows = rows[first_indices]
    hashes = hashes[first_indices]

    featureless = np.flatnonzero(np.bincount(rows, minlength=len(texts)) == 0)
    text_hashes = np.array(
        [
            xxhash.xxh64_intdigest(data[offsets[i] : offsets[i + 1]])
            for i in featureless
        ],
        np.uint64,
    )
    insert_indices = np.searchsorted(rows, featureless)
    return np.insert(rows, insert_indices, featureless), np.insert(
        hashes, insert_indices, text_hashes
    )


def _build_bloom_filters(rows: np.ndarray, hashes: np.ndarray) -> pa.Array:
    n_features = np.bincount(rows)
    filter_offsets = np.cumulative_sum(
        -(-n_features // FEATURES_PER_FILTER), include_initial=True
    )
    feature_indices = (
        np.arange(len(rows)) - np.cumulative_sum(n_features, include_initial=True)[rows]
    )
    filter_indices = filter_offsets[rows] + feature_indices // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return binary_array(np.packbits(bits), filter_offsets * (FILTER_BITS // 8)).cast(
        pa.binary()
    )


def _compare_digests(left: bytes, right: bytes) -> float:
    """Score each filter of the sparser digest against its best match, and return the mean weighted by set bits.

    Each score is scaled from the chance overlap (mean plus three standard deviations) up to all the filter's set bits.
    """
    if left == right:
        return 1.0
    by_popcount = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    sparser, denser = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in by_popcount
    )
    density = np.bitwise_count(denser).sum(axis=1) / FILTER_BITS
    popcounts = np.bitwise_count(sparser).sum(axis=1).tolist()
    total = 0.0
    for bloom, n_bits in zip(sparser, popcounts):
        cutoff = n_bits * density + 3 * np.sqrt(
            n_bits * (1 - n_bits / FILTER_BITS) * density * (1 - density)
        )
        excess = np.bitwise_count(denser & bloom).sum(axis=1) - cutoff
        total += n_bits * max((excess / np.maximum(n_bits - cutoff, 1)).max(), 0)
    return min(total / sum(popcounts), 1.0)
