"""Remove exact and near-duplicate lines across a corpus using a deletion-neighbourhood join.

Two lines are within k edits only if deleting at most k characters from each makes them equal (Bocek et al. 2007, "Fast
Similarity Search in Large Dictionaries"). The hashes of these deletion variants are used as join keys.

A line has at least as many variants as characters, so two lossless pruning steps run first. Exact duplicates are
reduced to their first occurrence. Then lines that share no segment with another line are excluded from variant
generation: k edits leave at least one of k + 1 segments intact, so these lines cannot have a near duplicate.
"""

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    bit_get,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from millrace.arguments import require_at_least
from millrace.llm.batches import list_array, mix64
from millrace.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    pack_columns,
    unpack_columns,
)
from millrace.llm.joins import broadcast_if_small
from millrace.scratch import materialize, temporary_results
from millrace.session import get_shuffle_partitions

_VARIANT_BATCH_SIZE = 200_000


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_chars: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that are within ``max_edits`` edits of any earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then line number. An edit inserts, deletes or substitutes
    one code point. Lines shorter than ``min_chars`` match only exact duplicates, and lines with no words are always
    kept. A line of n characters has about n ** max_edits variants, so limits above 1 are best used on short lines.

    Returns every row with its updated text, ``n_lines`` (the original count) and ``n_removed``. If lines are removed
    and no words remain, the text becomes empty. Null texts stay null and have no lines. Null ids sort last, and texts
    sharing an id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    require_at_least(0, max_edits=max_edits)
    require_at_least(2 * max_edits + 1, min_chars=min_chars)
    packed = pack_columns(docs, doc=document_key(id_column, text_column))
    text = col("row")[text_column]
    texts = packed.select("doc", text.alias("text"))

    with temporary_results(docs.sparkSession):
        distinct_lines = materialize(
            _first_occurrences(texts, max_edits, min_chars), "first-lines"
        )
        retained = distinct_lines.select("place")
        if max_edits:
            candidates = materialize(
                _find_candidate_lines(distinct_lines, texts), "suspect-lines"
            )
            retained = retained.join(
                broadcast_if_small(
                    _find_near_duplicates(candidates, max_edits), "near-copies"
                ),
                "place",
                "left_anti",
            )
        retained = retained.groupBy("place.doc").agg(
            collect_list("place.number").alias("firsts")
        )
        retained = materialize(retained, "kept-lines", outlive_block=True)

    rewritten = let(
        split(text, "\n"), lambda lines: _rebuild_text(lines, col("firsts"))
    )
    result = packed.join(retained, "doc", "left").select(
        "row", inline(array(rewritten))
    )
    return unpack_columns(
        result,
        {
            text_column: col("text"),
            "n_lines": col("n_lines"),
            "n_removed": col("n_removed"),
        },
    )


def _first_occurrences(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning each line's first position (``place``) and its ``segments``."""
    line = col("line")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    ).filter(line.rlike(WORD_PATTERN))
    hashed = lines.withColumn("length", F.length(line).cast("bigint")).select(
        xxhash64(line).alias("high"),
        xxhash64(lit("low"), line).alias("low"),
        struct("doc", "number").alias("place"),
        when(
            col("length") >= min_chars, _segment_keys(line, col("length"), max_edits)
        ).alias("segments"),
    )
    deduped = hashed.groupBy("high", "low").agg(
        F.min("place").alias("place"), first("segments").alias("segments")
    )
    return deduped.select("place", "segments")


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return hashed blocking keys such that any two lines within ``max_edits`` edits share at least one.

    For each possible length of a matching line, up to this line's length, the keys cover every position where one of
    the match's segments could occur in this line (Li et al. 2011, "Pass-Join").
    """
    keys = []
    for length_diff in range(max_edits + 1):
        match_length = length - length_diff
        for segment in range(max_edits + 1):
            start, end = (
                floor(match_length * i / (max_edits + 1))
                for i in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                keys.append(
                    xxhash64(
                        match_length,
                        lit(segment),
                        substring(line, start + shift + 1, end - start),
                    )
                )
    return array_distinct(array(*keys))


def _find_duplicate_keys(keys: DataFrame, label: str) -> DataFrame:
    """Return the keys that occur more than once, materialized and with a broadcast hint if small enough."""
    return broadcast_if_small(
        keys.groupBy(keys.columns).count().filter(col("count") > 1).drop("count"), label
    )


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``place`` and ``line`` of each near-duplicate candidate, repartitioned for parallelism."""
    segments = distinct_lines.select("place", explode("segments").alias("segment"))
    shared = segments.join(
        _find_duplicate_keys(segments.select("segment"), "shared-segments"),
        "segment",
        "left_semi",
    )
    candidates = materialize(
        shared.groupBy("place.doc").agg(collect_set("place.number").alias("numbers")),
        "wanted",
    )
    docs = texts.join(
        broadcast_if_small(candidates.select("doc"), "wanted-docs"), "doc", "left_semi"
    ).dropDuplicates(["doc"])

    def select_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda number: struct(number.alias("number"), lines[number].alias("line")),
        )

    lines = docs.join(candidates, "doc").select(
        "doc", inline(let(split("text", "\n"), select_candidates))
    )
    lines = lines.select(struct("doc", "number").alias("place"), "line")
    return lines.repartition(get_shuffle_partitions(texts.sparkSession), "place")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct ``lines`` that are within ``max_edits`` edits of an earlier line."""
    schema = (
        StructType([lines.schema["place"]])
        .add("variant", "long")
        .add("is_new", "boolean")
    )
    variants = lines.mapInArrow(
        lambda batches: _variant_batches(batches, max_edits),
        schema.add("gaps", ArrayType(IntegerType())),
    )
    # Nearly all variants are unique to one line. Find the shared ones first to keep positions out of the large shuffle.
    shared = _find_duplicate_keys(
        variants.filter("is_new").select("variant"), "shared-variants"
    )
    pairs = _earliest_candidate_pairs(
        materialize(variants.join(shared, "variant", "left_semi"), "variants"),
        max_edits,
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                within_edit_distance(a.as_py(), b.as_py(), max_edits)
                for a, b in zip(left, right)
            ],
            pa.bool_(),
        )

    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("partner", "partner_line"), "partner"
    )
    return (
        line_pairs.filter(is_near_duplicate("line", "partner_line"))
        .select("place")
        .distinct()
    )


def _earliest_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the earliest line in each compatible group, avoiding an all-pairs join per variant.

    Two deletions at the same variant position (gap) form one substitution, so lines with p and q gaps, s of them
    shared, are p + q - s edits apart. Groups are therefore keyed by variant, gap subset and total gap count.
    """
    n_gaps = size("gaps")
    bitmasks = variants.withColumn(
        "choice", explode(sequence(lit(0), F.pow(lit(2), n_gaps).cast("int") - 1))
    )
    gap_subsets = bitmasks.withColumn(
        "common", F.filter("gaps", lambda _, i: bit_get("choice", i) == 1)
    )
    earliest = gap_subsets.groupBy("variant", "common", n_gaps.alias("n_gaps")).agg(
        F.min("place").alias("partner")
    )
    n_common = size("common")
    probes = gap_subsets.withColumn(
        "n_gaps", explode(sequence(n_common, n_common + max_edits - n_gaps))
    )
    pairs = probes.join(earliest, ["variant", "common", "n_gaps"]).filter(
        col("partner") < col("place")
    )
    return pairs.select("place", "partner").distinct()


def _variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of deletion variants. ``is_new`` marks the first occurrence of each variant within a line."""
    for batch in batches:
        pending, n_pending = [], 0
        for row, line in enumerate(batch["line"]):
            hashes, n_gaps, gaps = deletion_variants(line.as_py(), max_edits)
            is_new = np.zeros(len(hashes), bool)
            is_new[np.unique(hashes, return_index=True)[1]] = True
            pending.append((np.full(len(hashes), row), hashes, is_new, n_gaps, gaps))
            n_pending += len(hashes)
            if n_pending >= _VARIANT_BATCH_SIZE or row == batch.num_rows - 1:
                rows, hashes, is_new, n_gaps, gaps = map(np.concatenate, zip(*pending))
                columns = [
                    batch["place"].take(rows),
                    hashes,
                    is_new,
                    list_array(gaps, np.r_[0, n_gaps.cumsum()]),
                ]
                yield pa.record_batch(
                    columns, names=["place", "variant", "is_new", "gaps"]
                )
                pending, n_pending = [], 0


def deletion_variants(
    line: str, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, gap count and gaps of every variant formed by deleting up to ``max_edits`` characters.

    A gap is the position of a deletion within the variant. The hash sums one term per (character, position) pair, so
    it can be computed from a few prefix sums without copying the line.
    """
    characters = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    ) << np.uint64(32)
    positions = np.arange(len(line), dtype=np.uint64)
    terms_by_shift = (
        mix64(characters + positions - shift) for shift in range(max_edits + 1)
    )
    prefix_sums = [
        np.cumulative_sum(terms, include_initial=True) for terms in terms_by_shift
    ]
    variants = []
    for n_gaps in range(min(max_edits, len(line)) + 1):
        deleted = _combinations(len(line), n_gaps)
        hashes = np.full(len(deleted), prefix_sums[n_gaps][-1])
        for i, position in enumerate(deleted.T):
            hashes += prefix_sums[i][position] - prefix_sums[i + 1][position + 1]
        gaps = deleted - np.arange(n_gaps, dtype=np.int32)
        variants.append(
            (hashes.view(np.int64), np.full(len(deleted), n_gaps), gaps.ravel())
        )
    return tuple(map(np.concatenate, zip(*variants)))


def _combinations(n: int, k: int) -> np.ndarray:
    """Return all ``k``-combinations of ``range(n)``, one per row, each in ascending order."""
    if k == 1:
        return np.arange(n, dtype=np.int32)[:, None]
    return np.array(list(combinations(range(n), k)), np.int32)


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Runs in linear time for small limits."""
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    """Rebuild the text from the lines at ``retained_indices`` (null if there are none) and the lines with no words."""

    def build_result(indices: Column) -> Column:
        n_removed = size(lines) - size(indices)
        text = array_join(transform(indices, lambda i: lines[i]), "\n")
        return struct(
            when(retained_indices.isNull() & (n_removed > 0), "")
            .otherwise(text)
            .alias("text"),
            greatest(size(lines), lit(0)).cast("bigint").alias("n_lines"),
            greatest(n_removed, lit(0)).cast("bigint").alias("n_removed"),
        )

    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )
    return let(
        sort_array(concat(blank_indices, coalesce(retained_indices, array()))),
        build_result,
    )
