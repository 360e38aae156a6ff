"""Language identification using per-language unigram models over a shared, fixed vocabulary (based on Kudo 2018).

A text's likelihood is summed over all segmentations of its words into vocabulary pieces, which avoids tokenizer bias
towards any language. Piece probabilities are fitted by expectation maximisation (EM) on each language's word counts.
Text is lowercased, and ASCII digits and punctuation act only as word separators, as they carry little language signal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from millrace.arguments import require_at_least
from millrace.llm.batches import (
    binary_array,
    bytes_and_offsets,
    slice_by_size,
    text_slices,
)
from millrace.llm.columns import text_or_empty, with_fields
from millrace.llm.lattice import Lattice, PieceTrie
from millrace.scratch import materialize, temporary_results
from millrace.session import get_shuffle_partitions

UNDETERMINED = "und"

# Bounds the model size: it stores one value per piece and language, and is copied to every task.
MAX_LANGUAGES = 512

_BLOCK_BYTES = 1 << 24
# Size budget per lattice, in bytes times languages.
_LATTICE_CELLS = 1 << 19

_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """Languages sorted by name, with the log probability of each piece (row) in each language (column)."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray


def fit_languages(
    docs: DataFrame,
    pieces: list[bytes],
    *,
    iterations: int = 2,
    smoothing: float = 0.01,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on all words in the labelled rows, without deduplicating rows.

    The texts are scanned once, and EM iterates over distinct words. ``smoothing`` is the fraction of each language's
    probability mass distributed uniformly over all pieces. Labels whose texts contain no words are omitted.
    """
    require_at_least(1, iterations=iterations)
    if not 0 < smoothing < 1:
        raise ValueError(f"smoothing must lie between 0 and 1, not {smoothing}")
    spark, trie = docs.sparkSession, PieceTrie(pieces)
    labelled = docs.select(
        col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    )
    counts = labelled.dropna().mapInArrow(
        _count_words, "label string, word binary, n bigint"
    )
    counts = counts.groupBy("label", "word").agg(F.sum("n").alias("n"))

    with temporary_results(spark):
        # Words are small but expensive to process, so write one file per task to preserve parallelism.
        counts = materialize(
            counts.repartition(get_shuffle_partitions(spark), "word"), "language-words"
        )
        languages = sorted(
            row.label
            for row in counts.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
        model = LanguageModel(
            languages,
            trie,
            np.full((len(pieces), len(languages)), -np.log(len(pieces))),
        )
        for _ in range(iterations):
            piece_counts = _expected_counts(counts, model)
            probabilities = (1 - smoothing) * piece_counts / piece_counts.sum(
                axis=0
            ) + smoothing / len(pieces)
            model = model._replace(log_probs=np.log(probabilities))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Uses a uniform prior and breaks ties by language name. Returns ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Does not require a shuffle.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(model.languages))
        posteriors = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letter.any():
            scores = np.concatenate(
                [
                    log_likelihoods(chunk, model)
                    for chunk in text_slices(texts, _BLOCK_BYTES)
                ]
            )
            scores = scores[has_letter]
            predictions[has_letter] = scores.argmax(axis=1)
            posteriors[has_letter] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*model.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, posteriors], ["lang_pred", "score"])

    return with_fields(docs, identify(text_or_empty(text_column)))


def log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log likelihood of each text (row) in each language (column), scoring each distinct word only once."""
    words, rows, word_ids = _distinct_words(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    if len(words):
        word_chunks = text_slices(words, _LATTICE_CELLS // len(model.languages))
        lattices = (
            Lattice(model.trie, *bytes_and_offsets(chunk)) for chunk in word_chunks
        )
        scores = np.concatenate(
            [
                lattice.log_likelihoods(model.log_probs).astype(np.float32)
                for lattice in lattices
            ]
        )
        for lang_id, word_scores in enumerate(scores.T):
            totals[:, lang_id] = np.bincount(rows, word_scores[word_ids], len(texts))
    return totals


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each prefixed with a space, and the text index and word id of every occurrence."""
    words, words_per_text = [], []
    for chunk in text_slices(texts, 1 << 20):
        data, offsets = bytes_and_offsets(pc.utf8_lower(chunk))
        data = np.insert(_WORD_BYTES.take(data), offsets, ord(" "))
        is_space = data == ord(" ")
        starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        words_per_text.append(
            np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        )
        is_space[starts] = False
        data = data[~is_space]
        words.append(
            binary_array(data, np.append(np.flatnonzero(data == ord(" ")), len(data)))
        )
    encoded = pa.concat_arrays(words).dictionary_encode()
    return (
        encoded.dictionary,
        np.repeat(np.arange(len(texts)), np.concatenate(words_per_text)),
        encoded.indices.to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["label"], label)), _BLOCK_BYTES
            ):
                words, _, word_ids = _distinct_words(texts)
                columns = [
                    pa.repeat(label, len(words)),
                    words.cast(pa.binary()),
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, names=["label", "word", "n"])


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language under ``model`` (the E-step), pre-aggregating in each partition."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(model.log_probs)
        for batch in batches:
            for label in batch["label"].unique():
                group = batch.filter(pc.equal(batch["label"], label))
                lang_id = model.languages.index(label.as_py())
                for rows in slice_by_size(
                    bytes_and_offsets(group["word"])[1], _LATTICE_CELLS
                ):
                    lattice = Lattice(
                        model.trie, *bytes_and_offsets(group["word"][rows])
                    )
                    log_probs = np.ascontiguousarray(model.log_probs[:, lang_id])
                    piece_counts[:, lang_id] += lattice.expected_counts(
                        log_probs, group["n"][rows].to_numpy()
                    )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            [cells, piece_counts.ravel()[cells]], names=["cell", "used"]
        )

    summed = (
        word_counts.mapInArrow(compute_partial_counts, "cell bigint, used double")
        .groupBy("cell")
        .sum("used")
        .toArrow()
    )
    totals = np.zeros_like(model.log_probs)
    # Round away floating-point noise caused by the summation order.
    totals.flat[summed[0].to_numpy()] = summed[1].to_numpy().round(4)
    return totals
