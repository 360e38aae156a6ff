import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import bytes_and_offsets
from millrace.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    log_likelihoods,
)
from millrace.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_columns,
    numbered,
    generate_text,
)

PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b"abab",
    b" a",
    b"cabc",
    "é".encode(),
]
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)

# Three synthetic languages; the first two share half of their syllables.
SYLLABLES = {
    "aa": "ka to mi ren su lo",
    "bb": "ka to mi sch ung ei",
    "cc": "да не ко ст ра ми",
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def reference_log_likelihood(word):
    return np.log(
        sum(
            np.exp(LOG_PROBS[segmentation].sum(axis=0))
            for segmentation in enumerate_segmentations(word.encode())
        )
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abcé", min_size=1, max_size=8), min_size=1, max_size=5))
def test_lattice_matches_brute_force_segmentation(words):
    lattice = Lattice(PieceTrie(PIECES), *bytes_and_offsets(pa.array(words)))
    assert np.allclose(
        lattice.log_likelihoods(LOG_PROBS),
        [reference_log_likelihood(word) for word in words],
    )

    expected = np.zeros(len(PIECES))
    for n, word in enumerate(words, 1):
        log_marginal = reference_log_likelihood(word)[0]
        for segmentation in enumerate_segmentations(word.encode()):
            np.add.at(
                expected,
                segmentation,
                n * math.exp(LOG_PROBS[segmentation, 0].sum() - log_marginal),
            )
    assert np.allclose(
        lattice.expected_counts(LOG_PROBS[:, 0], np.arange(1, len(words) + 1)), expected
    )


def test_text_log_likelihood_is_sum_over_words():
    model = LanguageModel(["x", "y"], PieceTrie(PIECES), LOG_PROBS)
    actual = log_likelihoods(pa.array(["Abab, ÉA\nabab", "", "12 ?", "c"]), model)
    expected_first = 2 * reference_log_likelihood(" abab") + reference_log_likelihood(
        " éa"
    )
    assert np.allclose(
        actual, [expected_first, [0, 0], [0, 0], reference_log_likelihood(" c")]
    )


def test_classifies_held_out_and_edge_case_texts(spark, pieces):
    def make_rows(seeds, n_words):
        return [
            (None, generate_text(seed, n_words, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for seed in seeds
        ]

    unusable = [
        (1, generate_text(0, 99, "zu zo"), None),
        (2, None, "no text"),
        (3, "123", "no word"),
    ]
    model = fit_languages(
        make_documents(
            spark, make_rows(range(10), 100) * 2 + unusable, ", lang string"
        ),
        pieces,
    )
    assert model.languages == list(SYLLABLES) and np.allclose(
        np.exp(model.log_probs).sum(axis=0), 1
    )

    held_out = make_rows(range(100, 160), 8)
    held_out += [
        (
            1,
            generate_text(0, 500, SYLLABLES["aa"])
            + " "
            + generate_text(0, 200_000, SYLLABLES["bb"]),
            "bb",
        )
    ]
    held_out += [
        (2, generate_text(0, 20_000, SYLLABLES["aa"]).replace(" ", "").upper(), "aa")
    ]
    edge_cases = [(3, text, None) for text in [*EDGE_CASE_TEXTS, "a" * 5000, "😀 — ½"]]
    for row in identify_languages(
        make_documents(spark, held_out + edge_cases, ", lang string"), model
    ).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (
            [row.lang] if row.lang else SYLLABLES if has_letter else ["und"]
        )
        assert (
            1 / 3 <= row.score <= 1 if has_letter else row.score == 0
        ) and kept_its_columns(row)


def test_tie_resolves_to_first_language(spark):
    docs = make_documents(spark, [(1, "abab", "y"), (2, "abab", "x")], ", lang string")
    predictions = identify_languages(docs, fit_languages(docs, PIECES))
    assert predictions.select("lang_pred", "score").collect() == [("x", 0.5)] * 2


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], ", lang string")
    model = fit_languages(empty_df, PIECES)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(numbered(spark, ["text"]), model).first().lang_pred == "und"
    )
