import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.line_dedup import dedup_lines, within_edit_distance
from tests.llm.corpus import (
    make_documents,
    kept_its_columns,
    numbered,
    generate_text,
    split_words,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def reference_dedup(texts, max_edits, min_chars):
    def is_duplicate(a, b):
        return a == b or (
            min(len(a), len(b)) >= min_chars and edit_distance(a, b) <= max_edits
        )

    seen = set()
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            if not split_words(line) or not any(
                is_duplicate(line, other) for other in seen
            ):
                output_lines.append(line)
            seen.update([line] if split_words(line) else [])
        yield (
            "\n".join(output_lines)
            if split_words(" ".join(output_lines)) or not split_words(text)
            else ""
        )


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_reference(a, b, max_edits):
    assert within_edit_distance(a, b, max_edits) == (edit_distance(a, b) <= max_edits)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_similarity_join_matches_all_pairs_comparison(spark, max_edits):
    rng, lines = random.Random(max_edits), ["", " ", "ab", "ac"]
    lines += ["".join(rng.choices("aab é😀", k=rng.randint(4, 14))) for _ in range(40)]
    for _ in range(400):
        line = rng.choice(lines)
        pos = rng.randint(0, len(line))
        lines.append(
            line[:pos]
            + rng.choice(["", "a", "😀", "zz"])
            + line[pos + rng.randint(0, 1) :]
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    result_df = dedup_lines(
        numbered(spark, texts), max_edits=max_edits, min_chars=5
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == list(
        reference_dedup(texts, max_edits, 5)
    )


def test_handles_edge_cases_skew_and_very_long_lines(spark):
    long_line = generate_text(0, 30_000)
    rows = [(1, "same\n\nsame"), (1, "same\n\nsame"), (2, None), (3, ""), (4, " \n")]
    rows += [(None, "same\nown"), (5, "same\n")]
    rows += [
        (6, long_line),
        (7, long_line[:999] + long_line[1000:]),
        (8, "tie\nleft"),
        (8, "tie\nright"),
    ]
    rows += [
        (100 + i, f"same\nall rights reserved {chr(0x4E00 + i)}") for i in range(2000)
    ]
    result = dedup_lines(make_documents(spark, rows)).collect()

    assert len(result) == len(rows) and all(map(kept_its_columns, result))
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed)
        for row in result
        if row.doc_id != 8
    )
    assert actual == {
        (1, "same\n", 3, 1): 2,
        (2, None, 0, 0): 1,
        (3, "", 1, 0): 1,
        (4, " \n", 2, 0): 1,
        (5, "", 2, 1): 1,
        (6, long_line, 1, 0): 1,
        (7, "", 1, 1): 1,
        (100, "all rights reserved 一", 2, 1): 1,
        (None, "own", 2, 1): 1,
        **{(100 + i, "", 2, 2): 1 for i in range(1, 2000)},
    }
    assert sorted(row.n_removed for row in result if row.doc_id == 8) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
