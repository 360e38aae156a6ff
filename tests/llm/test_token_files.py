import io
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from millrace.llm import recipe
from millrace.llm.datasets import tokenizer_file
from millrace.llm.seekable import (
    CorruptFileError,
    SeekableWriter,
    read_frame,
    read_seek_table,
)
from millrace.llm.token_files import list_documents, read_tokens, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, numbered, generate_text


@pytest.mark.parametrize(
    ("name", "end_id"), [(recipe.TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_ids_round_trip_in_document_order(spark, tmp_path, name, end_id):
    rng = random.Random(0)
    output_dir = str(tmp_path / "a corpus é")
    random_texts = [
        "".join(rng.choices([*"the's  \n1é😀.\u00a0", "<|endoftext|>"], k=50))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 50_000)], -3),
        (None, "no id"),
        (4, "tie"),
        (4, "tie"),
    ]
    write_token_files(
        make_documents(spark, rows[::-1]),
        output_dir,
        tokenizer_file(name),
        end_id=end_id,
        file_bytes=2000,
    )
    actual = sorted(
        read_tokens(list_documents(spark, output_dir)).collect(),
        key=lambda row: row.start,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for i, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == Counter(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.token_ids) for row in actual[:-1]),
    ]

    compressed = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "a corpus é").glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4" if end_id else "<u2").tolist() == [
        i for row in actual for i in row.token_ids
    ]


def test_reads_only_requested_frames_from_listed_files(spark, tmp_path):
    docs_df = numbered(spark, [generate_text(seed, 200) for seed in range(3)])
    tokenizer_path = tokenizer_file(recipe.TOKENIZER_FILE)
    write_token_files(docs_df, str(tmp_path), tokenizer_path)
    index_df = list_documents(spark, str(tmp_path))
    # Simulate a corrupt frame and an orphan file left by a failed task.
    corrupt_doc = index_df.filter("doc_id = 1").first()
    with open(tmp_path / corrupt_doc.file.rpartition("/")[2], "r+b") as file:
        file.seek(corrupt_doc.frame_offset + corrupt_doc.frame_bytes // 2)
        file.write(b"damage")
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(b"cut off")

    assert sorted(
        row.doc_id for row in read_tokens(index_df.filter("doc_id != 1")).collect()
    ) == [0, 2]
    with pytest.raises(PythonException, match="the frame at byte"):
        read_tokens(index_df).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), tokenizer_path)


def test_detects_checksum_mismatch_and_corrupt_seek_table():
    writer = SeekableWriter(stream := io.BytesIO(), 2)
    writer.append(42, np.arange(5))
    writer.finish()
    data = stream.getvalue()
    doc_id, *frame, checksum = (
        int(column[0]) for column in read_seek_table(pa.BufferReader(data)).values()
    )
    assert doc_id == 42
    with pytest.raises(CorruptFileError, match="checksum"):
        read_frame(
            pa.BufferReader(data), zstandard.ZstdDecompressor(), *frame, checksum + 1
        )
    for corrupt_data in (
        b"",
        data[:-1],
        data[1:],
        data.replace((42).to_bytes(8, "little"), bytes(8)),
    ):
        with pytest.raises(CorruptFileError):
            read_seek_table(pa.BufferReader(corrupt_data))


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), tokenizer_file(recipe.TOKENIZER_FILE)
    )
    assert read_tokens(list_documents(spark, str(tmp_path))).collect() == []
