"""Store a tokenized corpus as compressed files with random access to individual documents.

Tasks write files in the ``seekable`` format directly to a filesystem that Arrow supports (local or mounted, HDFS, S3,
GCS). Each task attempt uses unique file names, and Spark commits a manifest of the successful attempts. Readers rely on
the manifest, so a lost executor at worst leaves an orphaned file, and a failed run leaves no readable corpus.
"""

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain, count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, xxhash64
from tokenizers import Tokenizer

from millrace.arguments import require_at_least
from millrace.files import FileSystem
from millrace.llm.batches import (
    binary_array,
    bytes_and_offsets,
    expand_codes,
    list_array,
    slice_by_size,
    text_slices,
    values_and_offsets,
)
from millrace.llm.columns import text_or_empty
from millrace.llm.seekable import SeekableWriter, read_frame, read_seek_table
from millrace.llm.vocabulary import distinct_runs
from millrace.operators.ordered import fixed_blocks, aggregate_preceding
from millrace.session import get_shuffle_partitions

_MANIFEST_SCHEMA = "task bigint, part bigint, name string, n_tokens bigint"
_FRAME_COLUMNS = ["n_tokens", "frame_offset", "frame_bytes", "checksum"]
_LISTING_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        *(f"{name} bigint" for name in _FRAME_COLUMNS),
        "start bigint",
        "file string",
    ]
)

# Represents a null document id on disk.
_NULL_ID_SENTINEL = -(1 << 63)

_BLOCK_BYTES = 1 << 24
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    file_bytes: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write the documents sorted by integer id.

    No other special tokens are added, so null or empty text yields only ``end_id``. Null ids sort first, and rows with
    duplicate ids are all written, ordered by text hash. Files roll over once they reach ``file_bytes``. The tokenizer
    file is read only on the driver. The write fails if ``folder`` already contains a corpus.
    """
    require_at_least(0, end_id=end_id)
    require_at_least(1, file_bytes=file_bytes)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    uri = FileSystem(docs.sparkSession, folder).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        return _write_files(
            _tokenize_batches(batches, encoder, end_id), uri, id_bytes, file_bytes
        )

    doc_id = coalesce(col(id_column).cast("bigint"), lit(_NULL_ID_SENTINEL))
    rows = docs.select(doc_id.alias("id"), text_or_empty(text_column).alias("text"))
    order = ["id", xxhash64("text")]
    manifest = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/manifest", mode="errorifexists")


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build a document index from the corpus's seek tables, without decompressing any data.

    Each row has ``doc_id``, ``n_tokens``, ``start`` (the token offset within the corpus) and the frame location.
    Filter or join the index, then pass the result to ``read_tokens``.
    """
    uri = FileSystem(spark, folder).uri(folder).rstrip("/")

    def read_seek_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{uri}/{entry['name']}") as file:
                table = read_seek_table(file)
            start = (
                (entry["start"] or 0) + table["n_tokens"].cumsum() - table["n_tokens"]
            )
            yield pa.record_batch(
                {
                    **table,
                    "start": start,
                    "file": pa.repeat(f"{uri}/{entry['name']}", len(start)),
                }
            )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = aggregate_preceding(
        manifest,
        [],
        ["task", "part"],
        fixed_blocks("task", 1024),
        start=(F.sum, "n_tokens"),
    )
    doc_index = files.repartition(get_shuffle_partitions(spark), "name").mapInArrow(
        read_seek_tables, _LISTING_SCHEMA
    )
    return doc_index.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID_SENTINEL)))


def read_tokens(doc_index: DataFrame, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``token_ids`` for rows of ``list_documents``, reading only their frames.

    Token ids are returned as an array or, if ``packed``, as little-endian uint32 binary, the layout that data loaders
    memory-map. A frame checksum mismatch fails the job.
    """

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            offsets = np.cumulative_sum(
                batch["n_tokens"].to_numpy(), include_initial=True
            )
            for rows in slice_by_size(offsets, _TOKENS_PER_BATCH):
                frames = []
                for uri, entries in groupby(
                    batch[rows].to_pylist(), lambda entry: entry["file"]
                ):
                    with _open(uri) as file:
                        frames += [
                            read_frame(
                                file, decompressor, *map(entry.get, _FRAME_COLUMNS)
                            )
                            for entry in entries
                        ]
                bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
                ids = np.concatenate(frames).astype("<i4")
                token_ids = (
                    binary_array(ids, 4 * bounds).cast(pa.binary())
                    if packed
                    else list_array(ids, bounds)
                )
                yield batch[rows].select(["doc_id", "start"]).append_column(
                    "token_ids", token_ids
                )

    locations = doc_index.select(
        "doc_id", "start", "file", *_FRAME_COLUMNS
    ).sortWithinPartitions("file", "frame_offset")
    id_type = "binary" if packed else "array<int>"
    return locations.mapInArrow(
        read_frames, f"doc_id bigint, start bigint, token_ids {id_type}"
    )


class _Encoder:
    """Tokenizer wrapper that encodes each distinct text run once per block, when this cannot change the token ids."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        config = json.loads(tokenizer_json)
        self._is_plain = _is_plain_byte_level(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._is_plain:
            return pa.array(
                [self._ids([text.as_py()]) for text in texts], pa.list_(pa.int32())
            )
        runs, run_codes = distinct_runs(texts, self._added_tokens)
        encoded = (
            self._ids(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in text_slices(runs, 4096)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        byte_offsets = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return expand_codes(
            run_codes,
            list_array(ids, np.searchsorted(byte_offsets, bytes_and_offsets(runs)[1])),
        )

    def _ids(self, texts: list[str]) -> list[int]:
        """Encode each text independently and return the concatenated token ids."""
        return self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that pre-tokenizes with only the standard regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block in slice_by_size(bytes_and_offsets(batch["text"])[1], _BLOCK_BYTES):
            ids, offsets = values_and_offsets(encoder.encode(batch["text"][block]))
            for doc_id, (start, end) in zip(
                batch["id"][block].to_pylist(), pairwise(offsets.tolist())
            ):
                yield doc_id, np.append(ids[start:end], end_id)
    # Spark reuses this Python worker for later tasks, so release the memory that Arrow's pool would otherwise retain.
    pa.default_memory_pool().release_unused()


def _write_files(
    documents: Iterator[tuple[int, np.ndarray]],
    uri: str,
    id_bytes: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents and yield a manifest row for each completed file."""
    fs, folder = _resolve_uri(uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for part, first_doc in zip(count(), documents):
        name = f"tokens-{partition_id:06d}-{part:04d}-{attempt_id}.zst"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = SeekableWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.append(doc_id, token_ids)
                if writer.n_bytes >= file_bytes:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "task": [partition_id],
                "part": [part],
                "name": [name],
                "n_tokens": [writer.n_tokens],
            }
        )


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)
