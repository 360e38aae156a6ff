"""Text tokenization with a user-supplied script, in any language that the executors can run."""

import subprocess
import sys
import uuid
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    from_json,
    raise_error,
    struct,
    to_json,
)

from millrace.files import FileSystem
from millrace.scratch import create_scratch_folder


def split_with_script(
    rows: DataFrame,
    text_col: str,
    script_path: str,
    interpreter: Sequence[str] | None = None,
    timeout: float = 600,
) -> DataFrame:
    """Tokenize ``text_col`` with a script, replacing it with one row per ``word``. Rows with null text are dropped.

    The script reads UTF-8 JSON lines like ``{"text": "a b"}`` and writes one UTF-8 line like ``["a", "b"]`` for each.
    A snapshot of it is distributed to the executors and run once per Arrow batch by ``interpreter`` (such as
    ``["ruby"]``; defaults to the executor's Python). The job fails if the script exits with an error, exceeds
    ``timeout`` seconds for a batch, skips a line or returns malformed output.
    """
    script_name = _distribute_script(rows.sparkSession, script_path)

    def run_script(requests: pa.Array) -> pa.Array:
        command = [*(interpreter or [sys.executable]), SparkFiles.get(script_name)]
        input_lines = b"".join(line + b"\n" for line in requests.to_pylist())
        result = subprocess.run(
            command,
            input=input_lines,
            capture_output=True,
            check=False,
            timeout=timeout,
        )
        if result.returncode:
            raise RuntimeError(
                f"{script_name} exited with {result.returncode}: {result.stderr.decode(errors='replace')}"
            )
        responses = result.stdout.splitlines()
        if len(responses) != len(requests):
            raise RuntimeError(
                f"{script_name} gave {len(responses)} answers to {len(requests)} texts"
            )
        return pa.array(responses, pa.string())

    response = arrow_udf(run_script, "string")(
        to_json(struct(col(text_col).alias("text"))).cast("binary")
    )
    parsed = from_json(response, "array<string>", {"mode": "FAILFAST"})
    words = coalesce(parsed, raise_error(f"{script_name} must answer with JSON arrays"))
    return rows.dropna(subset=text_col).select(
        *rows.drop(text_col).columns, explode(words).alias("word")
    )


def _distribute_script(spark: SparkSession, script_path: str) -> str:
    """Distribute a copy of the script and return its file name, made unique because executors cache files by name."""
    source_uri = (
        script_path
        if urlparse(script_path).scheme
        else f"file:{Path(script_path).resolve()}"
    )
    script_name = f"{uuid.uuid4().hex}-{Path(script_path).name}"
    staged_path = f"{create_scratch_folder(spark, 'script')}/{script_name}"
    fs = FileSystem(spark, staged_path)
    fs.create_text(staged_path, FileSystem(spark, source_uri).read_text(source_uri))
    spark.sparkContext.addFile(fs.uri(staged_path))
    return script_name
