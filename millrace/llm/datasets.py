"""Helpers for locating the input tables and tokenizer vocabularies used by the named corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.datasets import repartition_for_parallelism

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents", spread: bool = False
) -> DataFrame:
    """Read the table ``<name>.parquet``. Set ``spread`` to repartition ahead of expensive per-row work."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)
