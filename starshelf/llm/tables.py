"""Read corpus Parquet tables and locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per message: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`.

    Only the submitting machine reads the file; its contents are broadcast to the executors.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
