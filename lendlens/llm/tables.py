"""Input tables and vocabulary file paths for the named corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from lendlens.errors import InputError
from lendlens.llm.labelled import is_held_out
from lendlens.sources import storage

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table from `<table_name>.parquet`."""
    return spark.read.parquet(storage.join(corpus_dir, f"{table_name}.parquet"))


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the held-out split."""
    return read_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out())


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError("Set TOKENIZER_DIR to the folder of the vocabulary files.")
    return storage.join(tokenizer_dir, filename)
