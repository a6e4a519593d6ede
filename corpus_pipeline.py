"""Convert raw documents to training token ids in five stages, each consuming the previous stage's output.

Each stage takes a SparkSession, a documents DataFrame, and the directory with the `labels` and `benchmark` tables.
All but the last preserve the input columns, so extra columns of any name pass through. Every stage treats null text
as empty, processes texts without truncation, allows null or duplicate ids, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files lendlens.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendlens.llm import bpe, decontamination, line_chunks, simhash, toxicity
from lendlens.llm.staging import staging
from lendlens.llm.tables import (
    RANK_FILE,
    read_corpus_table,
    read_training_labels,
    vocabulary_path,
)
from lendlens.session import build_session
from lendlens.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Keep all if there are no toxic training examples."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir), threshold=0.7),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and recompute `n_chars`.

    Documents emptied by deduplication are dropped; documents that were already empty are kept.
    """
    return line_chunks.drop_repeated_chunks(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or one of its word 13-grams, allowing one edit per ten characters."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token ids, with digests of the ids and the decoded text."""
    encoded_df = bpe.encode(docs, vocabulary_path(RANK_FILE), decode_again=True)
    return encoded_df.select("doc_id", "n_tokens", *bpe.digest_columns(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    The result is written to `tokens` under `output_dir`, or under a new temporary directory by default.
    That table must not already exist. Intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    tokens_path = storage.join(
        output_dir or storage.make_temp_path(spark, "corpus"), "tokens"
    )
    with staging(spark, "corpus-stages") as materialize:
        for stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(tokens_path)
    return spark.read.parquet(tokens_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder that receives the table `tokens`")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output).agg(
        count("*"), F.sum("n_tokens")
    ).show()
