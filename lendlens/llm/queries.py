"""Named queries that run each corpus operator with production settings on the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    sha2,
    size,
)

from lendlens.llm import (
    bpe,
    decontamination,
    embeddings,
    licenses,
    line_chunks,
    quality,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from lendlens.llm.labelled import is_held_out
from lendlens.llm.tables import (
    RANK_FILE,
    TOKENIZER_FILE,
    read_corpus_table,
    read_training_labels,
    vocabulary_path,
)
from lendlens.sources import storage


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    return simhash.find_near_duplicates(
        _texts(spark, folder), shingle_words=3, max_distance=3
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the positions of explicit MIT, Apache or GPL mentions."""
    scanned_df = licenses.scan_licenses(_texts(spark, folder))
    base_detections = col("base")
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda detection: detection["base"])
    ).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start_word"]).alias("first_word"),
        array_max(base_detections["start_word"]).alias("last_word"),
        array_join(licenses.distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item or a passage of one, and list the matches with edit distances."""
    matches_df = decontamination.find_contamination(
        _texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("least_distance"),
        "matches",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return per-document removal counts and a hash of the remaining text."""
    return repeats.remove_repeats(_texts(spark, folder), min_length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def range_coded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read back each one's offset, token count and checksum."""
    output_path = storage.make_temp_path(spark, "tokens")
    token_files.write_tokens(
        _texts(spark, folder), output_path, vocabulary_path(TOKENIZER_FILE), end_id=0
    )
    tokens_df = token_files.read_tokens(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label neighbours at cosine similarity >= 0.98 and its duplicate group."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded_df = bpe.encode(
        _texts(spark, folder), vocabulary_path(RANK_FILE), decode_again=True
    )
    return encoded_df.select("doc_id", "n_tokens", *bpe.digest_columns())


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove multi-line chunks seen earlier in the corpus; return each document's remaining text and removal details."""
    return line_chunks.remove_repeated_chunks(_texts(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality model, excluding held-out labels, and score every document."""
    docs = _texts(spark, folder)
    scored_df = quality.score_quality(
        docs,
        quality.fit_quality(docs, read_training_labels(spark, folder)),
        threshold=0.5,
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity model, excluding held-out labels, and score every document."""
    docs = _texts(spark, folder)
    scored_df = toxicity.score_toxicity(
        docs,
        toxicity.fit_toxicity(docs, read_training_labels(spark, folder), threshold=0.7),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
