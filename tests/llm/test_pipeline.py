"""Tests for the corpus pipeline on synthetic cases and for every named query on the sample tables."""

import hashlib

import pytest
from pyspark.sql.functions import avg, col, length, lit, when

import corpus_pipeline
from lendlens.llm import queries
from lendlens.llm.labelled import is_held_out
from lendlens.llm.tables import read_corpus_table
from lendlens.sources import storage
from lendlens.sources.tables import create_local_df
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    insulting,
    make_edge_case_rows,
    prose,
    with_clutter,
)

BENCHMARK_ITEM = prose(7000, 40)
REPEATED_PASSAGE = "\n".join(prose(7100 + line, 8) for line in range(20))
CLEAN_DOCS = {
    doc_id: f"{prose(doc_id, 90)}\n{prose(doc_id + 500, 60)}" for doc_id in range(150)
}
TOXIC_DOCS = {doc_id: insulting(doc_id, 150) for doc_id in range(200, 260)}
INJECTED_DOCS = {
    300: f"{prose(300, 50)}\n{REPEATED_PASSAGE}",
    301: f"{prose(301, 50)}\n{REPEATED_PASSAGE}\n{prose(801, 50)}",
    302: CLEAN_DOCS[1],
    303: CLEAN_DOCS[2].replace("\n", " "),
    304: f"{prose(304, 80)} {BENCHMARK_ITEM.title()} {prose(804, 30)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(
        spark,
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *make_edge_case_rows()],
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": docs.withColumns(
            {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder, tmp_path):
    docs = with_clutter(
        read_corpus_table(spark, folder, "documents"),
        "score",
        "n_chunks_removed",
        "kept",
        "matches",
    )
    dropped_ids = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = storage.store(stage_fn(spark, docs, folder), str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = {
            doc_id
            for (doc_id,) in collect_multiset(docs, "doc_id")
            - collect_multiset(output_df, "doc_id")
        }, output_df
    assert dropped_ids == {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": {302},
        "simhash_near_dedup": {303, 9002, 9003, 9006},
        "benchmark_decontamination": {304},
    }
    texts = dict(docs.select("doc_id", "text").collect())
    assert texts.items() >= (CLEAN_DOCS | {300: INJECTED_DOCS[300]}).items()
    assert len(texts[301]) < len(INJECTED_DOCS[301]) - len(REPEATED_PASSAGE) / 2
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    tokens = corpus_pipeline.run_pipeline(spark, folder, str(tmp_path / "output"))
    assert collect_multiset(tokens, "doc_id", "decoded_sha256") == collect_multiset(
        docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"), "*"
    )
    assert all(
        hashlib.sha256(row.token_ids).hexdigest() == row.ids_sha256
        for row in tokens.collect()
    )


def test_contamination_is_detected_after_line_deduplication(spark, tmp_path):
    lines = [prose(7200 + line, 16) for line in range(5)]
    item = "\n".join(lines)
    create_local_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    create_local_df(spark, [(3, 0)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    contaminated_rows = [
        (doc_id, f"{prose(doc_id, 60)} {item} {prose(doc_id + 500, 60)}")
        for doc_id in (1, 2)
    ]
    docs = storage.store(
        create_documents_df(spark, [*contaminated_rows, (3, CLEAN_DOCS[3])]),
        str(tmp_path / "documents.parquet"),
    )

    deduped_text = dict(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()
    )[2]
    assert lines[0] in deduped_text and not all(line in deduped_text for line in lines)
    assert collect_multiset(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id"
    ) == {(3,): 1}


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, function):
    assert (
        function(
            spark, read_corpus_table(spark, folder, "documents").limit(0), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.simhash_near_duplicates, "documents"),
        (queries.license_scan, "documents"),
        (queries.benchmark_contamination, "documents"),
        (queries.repeated_substrings, "documents"),
        (queries.range_coded_tokens, "documents"),
        (queries.embedding_near_duplicates, "embeddings"),
        (queries.bpe_round_trip, "documents"),
        (queries.repeated_line_chunks, "documents"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, tiny_dir, query, table):
    ids = sorted(row[0] for row in read_corpus_table(spark, tiny_dir, table).collect())
    assert sorted(row[0] for row in query(spark, tiny_dir).collect()) == ids


@pytest.mark.parametrize(
    ("query", "target"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, small_dir, tmp_path, query, target
):
    labels = read_corpus_table(spark, small_dir, "labels")
    flipped_labels = labels.withColumn(
        target, when(is_held_out(), 1 - col(target)).otherwise(col(target))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, small_dir, "documents").drop(
        "lang", "source"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = query(spark, small_dir)
    scores = [
        dict(df.select("doc_id", "score").collect())
        for df in (scored_df, query(spark, str(tmp_path)))
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    is_correct = (col("predicted") == col(target)).cast("int")
    assert (
        scored_df.filter("held_out")
        .join(labels, "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        >= 0.95
    )
