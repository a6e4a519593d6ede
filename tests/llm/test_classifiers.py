"""Test the quality and toxicity classifiers on held-out data. All insults and spam are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lendlens.llm.attention import GatedAttention
from lendlens.llm.labelled import LabelledSample, draw_sample
from lendlens.llm.quality import fit_quality, score_quality
from lendlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_windows,
)
from lendlens.sources.tables import create_local_df
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    insulting,
    make_edge_case_rows,
    prose,
    with_clutter,
    words,
)

TRAINED, ALL = 400, 600


def make_spam_text(seed):
    tokens = words(seed, 70)
    return random.Random(seed).choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * 90)]
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and training labels. Every fourth document has a spam passage; every fifth has insults."""

    def make_text(doc_id):
        body = (insulting if doc_id % 5 == 0 else prose)(doc_id, 40 + doc_id * 37 % 500)
        position = random.Random(-doc_id).randrange(len(body))
        return (
            f"{body[:position]} {make_spam_text(doc_id)} {body[position:]}"
            if doc_id % 4 == 0
            else body
        )

    labels_df = labels(
        spark,
        [
            (doc_id, int(doc_id % 4 != 0), int(doc_id % 5 == 0))
            for doc_id in range(TRAINED)
        ],
    )
    return (
        create_documents_df(
            spark, [(doc_id, make_text(doc_id)) for doc_id in range(ALL)]
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def quality_model(corpus):
    return fit_quality(*map(with_clutter, corpus))


@pytest.fixture(scope="module")
def toxicity_model(corpus):
    return fit_toxicity(*map(with_clutter, corpus))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5, 4, rng)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    targets = np.array([1, 0, 1])

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * targets) * network.forward(instances, bag_sizes).log_odds
        ).mean()

    for name, gradient in network.gradients(instances, bag_sizes, targets).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.parameters[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            network.parameters[name][index] -= 1e-7


def test_quality_model_is_accurate_on_held_out_documents(corpus, quality_model):
    held_out = (
        score_quality(corpus[0], quality_model).filter(f"doc_id >= {TRAINED}").collect()
    )
    assert np.mean([row.predicted == (row.doc_id % 4 != 0) for row in held_out]) >= 0.97


def test_attention_focuses_on_trailing_spam_passage(quality_model):
    scores, attention = quality_model.judge(
        pa.array(
            [prose(1, 900).encode(), f"{prose(1, 900)} {make_spam_text(1)}".encode()]
        )
    )
    weights = np.array(attention[1].as_py())
    assert scores[0] > 0.5 > scores[1]
    assert weights.sum() == pytest.approx(1)
    assert weights[-2:].sum() > 0.5 > 2 / len(weights)


def test_toxicity_model_is_accurate_on_held_out_documents(corpus, toxicity_model):
    held_out = (
        score_toxicity(corpus[0], toxicity_model)
        .filter(f"doc_id >= {TRAINED}")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out if row.doc_id % 5 == 0]) >= 0.9
    assert np.mean([row.predicted for row in held_out if row.doc_id % 5]) <= 0.01
    assert all(row.predicted == (row.score >= 0.7) for row in held_out)


def test_drops_long_document_with_insults_in_second_half(spark, toxicity_model):
    rows = [
        (1, prose(1, 5000) + " " + insulting(2, 5000).upper()),
        (2, prose(1, 10_000)),
        (3, None),
    ]
    docs = with_clutter(create_documents_df(spark, rows), "score", "predicted")
    assert collect_multiset(drop_toxic(docs, toxicity_model), "doc_id", "score") == {
        (2, "clutter"): 1,
        (3, "clutter"): 1,
    }


@pytest.mark.parametrize(
    "insults",
    [
        ("zug", "qix", "wy", "x"),
        ("green door", "cold tea"),
        ("wash your hat",),
        ("zug", "fliptwit", "green door", "wash your hat"),
    ],
)
def test_detects_short_insults_and_toxic_phrases_of_benign_words(insults):
    # Synthetic phrases. Every text contains their individual words and both bigrams of the longest phrase.
    benign_phrases = ["door green", "tea cold", "wash your", "your hat"]

    def make_text(doc_id):
        rng = random.Random(doc_id)
        tokens = words(doc_id, 120)
        phrases = benign_phrases + (rng.choices(insults) * 2 if doc_id % 5 == 0 else [])
        for position, phrase in zip(rng.sample(range(120), len(phrases)), phrases):
            tokens[position] += f" {phrase}"
        return " ".join(tokens).encode()

    texts = [make_text(doc_id) for doc_id in range(ALL)]
    is_toxic = np.arange(ALL) % 5 == 0
    model = ToxicityModel.from_sample(
        LabelledSample(texts[:TRAINED], is_toxic[:TRAINED].astype(int), 0.2)
    )
    is_rejected = model.judge(pa.array(texts[TRAINED:]))[0] >= model.threshold
    assert is_rejected[is_toxic[TRAINED:]].mean() >= 0.9
    assert is_rejected[~is_toxic[TRAINED:]].mean() <= 0.01
    assert not model.judge(pa.array([b"green", b"door wash your", b"", b"hat"]))[
        2
    ].any()


def test_windows_cover_every_word():
    windows, doc_indices = extract_windows([b"", "Ab, ÉÈ".encode(), b"x" * 20, b"--"])
    assert (windows.to_pylist(), doc_indices.tolist()) == (
        [b"ab", "éè".encode(), b"x" * 16, b"xxxx"],
        [1, 1, 2, 2],
    )


@pytest.mark.parametrize(
    ("score", "model"),
    [(score_quality, "quality_model"), (score_toxicity, "toxicity_model")],
)
def test_edge_case_scores_depend_only_on_text(spark, request, score, model):
    model = request.getfixturevalue(model)
    rows = make_edge_case_rows() + [(1, prose(9005, 80))]
    scored_rows = (
        score(
            with_clutter(create_documents_df(spark, rows), "score", "predicted"), model
        )
        .select("doc_id", "score")
        .collect()
    )
    scores_by_id = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (scores_by_id[9001], scores_by_id[None]) == pytest.approx(
        (scores_by_id[9002], scores_by_id[1]), abs=1e-12
    )
    assert score(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "known", [[], [(9004, 1, 0), (9002, None, None), (None, 0, 1), (404, 0, 1)]]
)
def test_models_reject_nothing_when_a_class_is_missing(spark, known):
    docs = create_documents_df(spark, make_edge_case_rows())
    known = labels(spark, known)
    assert set(
        collect_multiset(score_quality(docs, fit_quality(docs, known)), "predicted")
    ) == {(1,)}
    assert set(
        collect_multiset(score_toxicity(docs, fit_toxicity(docs, known)), "predicted")
    ) == {(0,)}


def test_models_fit_on_null_and_blank_texts(spark):
    docs = create_documents_df(spark, [(1, None), (2, " ")])
    labels_df = labels(spark, [(1, 0, 0), (2, 1, 1), (2, 0, 0)])
    assert len(score_quality(docs, fit_quality(docs, labels_df)).collect()) == 2
    assert len(score_toxicity(docs, fit_toxicity(docs, labels_df)).collect()) == 2


def test_sample_respects_limits_regardless_of_partitioning(corpus):
    docs, labels_df = corpus
    row_limited = draw_sample(docs, labels_df, "toxic", 20, 10**9)
    byte_limited = draw_sample(docs.repartition(7), labels_df, "toxic", 20, 20_000)
    assert row_limited.labels.tolist() == [0] * 10 + [1] * 10
    assert 10_000 < sum(map(len, byte_limited.texts)) <= 20_000
    assert set(byte_limited.texts) < set(row_limited.texts)
    assert row_limited.weights @ row_limited.labels / 20 == pytest.approx(81 / 402)
