"""Tests for the quality and toxicity classifiers on held-out text. All samples are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm.crf import ChainCRF
from stayline.llm.labelled import sample_labelled_documents
from stayline.llm.quality import QualityModel
from stayline.llm.toxic_features import FEATURES, dense_features
from stayline.llm.toxicity import ToxicityModel
from stayline.operators.bounded import create_local_dataframe
from tests.llm.samples import (
    assert_rows,
    documents,
    edge_case_rows,
    random_prose,
    words,
)


def _make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def _assert_edge_cases_are_scored(spark, model) -> dict:
    scores = (
        model.score(documents(spark, edge_case_rows()))
        .select("doc_id", "score")
        .collect()
    )
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(0 <= row.score <= 1 for row in scores)
    first_score, duplicate_score = (row.score for row in scores if row.doc_id == 9006)
    assert first_score == pytest.approx(duplicate_score)
    assert model.score(documents(spark, [])).collect() == []
    return dict(scores)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 8, 12, 14])
    crf = ChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    expected = []
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ features[start:end] @ crf.weights + transition_scores)
        expected += list(weights @ paths / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_fitted_crf_learns_from_neighbouring_labels():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(0, 2, 300), 10)
    offsets = np.arange(0, 3001, 50)
    features = (2 * labels - 1 + rng.normal(scale=1.5, size=3000))[:, None]
    marginals = ChainCRF.fit(features, labels, offsets).marginals(features, offsets)
    assert (
        np.mean((marginals > 0.5) == labels)
        > np.mean((features[:, 0] > 0) == labels) + 0.1
    )


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, str(n)) for n in range(6)])
    labels = _make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    )
    assert_rows(sample_labelled_documents(docs, labels, 10), [("0", 1), ("1", 0)])
    assert sample_labelled_documents(docs, labels, 1).count() == 1


def _low_quality_text(rng: random.Random, n_lines: int = 5) -> str:
    text = random_prose(rng, n_lines)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | ")])


def test_quality_score_is_fraction_of_text_in_good_lines(spark):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            (n, random_prose(rng) if n % 4 else _low_quality_text(rng))
            for n in range(300)
        ],
    )
    model = QualityModel.fit(
        docs, _make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )
    filtered_df = model.keep_good(docs.where("doc_id >= 200"), 0.3)
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(200, 300) if n % 4])

    good_text = random_prose(rng, 6)
    bad_text = _low_quality_text(rng, 4)
    mixed_doc = model.score(
        documents(spark, [(1, f"{good_text}\n\n{bad_text}")])
    ).first()
    assert [line.line for line in mixed_doc.lines if not line.good] == [7, 8, 9, 10]
    assert mixed_doc.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )
    scores = _assert_edge_cases_are_scored(spark, model)
    assert scores[9001] == scores[9002] == scores[9003] == 0


def test_toxicity_features_detect_obfuscation_and_second_person_proximity():
    texts = pa.array(["You are an ID!0T", "idiot", "you", "s o baaad!", ""])
    rows = dense_features(np.empty(0, np.uint64), np.empty(0), texts).to_pylist()
    targeted, untargeted, _, stretched, empty = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert targeted["insult_density"] == targeted["obfuscated_abuse_density"] == 1 / 4
    assert (
        targeted["second_person_proximity"],
        untargeted["second_person_proximity"],
    ) == (1 / 3, 0)
    assert targeted["capital_rate"] > untargeted["capital_rate"] == 0
    assert stretched["stretched_letter_rate"] == stretched["exclamation_rate"] > 0
    assert set(empty.values()) == {0}


def test_toxicity_model_learns_out_of_lexicon_terms_from_labels(spark):
    rng = random.Random(4)

    def make_text(toxic: bool) -> str:
        return " ".join(
            [random_prose(rng), *(f"zorg{suffix}" for suffix in words(rng, 3 * toxic))]
        )

    docs = documents(spark, [(n, make_text(n % 5 == 0)) for n in range(400)])
    labels = _make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = ToxicityModel.fit(docs, labels, n_trees=3)
    flagged_df = model.score(docs.where("doc_id >= 300")).where("score >= 0.3")
    assert_rows(flagged_df.select("doc_id"), [(n,) for n in range(300, 400, 5)])
    assert max(_assert_edge_cases_are_scored(spark, model).values()) < 0.3


def test_models_return_default_scores_without_labels(spark):
    docs = documents(spark, [(1, "Some text.")])
    labels = _make_labels_df(spark, [])
    assert QualityModel.fit(docs, labels).score(docs).first().score == 0.5
    assert ToxicityModel.fit(docs, labels).score(docs).first().score == 0
