import math
import random
from collections import Counter

import pytest

from stayline.llm import ngrams
from stayline.llm.language_model import score_documents
from tests.llm.samples import assert_rows, documents, edge_case_rows


def _words(text: str | None) -> tuple:
    return tuple((text or "").encode().lower().split())


def _count_ngrams(texts: list, order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty n-gram is counted once per word."""
    return Counter(
        words[end - n : end]
        for words in map(_words, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def _log10_score(
    text: str | None, counts: Counter, excluded_counts: Counter, order: int
) -> float:
    def score_ngram(ngram: tuple) -> float:
        ngram_count, context_count = (
            counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return max(ngram_count, 0.4) / max(context_count, 1)
        return (
            ngram_count / context_count if ngram_count else 0.4 * score_ngram(ngram[1:])
        )

    words = _words(text)
    ends = range(1, len(words) + 1)
    return sum(
        math.log10(score_ngram(words[max(0, end - order) : end])) for end in ends
    )


def _corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [*"aaaabbBcdefgh", *map(str, range(seed))]
    return [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for n in range(80)
    ]


def _assert_scores(result, expected: list[tuple]) -> None:
    def sort_and_unzip(rows):
        return zip(*sorted(rows, key=lambda row: (repr(row[0]), row[1])))

    ids, scores = sort_and_unzip(result.select("doc_id", "log10_score").collect())
    expected_ids, expected_scores = sort_and_unzip(expected)
    assert (ids, scores) == (expected_ids, pytest.approx(expected_scores))


def test_scores_documents_with_leave_one_out_counts(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "BATCH_BYTES", 500)
    monkeypatch.setattr(ngrams, "WORDS_PER_PARTITION", 2000)
    rows = _corpus(5) + edge_case_rows()
    counts = _count_ngrams([text for _, text in rows], 3)
    expected = [
        (n, _log10_score(text, counts, _count_ngrams([text], 3), 3)) for n, text in rows
    ]
    _assert_scores(score_documents(documents(spark, rows)), expected)


def test_scores_documents_with_separate_training_corpus(spark):
    rows, training_rows = _corpus(9), _corpus(4)
    counts = _count_ngrams([text for _, text in training_rows], 2)
    result = score_documents(
        documents(spark, rows), documents(spark, training_rows), order=2
    )
    _assert_scores(
        result, [(n, _log10_score(text, counts, Counter(), 2)) for n, text in rows]
    )


def test_handles_empty_corpus_and_null_text(spark):
    assert_rows(score_documents(documents(spark, []), order=1), [])
    result = score_documents(documents(spark, [(1, None)]), order=1)
    assert_rows(result, [(1, 0, 0.0, [0, 0], None)])
