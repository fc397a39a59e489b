import random
import re

import pytest

from stayline.llm import decontamination
from stayline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stayline.operators.bounded import create_local_dataframe
from tests.llm.samples import assert_rows, documents, edge_case_rows

ITEMS = [
    (10, "a b c a b é, c c"),
    (9, "C-C-C-C-C-C"),
    (9, "C-C-C-C-C-C"),
    (2, "É 7"),
    (3, ""),
    (4, None),
    (5, "a b c absent"),
    (None, "7 7 7"),
]


def _make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(doc_id: int, text: str | None, window: int) -> tuple:
    words = _words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, _words(item_text)) for item_id, item_text in ITEMS
    ):
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "small", [False, True], ids=["at once", "in shards and portions"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(decontamination, "PORTION_BYTES", 30)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 300)
    rng = random.Random(5)
    vocabulary = ["a", "B", "c.", "c", "é", "É", "7"]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for n in range(300)
    ] + edge_case_rows()
    result = find_contamination(
        documents(spark, rows), _make_benchmark_df(spark, ITEMS), window=4
    )
    assert_rows(
        result.drop("spans"), [_brute_force_contamination(*row, 4) for row in rows]
    )


def test_removes_contaminated_spans_or_drops_documents(spark):
    rows = [(1, "Ü: A b, c a B é! Then É 7."), (2, "a b"), (3, "c a"), (4, None)]
    docs = documents(spark, rows)
    benchmark_df = _make_benchmark_df(spark, ITEMS)
    cleaned_df = remove_contaminated_spans(docs, benchmark_df, window=4).drop("spans")
    assert_rows(cleaned_df, [(1, "Ü: ! Then ."), *rows[1:3], (4, "")])
    assert_rows(
        drop_contaminated(docs, benchmark_df, window=4).select("doc_id", "text"),
        rows[1:],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), _make_benchmark_df(spark, [])
    )
    assert_rows(result, [(1, 2, 0, [], []), (2, 0, 0, [], [])])
    assert_rows(
        find_contamination(documents(spark, []), _make_benchmark_df(spark, ITEMS)), []
    )
