"""Tests for line and passage deduplication against a pure-Python reference."""

import random
import unicodedata

import pytest
from pyspark.sql.functions import expr

from stayline.llm.line_dedup import remove_repeated_runs
from stayline.llm.passage_dedup import remove_repeated_passages
from tests.llm.samples import (
    assert_rows,
    distinct_sorted_by_id,
    documents,
    edge_case_rows,
    random_prose,
    random_sentence,
    words,
)


def _lines(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n") if line.strip()]


def _remove_duplicate_spans(
    rows: list[tuple], min_lines: int, normalize=str
) -> list[tuple]:
    seen, remaining_lines = set(), {}
    for row in distinct_sorted_by_id(rows):
        lines, removed_indices = _lines(row[1]), set()
        for size in range(1, min_lines + 1):
            for start in range(len(lines) - size + 1):
                run = tuple(map(normalize, lines[start : start + size]))
                if size in (min_lines, len(lines)) or len(" ".join(run).split()) >= 50:
                    removed_indices.update(
                        range(start, start + size) if run in seen else ()
                    )
                    seen.add(run)
        remaining_lines[row] = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
    return sorted(((row[0], remaining_lines[row]) for row in rows), key=repr)


def _collect_remaining_lines(result) -> list[tuple]:
    return sorted(
        ((row.doc_id, _lines(row.text)) for row in result.collect()), key=repr
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_lines):
    rng = random.Random(min_lines)
    sample_lines = ["", " one", "one\r", "two", "Two", "drei ü", "four", "five"]
    rows = [
        (n, "\n".join(rng.choices(sample_lines, k=rng.randint(0, 12))))
        for n in range(80)
    ] + edge_case_rows()
    result = remove_repeated_runs(documents(spark, rows), min_lines)
    assert _collect_remaining_lines(result) == _remove_duplicate_spans(rows, min_lines)


def test_reports_long_run_as_single_span_with_source(spark):
    run = random_prose(random.Random(1), 40) + "\n"
    result = remove_repeated_runs(
        documents(spark, [(2, f"é\n{run}z"), (1, f"a\nb\n{run}")])
    )
    assert_rows(
        result.selectExpr("doc_id", "text", "n_lines_removed", "inline(removed)"),
        [(2, "é\nz", 40, 2, 2 + len(run), 1, 40, 1, 2)],
    )


def test_deduplicates_one_and_two_line_documents(spark):
    texts = [random_sentence(random.Random(4), 300), "Ba ce.", "Di fo.\n\nGu ha."]
    result = remove_repeated_runs(
        documents(spark, list(enumerate([*texts, *texts, "Di fo."])))
    )
    assert_rows(
        result.select("doc_id", "text", "removed.source_id"),
        [
            *((n, text, []) for n, text in enumerate(texts)),
            *((n + 3, "", [n]) for n in range(3)),
            (6, "Di fo.", []),
        ],
    )


def test_deduplicates_one_and_two_line_runs_of_at_least_fifty_words(spark):
    rng = random.Random(5)
    words_per_line = [(50,), (25, 25), (60, 2), (2, 60), (49,), (25, 24)]
    runs = [
        "".join(f"{random_sentence(rng, n)}\n" for n in counts)
        for counts in words_per_line
    ]
    rows = [(n, f"top {n}\n{run}end {n}") for n, run in enumerate(runs * 2)]
    line = random_sentence(rng, 50)
    result = remove_repeated_runs(documents(spark, [*rows, (12, f"{line}\n{line}")]))
    deduplicated_texts = {n: f"top {n}\nend {n}" for n in range(6, 10)} | {
        12: f"{line}\n"
    }
    assert_rows(
        result.select("doc_id", "text"), (dict(rows) | deduplicated_texts).items()
    )


def test_keeps_first_occurrence_of_each_normalized_line(spark):
    rng = random.Random(2)
    sample_lines = [
        "",
        "ﬁne  Straße",
        "FINE\tstrasse",
        "strasse fine",
        "é",
        "É",
        *words(rng, 60),
    ]
    rows = [
        (n, "\n".join(rng.choices(sample_lines, k=4))) for n in range(60)
    ] + edge_case_rows()
    result = remove_repeated_passages(
        documents(spark, rows), fragment_words=None, min_words=1
    )

    def normalize(line: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", line).casefold().split())

    assert _collect_remaining_lines(result) == _remove_duplicate_spans(
        rows, 1, normalize
    )


def test_detects_fifty_word_duplicates_within_lines_and_preserves_other_text(spark):
    rng = random.Random(3)
    passages = [" ".join(words(rng, 50)) for _ in range(100)]
    texts = [
        f"Menu\n{random_sentence(rng)} {passage} {random_sentence(rng)}"
        for passage in passages * 2
    ]
    for row in remove_repeated_passages(
        documents(spark, list(enumerate(texts)))
    ).collect():
        text = texts[row.doc_id]
        if row.doc_id < 100:
            assert (row.text, row.removed) == (text, [])
            continue
        (span,) = row.removed
        assert span.source_id == row.doc_id - 100
        assert text[span.start : span.end].strip() in texts[span.source_id]
        assert row.text == text[: span.start] + text[span.end :]
        assert row.n_words_removed == len(text[span.start : span.end].split()) >= 20


def _numbered_words(prefix: str, n: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n))


def test_removes_entire_duplicate_passage_within_line(spark):
    rows, expected = [], []
    for n in range(31, 71):
        passage = _numbered_words(f"é{n}-", n)
        rows += [
            (n, f"a{n} b{n} {passage} c{n}"),
            (100 + n, f"x{n} {passage.upper()} y{n}"),
        ]
        expected.append((100 + n, f"x{n} y{n}", 4, 5 + len(passage), 1, n, n, 2))
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result.selectExpr("doc_id", "text", "inline(removed)"), expected)


def test_extends_match_before_checking_minimum_length(spark):
    at_threshold, below_threshold = (
        f"a b c\n{_numbered_words(f'w{n}-', n - 6)}\nd e f" for n in (20, 19)
    )
    rows = [
        (n, f"x{n} {text} y{n}")
        for n, text in enumerate([at_threshold, below_threshold] * 2)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result.select("doc_id", "text"), (dict(rows) | {2: "x2 y2"}).items())


def test_removes_entire_duplicate_when_fragments_have_different_sources(spark):
    rng = random.Random(6)
    vocabulary = _numbered_words("w", 1500).split()
    passages = [
        vocabulary[start : start + rng.randint(10, 90)]
        for start in rng.choices(range(1500), k=150)
    ]
    rows = [
        (n, " ".join(passage)) for n, passage in enumerate(passages)
    ] + edge_case_rows()

    def find_duplicate_positions(ngram_size: int) -> set[tuple]:
        seen, positions = set(), set()
        for doc_id, text in distinct_sorted_by_id(rows):
            tokens = (text or "").casefold().split()
            for start in range(len(tokens) - ngram_size + 1):
                ngram = tuple(tokens[start : start + ngram_size])
                positions.update(
                    (doc_id, start + n) for n in range(ngram_size * (ngram in seen))
                )
                seen.add(ngram)
        return positions

    spans_df = remove_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "inline(removed)"
    )
    removed_positions = {
        (span.doc_id, i)
        for span in spans_df.collect()
        for i in range(span.first, span.last + 1)
    }
    assert (
        find_duplicate_positions(31)
        <= removed_positions
        <= find_duplicate_positions(16)
    )


def test_keeps_best_ranked_duplicate_paragraph(spark):
    docs = documents(spark, [(1, "a\nb\n\nc"), (2, "c d\n\na b"), (3, "a b\n\ne")])
    rank = expr("CASE doc_id WHEN 1 THEN 5 WHEN 2 THEN 4 END")
    result = remove_repeated_passages(docs, "paragraph", min_words=1, rank=rank)
    assert_rows(
        result.select("doc_id", "text"), [(1, "c"), (2, "c d\n\na b"), (3, "e")]
    )


@pytest.mark.parametrize("remove", [remove_repeated_runs, remove_repeated_passages])
def test_handles_empty_input(spark, remove):
    assert remove(documents(spark, [])).collect() == []
