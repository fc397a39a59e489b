"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``window`` consecutive line hashes is a fingerprint. Identical windows select
the same line, so two copies of a run of that length always share a fingerprint. Each later
occurrence of a fingerprint is joined to an earlier one and the match is extended in both
directions. A fingerprint row only stores the hashes within one window on either side, so row size
is independent of document length. Consecutive fingerprints are at most one window apart, so the
extended matches overlap and merge into the full run.

A line can be a whole paragraph or document, so a run shorter than the window may still be a
duplicate. Such a run gets a single fingerprint computed over all its lines.
"""

from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct

from stayline.llm.arrays import to_struct_array
from stayline.llm.groups import with_group_aggregates
from stayline.llm.texts import document_key, text_udf, sanitised_text
from stayline.llm.units import UNIT_PATTERNS, remove_duplicate_spans
from stayline.sources.scratch import materialize


def _hash_lines(texts: pa.Array) -> pa.Array:
    def hash_line(line: str) -> int:
        return int.from_bytes(
            blake2b(line.strip().encode(), digest_size=8).digest(), signed=True
        )

    hashes, words_before = [], []
    for lines in map(UNIT_PATTERNS["line"].findall, texts.to_pylist()):
        hashes.append([*map(hash_line, lines)])
        words_before.append([0, *accumulate(len(line.split()) for line in lines)])
    return to_struct_array(
        hashes=pa.array(hashes, pa.list_(pa.int64())),
        words_before=pa.array(words_before, pa.list_(pa.int32())),
    )


def _window_argmin_sql(hashes: str, start: str, window: int) -> str:
    """Build SQL for the index of the minimum hash in the window at ``start`` (leftmost on ties)."""
    slice_sql = f"slice({hashes}, {start} + 1, {window})"
    return f"int({start} + array_position({slice_sql}, array_min({slice_sql})) - 1)"


def compute_fingerprints(lines: DataFrame, window: int) -> DataFrame:
    """Winnow each ``doc``'s ``hashes`` into rows of ``line``, ``fingerprint`` and ``around``.

    ``around`` holds the fingerprint with ``window - 1`` context hashes on either side, padded with
    nulls beyond the document boundaries.
    """
    selected_lines_sql = f"""array_distinct(transform(sequence(0, size(hashes) - {window}),
                                          at -> {_window_argmin_sql("hashes", "at", window)}))"""
    context_indices_sql = f"sequence(line - {window - 1}, line + {window - 1})"
    return (
        lines.where(size("hashes") >= window)
        .selectExpr("doc", "hashes", f"explode({selected_lines_sql}) AS line")
        .selectExpr(
            "doc",
            "line",
            "hashes[line] AS fingerprint",
            f"transform({context_indices_sql}, at -> get(hashes, at)) AS around",
        )
    )


def _join_candidate_sources(fingerprints: DataFrame, window: int) -> DataFrame:
    """Join each fingerprint occurrence to its candidate ``source`` occurrences.

    Comparing all pairs would be quadratic, and using only the first occurrence would miss runs
    whose fingerprint first appeared in a different context. Instead, for each window that selected
    it, an occurrence is joined to the earliest one selected by a window with the same hash.
    """
    window_starts_sql = f"""filter(sequence(0, {window - 1}), at ->
        around[at] IS NOT NULL AND around[at + {window - 1}] IS NOT NULL
        AND {_window_argmin_sql("around", "at", window)} = {window - 1})"""
    with_window_hash = fingerprints.selectExpr(
        "*", f"explode({window_starts_sql}) AS at"
    ).selectExpr(
        "doc",
        "line",
        "fingerprint",
        "around",
        f"xxhash64(slice(around, at + 1, {window})) company",
    )
    first_occurrence = F.min(struct("doc", "line", "around")).alias("source")
    joined = with_group_aggregates(
        with_window_hash,
        ["fingerprint", "company"],
        ["doc", "line"],
        first_occurrence,
        min_size=2,
    )
    return joined.where("doc != source.doc OR line != source.line")


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    def match_length_sql(direction: str) -> str:
        index_sql = f"{window - 1} {direction} step"
        is_match_sql = f"coalesce(get(around, {index_sql}) = get(source.around, {index_sql}), false)"
        return f"int(array_position(transform(sequence(1, {window}), step -> {is_match_sql}), false) - 1)"

    return (
        matches.selectExpr(
            "*", f"{match_length_sql('-')} AS back", f"{match_length_sql('+')} AS ahead"
        )
        .where(f"back + 1 + ahead >= {window}")
        .selectExpr(
            "doc",
            "line - back AS first",
            "line + ahead AS last",
            "source.doc.doc_id AS source_id",
            "source.line - back AS source_first",
        )
    )


def _find_short_duplicates(lines: DataFrame, window: int, min_words: int) -> DataFrame:
    """Find duplicate runs under ``window`` lines that reach ``min_words`` or span a whole document."""
    runs_sql = f"""flatten(transform(hashes, (_, first) ->
        transform(sequence(1, least({window}, size(hashes) - first)), n -> struct(first, n))))"""
    n_words_sql = "words_before[run.first + run.n] - words_before[run.first]"
    is_eligible_sql = (
        f"run.n < {window} AND (run.n = size(hashes) OR {n_words_sql} >= {min_words})"
    )
    fingerprint_sql = """struct(xxhash64(slice(hashes, run.first + 1, run.n)) AS fingerprint,
                     run.first AS first, run.first + run.n - 1 AS last)"""
    fingerprints = lines.selectExpr(
        "doc",
        f"inline(transform(filter({runs_sql}, run -> {is_eligible_sql}), run -> {fingerprint_sql}))",
    )
    # Most fingerprints are unique, and filtering them out by count is much cheaper than ranking.
    duplicate_keys = materialize(
        fingerprints.groupBy("fingerprint").count().where("count > 1")
    )
    candidates = materialize(
        fingerprints.join(duplicate_keys, "fingerprint", "left_semi")
    )
    first_occurrence = F.min(struct("doc", "first")).alias("source")
    return (
        with_group_aggregates(
            candidates, ["fingerprint"], ["doc", "first"], first_occurrence
        )
        .where("doc != source.doc OR first != source.first")
        .selectExpr(
            "doc",
            "first",
            "last",
            "source.doc.doc_id AS source_id",
            "source.first AS source_first",
        )
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or at least ``min_words`` words.

    A run consists of whole lines and is a duplicate if an identical run starts earlier. A document
    with the same lines as an earlier one has all of them removed, regardless of its length.

    Occurrences are ordered by document ID, then by position, so the first occurrence of any line is
    kept. Lines are compared without leading and trailing whitespace, and blank lines neither count
    towards nor break a run. Null text is returned as an empty string. Rows with the same ID and
    text are treated as one document and get the same result. The output schema matches
    ``units.remove_duplicate_spans``.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hash_lines_udf = text_udf(
        _hash_lines, "struct<hashes: array<long>, words_before: array<int>>"
    )
    hashed_docs = docs.select(
        document_key().alias("doc"), hash_lines_udf(sanitised_text()).alias("lines")
    )
    lines = materialize(hashed_docs.select("doc", "lines.*"))
    short_duplicates = _find_short_duplicates(lines, min_lines, min_words)
    fingerprints = compute_fingerprints(lines, min_lines)
    candidates = materialize(
        with_group_aggregates(
            fingerprints, ["fingerprint"], ["doc", "line"], min_size=2
        )
    )
    duplicates = _extend_matches(
        _join_candidate_sources(candidates, min_lines), min_lines
    )
    return remove_duplicate_spans(
        docs,
        document_key(),
        duplicates.unionByName(short_duplicates),
        "line",
        min_units=1,
    )
