"""Detect benchmark contamination in training documents using one FM-index per corpus shard.

A shard holds a few megabytes of complete documents and is indexed by the task that reads it, so the
corpus is never shuffled. The benchmark is sized up front and broadcast in bounded chunks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct

from stayline.llm.arrays import (
    list_array_from_row_indices,
    concat_ranges,
    to_struct_array,
)
from stayline.llm.fm_index import FMIndex
from stayline.llm.texts import ALPHANUMERIC, Words, text_udf, sanitised_text
from stayline.llm.units import text_without
from stayline.sources.scratch import materialize

SHARD_BYTES = 2 << 20
PORTION_BYTES = 8 << 20

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"


def _iter_benchmark_chunks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the items in tables of about ``PORTION_BYTES``, or one empty table if there are none."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitised_text().alias("text")
    )
    (total_bytes,) = items.selectExpr(
        "zeroifnull(sum(octet_length(concat_ws(' ', *))))"
    ).first()
    n_chunks = total_bytes // PORTION_BYTES + 1
    for chunk_index in range(n_chunks):
        yield items.where(
            f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_index}"
        ).toArrow()


def _extract_phrases(items: pa.Table, window: int) -> dict:
    """Return each item's sliding windows as starts and lengths in the dictionary-encoded words."""
    words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC)
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    return {
        "words": words.strings().dictionary_encode(),
        "starts": concat_ranges(words.offsets[:-1], n_windows),
        "lengths": np.repeat(np.minimum(n_words, window), n_windows),
        "items": np.repeat(np.arange(len(items)), n_windows),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_occurrences(words: Words, phrases: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase index and starting word index of each occurrence in the shard."""
    encoded = words.strings().dictionary_encode()
    # Append separator symbol 1 to each document so matches cannot cross document boundaries.
    index = FMIndex(np.insert(encoded.indices.to_numpy() + 2, words.offsets[1:], 1))
    separators = words.offsets[1:] + np.arange(len(words.offsets) - 1)

    shard_word_ids = pc.index_in(phrases["words"].dictionary, encoded.dictionary)
    symbols = (shard_word_ids.fill_null(-2).to_numpy() + 2)[
        phrases["words"].indices.to_numpy()
    ]
    first_rows, n_rows = index.search(symbols, phrases["starts"], phrases["lengths"])

    # Repeated phrases within an item match the same index rows, so deduplicate before locating.
    matched = np.flatnonzero(n_rows)
    dedup_keys = np.stack(
        [phrases["items"][matched], phrases["lengths"][matched], first_rows[matched]]
    )
    matched = matched[np.unique(dedup_keys, axis=1, return_index=True)[1]]
    positions = index.locate(concat_ranges(first_rows[matched], n_rows[matched]))
    return np.repeat(matched, n_rows[matched]), positions - np.searchsorted(
        separators, positions
    )


def _merge_spans(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent occurrences into a list of spans per document."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    doc_indices = words.text_of(starts)
    is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]
    start, end = words.char_spans(starts, ends - 1)
    first_word = starts - words.offsets[doc_indices]
    spans = to_struct_array(
        start=start, end=end, first_word=first_word, n_words=ends - starts
    )
    return list_array_from_row_indices(spans, doc_indices, len(words.offsets) - 1)


def _search_shard(
    portion: Broadcast, texts: pa.Array, earlier: pa.ListArray
) -> pa.Array:
    """Search a shard for one benchmark chunk and merge the matches with the ``earlier`` spans."""
    phrases = portion.value
    words = Words.split(texts, ALPHANUMERIC)
    phrase_indices, starts = _find_occurrences(words, phrases)
    doc_indices, item_indices = np.unique(
        np.stack([words.text_of(starts), phrases["items"][phrase_indices]]), axis=1
    )

    prev_spans = earlier.flatten()
    prev_doc_indices = earlier.value_parent_indices().to_numpy()
    prev_starts = (
        words.offsets[prev_doc_indices] + prev_spans.field("first_word").to_numpy()
    )
    lengths = np.append(
        phrases["lengths"][phrase_indices], prev_spans.field("n_words").to_numpy()
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        spans=_merge_spans(words, np.append(starts, prev_starts), lengths),
        item_ids=list_array_from_row_indices(
            phrases["item_ids"].take(item_indices), doc_indices, len(texts)
        ),
    )


def _search_benchmark(
    docs: DataFrame, passthrough: Column, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``passthrough`` as ``row``, with ``text``, ``n_words``, ``spans`` and ``item_ids``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    results = docs.select(
        passthrough.alias("row"),
        sanitised_text().alias("text"),
        array().cast(_SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark)):
        broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
            _extract_phrases(items, window)
        )
        search_udf = text_udf(
            partial(_search_shard, broadcast_phrases),
            f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>",
            SHARD_BYTES,
        )
        # Materialize between chunks so a task never holds more than one in memory.
        results = materialize(results) if chunk_index else results
        results = results.withColumn("found", search_udf("text", "spans")).selectExpr(
            "row",
            "text",
            "found.n_words",
            "found.spans",
            "array_union(item_ids, found.item_ids) AS item_ids",
        )
    return results


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and contaminated ``spans`` per row.

    A word is a hit if it is part of a match for ``window`` consecutive words of a ``benchmark``
    item (``item_id``, ``text``), or for an entire item shorter than that. Words are alphanumeric
    runs, compared after ASCII lowercasing. Each span has a character range and a word range.

    ``item_ids`` are deduplicated and sorted as strings. Items with a null id still match but are
    not listed. Null and empty texts have no words, in either input. Duplicate rows are searched
    independently.
    """
    return _search_benchmark(docs, struct("doc_id"), benchmark, window).selectExpr(
        "row.doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.n_words) AS n_hit",
        "array_sort(array_compact(item_ids)) AS item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, with all columns unchanged."""
    return (
        _search_benchmark(docs, struct("*"), benchmark, window)
        .where("size(spans) = 0")
        .select("row.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(text_without, texts.to_pylist(), spans.to_pylist()), pa.string()
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text`` (empty if null) and the removed ``spans`` per row."""
    results = _search_benchmark(docs, struct("doc_id"), benchmark, window)
    remove_spans_udf = text_udf(_remove_spans, "string")
    return results.select(
        "row.doc_id", remove_spans_udf("text", "spans").alias("text"), "spans"
    )
