"""Deduplicate passages by hashing normalised lines or paragraphs across the corpus.

Units are grouped by digest; the first occurrence is kept and the rest are removed. A passage pasted
into the middle of a line changes that line's digest, so overlapping *fragments* of the text are
also hashed as units. Fragment boundaries are content-defined, so they are the same in every copy.
Fragments rarely cover the ends of a copy, so a second pass extends the duplicates word by word.
Digests are 64-bit: with 10^12 units, about one in twenty million has a hash collision.
"""

import unicodedata
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stayline.llm.arrays import (
    hash_strings,
    list_array_from_row_indices,
    mix64,
    get_positions_in_row,
    concat_ranges,
    to_struct_array,
)
from stayline.llm.groups import with_group_aggregates
from stayline.llm.texts import (
    NON_SPACE,
    Words,
    document_key,
    ngram_hashes,
    text_udf,
    sanitised_text,
)
from stayline.llm.units import remove_duplicate_spans
from stayline.sources.scratch import materialize

# Minimum number of line breaks between two words that marks a unit boundary.
LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNIT_SCHEMA = "digest: long, first: int, last: int"


def _hash_normalised_words(words: Words) -> np.ndarray:
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string()).to_pylist()
    normalised = [unicodedata.normalize("NFKC", word).casefold() for word in vocabulary]
    return hash_strings(pa.array(normalised, pa.string()))[encoded.indices.to_numpy()]


def _hash_whole_units(
    words: Words, hashes: np.ndarray, unit: str
) -> tuple[np.ndarray, ...]:
    line_numbers = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    is_unit_start = np.diff(line_numbers, prepend=0) >= LINE_BREAKS[unit]
    unit_offsets = np.append(
        np.flatnonzero(is_unit_start | (get_positions_in_row(words.offsets) == 0)),
        len(hashes),
    )
    digests = np.add.reduceat(
        mix64(hashes + mix64(get_positions_in_row(unit_offsets))), unit_offsets[:-1]
    )
    return digests, unit_offsets[:-1], unit_offsets[1:] - 1


def _winnow_fragments(
    words: Words, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Select the ``size``-word n-gram with the minimum digest in each window of ``size`` n-grams."""
    digests = ngram_hashes(hashes, words.offsets, size)
    padded = np.append(np.zeros(size, np.uint64), digests)
    windows = sliding_window_view(padded, size)[1:]
    min_indices = windows.argmin(axis=1) + np.arange(len(digests)) - size + 1
    last_indices = min_indices[get_positions_in_row(words.offsets) >= 2 * size - 2]
    last_indices = last_indices[np.diff(last_indices, prepend=-1) > 0]
    return digests[last_indices], last_indices - size + 1, last_indices


def _group_units_by_text(
    words: Words,
    digests: np.ndarray,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    order = np.argsort(first_indices, kind="stable")
    row_indices = words.text_of(first_indices[order])
    units = to_struct_array(
        digest=digests[order].view(np.int64),
        first=first_indices[order] - words.offsets[row_indices],
        last=last_indices[order] - words.offsets[row_indices],
        **{name: values[order] for name, values in extra_fields.items()},
    )
    return list_array_from_row_indices(units, row_indices, len(words.text_offsets) - 1)


def _hash_units(unit: str, fragment_words: int | None, texts: pa.Array) -> pa.Array:
    words = Words.split(texts, NON_SPACE)
    hashes = _hash_normalised_words(words)
    unit_arrays = [_hash_whole_units(words, hashes, unit)]
    if fragment_words:
        unit_arrays.append(_winnow_fragments(words, hashes, fragment_words))
    return _group_units_by_text(words, *map(np.concatenate, zip(*unit_arrays)))


def _hash_boundary_windows(
    size: int, reach: int, texts: pa.Array, ends: pa.Array
) -> pa.Array:
    """Hash the ``size``-word windows that extend up to ``reach`` words past a unit's boundaries.

    Windows within the ``back`` words before the unit or the ``ahead`` words after it are already
    covered and are skipped. A window is flagged ``loose`` (extendable) if any of its units is.
    """
    words = Words.split(texts, NON_SPACE)
    row_indices = np.repeat(np.arange(len(texts)), ends.value_lengths().to_numpy())
    first, last, words_before, words_after, unit_extendable = map(
        np.asarray, ends.flatten().flatten()
    )
    right_aligned_start = last - size + 1
    min_start = np.maximum([first - reach, right_aligned_start + words_after + 1], 0)
    max_start = np.minimum(
        [first - words_before - 1, right_aligned_start + reach],
        np.diff(words.offsets)[row_indices] - size,
    )
    starts = (words.offsets[row_indices] + min_start).ravel()
    counts = np.maximum(max_start - min_start + 1, 0)
    first_indices = np.unique(concat_ranges(starts, counts.ravel()))
    last_indices = first_indices + size - 1
    is_extendable = np.isin(
        first_indices, concat_ranges(starts, (counts * unit_extendable).ravel())
    )

    word_indices = concat_ranges(
        first_indices,
        np.minimum(np.diff(first_indices, append=len(words.starts)), size),
    )
    hashes = _hash_normalised_words(
        replace(words, starts=words.starts[word_indices], ends=words.ends[word_indices])
    )
    digests = ngram_hashes(hashes, np.array([0, len(word_indices)]), size)
    return _group_units_by_text(
        words,
        digests[np.searchsorted(word_indices, last_indices)],
        first_indices,
        last_indices,
        loose=is_extendable,
    )


def _find_duplicate_units(
    hashed_docs: DataFrame, having_sql: str = "true"
) -> DataFrame:
    """Return all ``units`` whose digest repeats and meets the aggregate predicate ``having_sql``."""
    units = materialize(hashed_docs).select("doc", inline("units"))
    # Most digests are unique, and filtering them out by count is much cheaper than ranking.
    # Materializing forces a new shuffle for the join, which lets AQE split skewed digests.
    digest_flags = units.groupBy("digest").agg(
        expr(f"count(*) > 1 AND {having_sql}").alias("recurs")
    )
    duplicate_keys = materialize(digest_flags.where("recurs").select("digest"))
    return materialize(units.join(duplicate_keys, "digest", "left_semi"))


def _drop_first_occurrences(occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("doc", "first")).alias("source")
    return (
        with_group_aggregates(
            occurrences, ["digest"], ["doc", "first"], first_occurrence
        )
        .where("doc != source.doc OR first != source.first")
        .selectExpr(
            "*", "source.doc.key.doc_id AS source_id", "source.first AS source_first"
        )
        .drop("source", "group_size")
    )


def _find_run_boundary_duplicates(duplicates: DataFrame, reach: int) -> DataFrame:
    """Return each run's first duplicate (``opens``) and those under ``reach`` words from either end.

    ``back`` and ``ahead`` count the words in the run before and after the duplicate.
    """
    doc_window = Window.partitionBy("doc").orderBy("first", "last")
    prev_max_last = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_first = F.max(when(col("opens"), col("first"))).over(doc_window)
    run_last = F.max("last").over(Window.partitionBy("doc", "run_first"))
    return (
        duplicates.withColumn(
            "opens", coalesce(col("first") > prev_max_last + 1, lit(True))
        )
        .withColumn("run_first", run_first)
        .withColumns(
            {"back": expr("first - run_first"), "ahead": run_last - col("last")}
        )
        .where(f"opens OR least(back, ahead) < {reach}")
        .drop("run_first")
    )


def _extend_duplicate_runs(
    texts: DataFrame,
    occurrences: DataFrame,
    duplicates: DataFrame,
    size: int,
    reach: int,
) -> DataFrame:
    """Return duplicate runs and ``size``-word matches extending them up to ``reach`` words each way.

    A unit may first have appeared in a different context from the rest of the copy, so the words
    around a run's extendable (``loose``) units are compared with those around all their occurrences.
    """
    boundary_duplicates = materialize(_find_run_boundary_duplicates(duplicates, reach))
    # A run at the start of its text cannot be extended backwards.
    extendable = boundary_duplicates.withColumn(
        "back", expr(f"IF(back = first, {reach}, back)")
    ).where(f"least(back, ahead) < {reach}")
    min_margins = extendable.groupBy("digest").agg(
        *(F.min(side).alias(side) for side in ("back", "ahead"))
    )
    unit_sql = "struct(first, last, back, ahead, {} AS loose) AS unit"
    boundary_units = (
        occurrences.join(materialize(min_margins), "digest")
        .selectExpr("doc", unit_sql.format("false"))
        .union(extendable.selectExpr("doc", unit_sql.format("true")))
        .groupBy("doc")
        .agg(collect_set("unit").alias("ends"))
    )
    hash_windows_udf = text_udf(
        partial(_hash_boundary_windows, size, reach),
        f"array<struct<{_UNIT_SCHEMA}, loose: boolean>>",
    )
    hashed_docs = texts.join(materialize(boundary_units), "doc").select(
        "doc", hash_windows_udf("text", "ends").alias("units")
    )
    extensions = _drop_first_occurrences(
        _find_duplicate_units(hashed_docs, "bool_or(loose)")
    ).where("loose")
    runs = boundary_duplicates.where("opens").withColumn("last", expr("last + ahead"))
    columns = ["doc", "first", "last", "source_id", "source_first"]
    return materialize(runs.select(columns).union(extensions.select(columns)))


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    fragment_words: int | None = 16,
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines (or paragraphs) and fragments, keeping the first occurrence of each.

    Units are compared after normalising Unicode form, case and ASCII whitespace. Occurrences are
    ordered by ``rank`` (ascending, nulls last), then by ID and position in the text. Adjacent or
    overlapping duplicates are merged into a passage. Passages under ``min_words`` words, such as
    headings, are not evidence of copying and are kept. Passages are extended at both ends before
    this length check, so a copy is removed in full if it has at least ``2 * fragment_words - 1``
    words and at least ``min_words``. A shorter copy is only detected if it shares a unit with its
    source. Set ``fragment_words`` to None to compare whole units only.

    Blank units are never duplicates, and null text is returned as an empty string. Rows with the
    same ID, text and rank are treated as one document and get the same result. The output schema
    matches ``units.remove_duplicate_spans``; offsets refer to the text before normalisation.
    """
    if unit not in LINE_BREAKS:
        raise ValueError(f"unit must be one of {', '.join(LINE_BREAKS)}")
    rank_columns = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    key = struct(*rank_columns, document_key().alias("key"))
    texts = docs.select(key.alias("doc"), sanitised_text().alias("text"))
    hash_units_udf = text_udf(
        partial(_hash_units, unit, fragment_words), f"array<struct<{_UNIT_SCHEMA}>>"
    )
    occurrences = _find_duplicate_units(
        texts.select("doc", hash_units_udf("text").alias("units"))
    )
    duplicates = _drop_first_occurrences(occurrences)
    if fragment_words:
        # Shorter windows would match by chance next to a common line and remove original text.
        size = max(min_words, fragment_words)
        duplicates = _extend_duplicate_runs(
            texts, occurrences, duplicates, size, reach=fragment_words - 1
        )
    return remove_duplicate_spans(docs, key, duplicates, "word", min_words)
