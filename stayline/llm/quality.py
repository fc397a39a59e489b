"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and those of the previous and next lines. A document's
score is the mean probability that its lines are good, weighted by line length. Scoring is a single
pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, xxhash64

from stayline.llm.arrays import (
    to_list_array,
    list_array_from_row_indices,
    mix64,
    get_row_indices,
    pack_binary,
    get_positions_in_row,
    to_struct_array,
    translate_bytes,
    unpack_binary,
)
from stayline.llm.crf import ChainCRF
from stayline.llm.labelled import sample_labelled_documents
from stayline.llm.texts import (
    NON_SPACE,
    Words,
    build_byte_class_table,
    ngram_hashes,
    text_udf,
    sanitised_text,
)

# Maximum lines per training segment, and the number of segments concatenated into each CRF chain.
SEGMENT_LINES = 16
SEGMENTS_PER_CHAIN = 4

# Lowercase, uppercase, digits, punctuation, "!" and "?", whitespace and UTF-8 continuation bytes.
_BYTE_CLASS_PATTERNS = (
    r"[a-z\xc0-\xff]",
    "[A-Z]",
    "[0-9]",
    "[.,;:]",
    "[!?]",
    r"[ \t-\r]",
    r"[\x80-\xbf]",
)
_BYTE_CLASSES = build_byte_class_table(*_BYTE_CLASS_PATTERNS)
_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SPACE, _CONTINUATION = range(8)
_N_LINE_FEATURES = 21
_MODEL_PARAM_NAMES = ("weights", "transitions", "centre", "spread")


@dataclass(frozen=True)
class Lines:
    """Non-blank lines with their per-text line ``numbers``, ``lengths`` and features (``measures``)."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        words = Words.split(texts, NON_SPACE, lower=False)
        byte_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank_lines = np.flatnonzero(np.diff(word_offsets))
        first_indices = word_offsets[non_blank_lines]
        n_words = np.diff(word_offsets)[non_blank_lines]
        row_indices = words.text_of(first_indices)

        byte_classes = translate_bytes(words.data, _BYTE_CLASSES)
        bin_indices = (
            np.repeat(np.arange(len(byte_offsets) - 1) * 8, np.diff(byte_offsets))
            + byte_classes
        )
        class_counts = np.bincount(
            bin_indices, minlength=8 * (len(byte_offsets) - 1)
        ).reshape(-1, 8)[non_blank_lines]
        lengths = class_counts[:, :_CONTINUATION].sum(axis=1) - 1
        class_ratios = class_counts[:, :_SPACE] / lengths[:, None]

        def mean_per_line(word_values: np.ndarray) -> np.ndarray:
            return (
                np.add.reduceat(word_values, first_indices, dtype=np.float64) / n_words
            )

        word_lengths = words.ends - words.starts
        hashes = words.hashes()
        repeats_previous = (hashes == np.roll(hashes, 1)) & (
            get_positions_in_row(words.offsets) > 0
        )
        doc_word_counts = np.diff(words.offsets)[row_indices]
        line_features = np.column_stack(
            [
                class_ratios,
                np.sqrt(class_ratios[:, [_SYMBOL, _DIGIT, _STOP]]),
                np.log1p(lengths),
                1 / n_words,
                np.log(mean_per_line(word_lengths)),
                mean_per_line(word_lengths == 1),
                mean_per_line((word_lengths == 2) | (word_lengths == 3)),
                mean_per_line(word_lengths > 15),
                mean_per_line(repeats_previous),
                mean_per_line(_repeated_trigram_mask(hashes, words.offsets)),
                byte_classes[words.starts[first_indices]] == _CAPITAL,
                byte_classes[words.ends[first_indices + n_words - 1] - 1] == _STOP,
                np.exp(-doc_word_counts / 10),
                np.exp(-doc_word_counts / 40),
            ]
        )
        line_numbers = (
            non_blank_lines
            - np.searchsorted(byte_offsets, words.text_offsets)[row_indices]
        )
        return cls(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)),
            line_numbers,
            lengths,
            line_features,
        )


def _add_neighbour_features(
    line_features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next lines.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    line_indices = np.arange(len(line_features))
    row_indices = get_row_indices(offsets)
    prev_indices = np.maximum(line_indices - 1, offsets[row_indices])
    next_indices = np.minimum(line_indices + 1, offsets[row_indices + 1] - 1)
    return np.hstack(
        [
            np.ones_like(line_features[:, :1]),
            line_features,
            line_features[prev_indices],
            line_features[next_indices],
        ]
    )


def _repeated_trigram_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that end a trigram occurring more than once in the same text."""
    trigram_keys = ngram_hashes(hashes, offsets, 3) + mix64(get_row_indices(offsets))
    _, inverse, counts = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


def _extract_segment_features(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    line_features = lines.measures.astype(np.float32)
    starts = np.flatnonzero(get_positions_in_row(lines.offsets) % SEGMENT_LINES == 0)
    segments = pack_binary(
        line_features.ravel(), np.append(starts, len(line_features)) * _N_LINE_FEATURES
    )
    return list_array_from_row_indices(
        segments, get_row_indices(lines.offsets)[starts], len(texts)
    )


def _fit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the CRF and yield one row of ``QualityModel`` parameters, or none for an empty sample."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    sample = pa.Table.from_batches(non_empty_batches)
    values, offsets = unpack_binary(sample["measures"], np.float32)
    line_features = values.reshape(-1, _N_LINE_FEATURES)
    offsets = offsets // _N_LINE_FEATURES
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
    chain_offsets = np.append(offsets[:-1:SEGMENTS_PER_CHAIN], offsets[-1])

    mean = line_features.mean(axis=0)
    scale = line_features.std(axis=0) + 0.01
    features = _add_neighbour_features((line_features - mean) / scale, chain_offsets)
    crf = ChainCRF.fit(features, line_labels, chain_offsets)
    params = (crf.weights, crf.transitions.ravel(), mean, scale)
    yield pa.record_batch(
        [[param.tolist()] for param in params], list(_MODEL_PARAM_NAMES)
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with the mean (``centre``) and scale (``spread``) of its training features."""

    field: ChainCRF
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
    ) -> "QualityModel":
        """Train on document-level ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

        Lines inherit their document's label. Segments from different documents are concatenated
        into chains so the CRF sees label transitions. The sample is capped at ``max_examples``
        documents and as many segments, which bounds the load on the single training task.
        Without usable labels, the model predicts a probability of 0.5 for every line.
        """
        segment_features_udf = text_udf(_extract_segment_features, "array<binary>")
        param_rows = (
            sample_labelled_documents(docs, labels, max_examples)
            .select("label", explode(segment_features_udf("text")).alias("measures"))
            .orderBy(xxhash64("measures"), "label")
            .limit(max_examples)
            .coalesce(1)
            .mapInArrow(
                _fit_segments,
                ", ".join(f"{name} array<double>" for name in _MODEL_PARAM_NAMES),
            )
            .collect()
        )
        if not param_rows:
            uniform_crf = ChainCRF(np.zeros(1 + 3 * _N_LINE_FEATURES), np.zeros((2, 2)))
            return cls(
                uniform_crf, np.zeros(_N_LINE_FEATURES), np.ones(_N_LINE_FEATURES)
            )
        weights, transitions, mean, scale = map(np.array, param_rows[0])
        return cls(ChainCRF(weights, transitions.reshape(2, 2)), mean, scale)

    def _judge_lines(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        features = _add_neighbour_features(
            (lines.measures - self.centre) / self.spread, lines.offsets
        )
        p_good = self.field.marginals(features, lines.offsets)
        row_indices = get_row_indices(lines.offsets)
        total_chars = np.maximum(np.bincount(row_indices, lines.lengths, len(texts)), 1)
        predictions = to_struct_array(
            line=lines.numbers, n_chars=lines.lengths, p_good=p_good, good=p_good >= 0.5
        )
        return to_struct_array(
            score=np.bincount(row_indices, p_good * lines.lengths, len(texts))
            / total_chars,
            lines=to_list_array(predictions, lines.offsets),
        )

    def _judgement(self) -> Column:
        return_type = """struct<score: double,
            lines: array<struct<line: int, n_chars: int, p_good: double, good: boolean>>>"""
        return text_udf(self._judge_lines, return_type)(sanitised_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``lines`` with their marginals per row.

        Line numbers are zero-based, and blank lines are omitted. Null texts and texts with no words
        score 0. The score depends only on the text, so duplicate rows get the same score.
        """
        return docs.select("doc_id", self._judgement().alias("judged")).select(
            "doc_id", "judged.*"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving all columns unchanged."""
        return docs.where(self._judgement()["score"] >= threshold)
