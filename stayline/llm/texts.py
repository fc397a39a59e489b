"""Texts as Spark hands them to Python: in chunks of bounded size, split into words in bulk."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayline.llm.arrays import (
    hash_slices,
    mix64,
    pack_binary,
    translate_bytes,
    unpack_binary,
)

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20


def build_byte_class_table(*patterns: str) -> bytes:
    """For each byte, the number (from 1) of the first pattern that matches it, or 0."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


# The two kinds of word: letters and digits (all of non-ASCII included), or all but white space.
ALPHANUMERIC = build_byte_class_table(r"[0-9A-Za-z\x80-\xff]")
NON_SPACE = build_byte_class_table(r"[^\x20\x09-\x0d]")


def sanitised_text() -> Column:
    """The ``text`` column with null as empty and broken UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> Column:
    """Identifies and orders documents by id, even where ids are null or used for several texts."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("variant"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches of text small, unless the session has chosen a size of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def chunks(texts: pa.Array, size: int) -> list[slice]:
    """Cut a batch, between texts, into about equal parts of roughly ``size`` bytes."""
    _, offsets = unpack_binary(texts)
    n_chunks = max(1, round(offsets[-1] / size))
    cuts = np.searchsorted(offsets, np.arange(1, n_chunks) * offsets[-1] / n_chunks)
    return [
        slice(*bounds) for bounds in pairwise(sorted({0, *cuts.tolist(), len(texts)}))
    ]


def text_udf(
    function: Callable[..., pa.Array], returns: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``function`` on chunks of texts and of any further columns.

    Its working memory follows the chunk size or the longest single text, never the partition.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            function(*(column[rows] for column in columns)).cast(arrow_type)
            for rows in chunks(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    apply.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(apply, returns)


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, as byte ranges of ``data``.

    ``data`` holds the texts, each followed by a line break; ``text_offsets`` has their first bytes
    and ``offsets`` their first words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes, lower: bool = True) -> "Words":
        """Take the longest runs of ``word_bytes``, after lower-casing A to Z if asked to."""
        ended = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        data, text_offsets = unpack_binary(pc.ascii_lower(ended) if lower else ended)
        edges = np.flatnonzero(
            np.diff(translate_bytes(data, word_bytes, bool), prepend=False)
        )
        return cls(data, text_offsets, edges[::2].copy(), edges[1::2].copy())

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_offsets)

    def strings(self) -> pa.BinaryArray:
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return pack_binary(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each stretch of words starts and ends in its own text, in characters."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)

        def chars_before(byte: np.ndarray) -> np.ndarray:
            return byte - np.searchsorted(continuations, byte)

        origin = chars_before(self.text_offsets[self.text_of(first)])
        return (
            chars_before(self.starts[first]) - origin,
            chars_before(self.ends[last]) - origin,
        )

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word, "right") - 1


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """For each word, a hash of the ``n`` words that end with it; fewer at the start of a text."""
    firsts = offsets[:-1][np.diff(offsets) > 0]
    hashes = word_hashes
    for _ in range(n - 1):
        context = np.roll(hashes, 1)
        context[firsts] = 0
        hashes = mix64(context) + word_hashes
    return hashes
