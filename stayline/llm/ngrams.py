"""Corpus-wide n-gram counts: explode, count by hash partition, and join the counts back.

One row per n-gram would shuffle several times the size of the corpus. Instead, documents are stored
in blocks, and each exploded row holds a block's distinct n-grams for one hash partition, with their
pre-aggregated counts. A block emits each n-gram once, regardless of its frequency. The partition
count scales with the word count, so each partition holds about a million entries.

N-grams are identified by 64-bit hashes. With 10^12 distinct n-grams, one lookup in twenty million
is affected by a hash collision.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from stayline.llm.arrays import (
    hash_strings,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    pack_varints,
    pack_binary,
    unpack_binary,
)
from stayline.llm.texts import (
    BATCH_BYTES,
    NON_SPACE,
    Words,
    chunks,
    limit_arrow_batch_size,
    sanitised_text,
)
from stayline.sources.scratch import materialize

WORDS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Block:
    """A batch of whole documents: their ``keys`` and hashed ``words``, delimited by ``offsets``."""

    keys: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row_index: int = 0) -> "Block":
        offsets = lengths_to_offsets(rows["lengths"][row_index].values.to_numpy())
        byte_planes = pa.decompress(
            rows["codes"][row_index].as_buffer(), 4 * offsets[-1], "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        vocabulary = np.frombuffer(rows["vocabulary"][row_index].as_buffer(), np.uint64)
        return cls(rows["keys"][row_index].values, vocabulary[codes], offsets)


NgramExtractor = Callable[[Block], np.ndarray]


def _write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunks(batch["text"], BATCH_BYTES):
            words = Words.split(batch["text"][row_slice], NON_SPACE)
            encoded = words.strings().dictionary_encode()
            # Splitting the dictionary codes into byte planes greatly improves compression.
            byte_planes = (
                encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            )
            list_offsets = np.array([0, row_slice.stop - row_slice.start])
            yield pa.record_batch(
                {
                    "keys": to_list_array(batch["key"][row_slice], list_offsets),
                    "lengths": to_list_array(np.diff(words.offsets), list_offsets),
                    "vocabulary": [hash_strings(encoded.dictionary).tobytes()],
                    "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                    "n_words": [len(encoded)],
                }
            )


def _explode_blocks(
    ngrams_of: NgramExtractor, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            ngrams, counts = np.unique(
                ngrams_of(Block.read(batch, row_index)), return_counts=True
            )
            partition_ids, sizes = np.unique(
                (ngrams >> 32) * n_parts >> 32, return_counts=True
            )
            offsets = lengths_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "part": partition_ids.astype(np.int64),
                    "block": pa.repeat(batch["block"][row_index], len(partition_ids)),
                    "ngrams": pack_binary(ngrams, offsets),
                    "counts": pack_binary(counts, offsets),
                }
            )


def _count_partition(min_count: int, exploded: pa.Table) -> pa.Table:
    ngrams, inverse = np.unique(
        unpack_binary(exploded["ngrams"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(
        inverse, unpack_binary(exploded["counts"], np.int64)[0]
    ).astype(np.int64)
    is_frequent = counts >= min_count
    return pa.table(
        {
            "part": exploded["part"][:1],
            "ngrams": [ngrams[is_frequent].tobytes()],
            "counts": [counts[is_frequent].tobytes()],
        }
    )


def _join_partition(exploded: pa.Table, table: pa.Table) -> pa.Table:
    lookup_keys, offsets = unpack_binary(exploded["ngrams"], np.uint64)
    table_keys = unpack_binary(table["ngrams"], np.uint64)[0]
    counts = unpack_binary(table["counts"], np.int64)[0]
    packed_counts = pack_varints(
        lookup_sorted(table_keys, counts, lookup_keys), offsets
    )
    return exploded.select(["block", "part"]).append_column("counts", packed_counts)


@dataclass(frozen=True)
class Corpus:
    """Documents stored as blocks of words, ASCII-lowercased and tokenised on whitespace."""

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame, key: Column) -> "Corpus":
        """Build a corpus, materializing its blocks up front because they depend on row batching."""
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(key.alias("key"), sanitised_text().alias("text"))
        schema = f"""keys array<{dict(texts.dtypes)["key"]}>, lengths array<long>,
                     vocabulary binary, codes binary, n_words long"""
        blocks = texts.mapInArrow(_write_blocks, schema)
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
        return cls(blocks, blocks.agg(F.sum("n_words")).first()[0] or 0)

    @property
    def key_type(self) -> str:
        return self.blocks.schema["keys"].dataType.elementType.simpleString()

    @property
    def n_parts(self) -> int:
        """The number of hash partitions needed to limit partition size and maintain parallelism."""
        n_shuffle_partitions = int(
            self.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return max(n_shuffle_partitions, self.n_words // WORDS_PER_PARTITION)

    def explode(self, ngrams_of: NgramExtractor, n_parts: int) -> DataFrame:
        """Return sorted ``ngrams`` and their ``counts`` for each hash ``part`` and ``block``."""
        return self.blocks.mapInArrow(
            partial(_explode_blocks, ngrams_of, n_parts),
            "part long, block long, ngrams binary, counts binary",
        ).repartition("part")

    def map_blocks(
        self,
        joined: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its rows in ``joined``, sorted by partition."""
        cogrouped = self.blocks.groupBy("block").cogroup(joined.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(Block.read(block), rows.sort_by("part")), schema
        )


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Return sorted ``ngrams`` with ``counts`` of at least ``min_count``, per hash partition."""
    return exploded.groupBy("part").applyInArrow(
        lambda rows: _count_partition(min_count, rows),
        "part long, ngrams binary, counts binary",
    )


def join_counts(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join n-grams to a count table within each partition and materialize the result.

    When ordered by ``part``, a block's ``counts`` align with its distinct n-grams in ascending
    order. They are encoded with ``pack_varints``. N-grams missing from the table get a count of 0.
    """
    cogrouped = exploded.groupBy("part").cogroup(table.groupBy("part"))
    return materialize(
        cogrouped.applyInArrow(_join_partition, "block long, part long, counts binary")
    )
