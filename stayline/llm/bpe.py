"""Byte-level BPE encoding of a corpus, using a lookup table of its distinct words.

Merging is the expensive part of BPE, and words repeat heavily in a corpus. Texts are therefore split
into words, each distinct word is encoded once, and the ids are joined back by position. The most
frequent words would skew a shuffle join, so a bounded number are broadcast; the rest are shuffled.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, posexplode
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stayline.llm.arrays import (
    hash_strings,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    pack_varints,
    pack_binary,
    translate_bytes,
    unpack_varints,
    unpack_binary,
)
from stayline.llm.texts import (
    BATCH_BYTES,
    build_byte_class_table,
    chunks,
    document_key,
    limit_arrow_batch_size,
    text_udf,
    sanitised_text,
)
from stayline.sources.scratch import materialize

MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_WORD_BYTES = 24
MAX_PIECES = 1_000_000
# Words and packed word ranks grow many times larger when converted to ids, so use small chunks.
SMALL_CHUNK_BYTES = 1 << 17

_SPACE, _ALPHANUMERIC, _STOP = 1, 2, 3
_BYTE_CLASSES = build_byte_class_table(r"[\x20\x09-\x0d]", r"[0-9A-Za-z]", r"[.,;:!?]")
# The last two UTF-8 bytes of every non-ASCII character currently or formerly classed as whitespace.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them.

    Splits occur where whitespace begins, and between a letter or digit and one of ``.,;:!?``. The
    pre-tokenizer always splits there too, so a word encodes the same in isolation as in context.
    """
    data, text_offsets = unpack_binary(texts)
    byte_classes = translate_bytes(data, _BYTE_CLASSES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & (data[:-1] > 0x20)
    is_boundary[1:-1] |= (byte_classes[1:] == _STOP) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[non_ascii_ends - 1].astype(np.int32) << 8 | data[non_ascii_ends]
    is_boundary[non_ascii_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer and validate that it can encode words independently."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_words, _ = split_words(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    if (
        not (isinstance(tokenizer.model, BPE) and isinstance(pre_tokenizer, ByteLevel))
        or tokenizer.normalizer is not None
        or tokenizer.model.dropout
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or len(added_words) != len(added_tokens)
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunks(batch["text"], BATCH_BYTES):
            word_counts = split_words(batch["text"][row_slice])[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "n"])


def _encode_words(tokenizer: Broadcast, words: pa.Array) -> pa.Array:
    # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.value.encode_batch_fast(
        words.cast(pa.string()).to_pylist(), add_special_tokens=False
    )
    ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
    return pack_binary(ids.values.to_numpy(), ids.offsets.to_numpy())


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word``, its count ``n`` and its ``ids`` packed as little-endian int32."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encode_words_udf = text_udf(
        partial(_encode_words, broadcast_tokenizer), "binary", SMALL_CHUNK_BYTES
    )
    return (
        docs.select(sanitised_text().alias("text"))
        .mapInArrow(_count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn("ids", encode_words_udf("word"))
    )


@dataclass(frozen=True)
class _CommonWords:
    """A broadcast lookup table of the most frequent words. Ranks start at 1; 0 marks a rare word."""

    shipped: Broadcast
    is_common: str

    @classmethod
    def of(cls, words: DataFrame, max_words: int) -> "_CommonWords":
        """Broadcast as many whole frequency buckets as fit in ``max_words``, most frequent first."""
        is_short = f"length(word) <= {MAX_BROADCAST_WORD_BYTES}"
        bucket_expr = "floor(8 * log2(n))"
        candidates = words.where(f"n > 1 AND {is_short}")
        bucket_counts = sorted(
            candidates.groupBy(expr(bucket_expr)).count().collect(), reverse=True
        )
        running_totals = accumulate(size for _, size in bucket_counts)
        top_buckets = [
            bucket
            for (bucket, _), total in zip(bucket_counts, running_totals)
            if total <= max_words
        ]
        is_common = (
            f"{is_short} AND {bucket_expr} >= {top_buckets[-1]}"
            if top_buckets
            else "false"
        )
        payload = {"rows": words.where(is_common).toArrow()}
        return cls(words.sparkSession.sparkContext.broadcast(payload), is_common)

    @property
    def table(self) -> dict:
        """The words and ids in rank order, with a hash index. Built lazily on each worker."""
        cache = self.shipped.value
        if "rows" in cache:
            sorted_words = cache.pop("rows").sort_by([("n", "descending")])
            hashes = hash_strings(sorted_words["word"])
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            cache.update(hashes=hashes[order], ranks=order + 1)
            for name in ("word", "ids"):
                cache[name] = pa.concat_arrays(
                    [pa.array([b""]), *sorted_words[name].cast("binary").chunks]
                )
        return cache

    def _ranks(self, words: pa.BinaryArray) -> np.ndarray:
        table = self.table
        encoded = words.dictionary_encode()
        hashes, inverse_indices = np.unique(
            hash_strings(encoded.dictionary), return_inverse=True
        )
        ranks = lookup_sorted(table["hashes"], table["ranks"], hashes)[inverse_indices]
        is_exact_match = pc.equal(table["word"].take(ranks), encoded.dictionary)
        return (ranks * is_exact_match.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]

    def rare_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words that are not in the broadcast table, in order."""
        words, offsets = split_words(texts)
        rare_indices = np.flatnonzero(self._ranks(words) == 0)
        return to_list_array(
            words.take(rare_indices), np.searchsorted(rare_indices, offsets)
        )

    def outline(self, texts: pa.Array) -> pa.Array:
        """Encode each text as varint-packed word ranks, about a third of its original size."""
        words, offsets = split_words(texts)
        return pack_varints(self._ranks(words), offsets)

    def fill_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand the word ranks in ``outline`` to token ids, using ``rare_ids`` for rare words."""
        common_ids = self.table["ids"]
        for batch in batches:
            id_lookup = pa.concat_arrays(
                [common_ids, batch["rare_ids"].flatten().cast(pa.binary())]
            )
            next_rare_rank = len(common_ids)
            for row_slice in chunks(batch["outline"], SMALL_CHUNK_BYTES):
                ranks, offsets = unpack_varints(batch["outline"][row_slice])
                rare_indices = np.flatnonzero(ranks == 0)
                ranks[rare_indices] = next_rare_rank + np.arange(len(rare_indices))
                next_rare_rank += len(rare_indices)
                ids, word_offsets = unpack_binary(id_lookup.take(ranks), "<i4")
                id_lists = to_list_array(ids, word_offsets[offsets])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": id_lists}
                )


def _build_partial_encodings(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_words: int
) -> tuple[DataFrame, _CommonWords]:
    """Return each row's ``doc_id``, ``outline`` and ordered ``rare_ids``, and the common words."""
    words = materialize(build_word_table(docs, tokenizer))
    common_words = _CommonWords.of(words, max_broadcast_words)
    rare_words_udf = text_udf(common_words.rare_words, "array<binary>")
    word_ranks_udf = text_udf(common_words.outline, "binary")

    join_key = document_key().alias("doc")
    rare_ids = materialize(
        docs.select(
            join_key,
            posexplode(rare_words_udf(sanitised_text())).alias("position", "word"),
        )
        .join(
            words.where(f"NOT ({common_words.is_common})").drop("n").hint("merge"),
            "word",
        )
        .groupBy("doc")
        .agg(expr("sort_array(collect_set(struct(position, ids))).ids AS rare_ids"))
    )
    word_ranks = docs.select(
        join_key, word_ranks_udf(sanitised_text()).alias("outline")
    )
    joined_df = word_ranks.join(rare_ids.hint("merge"), "doc", "left")
    return joined_df.select("doc.doc_id", "outline", "rare_ids"), common_words


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Tokenize each row's full text without adding special tokens, returning ``doc_id`` and ``ids``.

    A special token that appears in a text is encoded as its id. Null and empty texts have no ids,
    and duplicate rows are each encoded. ``max_broadcast_words`` affects only performance.
    """
    partial_df, common_words = _build_partial_encodings(
        docs, tokenizer, max_broadcast_words
    )
    return partial_df.mapInArrow(
        common_words.fill_in, f"doc_id {partial_df.dtypes[0][1]}, ids array<int>"
    )


def build_piece_table(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the bytes of each token, indexed by id, followed by an empty piece for unknown ids."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = count(0x100)
    char_to_byte = {
        chr(byte if byte in printable else next(extra_code_points)): byte
        for byte in range(256)
    }
    pieces = {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token, token_id in tokenizer.get_vocab().items()
    }
    if max(pieces) >= MAX_PIECES:
        raise ValueError(f"more than {MAX_PIECES:,} pieces")
    return pa.array([pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)])


def _flatten_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy().astype(
        "<u4"
    ), lengths_to_offsets(lengths)


def _decode_token_ids(pieces: pa.BinaryArray, id_lists: pa.ListArray) -> pa.StringArray:
    ids, offsets = _flatten_ids(id_lists)
    data, piece_offsets = unpack_binary(pieces.take(np.minimum(ids, len(pieces) - 1)))
    texts = pack_binary(data, piece_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens, using ``build_piece_table``.

    The table is broadcast and looked up within each task, which preserves token order without a
    shuffle. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_pieces = SparkSession.active().sparkContext.broadcast(
        build_piece_table(tokenizer)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(broadcast_pieces.value, id_lists)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(decode_batch, "string")(ids)


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids``, ``id_bytes`` and ``decoded``.

    ``id_bytes`` holds the ids as little-endian uint32, matching the training shard format.
    """
    partial_df, common_words = _build_partial_encodings(
        docs, tokenizer, MAX_BROADCAST_WORDS
    )
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer)
    )

    def expand_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in common_words.fill_in(batches):
            batch = batch.append_column(
                "id_bytes", pack_binary(*_flatten_ids(batch["ids"]))
            )
            yield batch.append_column(
                "decoded", _decode_token_ids(broadcast_pieces.value, batch["ids"])
            )

    schema = f"doc_id {partial_df.dtypes[0][1]}, ids array<int>, id_bytes binary, decoded string"
    return partial_df.mapInArrow(expand_and_decode, schema)
