"""Score documents with a stupid-backoff n-gram language model (Brants et al., 2007).

Each n-gram order has a hash-partitioned count table. Document n-grams are exploded and joined to
it, then the counts are regrouped by document and the word scores are summed.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayline.llm.arrays import (
    to_list_array,
    get_row_indices,
    get_positions_in_row,
    unpack_varints,
)
from stayline.llm.ngrams import Block, Corpus, build_count_table, join_counts
from stayline.llm.texts import ngram_hashes


def _hash_complete_ngrams(n: int, block: Block) -> np.ndarray:
    return ngram_hashes(block.words, block.offsets, n)[
        get_positions_in_row(block.offsets) >= n - 1
    ]


def _get_ngram_counts(
    block: Block, joined: pa.Table, n: int, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word."""
    is_complete = get_positions_in_row(block.offsets) >= n - 1
    _, ngram_indices = np.unique(_hash_complete_ngrams(n, block), return_inverse=True)
    corpus_counts = unpack_varints(joined.filter(pc.equal(joined["n"], n))["counts"])[
        0
    ][ngram_indices]
    if leave_out:
        pair_keys = get_row_indices(block.offsets)[is_complete] << 32 | ngram_indices
        _, pair_indices, in_doc_counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        corpus_counts = np.maximum(corpus_counts - in_doc_counts[pair_indices], 0)
    counts = np.zeros(len(is_complete), np.int64)
    counts[is_complete] = corpus_counts
    return counts


def _score_block(
    order: int,
    backoff: float,
    total: int,
    leave_out: bool,
    block: Block,
    joined: pa.Table,
) -> pa.Table:
    lengths = np.diff(block.offsets)
    doc_indices = get_row_indices(block.offsets)
    lower_order_counts = _get_ngram_counts(block, joined, 1, leave_out)
    scores = (
        np.maximum(lower_order_counts, backoff)
        / np.maximum(total - leave_out * lengths, 1)[doc_indices]
    )
    matched_orders = np.minimum(lower_order_counts, 1)
    for n in range(2, order + 1):
        counts = _get_ngram_counts(block, joined, n, leave_out)
        seen = np.flatnonzero(counts)
        scores[get_positions_in_row(block.offsets) >= n - 1] *= backoff
        scores[seen] = counts[seen] / np.maximum(
            lower_order_counts[seen - 1], counts[seen]
        )
        matched_orders[seen] = n
        lower_order_counts = counts

    n_bins, n_docs = order + 1, len(lengths)
    order_histogram = np.bincount(
        doc_indices * n_bins + matched_orders, minlength=n_docs * n_bins
    )
    return pa.table(
        {
            "doc_id": block.keys,
            "n_words": lengths,
            "log10_score": np.bincount(doc_indices, np.log10(scores), n_docs).astype(
                np.float64
            ),
            "n_by_order": to_list_array(
                order_histogram, np.arange(n_docs + 1) * n_bins
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``n_by_order`` and ``perplexity`` per row.

    A word's score is the count of the longest known n-gram ending at it, divided by the count of
    that n-gram's context and multiplied by ``backoff`` for each context word dropped.
    Out-of-vocabulary words get a pseudocount of ``backoff``. ``n_by_order[n]`` is the number of
    words scored at order n, with out-of-vocabulary words at index 0.

    Counts come from all of ``training``. If it is omitted, leave-one-out counts from ``docs`` are
    used, since a document would otherwise match all of its own n-grams. Duplicate rows still count
    towards each other's scores. A text without words has a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    leave_out = training is None
    scoring_corpus = Corpus.of(docs, col("doc_id"))
    training_corpus = scoring_corpus if leave_out else Corpus.of(training, lit(0))
    n_partitions = max(scoring_corpus.n_parts, training_corpus.n_parts)

    def join_counts_for_order(n: int) -> DataFrame:
        exploded = scoring_corpus.explode(
            partial(_hash_complete_ngrams, n), n_partitions
        )
        if leave_out:
            # Singleton n-grams appear in no other document, so they can be pruned.
            count_table = build_count_table(exploded, min_count=2)
        else:
            count_table = build_count_table(
                training_corpus.explode(partial(_hash_complete_ngrams, n), n_partitions)
            )
        return join_counts(exploded, count_table).withColumn("n", lit(n))

    # The highest order has the largest shuffle, so run it first while storage usage is lowest.
    joined = reduce(
        DataFrame.union, [join_counts_for_order(n) for n in range(order, 0, -1)]
    )
    scores = scoring_corpus.map_blocks(
        joined,
        partial(_score_block, order, backoff, training_corpus.n_words, leave_out),
        f"doc_id {scoring_corpus.key_type}, n_words long, log10_score double, n_by_order array<long>",
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )
