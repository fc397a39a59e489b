"""Helpers for joining a large table to a much smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SALTS = 256

# Maximum size of the join key bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 19


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan ``lookup`` to check whether it is small enough to broadcast."""
    (size_bytes,) = lookup.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner, left or semi join to a much smaller ``lookup``.

    ``lookup`` is evaluated first to measure its size, so it should be cheap to compute. It is
    broadcast if small enough. Otherwise the join is salted on the high-cardinality column
    ``salt_by`` to distribute each key across tasks.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)

    n_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salted = rows.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({salt_by}), {n_salts}))")
    )
    replicated = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and non-matches, without shuffling them.

    Only a hash bitmap is broadcast, and its size is bounded regardless of the number of keys. The
    possible matches can include false positives, so they still need an exact join. ``on`` must be
    an integer column in both tables.
    """
    key_hash = xxhash64(col(on).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(mask) != 0
    return tuple(
        joined.where(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
