"""Attach group aggregates with a salted join, since a window would run each group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, pmod

N_SALT_BUCKETS = 4096


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    min_size: int = 1,
) -> DataFrame:
    """Add ``group_size`` and ``aggregates`` to each row, dropping groups smaller than ``min_size``.

    Groups are partially aggregated before the shuffle. Rows are salted on the high-cardinality
    ``salt_columns``, and a group's aggregates are replicated only to the salt buckets it occupies,
    so a skewed group is spread over thousands of tasks with no overhead for small groups. ``df`` is
    read twice, and its keys must not be null.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_columns), lit(N_SALT_BUCKETS)))
    groups = (
        salted.groupBy(*keys)
        .agg(
            count("*").alias("group_size"),
            *aggregates,
            collect_set("_salt").alias("_salt"),
        )
        .where(col("group_size") >= min_size)
        .withColumn("_salt", explode("_salt"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return salted.join(groups.hint("merge"), [*keys, "_salt"]).drop("_salt")
