"""Running totals and row numbers that scale to large or skewed groups.

A window function shuffles each group to a single task. These helpers range-partition by the sort
order instead, compute a cumulative sum per partition, and add the total of preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from stayline.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order_cols`` must be unique within a group; aggregate tied rows first.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_part", spark_partition_id()
        )
    ).withColumn("_range", struct(*group_cols, "_part"))

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_part")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            struct(*group_cols, "_part").alias("_range"),
            struct(
                *(
                    zeroifnull(F.sum(name).over(offset_window)).alias(name)
                    for name in totals
                )
            ).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_offset")[name] + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(running_totals)
        .drop("_range", "_part", "_offset")
    )


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, order_cols, {output_col: lit(1)}, group_cols)
