"""Helpers for periods (numbered log exports). Periods are ordinal; numbering gaps are ignored."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lead

from stayline.operators.bounded import collect_at_most, create_local_dataframe

# Covers over eleven years of hourly exports and keeps one-row-per-period tables safe to broadcast.
MAX_PERIODS = 100_000


def list_periods(df: DataFrame) -> list[int]:
    """Return the sorted distinct periods. Call before filtering, or outages may be missed."""
    period_rows = collect_at_most(
        df.select("period").distinct(), MAX_PERIODS, "periods"
    )
    return sorted(row.period for row in period_rows)


def pair_periods(periods: Iterable[int], steps: int = 1) -> dict[int, int]:
    """Map each period to the period ``steps`` positions later, if it exists."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    sorted_periods = sorted(set(periods))
    return dict(zip(sorted_periods, sorted_periods[steps:]))


def filter_periods(df: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Filter to the given periods, using a literal predicate to enable partition pruning."""
    in_list = ", ".join(f"{period:d}" for period in sorted(set(periods)))
    return df.where(f"period IN ({in_list})" if in_list else "false")


def _create_period_table(
    spark: SparkSession, rows: Collection[tuple], schema: str
) -> DataFrame:
    if len(rows) > MAX_PERIODS:
        raise ValueError(f"more than {MAX_PERIODS:,} periods")
    return create_local_dataframe(spark, rows, schema)


def build_period_pair_table(spark: SparkSession, pairs: Mapping[int, int]) -> DataFrame:
    return _create_period_table(spark, pairs.items(), "period long, label_period long")


def build_period_position_table(
    spark: SparkSession, periods: Sequence[int]
) -> DataFrame:
    """Return each period's 0-based ``position``, for distances that ignore numbering gaps."""
    return _create_period_table(
        spark, list(enumerate(periods)), "position int, period long"
    )


def count_period_pair_rows(events: DataFrame) -> DataFrame:
    """Return each pair of consecutive periods with the row count of both."""
    # The unpartitioned window is safe because its input has only one row per period.
    period_window = Window.orderBy("period")
    return (
        events.groupBy("period")
        .agg(count("*").alias("n_rows"))
        .select(
            "period",
            lead("period").over(period_window).alias("next_period"),
            "n_rows",
            lead("n_rows").over(period_window).alias("n_next_rows"),
        )
        .where("next_period IS NOT NULL")
    )
