"""Upsert late-arriving and corrected events into a stored event table."""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, shiftright, struct

from stayline.operators.joins import split_by_keys
from stayline.operators.periods import list_periods
from stayline.sources.scratch import materialize
from stayline.sources.store import Table

# Incoming seq values are bucketed into at most about 2 ** RANGE_BITS min/max ranges.
RANGE_BITS = 14


def with_delivery(events: DataFrame) -> DataFrame:
    """Add a null ``delivery`` column if missing. Null marks events from the original export."""
    if "delivery" in events.columns:
        return events
    return events.withColumn("delivery", lit(None).cast("int"))


def _find_candidate_periods(table: Table, late_df: DataFrame) -> list[int]:
    """Return the periods that may contain an incoming ``seq``, using per-folder min/max stats."""
    seq_ranges = table.seq_ranges
    if not seq_ranges:
        return list(table.folders)
    min_seq = min(map(min, seq_ranges.values()))
    max_seq = max(map(max, seq_ranges.values()))
    shift = max((max_seq - min_seq).bit_length() - RANGE_BITS, 0)
    late_ranges = sorted(
        late_df.where(col("seq").between(min_seq, max_seq))
        .groupBy(shiftright("seq", shift))
        .agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
        .collect()
    )

    def overlaps_late_range(low: int, high: int) -> bool:
        index = bisect_left(late_ranges, low, key=lambda seq_range: seq_range.high)
        return index < len(late_ranges) and late_ranges[index].low <= high

    return [
        period
        for period, folders in table.folders.items()
        if any(
            folder not in seq_ranges or overlaps_late_range(*seq_ranges[folder])
            for folder in folders
        )
    ]


def merge_late_events(table: Table, late_df: DataFrame) -> list[int]:
    """Upsert ``late_df`` by ``seq`` and return the rewritten periods.

    The row with the highest ``delivery`` is kept in full. That number is stored with the row, so
    merges are idempotent and deliveries can be applied in any order. Only periods that may contain
    an incoming ``seq`` are scanned.
    """
    if ("seq", "bigint") not in table.read(()).dtypes:
        raise ValueError(
            f"late events are matched by a numeric seq, which {table.path} lacks; "
            "a table loaded from CSV has none"
        )
    target_df = with_delivery(table.read(_find_candidate_periods(table, late_df)))
    latest_df = (
        late_df.groupBy("seq")
        .agg(max_by(struct(*target_df.columns), "delivery").alias("event"))
        .select("event.*")
    )
    # A correction may move an event to another period, so seq alone is the join key.
    candidates_df, _ = split_by_keys(target_df, late_df, "seq")
    matched_df = candidates_df.join(
        late_df.select("seq").distinct(), "seq", "left_semi"
    ).selectExpr("seq", "period AS old_period", "delivery AS old_delivery")
    is_newer = "old_delivery IS NULL OR delivery > old_delivery"
    changes_df = materialize(latest_df.join(matched_df, "seq", "left").where(is_newer))
    affected_periods = list_periods(
        changes_df.selectExpr("explode(array(period, old_period)) period").dropna()
    )
    if affected_periods:
        # Most rows bypass the shuffle and keep their order, preserving clustering by account.
        candidates_df, passthrough_df = split_by_keys(
            with_delivery(table.read(affected_periods)), changes_df, "seq"
        )
        unmatched_df = candidates_df.join(changes_df.select("seq"), "seq", "left_anti")
        rebalanced_df = unmatched_df.unionByName(
            changes_df.select(*target_df.columns)
        ).hint("rebalance", "period")
        table.write(
            rebalanced_df.unionByName(passthrough_df),
            periods=affected_periods,
            rebalance=False,
        )
    return affected_periods
