"""Approximate metrics computed from bounded-size sketches to avoid rescanning the event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from stayline.features.layout import Layout
from stayline.features.spec import Tally, statistic
from stayline.features.wide import build_labelled_table
from stayline.functions.scalars import nan_to_null
from stayline.functions.sql import any_of, is_one_of, text
from stayline.operators.bounded import create_local_dataframe
from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.metrics import binned_auc
from stayline.operators.periods import list_periods, build_period_position_table
from stayline.sources.scratch import materialize

# Standard errors of about 0.8% for a distinct count (at most 16 kB) and 0.4% of the union for an
# intersection (at most 1 MB).
HLL_BITS = 14
THETA_BITS = 16

# Maps each timed event to its duration column.
TIMED_EVENTS = {
    "ta_app_end": "duration",
    "exit_room": "duration",
    "game_match_success": "duration",
    "room_off_mic": "mic_duration",
}

REACH_METRICS = {
    "rooms_seen": Tally("flow_exposure", item="rid"),
    "rooms_clicked": Tally("flow_click", item="rid"),
    "people_visited": Tally(
        "view_user_homepage", where="NOT myself", item="target_uid"
    ),
}


def _hash_sql(column: str) -> str:
    """Return SQL that hashes non-null values so that sketches do not skip empty strings."""
    return f"nvl2({column}, xxhash64({column}), NULL)"


def period_summaries(events: DataFrame, rules: EventRules = APP_RULES) -> DataFrame:
    """Return one row per period with exact ``n_events`` and ``n_active`` and two account sketches.

    Use ``hll`` for unions and ``theta`` for intersections. Both are null if no account was active.
    """
    summaries = (
        filter_activity_events(events, rules)
        .groupBy("period", "account_id")
        .count()
        .groupBy("period")
        .agg(
            expr("sum(count) AS n_events"),
            expr("count(*) AS n_active"),
            expr(f"hll_sketch_agg({_hash_sql('account_id')}, {HLL_BITS}) AS hll"),
            expr(f"theta_sketch_agg({_hash_sql('account_id')}, {THETA_BITS}) AS theta"),
        )
    )
    return (
        events.select("period").distinct().join(summaries, "period", "left").fillna(0)
    )


def active_account_counts(summaries: DataFrame, span: int = 7) -> DataFrame:
    """Estimate distinct accounts per period, over the last ``span`` periods and to date."""
    # The unpartitioned window holds only one row per period.
    period_window = Window.orderBy("period")
    frame_starts = {
        "accounts_1": 0,
        f"accounts_{span}": 1 - span,
        "accounts_to_date": Window.unboundedPreceding,
    }
    unions = {
        name: hll_union_agg("hll").over(period_window.rowsBetween(start, 0))
        for name, start in frame_starts.items()
    }
    return summaries.select(
        "period",
        "n_events",
        *(hll_sketch_estimate(union).alias(name) for name, union in unions.items()),
    )


def period_overlaps(summaries: DataFrame, block_size: int = 8) -> DataFrame:
    """For each pair of periods, estimate the number of accounts active in both.

    Periods are joined in blocks, so a sketch is shuffled once per block rather than once per pair.
    """
    periods = list_periods(summaries)
    positions = broadcast(build_period_position_table(summaries.sparkSession, periods))
    indexed_summaries = summaries.join(positions, "period")
    block_sql = f"int(position DIV {block_size})"
    last_block = (len(periods) - 1) // block_size
    earlier = indexed_summaries.selectExpr(
        "*",
        f"{block_sql} AS block",
        f"explode(sequence({block_sql}, {last_block})) AS later_block",
    )
    later = indexed_summaries.selectExpr(
        "period AS later_period",
        "theta AS later_theta",
        f"explode(sequence(0, {block_sql})) AS block",
        f"{block_sql} AS later_block",
    )
    overlap_sql = (
        "zeroifnull(theta_sketch_estimate(theta_intersection(theta, later_theta)))"
    )
    return (
        earlier.join(later.hint("merge"), ["block", "later_block"])
        .where("period < later_period")
        .selectExpr("period", "later_period", "n_active", f"{overlap_sql} AS n_both")
        .selectExpr("*", "try_divide(least(n_both, n_active), n_active) AS return_rate")
    )


def account_reach(events: DataFrame) -> DataFrame:
    """Estimate each account's distinct rooms seen, rooms clicked and users visited to date."""

    def approx_distinct_sql(tally: Tally) -> str:
        item_hash_sql = f"IF({tally.condition}, {_hash_sql(tally.item)}, NULL)"
        return f"hll_sketch_estimate(hll_sketch_agg({item_hash_sql}, {HLL_BITS}))"

    return (
        filter_activity_events(events)
        .where(any_of(tally.condition for tally in REACH_METRICS.values()))
        .groupBy("account_id")
        .agg(
            count("*").alias("n_events"),
            *(
                expr(approx_distinct_sql(tally)).alias(name)
                for name, tally in REACH_METRICS.items()
            ),
        )
    )


def duration_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 durations per period and event, within ``1 / accuracy`` in rank."""
    branches = " ".join(
        f"WHEN {text(name)} THEN {column}" for name, column in TIMED_EVENTS.items()
    )
    return (
        filter_activity_events(events)
        .where(is_one_of("event_name", TIMED_EVENTS))
        .withColumn("seconds", expr(nan_to_null(f"CASE event_name {branches} END")))
        .where("seconds IS NOT NULL")
        .groupBy("period", "event_name")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "period",
            "event_name",
            "n_values",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def duration_auc(events: DataFrame) -> DataFrame:
    """Compute the AUC of each timed event's maximum duration as a univariate retention score."""
    max_duration_features = [
        statistic(name, Tally(name, amount=column), "max")
        for name, column in TIMED_EVENTS.items()
    ]
    cases = materialize(build_labelled_table(events, Layout.of(max_duration_features)))
    scores = cases.unpivot(
        ["account_id", "retained"], list(TIMED_EVENTS), "event_name", "score"
    )
    event_names = create_local_dataframe(
        events.sparkSession, zip(TIMED_EVENTS), "event_name string"
    )
    aucs = event_names.join(binned_auc(scores, ["event_name"]), "event_name", "left")
    return aucs.fillna(0, ["n_retained", "n_churned", "n_scored"])
