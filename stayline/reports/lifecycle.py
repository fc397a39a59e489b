"""Account lifecycle metrics across periods.

Events are first aggregated to one row per period and account, so each account's window partition
holds at most one row per period regardless of its event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lag, lead

from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.periods import list_periods, build_period_position_table
from stayline.schema import KEY, SHUFFLE_KEY


def _aggregate_account_activity(
    events: DataFrame, periods: Sequence[int], rules: EventRules
) -> DataFrame:
    """Compute ``n_events`` per account and active period, and add the period's ``position``."""
    return (
        filter_activity_events(events, rules)
        .groupBy(*SHUFFLE_KEY)
        .agg(count("*").alias("n_events"))
        .join(
            broadcast(build_period_position_table(events.sparkSession, periods)),
            "period",
        )
    )


def compute_cohort_retention(
    events: DataFrame, rules: EventRules = APP_RULES
) -> DataFrame:
    """Group accounts into cohorts by first active period and compute retention per period."""
    periods = list_periods(events)
    positions = broadcast(build_period_position_table(events.sparkSession, periods))
    # Each cohort's map has at most one entry per period.
    cohort_counts = (
        _aggregate_account_activity(events, periods, rules)
        .withColumn("cohort", F.min("position").over(Window.partitionBy("account_id")))
        .groupBy("cohort", "position")
        .count()
        .groupBy("cohort")
        .agg(expr("map_from_entries(collect_list(struct(position, count))) AS active"))
    )
    return (
        cohort_counts.selectExpr(
            "*", f"explode(sequence(cohort, {len(periods) - 1})) AS position"
        )
        .join(positions, "position")
        .join(
            positions.selectExpr("position AS cohort", "period AS cohort_period"),
            "cohort",
        )
        .selectExpr(
            "cohort_period",
            "period",
            "position - cohort AS periods_since",
            "active[cohort] AS cohort_size",
            "zeroifnull(active[position]) AS n_active",
        )
        .selectExpr("*", "n_active / cohort_size AS active_share")
    )


def history(
    events: DataFrame, span: int = 7, rules: EventRules = APP_RULES
) -> DataFrame:
    """Compute each active account's rolling activity over ``span`` periods, streak and recency.

    No data leaks from later periods, so the columns are safe to use as features.
    """
    account_window = Window.partitionBy("account_id").orderBy("position")
    rolling_window = account_window.rangeBetween(1 - span, 0)
    streak_starts = expr("IF(periods_since_previous = 1, NULL, position)")
    return (
        _aggregate_account_activity(events, list_periods(events), rules)
        .withColumn(
            "periods_since_previous",
            col("position") - lag("position").over(account_window),
        )
        .select(
            *KEY,
            count("*").over(rolling_window).cast("int").alias(f"active_periods_{span}"),
            F.sum("n_events").over(rolling_window).alias(f"events_{span}"),
            (col("position") - F.max(streak_starts).over(account_window) + 1).alias(
                "streak"
            ),
            "periods_since_previous",
        )
    )


def compute_account_flows(
    events: DataFrame, rules: EventRules = APP_RULES
) -> DataFrame:
    """Count new, continuing, returning and lost accounts in each period."""
    periods = list_periods(events)
    account_window = Window.partitionBy("account_id").orderBy("position")
    # Count each row in its own period, and as lost in the next if the account is inactive then.
    transitions_sql = """inline(array(
        struct(position, CASE WHEN previous IS NULL THEN 'new'
                              WHEN previous = position - 1 THEN 'continuing'
                              ELSE 'returning' END AS movement),
        struct(position + 1 AS position, IF(next = position + 1, NULL, 'lost') AS movement)))"""
    states = ("new", "continuing", "returning", "lost")
    counts = (
        _aggregate_account_activity(events, periods, rules)
        .select(
            "position",
            lag("position").over(account_window).alias("previous"),
            lead("position").over(account_window).alias("next"),
        )
        .selectExpr(transitions_sql)
        .groupBy("position")
        .agg(
            expr("count_if(movement != 'lost') AS n_active"),
            *(expr(f"count_if(movement = '{state}') AS n_{state}") for state in states),
        )
    )
    positions = build_period_position_table(events.sparkSession, periods)
    return positions.join(counts, "position", "left").drop("position").fillna(0)
