"""Retention and churn labels: whether an account from one period is active in another."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.periods import filter_periods, build_period_pair_table
from stayline.schema import KEY, SHUFFLE_KEY


def get_active_accounts(events: DataFrame, rules: EventRules = APP_RULES) -> DataFrame:
    """Return one row per period and active account, counting passive events as activity."""
    return filter_activity_events(events, rules).select(*KEY).distinct()


def attach_labels(
    df: DataFrame, active_accounts: DataFrame, pairs: Mapping[int, int | None]
) -> DataFrame:
    """Add ``label_period``, ``retained`` and ``churned`` to a per-account table.

    ``active_accounts`` has one or more rows per period and active account, and ``pairs`` maps
    each period to its label period. All three columns are null for periods without a label period.
    """
    pairs = {period: label for period, label in pairs.items() if label is not None}
    pair_table = broadcast(build_period_pair_table(df.sparkSession, pairs))
    # Mapping activity to the period it labels before deduplicating leaves it co-partitioned with
    # an aggregated `df`, so joining them needs no additional shuffle.
    retained_accounts = (
        filter_periods(active_accounts, pairs.values())
        .selectExpr("account_id", "period AS label_period")
        .join(pair_table, "label_period")
        .select(*SHUFFLE_KEY)
        .distinct()
        .withColumn("retained", lit(1))
    )
    return (
        df.join(pair_table, "period", "left")
        .join(retained_accounts, list(KEY), "left")
        .withColumn(
            "retained", expr("IF(label_period IS NULL, NULL, coalesce(retained, 0))")
        )
        .withColumn("churned", expr("1 - retained"))
    )


def build_account_labels(
    activity: DataFrame, pairs: Mapping[int, int | None]
) -> DataFrame:
    """Return the key and labels for each account and period with behaviour events.

    This takes one pass and one shuffle: each event is assigned to its own period to detect
    behaviour, and to every period it labels to detect retention.
    """
    pair_table = build_period_pair_table(activity.sparkSession, pairs).selectExpr(
        "period AS own", "label_period"
    )
    roles = pair_table.selectExpr(
        "*", "posexplode(array(own, label_period)) AS (is_return, period)"
    )
    return (
        filter_periods(activity, {*pairs, *pairs.values()} - {None})
        .join(broadcast(roles), "period")
        .groupBy("account_id", col("own").alias("period"), "label_period")
        .agg(
            expr("bool_or(is_behaviour AND is_return = 0) AS is_case"),
            expr("IF(label_period IS NULL, NULL, max(is_return)) AS retained"),
        )
        .where("is_case")
        .selectExpr(*KEY, "label_period", "retained", "1 - retained AS churned")
    )
