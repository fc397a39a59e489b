"""Retention, account lifecycle and category drift reports."""

from pyspark.sql import DataFrame, SparkSession

from stayline.queries.tables import LATEST_FIRST, WITH_CASES, app_log
from stayline.reports import drift, lifecycle, retention

_RETENTION_AGGREGATES = "count(*) AS n_cases, sum(retained)::BIGINT AS n_retained, avg(retained) AS retention_rate"

_WITH_VISITS = f"""{WITH_CASES}, visits AS (
    SELECT period, place, account_id, count(*) AS n_events,
           min(place) OVER (PARTITION BY account_id) AS first_place
    FROM kept JOIN periods USING (period) GROUP BY 1, 2, 3
)"""


def retention_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute next-period retention and churn rates for each period."""
    return retention.by_period(app_log(spark, sf_dir))


RETENTION_BY_PERIOD_SQL = f"""{WITH_CASES}
SELECT period, p.next_period, count(retained) AS n_accounts,
       count(*) FILTER (retained = 1) AS n_retained, avg(retained) AS retention_rate,
       1 - avg(retained) AS churn_rate
FROM periods p LEFT JOIN cases USING (period) WHERE p.next_period IS NOT NULL GROUP BY ALL"""


def retention_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention by channel, location, device and app version."""
    return retention.by_segment(app_log(spark, sf_dir))


RETENTION_BY_SEGMENT_SQL = f"""{WITH_CASES}
SELECT dimension, coalesce(field, 'nan') AS value, {_RETENTION_AGGREGATES}
FROM cases UNPIVOT INCLUDE NULLS (field FOR dimension IN
    (channel, province, city, manufacturer, os, app_version, carrier, network_type))
GROUP BY ALL"""


def retention_by_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention by period and account tenure bucket."""
    return retention.by_tenure(app_log(spark, sf_dir))


RETENTION_BY_TENURE_SQL = f"""{WITH_CASES}
SELECT period,
       CASE WHEN register_days >= 30 THEN '30+' WHEN register_days >= 7 THEN '7-29'
            WHEN register_days >= 1 THEN '1-6' WHEN register_days = 0 THEN '0'
            WHEN register_days < 0 THEN 'negative' ELSE 'unknown' END AS tenure, {_RETENTION_AGGREGATES}
FROM cases GROUP BY ALL"""


def retention_by_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare retention when each event is present, absent or the account's last in the period."""
    return retention.by_event(app_log(spark, sf_dir))


RETENTION_BY_EVENT_SQL = f"""{WITH_CASES}, had AS (
    SELECT DISTINCT period, account_id, event_name FROM behaviour WHERE event_name IS NOT NULL
)
SELECT had.event_name, count(*) AS n_with, avg(retained) AS rate_with,
       ((SELECT sum(retained) FROM cases) - sum(retained))
           / nullif((SELECT count(*) FROM cases) - count(*), 0) AS rate_without,
       count(*) FILTER (had.event_name = cases.event_name) AS n_last,
       avg(retained) FILTER (had.event_name = cases.event_name) AS rate_last
FROM had JOIN cases USING (period, account_id) GROUP BY 1"""


def retention_by_guide_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention by guided game outcome or drop-off stage."""
    return retention.by_guide_outcome(app_log(spark, sf_dir))


RETENTION_BY_GUIDE_OUTCOME_SQL = f"""{WITH_CASES}, guides AS (
    SELECT period, account_id,
           first(CASE event_name WHEN 'ai_guide' THEN 'started'
                     WHEN 'quit_ai_guide' THEN concat('quit:', stage)
                     ELSE coalesce(['lost', 'won'][is_win::INT + 1], 'finished')
                 END ORDER BY {LATEST_FIRST}) AS ending
    FROM kept WHERE event_name IN ('ai_guide', 'quit_ai_guide', 'finish_ai_guide') GROUP BY 1, 2
)
SELECT coalesce(ending, 'none') AS outcome, {_RETENTION_AGGREGATES}
FROM cases LEFT JOIN guides USING (period, account_id) GROUP BY ALL"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention over time for cohorts defined by first active period."""
    return lifecycle.compute_cohort_retention(app_log(spark, sf_dir))


COHORT_RETENTION_SQL = f"""{_WITH_VISITS}, cohorts AS (
    SELECT period, place, count(*) AS size FROM visits WHERE place = first_place GROUP BY ALL
)
SELECT c.period AS cohort_period, p.period, (p.place - c.place)::INT AS periods_since,
       size AS cohort_size, count(account_id) AS n_active, count(account_id) / size AS active_share
FROM cohorts c JOIN periods p ON p.place >= c.place
LEFT JOIN visits v ON v.first_place = c.place AND v.place = p.place
GROUP BY 1, 2, 3, 4"""


def account_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active, new, continuing, reactivated and churned accounts per period."""
    return lifecycle.compute_account_flows(app_log(spark, sf_dir))


ACCOUNT_FLOWS_SQL = f"""{_WITH_VISITS}, counts AS (
    SELECT p.period, count(v.place) AS n_active, count(*) FILTER (v.place = v.first_place) AS n_new,
           count(earlier.place) AS n_continuing
    FROM periods p LEFT JOIN visits v ON v.place = p.place
    LEFT JOIN visits earlier ON earlier.account_id = v.account_id AND earlier.place = v.place - 1
    GROUP BY 1
)
SELECT *, n_active - n_new - n_continuing AS n_returning,
       lag(n_active, 1, 0) OVER (ORDER BY period) - n_continuing AS n_lost
FROM counts"""


def activity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's rolling activity, streak and recency without using future periods."""
    return lifecycle.history(app_log(spark, sf_dir))


ACTIVITY_HISTORY_SQL = f"""{_WITH_VISITS}, runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS run FROM visits
)
SELECT v.period, v.account_id, (count(*) FILTER (v.place - e.place < 7))::INT AS active_periods_7,
       (sum(e.n_events) FILTER (v.place - e.place < 7))::BIGINT AS events_7,
       (count(*) FILTER (e.run = v.run))::INT AS streak,
       min(nullif(v.place - e.place, 0))::INT AS periods_since_previous
FROM runs v JOIN runs e ON e.account_id = v.account_id AND e.place <= v.place GROUP BY 1, 2"""


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare category distributions in the latest and earlier periods as a pre-scoring check."""
    return drift.compute_category_drift(app_log(spark, sf_dir))


CATEGORY_DRIFT_SQL = f"""{WITH_CASES}, counts AS (
    SELECT attribute, value, count(next_period) AS n_old, count(*) - count(next_period) AS n_new
    FROM (UNPIVOT kept ON event_name, app_version, channel, click_page, tab, room_type, refer,
                          game_type, msg_type
          INTO NAME attribute VALUE value)
    JOIN periods USING (period) GROUP BY 1, 2
)
SELECT *, n_old / nullif(sum(n_old) OVER (PARTITION BY attribute), 0) AS share_old,
       n_new / nullif(sum(n_new) OVER (PARTITION BY attribute), 0) AS share_new,
       CASE WHEN n_old = 0 THEN 'new' WHEN n_new = 0 THEN 'gone' ELSE 'known' END AS status
FROM counts"""
