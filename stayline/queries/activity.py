"""Standalone queries for the activity feature families: cue, cte, cee, get, getbe, dur and ai."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import FAMILIES, LEGACY_FAMILIES, get_features_by_name
from stayline.features.long import build_category_rows, build_sparse_rows
from stayline.features.spec import Feature
from stayline.features.wide import build_feature_block
from stayline.queries.tables import LATEST_FIRST, WITH_CASES, amount_stats_sql, app_log
from stayline.schema import KEY


def event_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events and distinct event names per account and period."""
    return build_feature_block(
        app_log(spark, sf_dir), FAMILIES["cte"] + FAMILIES["cue"]
    )


EVENT_TOTALS_SQL = f"""{WITH_CASES}
SELECT period, account_id, count(event_name) AS CNT_total,
       count(DISTINCT event_name) AS event_CNT_unique
FROM behaviour GROUP BY ALL"""


def event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events per account, period and event name, omitting zero counts."""
    return build_sparse_rows(app_log(spark, sf_dir), FAMILIES["cee"]).select(
        *KEY, "feature", "value"
    )


EVENT_COUNTS_SQL = f"""{WITH_CASES}
SELECT period, account_id, 'CNT_' || event_name AS feature, count(*) AS value
FROM behaviour WHERE event_name IS NOT NULL GROUP BY ALL"""


def _features_with_legacy_clock(family_code: str) -> list[Feature]:
    legacy_features = [
        replace(f, name=f.name.replace("time", "literal"))
        for f in LEGACY_FAMILIES[family_code]
    ]
    return FAMILIES[family_code] + legacy_features


_TIME_OF_DAY_AGGREGATES_SQL = """
       min(hour(event_time) + minute(event_time) / 60) AS time_min,
       max(hour(event_time) + minute(event_time) / 60) AS time_max,
       time_max - time_min AS time_range,
       min(hour(event_time) + second(event_time) / 60) AS literal_min,
       max(hour(event_time) + second(event_time) / 60) AS literal_max,
       literal_max - literal_min AS literal_range"""


def active_time_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the min and max time of day per account and period, by current and legacy formulas."""
    return build_feature_block(
        app_log(spark, sf_dir), _features_with_legacy_clock("get")
    )


ACTIVE_TIME_SPAN_SQL = f"""{WITH_CASES}
SELECT period, account_id, {_TIME_OF_DAY_AGGREGATES_SQL} FROM behaviour GROUP BY 1, 2"""


def active_time_by_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``active_time_span`` metrics per account, period and event name."""
    columns = {
        f.name.removesuffix("_{}"): f for f in _features_with_legacy_clock("getbe")
    }
    return build_category_rows(app_log(spark, sf_dir), columns)


ACTIVE_TIME_BY_EVENT_SQL = f"""{WITH_CASES}
SELECT period, account_id, event_name, {_TIME_OF_DAY_AGGREGATES_SQL}
FROM behaviour WHERE event_name IS NOT NULL GROUP BY 1, 2, 3"""


def app_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate time spent in the app per account and period, from app-close events."""
    features = get_features_by_name(
        "Duration_sum", "Duration_max", "Duration_min", "Duration_mean"
    )
    return build_feature_block(app_log(spark, sf_dir), features)


APP_DURATION_SQL = f"""
SELECT period, account_id, Duration_sum, Duration_max, Duration_min, Duration_mean
FROM ({amount_stats_sql("Duration", "ta_app_end", "duration")})"""


def guide_last_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest guided-game start, quit and finish attributes per account and period."""
    return build_feature_block(app_log(spark, sf_dir), FAMILIES["ai"])


GUIDE_LAST_ATTRIBUTES_SQL = f"""{WITH_CASES}, lasts AS (
    FROM kept WHERE event_name IN ('ai_guide', 'quit_ai_guide', 'finish_ai_guide')
    QUALIFY row_number() OVER (
        PARTITION BY period, account_id, event_name ORDER BY {LATEST_FIRST}) = 1
)
SELECT period, account_id,
       max(guide_from) FILTER (event_name = 'ai_guide') AS ai_guide_LAST_from,
       max(stage) FILTER (event_name = 'quit_ai_guide') AS quit_ai_guide_LAST_stage,
       max(juben_title) FILTER (event_name = 'quit_ai_guide') AS quit_ai_guide_LAST_juben_title,
       max(juben_title) FILTER (event_name = 'finish_ai_guide') AS finish_ai_guide_LAST_juben_title,
       max(is_win) FILTER (event_name = 'finish_ai_guide') AS finish_ai_guide_LAST_is_win
FROM lasts GROUP BY ALL"""
