"""Room feed queries: the vcr feature family and its rollup by tab."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import get_features_by_name, alias_features
from stayline.features.long import (
    build_category_rows,
    build_dense_rows,
    flag_categories,
)
from stayline.features.wide import build_feature_block
from stayline.queries.tables import app_log
from stayline.reports.feed import tab_report
from stayline.schema import KEY

_WITH_FEED = """WITH feed AS (
    SELECT period, account_id, tab, rid, event_name = 'flow_click' AS clicked FROM app_log
    WHERE account_id IS NOT NULL AND event_name IN ('flow_exposure', 'flow_click')
), by_tab AS (
    SELECT period, account_id, tab,
           count(*) FILTER (NOT clicked) AS view_events,
           count(rid) FILTER (NOT clicked) AS view_rooms,
           count(DISTINCT rid) FILTER (NOT clicked) AS view_unique_rooms,
           count(*) FILTER (clicked) AS click_events,
           count(rid) FILTER (clicked) AS click_rooms,
           count(DISTINCT rid) FILTER (clicked) AS click_unique_rooms
    FROM feed WHERE tab IS NOT NULL GROUP BY ALL
)"""


def room_flow_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute room impressions, clicks and click-through rate per account and period."""
    features = get_features_by_name(
        "VIEW_rooms_roomCnt",
        "VIEW_rooms_uniqueRoomCnt",
        "CLICK_rooms_roomCnt",
        "CLICK_rooms_uniqueRoomCnt",
        "RATE_click_rooms",
    )
    return build_feature_block(app_log(spark, sf_dir), features)


ROOM_FLOW_TOTALS_SQL = f"""{_WITH_FEED}
SELECT period, account_id, count(rid) FILTER (NOT clicked) AS VIEW_rooms_roomCnt,
       count(DISTINCT rid) FILTER (NOT clicked) AS VIEW_rooms_uniqueRoomCnt,
       count(rid) FILTER (clicked) AS CLICK_rooms_roomCnt,
       count(DISTINCT rid) FILTER (clicked) AS CLICK_rooms_uniqueRoomCnt,
       CLICK_rooms_roomCnt / nullif(VIEW_rooms_roomCnt, 0) AS RATE_click_rooms
FROM feed GROUP BY 1, 2"""


def room_flow_by_tab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count impressions, clicks and distinct rooms per account, period and feed tab."""
    columns = alias_features(
        view_events="VIEW_rooms_TAB_{}",
        view_rooms="VIEW_rooms_TAB_{}_roomCnt",
        view_unique_rooms="VIEW_rooms_TAB_{}_uniqueRoomCnt",
        click_events="CLICK_rooms_TAB_{}",
        click_rooms="CLICK_rooms_TAB_{}_roomCnt",
        click_unique_rooms="CLICK_rooms_TAB_{}_uniqueRoomCnt",
    )
    return build_category_rows(app_log(spark, sf_dir), columns)


ROOM_FLOW_BY_TAB_SQL = f"{_WITH_FEED} SELECT * FROM by_tab"


def room_scroll_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each feed user scrolled each tab that had impressions in the period."""
    flags_df = build_dense_rows(
        app_log(spark, sf_dir), get_features_by_name("is_slide_TAB_{}")
    )
    return flags_df.selectExpr(*KEY, "category AS tab", "int(value) AS is_slide")


ROOM_SCROLL_FLAGS_SQL = f"""{_WITH_FEED}
SELECT period, account_id, tab, (coalesce(view_unique_rooms, 0) > 5)::INT AS is_slide
FROM (SELECT DISTINCT period, account_id FROM feed)
JOIN (SELECT DISTINCT period, tab FROM by_tab WHERE view_events > 0) USING (period)
LEFT JOIN by_tab USING (period, account_id, tab)"""


def room_click_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-account click-through rate for each tab clicked by any account in the period."""
    columns = alias_features(
        clicks="CLICK_rooms_TAB_{}", click_rate="RATE_click_rooms_TAB_{}"
    )
    rates_df = build_category_rows(app_log(spark, sf_dir), columns)
    flagged_df = flag_categories(rates_df, "tab", "clicks > 0", "is_clicked")
    return flagged_df.where("is_clicked").select(*KEY, "tab", "click_rate")


ROOM_CLICK_RATE_SQL = f"""{_WITH_FEED}
SELECT period, account_id, tab, click_rooms / nullif(view_rooms, 0) AS click_rate FROM by_tab
QUALIFY sum(click_events) OVER (PARTITION BY period, tab) > 0"""


def feed_tab_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report reach, scrolling, room impressions and click-through rate per feed tab and period."""
    return tab_report(app_log(spark, sf_dir))


FEED_TAB_REPORT_SQL = f"""{_WITH_FEED}
SELECT period, tab, count(DISTINCT account_id) FILTER (NOT clicked) AS n_viewers,
       count(DISTINCT account_id) FILTER (clicked) AS n_clickers,
       count(DISTINCT account_id) FILTER (view_unique_rooms > 5) AS n_scrollers,
       count(rid) FILTER (NOT clicked) AS n_exposures, count(rid) FILTER (clicked) AS n_clicks,
       count(DISTINCT rid) FILTER (NOT clicked) AS n_rooms,
       n_clicks / nullif(n_exposures, 0) AS click_rate
FROM feed JOIN by_tab USING (period, account_id, tab) GROUP BY 1, 2"""
