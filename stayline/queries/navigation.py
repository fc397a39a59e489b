"""Navigation feature queries: clicks (family ``cb``) and page views (family ``vp``)."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import APP_AREAS, get_features_by_name
from stayline.features.long import build_dense_rows, build_sparse_rows
from stayline.features.wide import build_feature_block
from stayline.queries.tables import WITH_CASES, app_log
from stayline.schema import KEY


def button_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicks per period, account and button.

    Counts are zero-filled across the accounts and buttons with at least one click in the period.
    """
    features = get_features_by_name("CLICK_BUTTON_{}", event="click")
    return build_dense_rows(app_log(spark, sf_dir), features).select(
        *KEY, "feature", "value"
    )


BUTTON_CLICKS_SQL = f"""{WITH_CASES}, clicks AS (
    SELECT period, account_id, 'CLICK_BUTTON_' || click_page AS feature, count(*) AS n
    FROM kept WHERE event_name = 'click' AND click_page IS NOT NULL GROUP BY ALL
)
SELECT period, account_id, feature, coalesce(n, 0) AS value
FROM (SELECT DISTINCT period, account_id FROM clicks)
JOIN (SELECT DISTINCT period, feature FROM clicks) USING (period)
LEFT JOIN clicks USING (period, account_id, feature)"""


def page_click_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up clicks into the four app areas per period and account."""
    features = get_features_by_name(*(f"CLICK_in_{area}" for area in APP_AREAS))
    return build_feature_block(app_log(spark, sf_dir), features)


PAGE_CLICK_ROLLUP_SQL = f"""{WITH_CASES}
SELECT period, account_id,
       count(*) FILTER (click_page IN
           ('guess', 'juben', 'party', 'under', 'wolf', 'wolf12', 'wolf6')) AS CLICK_in_game_page,
       count(*) FILTER (click_page IN ('daily_bonus', 'visitor')) AS CLICK_in_mine_page,
       count(*) FILTER (click_page = 'msg_moment') AS CLICK_in_message_page,
       count(*) FILTER (click_page SIMILAR TO 'main_tab_(home|live|msg|profile)')
           AS CLICK_in_navigate_bar
FROM kept WHERE event_name = 'click' AND click_page IS NOT NULL GROUP BY ALL"""


def party_page_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rooms page clicks by tab, by button and in total, for accounts that clicked a tab."""
    features = get_features_by_name(
        "CLICK_TAB_{}", "CLICK_BUTTON_{}", "CLICK_in_rooms_page", event="party_page"
    )
    return build_dense_rows(app_log(spark, sf_dir), features).select(
        *KEY, "feature", "value"
    )


PARTY_PAGE_CLICKS_SQL = f"""{WITH_CASES}, page AS (FROM kept WHERE event_name = 'party_page'),
hits AS (
    FROM (SELECT period, account_id,
                 unnest(['CLICK_TAB_' || click_tab, 'CLICK_BUTTON_' || click_button]) AS feature
          FROM page)
    WHERE feature IS NOT NULL
), clicks AS (
    SELECT period, account_id, feature, count(*) AS n FROM hits GROUP BY ALL
    UNION ALL SELECT period, account_id, 'CLICK_in_rooms_page', count(*) FROM hits GROUP BY ALL
)
SELECT period, account_id, feature, coalesce(n, 0) AS value
FROM (SELECT DISTINCT period, account_id FROM page WHERE click_tab IS NOT NULL)
JOIN (SELECT DISTINCT period, feature FROM clicks) USING (period)
LEFT JOIN clicks USING (period, account_id, feature)"""


def page_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views of named pages, the shop and the skill page per period and account."""
    features = get_features_by_name("VIEW_page_{}", "VIEW_page_shop", "VIEW_page_skill")
    return build_sparse_rows(app_log(spark, sf_dir), features).drop("category")


PAGE_VIEW_COUNTS_SQL = f"""{WITH_CASES}
SELECT period, account_id, event_name,
       'VIEW_page_' || CASE event_name WHEN 'view_page' THEN page_name
           WHEN 'view_shop_page' THEN 'shop' WHEN 'view_skill_page' THEN 'skill' END AS feature,
       count(*) AS value
FROM kept WHERE feature IS NOT NULL GROUP BY ALL"""


def homepage_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each account's views of its own and others' home pages, and distinct others viewed."""
    features = get_features_by_name(
        "VIEW_page_my_home", "VIEW_page_others_home", "VIEW_page_others_home_nunique"
    )
    return build_feature_block(app_log(spark, sf_dir), features)


HOMEPAGE_VIEWS_SQL = f"""{WITH_CASES}
SELECT period, account_id, nullif(count(*) FILTER (myself), 0) AS VIEW_page_my_home,
       nullif(count(*) FILTER (NOT myself), 0) AS VIEW_page_others_home,
       IF(bool_and(myself), NULL, count(DISTINCT target_uid) FILTER (NOT myself))
           AS VIEW_page_others_home_nunique
FROM kept WHERE event_name = 'view_user_homepage' AND myself IS NOT NULL GROUP BY 1, 2"""
