"""Queries across feature families: vocabularies, column names and feature table layouts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.features import wide
from stayline.features.families import FAMILIES, select_features, get_features_by_name
from stayline.features.layout import Layout
from stayline.features.stacked import stack_feature_blocks
from stayline.features.vocabulary import (
    vocabulary_from_values,
    assign_column_names,
    vocabulary_from_events,
)
from stayline.operators.ordering import with_row_number
from stayline.queries.tables import WITH_CASES, app_log
from stayline.schema import KEY
from stayline.sources.scratch import new_folder
from stayline.sources.store import write_report

FIXED_VOCABULARY = {
    "click_page": ("wolf", "visitor"),
    "room_type": ("party", "arena"),
    "game_type": ("wolf6", "juben"),
}


def feature_table(
    spark: SparkSession, sf_dir: str, families: Iterable[str] = tuple(FAMILIES)
) -> DataFrame:
    """Build the wide feature table for the given families (all by default).

    The result has one row per period and account, and a column per observed category.
    """
    events = app_log(spark, sf_dir)
    return wide.build_feature_table(
        events, Layout.discover(events, select_features(families, profile=False))
    )


def feature_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the category values to pivot on, for later use with ``Layout.of``."""
    vocabulary = vocabulary_from_events(app_log(spark, sf_dir), select_features())
    indexed_df = with_row_number(
        vocabulary, ["value"], "position", ["event_name", "attribute"]
    )
    indexed_df = indexed_df.withColumn("position", col("position").cast("int"))
    return write_report(indexed_df, new_folder(spark, "vocabulary"))


FEATURE_VOCABULARY_SQL = """
SELECT event_name, attribute, value, count(*) AS n_events, min(period) AS first_period,
       (row_number() OVER (PARTITION BY event_name, attribute ORDER BY value))::INT AS position
FROM (UNPIVOT app_log
      ON click_page, click_tab, click_button, page_name, tab, room_type, refer, game_type, msg_type
      INTO NAME attribute VALUE value)
WHERE account_id IS NOT NULL AND event_name || '/' || attribute IN (
    'click/click_page', 'party_page/click_tab', 'party_page/click_button', 'view_page/page_name',
    'flow_exposure/tab', 'flow_click/tab', 'enter_room/room_type', 'enter_room/refer',
    'exit_room/room_type', 'create_room/room_type', 'room_invite/room_type',
    'room_invite/game_type', 'on_mic/room_type', 'on_mic/game_type', 'room_public_chat/msg_type',
    'game_match/game_type', 'game_match_success/game_type')
GROUP BY 1, 2, 3"""


def feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign column names to the log's click and page view features, resolving collisions."""
    features = select_features(["cb", "vp"])
    names_df = assign_column_names(
        vocabulary_from_events(app_log(spark, sf_dir), features), features
    )
    return names_df.select("attribute", "value", "base_name", "column_name")


def fixed_vocabulary_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build wide features from a fixed vocabulary, so the schema does not depend on the data."""
    features = [
        *get_features_by_name("CLICK_BUTTON_{}", event="click"),
        *get_features_by_name(
            "CNT_enter_room", "enter_room_TYPE_{}", "RATE_game_match_success_TYPE_{}"
        ),
    ]
    layout = Layout.of(
        features, vocabulary_from_values(spark, features, FIXED_VOCABULARY)
    )
    ordered_columns = [
        f.name.format(v) for f in features for v in FIXED_VOCABULARY.get(f.by, [""])
    ]
    return wide.build_feature_table(app_log(spark, sf_dir), layout).select(
        *KEY, *ordered_columns
    )


FIXED_VOCABULARY_FEATURES_SQL = f"""{WITH_CASES}, marked AS (
    SELECT period, account_id, IF(event_name = 'click', click_page, NULL) AS target,
           event_name = 'enter_room' AS entered, room_type,
           IF(event_name = 'game_match', game_type, NULL) AS tried,
           IF(event_name = 'game_match_success', game_type, NULL) AS matched
    FROM behaviour
)
SELECT period, account_id,
       sum((target = 'wolf')::INT)::BIGINT AS CLICK_BUTTON_wolf,
       sum((target = 'visitor')::INT)::BIGINT AS CLICK_BUTTON_visitor,
       nullif(count(*) FILTER (entered), 0) AS CNT_enter_room,
       nullif(count(*) FILTER (entered AND room_type = 'party'), 0) AS enter_room_TYPE_party,
       nullif(count(*) FILTER (entered AND room_type = 'arena'), 0) AS enter_room_TYPE_arena,
       count(*) FILTER (matched = 'wolf6') / nullif(count(*) FILTER (tried = 'wolf6'), 0)
           AS RATE_game_match_success_TYPE_wolf6,
       count(*) FILTER (matched = 'juben') / nullif(count(*) FILTER (tried = 'juben'), 0)
           AS RATE_game_match_success_TYPE_juben
FROM marked GROUP BY ALL"""


def stacked_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stack four feature blocks as sparse rows for consumers of the legacy stacked layout."""
    blocks = {
        "cue": FAMILIES["cue"],
        "cte": FAMILIES["cte"],
        "shop": get_features_by_name("VIEW_page_shop"),
        "enter": get_features_by_name("CNT_enter_room"),
    }
    return stack_feature_blocks(app_log(spark, sf_dir), blocks)


STACKED_BLOCKS_SQL = f"""{WITH_CASES}
SELECT period, account_id, 'cue' AS block, count(DISTINCT event_name) AS event_CNT_unique
FROM behaviour GROUP BY ALL
UNION ALL BY NAME
SELECT period, account_id, 'cte' AS block, count(event_name) AS CNT_total
FROM behaviour GROUP BY ALL
UNION ALL BY NAME
SELECT period, account_id, 'shop' AS block, count(*) AS VIEW_page_shop
FROM behaviour WHERE event_name = 'view_shop_page' GROUP BY ALL
UNION ALL BY NAME
SELECT period, account_id, 'enter' AS block, count(*) AS CNT_enter_room
FROM behaviour WHERE event_name = 'enter_room' GROUP BY ALL"""
