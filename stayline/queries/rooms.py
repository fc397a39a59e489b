"""In-room activity feature queries (family ``ir``)."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import FAMILIES, get_features_by_name, alias_features
from stayline.features.long import build_category_rows, build_sparse_rows
from stayline.features.wide import build_feature_block
from stayline.queries.tables import amount_stats_sql, app_log
from stayline.schema import KEY

_DWELL_COLUMNS = [f"DURATION_room_{stat}" for stat in ("sum", "mean", "max", "min")]


def _build_event_features(event_name: str, events: DataFrame) -> DataFrame:
    features = [feature for feature in FAMILIES["ir"] if feature.event == event_name]
    return build_sparse_rows(events, features).select(*KEY, "feature", "value")


def _features_sql(
    event_name: str, name_exprs: list[str], distinct_columns: dict[str, str]
) -> str:
    """Build long-format SQL for an event's count and distinct-count features.

    ``name_exprs`` holds SQL expressions that name the count features. ``distinct_columns`` maps
    each distinct-count feature name to its source column.
    """
    agg_exprs = {name: "count(*)" for name in name_exprs}
    agg_exprs |= {
        f"'{name}'": f"count(DISTINCT {column})"
        for name, column in distinct_columns.items()
    }
    return "\nUNION ALL".join(
        f"""
SELECT period, account_id, {name} AS feature, {agg_expr} AS value FROM app_log
WHERE account_id IS NOT NULL AND event_name = '{event_name}' AND feature IS NOT NULL GROUP BY ALL"""
        for name, agg_expr in agg_exprs.items()
    )


def room_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count room entries per period and account: in total, by room type and by referrer."""
    return _build_event_features("enter_room", app_log(spark, sf_dir))


ROOM_ENTRIES_SQL = _features_sql(
    "enter_room",
    [
        "'CNT_enter_room'",
        "'enter_room_TYPE_' || room_type",
        "'enter_room_REFER_' || refer",
    ],
    {"enter_room_uniqueType": "room_type", "enter_room_uniqueRefer": "refer"},
)


def room_dwell(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate room dwell time per period and account."""
    return build_feature_block(
        app_log(spark, sf_dir), get_features_by_name(*_DWELL_COLUMNS)
    )


ROOM_DWELL_SQL = amount_stats_sql("DURATION_room", "exit_room", "duration")


def room_dwell_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate room dwell time per period, account and room type."""
    columns = alias_features(**{name: name + "_TYPE_{}" for name in _DWELL_COLUMNS})
    return build_category_rows(app_log(spark, sf_dir), columns)


ROOM_DWELL_BY_TYPE_SQL = amount_stats_sql(
    "DURATION_room", "exit_room", "duration", by="room_type"
)


def room_creation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rooms created per period and account, in total and by room type."""
    return _build_event_features("create_room", app_log(spark, sf_dir))


ROOM_CREATION_SQL = _features_sql(
    "create_room",
    ["'CNT_create_room'", "'create_room_TYPE_' || room_type"],
    {"create_room_uniqueType": "room_type"},
)


def room_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count in-room profile and search clicks per period and account."""
    features = get_features_by_name("CNT_room_click_profile", "CNT_room_search_click")
    return build_feature_block(app_log(spark, sf_dir), features)


ROOM_INTERACTIONS_SQL = """
SELECT period, account_id,
       nullif(count(*) FILTER (event_name = 'room_click'), 0) AS CNT_room_click_profile,
       nullif(count(*) FILTER (event_name = 'room_search_click'), 0) AS CNT_room_search_click
FROM app_log WHERE account_id IS NOT NULL AND event_name IN ('room_click', 'room_search_click')
GROUP BY ALL"""


def room_invites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invitations sent per period and account: in total, by room type and by game type."""
    return _build_event_features("room_invite", app_log(spark, sf_dir))


ROOM_INVITES_SQL = _features_sql(
    "room_invite",
    [
        "'CNT_room_click_invite'",
        "'room_invite_ROOMTYPE_' || room_type",
        "'room_invite_GAMETYPE_' || game_type",
    ],
    {},
)


def room_chat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count public chat messages per period and account, in total and by message type."""
    return _build_event_features("room_public_chat", app_log(spark, sf_dir))


ROOM_CHAT_SQL = _features_sql(
    "room_public_chat", ["'CNT_room_chat'", "'room_chat_TYPE' || msg_type"], {}
)


def mic_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count microphone uses per period and account: in total, by room type and by game type."""
    return _build_event_features("on_mic", app_log(spark, sf_dir))


MIC_USAGE_SQL = _features_sql(
    "on_mic",
    [
        "'CNT_on_mic'",
        "'on_mic_ROOMTYPE_' || room_type",
        "'on_mic_GAMETYPE_' || game_type",
    ],
    {},
)


def mic_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate microphone time per period and account."""
    features = get_features_by_name(
        *(f"DURATION_on_mic_{stat}" for stat in ("max", "min", "sum", "mean"))
    )
    return build_feature_block(app_log(spark, sf_dir), features)


MIC_DURATION_SQL = f"""
SELECT period, account_id, DURATION_on_mic_max, DURATION_on_mic_min, DURATION_on_mic_sum,
       DURATION_on_mic_mean
FROM ({amount_stats_sql("DURATION_on_mic", "room_off_mic", "mic_duration")})"""
