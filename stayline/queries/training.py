"""Label and training table queries."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import (
    MODEL_FAMILIES,
    select_features,
    get_features_by_name,
)
from stayline.features.layout import Layout
from stayline.features.spec import Tally, count, statistic
from stayline.features.wide import build_labelled_table
from stayline.operators.cleaning import EventRules
from stayline.operators.joins import lookup_join
from stayline.operators.periods import list_periods, pair_periods
from stayline.operators.summary import column_summary
from stayline.plans.handover import export_table
from stayline.plans.late_events import merge_late_events
from stayline.plans.training import (
    TrainingTable,
    build_cases,
    build_stacked_table,
    build_training_table,
    diff_cases,
)
from stayline.queries.events import MERGED_LOG_SUBQUERY
from stayline.queries.tables import (
    LATEST_FIRST,
    WITH_CASES,
    amount_stats_sql,
    app_log,
    case_ctes_sql,
    late_events,
    output_table,
    table,
)
from stayline.schema import KEY, PROFILE_FIELDS
from stayline.sources.logs import normalize_event_log
from stayline.sources.scratch import new_folder


def retention_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each period's accounts by whether they are retained in the next period."""
    cases = build_labelled_table(app_log(spark, sf_dir), Layout.of([]))
    return cases.withColumnRenamed("label_period", "next_period")


RETENTION_LABEL_SQL = f"""{WITH_CASES}
SELECT period, account_id, next_period, retained, 1 - retained AS churned FROM cases"""


def training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the profile, seven model feature families and label, then read the main columns."""
    training = build_training_table(
        app_log(spark, sf_dir), new_folder(spark, "training")
    )
    return training.cases().select(
        *KEY,
        "register_days",
        "ai_guide_LAST_from",
        "CLICK_in_message_page",
        "VIEW_page_shop",
        "CNT_enter_room",
        "RATE_click_rooms",
        "Duration_max",
        "retained",
        "churned",
    )


TRAINING_TABLE_SQL = f"""{WITH_CASES}, features AS (
    SELECT period, account_id,
           first(guide_from ORDER BY {LATEST_FIRST}) FILTER (event_name = 'ai_guide')
               AS ai_guide_LAST_from,
           (sum((click_page = 'msg_moment')::INT) FILTER (event_name = 'click'))::BIGINT
               AS CLICK_in_message_page,
           nullif(count(*) FILTER (event_name = 'view_shop_page'), 0) AS VIEW_page_shop,
           nullif(count(*) FILTER (event_name = 'enter_room'), 0) AS CNT_enter_room,
           count(rid) FILTER (event_name = 'flow_click')
               / nullif(count(rid) FILTER (event_name = 'flow_exposure'), 0) AS RATE_click_rooms,
           max(duration) FILTER (event_name = 'ta_app_end' AND NOT isnan(duration)) AS Duration_max
    FROM kept GROUP BY 1, 2
)
SELECT period, account_id, register_days, features.* EXCLUDE (period, account_id), retained,
       1 - retained AS churned
FROM cases JOIN features USING (period, account_id)"""


def labelled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build matchmaking and room features with a seven-period horizon for longer-term retention."""
    events = app_log(spark, sf_dir)
    cases, _ = build_cases(
        events, ["gm", "ir"], pair_periods(list_periods(events), steps=7)
    )
    feature_columns = ("channel", "os", "CNT_on_mic", "DURATION_game_match_success_sum")
    return cases.select(*KEY, "label_period", *feature_columns, "retained")


LABELLED_FEATURES_SQL = f"""{WITH_CASES}, features AS (
    SELECT period, account_id, nullif(count(*) FILTER (event_name = 'on_mic'), 0) AS CNT_on_mic,
           sum(CASE WHEN event_name = 'game_match_success' THEN IF(NOT isnan(duration), duration, 0)
                    WHEN event_name = 'game_match' AND game_type IS NOT NULL THEN 0 END)
               AS DURATION_game_match_success_sum
    FROM kept GROUP BY 1, 2
), pairs AS (SELECT period, lead(period, 7) OVER (ORDER BY period) AS label_period FROM periods)
SELECT period, account_id, label_period, channel, os, CNT_on_mic, DURATION_game_match_success_sum,
       (EXISTS (FROM kept k WHERE k.period = label_period AND k.account_id = p.account_id))::INT
           AS retained
FROM profiles p JOIN features USING (period, account_id) JOIN pairs USING (period)
WHERE label_period IS NOT NULL"""


def training_table_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate daily incremental training table loads: a backfill, two new periods and a retry."""
    events = app_log(spark, sf_dir)
    periods = list_periods(events)
    features = select_features([*MODEL_FAMILIES, "cte", "cue"])
    training = TrainingTable(spark, new_folder(spark, "training"), features)
    for complete_periods in (periods[:-2], periods[:-1], periods, periods):
        training.extend(events, complete_periods)
    count_columns = ("CNT_total", "event_CNT_unique", "CNT_enter_room")
    return training.read().select(*KEY, *count_columns, "retained")


TRAINING_TABLE_INCREMENTAL_SQL = f"""{WITH_CASES}, features AS (
    SELECT period, account_id, count(event_name) AS CNT_total,
           count(DISTINCT event_name) AS event_CNT_unique,
           nullif(count(*) FILTER (event_name = 'enter_room'), 0) AS CNT_enter_room
    FROM behaviour GROUP BY ALL
)
SELECT features.*, retained FROM features LEFT JOIN cases USING (period, account_id)"""


def training_table_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a stored training table with late events and return each case's change status."""
    events_table = output_table(spark, "events")
    events_table.write(app_log(spark, sf_dir), rebalance=False)
    features = select_features([*MODEL_FAMILIES, "cte"])
    training = TrainingTable(spark, new_folder(spark, "training"), features)
    training.refresh(events_table)
    previous_cases = training.cases()

    merge_late_events(events_table, late_events(spark, sf_dir))
    rewritten = training.refresh(events_table)
    return diff_cases(
        previous_cases, training.cases(), ["CNT_total", "retained"], rewritten
    )


def _totals_sql(log: str) -> str:
    return f"""(WITH {case_ctes_sql(log, log)}
    SELECT period, account_id, count(b.event_name) AS CNT_total, retained
    FROM cases JOIN behaviour b USING (period, account_id) GROUP BY ALL)"""


TRAINING_TABLE_REFRESH_SQL = f"""
SELECT period, account_id, new.CNT_total, new.retained,
       CASE WHEN old.retained IS NULL THEN 'added' WHEN new.retained IS NULL THEN 'removed'
            WHEN old.CNT_total = new.CNT_total AND old.retained = new.retained THEN 'same'
            ELSE 'changed' END AS status
FROM {_totals_sql("app_log")} old
FULL JOIN {_totals_sql(MERGED_LOG_SUBQUERY)} new USING (period, account_id)"""


def stored_table_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a refreshed training table to plain files and read back the main columns."""
    events_table = output_table(spark, "events")
    events_table.write(app_log(spark, sf_dir), rebalance=False)
    training = TrainingTable(spark, new_folder(spark, "training"), select_features())
    training.refresh(events_table)
    merge_late_events(events_table, late_events(spark, sf_dir))
    training.refresh(events_table)
    return export_table(spark, training.table.path, new_folder(spark, "export")).select(
        *(*KEY, "city", "carrier", "app_version", "register_time"),
        *("finish_ai_guide_LAST_juben_title", "finish_ai_guide_LAST_is_win"),
        *("DURATION_room_max", "retained"),
    )


STORED_TABLE_EXPORT_SQL = f"""WITH {case_ctes_sql(MERGED_LOG_SUBQUERY, MERGED_LOG_SUBQUERY)}, features AS (
    SELECT period, account_id,
           first(juben_title ORDER BY {LATEST_FIRST}) FILTER (event_name = 'finish_ai_guide')
               AS finish_ai_guide_LAST_juben_title,
           first(is_win ORDER BY {LATEST_FIRST}) FILTER (event_name = 'finish_ai_guide')
               AS finish_ai_guide_LAST_is_win,
           max(duration) FILTER (event_name = 'exit_room' AND NOT isnan(duration))
               AS DURATION_room_max
    FROM kept GROUP BY 1, 2
)
SELECT period, account_id, city, carrier, app_version, register_time,
       features.* EXCLUDE (period, account_id), retained
FROM cases JOIN features USING (period, account_id)"""


def legacy_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build stacked rows with the legacy time of day and label to reconcile with past results."""
    events = app_log(spark, sf_dir)
    folder = new_folder(spark, "legacy")
    cases, rates = build_stacked_table(
        events, folder, ["get", "getbe", "vp"], legacy_clock=True
    )
    click_range_sql = (
        "time_range_click" if "time_range_click" in cases.columns else "double(NULL)"
    )
    return lookup_join(cases, rates, ["period"], "account_id").selectExpr(
        *(
            *KEY,
            "block",
            "time_min",
            "time_max",
            f"{click_range_sql} AS time_range_click",
        ),
        *("VIEW_page_shop", "churn", "churn_rate"),
    )


LEGACY_TRAINING_TABLE_SQL = f"""{WITH_CASES}, blocks AS (
    SELECT period, account_id, event_name, hour(event_time) + second(event_time) / 60 AS clock,
           unnest(['get', IF(event_name IS NOT NULL, 'getbe', NULL),
                   IF(event_name = 'view_page' AND page_name IS NOT NULL, 'pages', NULL),
                   IF(event_name = 'view_shop_page', 'shop', NULL),
                   IF(event_name = 'view_skill_page', 'skill', NULL),
                   IF(event_name = 'view_user_homepage' AND myself IS NOT NULL, 'home', NULL),
                   IF(event_name = 'view_user_homepage' AND NOT myself, 'visited', NULL)]) AS block
    FROM behaviour
)
SELECT period, account_id, block, min(clock) FILTER (block = 'get') AS time_min,
       max(clock) FILTER (block = 'get') AS time_max,
       max(clock) FILTER (block = 'getbe' AND b.event_name = 'click')
           - min(clock) FILTER (block = 'getbe' AND b.event_name = 'click') AS time_range_click,
       IF(block = 'shop', count(*), NULL) AS VIEW_page_shop, retained AS churn,
       avg(retained) OVER (PARTITION BY period) AS churn_rate
FROM cases JOIN blocks b USING (period, account_id) WHERE block IS NOT NULL
GROUP BY period, account_id, block, retained"""


def other_log_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build features and labels for a shop log with a different schema and calendar-day periods."""
    log = table(spark, sf_dir, "events")
    events = normalize_event_log(
        log, account="user_id", name="event_type", time="ts", order="event_id"
    )
    features = [
        *get_features_by_name("CNT_total", "event_CNT_unique"),
        count("CNT_click", "click"),
        count("CNT_purchase", "purchase"),
        statistic("purchase_value_sum", Tally("purchase", amount="value"), "sum"),
    ]
    cases = build_labelled_table(events, Layout.of(features), rules=EventRules())
    return cases.withColumnRenamed("account_id", "user_id").drop(
        "label_period", "churned"
    )


OTHER_LOG_TRAINING_TABLE_SQL = """WITH log AS (
    SELECT *, strftime(ts, '%Y%m%d')::BIGINT AS period FROM events WHERE ts IS NOT NULL
), features AS (
    SELECT period, user_id, count(event_type) AS CNT_total,
           count(DISTINCT event_type) AS event_CNT_unique,
           nullif(count(*) FILTER (event_type = 'click'), 0) AS CNT_click,
           nullif(count(*) FILTER (event_type = 'purchase'), 0) AS CNT_purchase,
           sum(IF(NOT isnan(value), value, 0)) FILTER (event_type = 'purchase')
               AS purchase_value_sum
    FROM log WHERE user_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT period, lead(period) OVER (ORDER BY period) AS next_period
    FROM (SELECT DISTINCT period FROM log)
)
SELECT f.*, (EXISTS (FROM log WHERE period = next_period AND user_id = f.user_id))::INT AS retained
FROM features f JOIN pairs USING (period) WHERE next_period IS NOT NULL"""


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a training table's row count and each column's data type and non-null count."""
    cases, layout = build_cases(app_log(spark, sf_dir), ["cue", "cte", "dur"])
    return column_summary(cases.select(*layout.names, "retained"))


TABLE_SUMMARY_SQL = f"""{WITH_CASES}, training AS (
    SELECT {", ".join(PROFILE_FIELDS)}, register_days, 0::BIGINT AS event_CNT_unique,
           0::BIGINT AS CNT_total, Duration_sum, Duration_max, Duration_min, Duration_mean, retained
    FROM cases LEFT JOIN ({amount_stats_sql("Duration", "ta_app_end", "duration")})
    USING (period, account_id)
), counted AS (
    SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n_rows := count(*),
                       n_filled := count(COLUMNS(*))) AS '\\0'
    FROM training
)
SELECT column_name,
       CASE c.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.kind) END
           AS data_type,
       c.n_rows AS n_rows, c.n_filled AS n_filled
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE c)"""
