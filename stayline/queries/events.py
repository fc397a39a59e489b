"""Event log preprocessing queries."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import PROFILE
from stayline.features.spec import Last
from stayline.features.wide import build_feature_block
from stayline.operators import labels
from stayline.operators.periods import count_period_pair_rows
from stayline.plans.ingest import store_clean_events
from stayline.plans.late_events import merge_late_events, with_delivery
from stayline.queries.tables import WITH_CASES, app_log, late_events, output_table
from stayline.schema import KEY, PROFILE_FIELDS


def clean_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop system events, add a date column and store the log for feature engineering."""
    events_table = output_table(spark, "clean-events")
    store_clean_events(app_log(spark, sf_dir), events_table)
    return events_table.read()


CLEAN_EVENTS_SQL = """
SELECT *, event_time::DATE AS date FROM app_log
WHERE coalesce(event_name, '') NOT IN
    ('push_send', 'xs_user_online', 'ta_app_start', 'ta_app_end', 'new_grade', 'skilled_player')"""


def active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active accounts in each period, which are used to derive labels."""
    return labels.get_active_accounts(app_log(spark, sf_dir))


ACTIVE_ACCOUNTS_SQL = f"{WITH_CASES} SELECT DISTINCT period, account_id FROM kept"


def account_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's location, device, channel and tenure as of its last event per period."""
    return build_feature_block(app_log(spark, sf_dir), PROFILE)


ACCOUNT_PROFILE_SQL = f"""{WITH_CASES}
SELECT period, account_id, {", ".join(PROFILE_FIELDS)}, register_days FROM profiles"""


def latest_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest event per account and period."""
    fields = ("seq", "event_name", "event_time", "rid", "room_type", "game_type")
    return build_feature_block(
        app_log(spark, sf_dir), [Last(field, field) for field in fields]
    )


LATEST_EVENT_SQL = f"""{WITH_CASES}
SELECT period, account_id, seq, event_name, event_time, rid, room_type, game_type FROM profiles"""


def period_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for consecutive periods, to detect gaps and outages that skew labels."""
    return count_period_pair_rows(app_log(spark, sf_dir))


PERIOD_PAIRS_SQL = f"""{WITH_CASES}, sizes AS (SELECT period, count(*) AS n FROM app_log GROUP BY 1)
SELECT p.period, next_period, a.n AS n_rows, b.n AS n_next_rows
FROM periods p JOIN sizes a USING (period) JOIN sizes b ON b.period = next_period"""


def late_events_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected events into the stored log and return the result."""
    events_table = output_table(spark, "events")
    events_table.write(with_delivery(app_log(spark, sf_dir)))
    merge_late_events(events_table, late_events(spark, sf_dir))
    fields = ("event_name", "event_time", "network_type", "duration", "delivery")
    return events_table.read().select("seq", *KEY, *fields)


MERGED_LOG_SUBQUERY = """(
    FROM (FROM app_log UNION ALL BY NAME FROM late_events)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY delivery DESC NULLS LAST) = 1)"""

LATE_EVENTS_MERGE_SQL = f"""
SELECT seq, period, account_id, event_name, event_time, network_type, duration, delivery
FROM {MERGED_LOG_SUBQUERY}"""
