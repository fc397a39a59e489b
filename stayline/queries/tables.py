"""Table readers and SQL fragments shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from stayline.sources.logs import read_events, read_late_events
from stayline.sources.scratch import new_folder
from stayline.sources.store import Table


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def app_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_events(spark, f"{sf_dir}/app_log.parquet")


def late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_late_events(spark, f"{sf_dir}/late_events.parquet")


def output_table(spark: SparkSession, name: str) -> Table:
    """Return a new table in the session's shared scratch directory."""
    return Table(spark, new_folder(spark, name))


LATEST_FIRST = "event_time DESC NULLS FIRST, seq DESC"


def case_ctes_sql(events_table: str = "app_log", periods_table: str = "app_log") -> str:
    """Build the CTEs for periods, filtered events, profiles and labelled examples."""
    return f"""
periods AS (
    SELECT period, lead(period) OVER (ORDER BY period) AS next_period,
           row_number() OVER (ORDER BY period) AS place
    FROM (SELECT DISTINCT period FROM {periods_table})
), kept AS (
    SELECT * FROM {events_table}
    WHERE account_id IS NOT NULL AND coalesce(event_name, '') NOT IN
        ('push_send', 'xs_user_online', 'ta_app_start', 'new_grade', 'skilled_player')
), behaviour AS (
    SELECT * FROM kept WHERE event_name IS DISTINCT FROM 'ta_app_end'
), profiles AS (
    SELECT * REPLACE (register_time::DATE AS register_time),
           (event_time::DATE - register_time::DATE)::INT AS register_days
    FROM behaviour
    QUALIFY row_number() OVER (PARTITION BY period, account_id ORDER BY {LATEST_FIRST}) = 1
), cases AS (
    SELECT p.*, next_period,
           (EXISTS (FROM kept k WHERE k.period = next_period AND k.account_id = p.account_id))::INT
               AS retained,
           IF(('0x' || md5('1234:' || period || ':' || account_id)[:8])::BIGINT % 100 < 80,
              'train', 'validation') AS side
    FROM profiles p JOIN periods USING (period) WHERE next_period IS NOT NULL
)"""


WITH_CASES = f"WITH {case_ctes_sql()}"


def amount_stats_sql(
    prefix: str, event_name: str, amount_column: str, by: str | None = None
) -> str:
    """Build SQL for the sum, mean, max and min of an event's amount per period and account."""
    return f"""
SELECT period, account_id, {f"{by}," if by else ""}
       coalesce(sum(x), 0) AS {prefix}_sum, avg(x) AS {prefix}_mean,
       max(x) AS {prefix}_max, min(x) AS {prefix}_min
FROM (SELECT *, IF(isnan({amount_column}), NULL, {amount_column}) AS x FROM app_log)
WHERE account_id IS NOT NULL AND event_name = '{event_name}' AND {by or "period"} IS NOT NULL
GROUP BY ALL"""
