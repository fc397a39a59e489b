"""Parquet event log readers and schema normalization for logs from other apps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, year

from stayline.schema import EVENT_SCHEMA, LATE_EVENT_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LATE_EVENT_SCHEMA).parquet(path)


def calendar_day(time_col: str) -> Column:
    """Convert a timestamp column to a yyyymmdd integer."""
    return (year(time_col).cast("long") * 100 + month(time_col)) * 100 + dayofmonth(
        time_col
    )


def normalize_event_log(
    log: DataFrame,
    account: str,
    name: str,
    time: str,
    order: str,
    period: Column | None = None,
) -> DataFrame:
    """Map any event log to the five columns required by features and labels.

    ``period`` defaults to the calendar day, and events with a null period are dropped. The log's
    other columns are preserved for use in features.
    """
    return log.withColumns(
        {
            "period": calendar_day(time) if period is None else period.cast("long"),
            "account_id": col(account),
            "event_name": col(name),
            "event_time": col(time),
            "seq": col(order),
        }
    ).where("period IS NOT NULL")
