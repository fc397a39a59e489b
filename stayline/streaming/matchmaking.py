"""Streaming matchmaking metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from stayline.functions.scalars import nan_to_null
from stayline.operators.cleaning import filter_activity_events
from stayline.streaming.job import KeyedTable, StreamJob


class HourlyMatchmaking(StreamJob):
    """Aggregates attempts, successes and wait time by event hour (device clock) and game type."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/hourly", ["hour_start", "game_type"])

    def changes(self, stream: DataFrame) -> DataFrame:
        is_success = "event_name = 'game_match_success'"
        return (
            filter_activity_events(stream)
            .where(
                f"(event_name = 'game_match' OR {is_success}) AND game_type IS NOT NULL"
            )
            .groupBy(window("event_time", "1 hour"), "game_type")
            .agg(
                expr(f"count_if(NOT {is_success}) AS n_matches"),
                expr(f"count_if({is_success}) AS n_successes"),
                expr(
                    f"avg({nan_to_null('duration')}) FILTER (WHERE {is_success}) AS mean_wait"
                ),
            )
            .selectExpr(
                "window.start AS hour_start",
                "game_type",
                "n_matches",
                "n_successes",
                "try_divide(n_successes, n_matches) AS success_rate",
                "mean_wait",
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()
