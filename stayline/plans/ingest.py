"""Batch ingestion of events into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from stayline.operators.cleaning import APP_RULES, EventRules, filter_behaviour_events
from stayline.schema import KEY
from stayline.sources.csv_export import Export
from stayline.sources.scratch import cached
from stayline.sources.store import Table


def ingest_export(export: Export, folder: str) -> Table:
    """Load an export into the ``events`` and ``quarantine`` tables, and return ``events``.

    A rerun overwrites both. The ``events`` metadata lists all ``periods``, including empty ones.
    """
    spark = export.lines.sparkSession
    events_table = Table(spark, f"{folder}/events")
    if "batch" in events_table.notes:
        raise ValueError(f"{folder} is kept by a streaming job")
    with cached(export.lines):
        Table(spark, f"{folder}/quarantine", by_period=False).write(export.malformed())
        # Skip the rebalance: lines are read file by file, so they are already grouped by period.
        events_table.write(
            export.events(), notes={"periods": export.periods()}, rebalance=False
        )
    return events_table


def store_clean_events(
    events: DataFrame, table: Table, rules: EventRules = APP_RULES
) -> None:
    """Write behaviour events partitioned by period and sorted by account and event time.

    Output is range-partitioned on the sort key, so a high-volume account spans several files.
    """
    sort_cols = [*KEY, asc_nulls_last("event_time"), "seq"]
    sorted_df = (
        filter_behaviour_events(events, rules)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    table.write(sorted_df, rebalance=False)
