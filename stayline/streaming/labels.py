"""Retention labels computed from a stream whose periods arrive in ascending order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from stayline.operators.cleaning import filter_activity_events
from stayline.operators.labels import attach_labels
from stayline.operators.periods import list_periods, pair_periods
from stayline.schema import KEY, LABEL_COLUMNS, SHUFFLE_KEY
from stayline.sources.store import Table
from stayline.streaming.job import StreamJob, compact


def _aggregate_presence(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SHUFFLE_KEY).agg(bool_or("is_behaviour").alias("is_behaviour"))


class RetentionLabels(StreamJob):
    """Computes a period's labels once the next period is complete, that is, once a third begins.

    Account presence is persisted with each batch, so unlabelled accounts survive a restart. A late
    event for a completed period triggers recomputation of the labels that depend on that period.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.presence = Table(spark, f"{folder}/presence")
        self.labels = Table(spark, f"{folder}/labels")

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select(*KEY, "event_name")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_ids = self._last_batches() | dict.fromkeys(
            list_periods(batch), batch_id
        )
        self.presence.append(
            _aggregate_presence(filter_activity_events(batch)),
            {"periods": sorted(last_batch_ids.items())},
        )
        self._settle(sorted(last_batch_ids)[:-1])
        compact(self.presence, _aggregate_presence)

    def finish(self) -> None:
        """Write the remaining labels at end of stream, treating the last period as complete."""
        self._settle(sorted(self._last_batches()))

    def read(self) -> DataFrame:
        return self.labels.read()

    def _last_batches(self) -> dict[int, int]:
        """Map each period seen so far to the ID of the last batch that contained its events."""
        return dict(self.presence.notes.get("periods", []))

    def _settle(self, complete_periods: list[int]) -> None:
        last_batch_ids = self._last_batches()
        pairs = pair_periods(complete_periods)
        as_of = {
            p: max(last_batch_ids[p], last_batch_ids[label_period])
            for p, label_period in pairs.items()
        }
        committed = dict(self.labels.notes.get("settled", []))
        pending = {
            p: label_period
            for p, label_period in pairs.items()
            if committed.get(p) != as_of[p]
        }
        if not pending and self.labels.version:
            return
        cohort_df = (
            self.presence.read(pending)
            .where("is_behaviour")
            .select(*SHUFFLE_KEY)
            .distinct()
        )
        labelled_df = attach_labels(
            cohort_df, self.presence.read(set(pending.values())), pending
        )
        self.labels.write(
            labelled_df.select(*KEY, *LABEL_COLUMNS),
            pending,
            {"settled": list((committed | as_of).items())},
        )
