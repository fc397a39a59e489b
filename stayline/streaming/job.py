"""What the streaming jobs share: a folder, a checkpoint and sinks that survive a repeated batch.

Device clocks can be years off and no event counts as too late, so no job uses a watermark.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from stayline.sources import files
from stayline.sources.store import Table

# Number of folders in a period that triggers compaction of its recent folders.
MAX_FOLDERS = 16


def _select_folders_to_skip(table: Table, folders: Sequence[str]) -> Sequence[str]:
    """Return the oldest folders to exclude from compaction.

    Each must be larger than all later folders combined, and fewer than half are excluded.
    """
    sizes = [files.size(table.spark, f"{table.path}/{folder}") for folder in folders]
    n_skipped = 0
    while n_skipped < len(folders) // 2 - 1 and sizes[n_skipped] > sum(
        sizes[n_skipped + 1 :]
    ):
        n_skipped += 1
    return folders[:n_skipped]


def compact(
    table: Table,
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    rebalance: bool = True,
) -> None:
    """Compact periods with at least ``MAX_FOLDERS`` folders, applying ``merge`` to their rows.

    To limit write amplification, a large old folder is skipped until as much data has been appended
    after it. ``merge`` must therefore be correct for any subset of a period's rows.
    """
    fragmented = {
        period: folders
        for period, folders in table.folders.items()
        if len(folders) >= MAX_FOLDERS
    }
    if fragmented:
        skipped = {
            folder
            for folders in fragmented.values()
            for folder in _select_folders_to_skip(table, folders)
        }
        recent_df = table.read(fragmented, leaving=skipped)
        table.write(merge(recent_df), fragmented, rebalance=rebalance, leaving=skipped)


def append_once(
    table: Table, rows: DataFrame, batch_id: int, rebalance: bool = True, **notes
) -> None:
    """Append a batch idempotently, skipping it if it was committed before a restart."""
    if batch_id > table.notes.get("batch", -1):
        table.append(rows, notes | {"batch": batch_id}, rebalance)


class KeyedTable:
    """A merge-on-read table: upserts append only changed rows; reads return the latest per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = Table(spark, path, by_period="period" in keys)
        self.keys = keys

    def upsert(self, rows: DataFrame) -> None:
        self.table.append(rows.withColumn("_written", lit(self.table.version)))
        compact(self.table, self._newest)

    def read(self) -> DataFrame:
        return self._newest(self.table.read()).drop("_written")

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_written"))
        )
        return rows.withColumn("_age", row_num).where("_age = 1").drop("_age")


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in one folder. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` takes Spark trigger options, e.g. ``availableNow=True``."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Spark may replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed batch."""
