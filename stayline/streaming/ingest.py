"""Streaming ingestion of export files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from stayline.functions.sql import text
from stayline.sources.csv_export import Export, PartFile
from stayline.sources.csv_format import PERIOD_FILE
from stayline.sources.files import hadoop_path, literal
from stayline.sources.scratch import cached
from stayline.sources.store import Table
from stayline.streaming.job import StreamJob, append_once, compact

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_export(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``file_name`` and ``path`` of each new period file or part file.

    Files must appear atomically, for example by being renamed into place. The stream carries only
    their names and paths, so that each batch can read their contents in parallel splits.
    """
    fs, folder_path = hadoop_path(spark, folder)
    root = text(fs.makeQualified(folder_path).toString().rstrip("/") + "/")
    file_pattern = rf"({PERIOD_FILE})(/[^/]+)?\z"
    file_name_expr = (
        f"regexp_extract(substr(path, length({root}) + 1), {text(file_pattern)})"
    )
    return (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips a file that is a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .load(literal(folder))
        .selectExpr(f"{file_name_expr} AS file_name", "path")
        .where("file_name != ''")
    )


class ExportIngest(StreamJob):
    """Appends the files from ``watch_export`` to the ``events`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{folder}/events")
        self.quarantine = Table(spark, f"{folder}/quarantine", by_period=False)
        if self.events.version and "batch" not in self.events.notes:
            raise ValueError(
                f"{folder} was loaded at once; watching would add its files again"
            )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch contains at most `files_per_batch` file names.
        export = Export.from_parts(
            self.spark, [PartFile(*row) for row in batch.collect()]
        )
        periods = sorted({*self.events.notes.get("periods", []), *export.periods()})
        with cached(export.lines):
            append_once(self.quarantine, export.malformed(), batch_id)
            append_once(
                self.events, export.events(), batch_id, rebalance=False, periods=periods
            )
        compact(self.quarantine)

    def read(self) -> DataFrame:
        if not self.events.version:
            return Export.from_parts(self.spark, []).events()
        return self.events.read()

    def overview(self) -> DataFrame:
        """Return per-period statistics of ingested events for reconciliation with the source."""
        return (
            self.read()
            .groupBy("period")
            .agg(
                count("*").alias("n_events"),
                count_distinct("account_id").alias("n_accounts"),
                count_distinct("rid").alias("n_rooms"),
                F.max("duration").alias("max_duration"),
                F.max("mic_duration").alias("max_mic_duration"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )
