"""Versioned Parquet tables with atomic writes that are safe to interrupt and retry.

Overwriting a partition in place loses data if the job fails midway. Instead, each write goes to a
new folder and is committed by a small JSON manifest that lists the table's current folders::

    table/version=000001-3fa9c1d2/period=922/part-*.parquet
    table/version=000002-77b0e4aa/period=922/part-*.parquet
    table/_versions/000002.json

Nothing is deleted; ``Table.superseded`` lists what a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

import json
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.operators.bounded import create_local_dataframe
from stayline.sources import files

# Maximum period partitions a task writes concurrently. Beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 32
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_writing = []
_changed = set()
_bookkeeping = Lock()


@contextmanager
def _write_settings(spark: SparkSession, unsorted: bool) -> Iterator[None]:
    """If ``unsorted``, enable concurrent output file writers to avoid sorting by period.

    A limit already set on the session is preserved. Spark reads the setting during both planning
    and execution, so it is unset only after all of the session's active writes have finished.
    """
    with _bookkeeping:
        if unsorted and not int(spark.conf.get(_OPEN_FILES)):
            spark.conf.set(_OPEN_FILES, MAX_OPEN_FILES)
            _changed.add(spark)
        _writing.append(spark)
    try:
        yield
    finally:
        with _bookkeeping:
            _writing.remove(spark)
            if spark in _changed and spark not in _writing:
                _changed.remove(spark)
                spark.conf.unset(_OPEN_FILES)


class VersionLog:
    """A commit log of numbered JSON manifests. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_versions"
        self._latest = {"version": 0}

    def latest(self) -> dict:
        """Return the current manifest; its ``version`` is 0 if nothing has been committed."""
        version = self._latest["version"] or self._greatest_listed()
        while files.exists(self._spark, self._file(version + 1)):
            version += 1
        if version != self._latest["version"]:
            self._latest = json.loads(
                files.first_line(self._spark, self._file(version))
            )
        return self._latest

    def publish(self, version: int, **manifest) -> None:
        line = json.dumps({"version": version, **manifest})
        files.publish_line(self._spark, self._file(version), line)

    @staticmethod
    def data_folder(version: int) -> str:
        """Return a unique folder name, so a retry cannot collide with an interrupted write."""
        return f"version={version:06d}-{uuid4().hex[:8]}"

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.json"

    def _greatest_listed(self) -> int:
        if not files.exists(self._spark, self._folder):
            return 0
        names = (entry.name for entry in files.list_folder(self._spark, self._folder))
        return max(
            (int(n[:-5]) for n in names if re.fullmatch(r"\d+\.json", n)), default=0
        )


class Table:
    """A versioned Parquet table, partitioned by period unless ``by_period`` is false.

    ``notes`` holds job-defined progress metadata. It is committed atomically with the data, so a
    restarted job can tell exactly what has been processed.
    """

    def __init__(self, spark: SparkSession, path: str, by_period: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.by_period = by_period
        self._versions = VersionLog(spark, self.path)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._record()["version"]

    @property
    def notes(self) -> dict:
        return self._record()["notes"]

    @property
    def folders(self) -> dict[int | None, list[str]]:
        """The data folders of each period. They change whenever the period is written."""
        return dict(self._record()["folders"])

    @property
    def periods(self) -> list[int]:
        """The periods with data, plus any empty periods listed in ``notes["periods"]``."""
        return sorted({*self.folders, *self.notes.get("periods", [])} - {None})

    @property
    def seq_ranges(self) -> dict[str, list[int]]:
        """The min and max ``seq`` of each folder, if the table has that column."""
        return self._record()["seq_ranges"]

    def read(
        self,
        periods: Collection[int | None] | None = None,
        leaving: Collection[str] = (),
    ) -> DataFrame:
        """Read the current snapshot, excluding the folders in ``leaving``.

        Columns added after a period's files were written are read as null.
        """
        manifest = self._record()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            files.literal(f"{self.path}/{folder}")
            for period, folders in manifest["folders"]
            if periods is None or period in periods
            for folder in folders
            if folder not in leaving
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.to(schema)

    def write(
        self,
        rows: DataFrame,
        periods: Collection[int | None] | None = None,
        notes: dict | None = None,
        rebalance: bool = True,
        leaving: Collection[str] = (),
    ) -> None:
        """Overwrite the given periods, or the whole table, with ``rows``.

        A listed period with no new rows is truncated. Pass ``rebalance=False`` if ``rows`` is
        already partitioned for the desired file layout. The folders in ``leaving`` are preserved.
        """
        manifest = self._record()
        version = manifest["version"] + 1
        folders = {}
        for period, period_folders in manifest["folders"]:
            if periods is None or period in periods:
                period_folders = [
                    folder for folder in period_folders if folder in leaving
                ]
            if period_folders:
                folders[period] = period_folders
        retained = {
            folder for period_folders in folders.values() for folder in period_folders
        }
        seq_ranges = {
            name: bounds
            for name, bounds in manifest["seq_ranges"].items()
            if name in retained
        }
        new_folders = dict(
            self._write_files(rows, VersionLog.data_folder(version), rebalance)
        )
        for period, folder in new_folders.items():
            folders[period] = [*folders.get(period, []), folder]
        if self.by_period and new_folders and ("seq", "bigint") in rows.dtypes:
            seq_ranges |= self._measure_seq(new_folders)
        self._versions.publish(
            version,
            schema=rows.schema.toNullable().jsonValue(),
            folders=sorted(folders.items()),
            seq_ranges=seq_ranges,
            notes=manifest["notes"] | (notes or {}),
        )

    def append(
        self, rows: DataFrame, notes: dict | None = None, rebalance: bool = True
    ) -> None:
        self.write(rows, periods=(), notes=notes, rebalance=rebalance)

    def superseded(self) -> list[str]:
        """List unreferenced folders: those overwritten, or orphaned by an interrupted write."""
        manifest = self._record()
        active_folders = {
            folder for _, folders in manifest["folders"] for folder in folders
        }
        return [
            f"{self.path}/{folder}"
            for entry in files.list_folder(self.spark, self.path)
            if (match := re.match(r"version=(\d+)-", entry.name))
            and int(match[1]) <= manifest["version"]
            for _, folder in self._period_folders(entry.name) or [(None, entry.name)]
            if folder not in active_folders
        ]

    def _record(self) -> dict:
        return {"folders": [], "seq_ranges": {}, "notes": {}} | self._versions.latest()

    def _measure_seq(self, folders: dict[int, str]) -> dict[str, list[int]]:
        reader = self.spark.read.schema("seq long, period long").option(
            "basePath", self.path
        )
        seq_df = reader.parquet(
            *(files.literal(f"{self.path}/{name}") for name in folders.values())
        )
        ranges_df = seq_df.dropna().groupBy("period").agg(F.min("seq"), F.max("seq"))
        return {
            folders[period]: [low, high] for period, low, high in ranges_df.collect()
        }

    def _write_files(
        self, rows: DataFrame, folder: str, rebalance: bool
    ) -> list[tuple]:
        partition_cols = ["period"] if self.by_period else []
        if rebalance:
            # Unlike repartition, the rebalance hint splits a skewed period across multiple tasks.
            rows = rows.hint("rebalance", *partition_cols)
        with _write_settings(
            rows.sparkSession, unsorted=self.by_period and not rebalance
        ):
            rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_cols)
        return self._period_folders(folder) if self.by_period else [(None, folder)]

    def _period_folders(self, folder: str) -> list[tuple]:
        return [
            (int(entry.name.removeprefix("period=")), f"{folder}/{entry.name}")
            for entry in files.list_folder(self.spark, f"{self.path}/{folder}")
            if entry.name.startswith("period=")
        ]


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to an unpartitioned table and read it back."""
    table = Table(rows.sparkSession, path, by_period=False)
    table.write(rows)
    return table.read()
