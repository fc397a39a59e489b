"""Reader for raw exports made up of numbered CSV files, one per period."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from stayline.operators.bounded import create_local_dataframe
from stayline.operators.joins import lookup_join
from stayline.operators.periods import list_periods
from stayline.schema import EVENT_FIELDS
from stayline.sources import files
from stayline.sources.csv_format import (
    LINE_STATUSES,
    PERIOD_FILE,
    parse_headers,
    filter_period_files,
    parse_lines,
)

HEADER_READERS = 32

_LINES_SCHEMA = "source string, seq struct<source: string, offset: long, line: long>, line_text string"


class PartFile(NamedTuple):
    """A physical file's path and the name of the logical period file it belongs to."""

    file_name: str
    path: str


def list_part_files(spark: SparkSession, folder: str) -> list[PartFile]:
    """List the physical files for every period in a folder.

    A large period may be a folder, such as ``7.csv/``, of part files that each have a header.
    """
    parts = []
    for name, is_folder in files.list_folder(spark, folder):
        if not re.fullmatch(PERIOD_FILE, name):
            continue
        path = f"{folder.rstrip('/')}/{name}"
        if is_folder:
            entries = files.list_folder(spark, path)
            parts += [
                PartFile(name, f"{path}/{e.name}")
                for e in entries
                if e.name[0] not in "._"
            ]
        else:
            parts.append(PartFile(name, path))
    return parts


def pair_files(listing: DataFrame) -> DataFrame:
    """Pair each period file in a ``file_name`` listing with the next period, used for its label."""
    period_files = filter_period_files(listing.select("file_name"))
    # The unpartitioned window holds only one row per period.
    next_period = lead("period").over(Window.orderBy("period"))
    pairs = (
        period_files.select("period").distinct().withColumn("next_period", next_period)
    )
    return period_files.join(pairs, "period").select(
        "file_name", "period", "next_period"
    )


def _read_header(spark: SparkSession, part: PartFile) -> tuple[str, str, str | None]:
    fs, fs_path = files.hadoop_path(spark, part.path)
    source = "/".join(fs.makeQualified(fs_path).toUri().getRawPath().split("/")[-2:])
    return source, part.file_name, files.first_line(spark, part.path)


def _read_lines(spark: SparkSession, parts: Sequence[PartFile]) -> DataFrame:
    if not parts:
        return create_local_dataframe(spark, [], _LINES_SCHEMA)
    source_sql = "substring_index(_metadata.file_path, '/', -2) AS source"
    position_sql = (
        "_metadata.file_block_start AS offset, monotonically_increasing_id() AS line"
    )
    return spark.read.text([files.literal(part.path) for part in parts]).selectExpr(
        source_sql, f"struct({source_sql}, {position_sql}) AS seq", "value AS line_text"
    )


class Export:
    """A CSV export, with each line parsed and validated against its own file's header.

    Attributes:
        headers: one row per physical file.
        lines: one row per line, with ``period``, ``seq`` (its order in the period), ``status`` and
            the event columns.
    """

    def __init__(self, listing: DataFrame, lines: DataFrame, with_header_lines: bool):
        self._with_header_lines = with_header_lines
        self.headers = parse_headers(filter_period_files(listing))
        non_null_headers = self.headers.where("header_line IS NOT NULL")
        # Lines are read in parallel splits, so a file's header is indistinguishable from a later
        # duplicate. Neither is an event; reports exclude one header occurrence per file.
        is_header_sql = "line_text = header_line" if with_header_lines else "false"
        status_sql = "IF(is_header AND status = 'good', 'bad_value', status)"
        self.lines = (
            parse_lines(lookup_join(lines, non_null_headers, ["source"], "seq"))
            .withColumn("is_header", expr(is_header_sql))
            .withColumn("status", expr(status_sql))
            .selectExpr(
                *("source", "file_name", "period", "seq", "status", "is_header"),
                "IF(status = 'good', NULL, line_text) AS line_text",
                *EVENT_FIELDS,
            )
        )

    @classmethod
    def from_parts(cls, spark: SparkSession, parts: Sequence[PartFile]) -> "Export":
        with ThreadPoolExecutor(HEADER_READERS) as pool:
            headers = list(pool.map(partial(_read_header, spark), parts))
        listing = create_local_dataframe(
            spark, headers, "source string, file_name string, header_line string"
        )
        return cls(listing, _read_lines(spark, parts), with_header_lines=True)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Export":
        return cls.from_parts(spark, list_part_files(spark, folder))

    @classmethod
    def from_tables(cls, listing: DataFrame, lines: DataFrame) -> "Export":
        """Load an export archived as two tables.

        ``listing`` has ``file_name`` and ``header_line``; ``lines`` has ``file_name``, ``line_id``
        and ``line_text``.
        """
        return cls(
            listing.selectExpr("file_name AS source", "file_name", "header_line"),
            lines.selectExpr("file_name AS source", "line_id AS seq", "line_text"),
            with_header_lines=False,
        )

    def periods(self) -> list[int]:
        """Return every period that has a file, including periods with no events."""
        return list_periods(self.headers)

    def events(self) -> DataFrame:
        return self.lines.where("status = 'good'").select(
            "seq", "period", *EVENT_FIELDS
        )

    def malformed(self) -> DataFrame:
        """Return rejected lines with their raw text, file name and reason (``problem``)."""
        rejected = self.lines.where("status IN ('bad_width', 'bad_value')")
        if self._with_header_lines:
            first_headers = (
                rejected.where("is_header")
                .groupBy("source")
                .agg(F.min("seq").alias("seq"))
            )
            rejected = rejected.join(first_headers.select("seq"), "seq", "left_anti")
        return rejected.selectExpr(
            "period", "file_name", "seq", "status AS problem", "line_text"
        )

    def audit(self) -> DataFrame:
        """Count missing columns, unknown columns and lines by status for each period file."""
        conditions = {"n_lines": "true"} | {
            f"n_{s}": f"status = '{s}'" for s in LINE_STATUSES
        }
        conditions["n_no_account"] = "status = 'good' AND account_id IS NULL"
        conditions["n_no_time"] = "status = 'good' AND event_time IS NULL"
        counts = self.lines.groupBy("source").agg(
            *(
                expr(
                    f"count_if({condition}) - max(int(is_header AND {condition})) AS {name}"
                )
                for name, condition in conditions.items()
            )
        )
        return (
            self.headers.join(counts, "source", "left")
            .groupBy("file_name", "period")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("n_missing_columns", "n_unknown_columns")
                ),
                *(expr(f"zeroifnull(sum({name})) AS {name}") for name in conditions),
            )
        )
