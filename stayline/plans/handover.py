"""Export stored tables for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from stayline.operators.summary import column_summary
from stayline.plans.training import TrainingTable
from stayline.sources.files import literal
from stayline.sources.plain import write_plain
from stayline.sources.store import Table


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's current snapshot. For a training table, return only the labelled rows."""
    table = Table(spark, path)
    return (
        TrainingTable.open(spark, path).cases()
        if "columns" in table.notes
        else table.read()
    )


def export_table(spark: SparkSession, path: str, output_folder: str) -> DataFrame:
    """Write a stored table's current ``rows`` as Parquet and their ``summary`` as CSV.

    A rerun overwrites both outputs. Returns the rows read back from the exported files.
    """
    write_plain(read_current_rows(spark, path), f"{output_folder}/rows")
    exported_df = spark.read.parquet(literal(f"{output_folder}/rows"))
    write_plain(column_summary(exported_df), f"{output_folder}/summary", "csv")
    return exported_df
