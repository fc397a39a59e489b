"""Batch jobs that read a folder of raw CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import MODEL_FAMILIES, select_features
from stayline.model.classifier import DEFAULT_TREES, Boosting
from stayline.plans.ingest import ingest_export
from stayline.plans.modelling import train_churn_model
from stayline.plans.training import TrainingTable
from stayline.reports import retention
from stayline.schema import KEY
from stayline.sources.csv_export import Export
from stayline.sources.scratch import materialize


def retention_from_export(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute the retention rate per period without writing output tables."""
    export = Export.from_folder(spark, input_folder)
    # Cases and labels both read the events, so materialize to run the expensive parsing only once.
    events = materialize(export.events().select(*KEY, "event_name").distinct())
    return retention.by_period(events, export.periods())


def training_table_from_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    families: Sequence[str] = MODEL_FAMILIES,
) -> TrainingTable:
    """Write the ``events``, ``quarantine`` and ``training`` tables to the output folder."""
    training_table = TrainingTable(
        spark, f"{output_folder}/training", select_features(families)
    )
    events_table = ingest_export(Export.from_folder(spark, input_folder), output_folder)
    training_table.build(events_table.read(), events_table.notes["periods"])
    return training_table


def churn_model_from_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    families: Sequence[str] = MODEL_FAMILIES,
    n_trees: int = DEFAULT_TREES,
    **boosting_params,
) -> DataFrame:
    """Run the full pipeline: ``training_table_from_export`` followed by ``train_churn_model``.

    ``boosting_params`` are passed to ``Boosting``. Returns the validation scores.
    """
    boosting = Boosting(n_trees, **boosting_params)
    training_table = training_table_from_export(
        spark, input_folder, output_folder, families
    )
    return train_churn_model(training_table, output_folder, boosting)
