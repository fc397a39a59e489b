"""Daily job: ingest new files, update the training table, score accounts and record outcomes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import MODEL_FAMILIES, select_features
from stayline.features.layout import Layout
from stayline.features.wide import build_feature_table
from stayline.model.classifier import Boosting, Classifier
from stayline.model.inputs import Examples
from stayline.operators.bounded import create_local_dataframe
from stayline.plans.training import TrainingTable
from stayline.schema import KEY, LABEL_COLUMNS
from stayline.sources.store import Table, VersionLog
from stayline.streaming.ingest import ExportIngest, watch_export

_HISTORY_SCHEMA = "period long, account_id string, score double, retained int"


class DailyScoring:
    """Maintains ``events``, ``quarantine``, ``training``, ``model`` and ``history`` in one folder.

    Each step commits its progress together with its data, so the job is idempotent and can be
    rerun or restarted without losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        families: Sequence[str] = MODEL_FAMILIES,
        boosting: Boosting = Boosting(),
    ):
        self.spark = spark
        self.boosting = boosting
        self.ingest = ExportIngest(spark, folder)
        self.training = TrainingTable(
            spark, f"{folder}/training", select_features(families)
        )
        self.history = Table(spark, f"{folder}/history")
        self.model_path = f"{folder}/model"

    @property
    def has_model(self) -> bool:
        return VersionLog(self.spark, self.model_path).latest()["version"] > 0

    def run(self, export_folder: str) -> DataFrame:
        """Process newly arrived files and return the score history.

        The model is fitted and saved on the first run whose training data contains both classes.
        Later periods are scored once, and ``retained`` is backfilled when the next period arrives.
        """
        export_stream = watch_export(self.spark, export_folder)
        self.ingest.start(export_stream, availableNow=True).awaitTermination()
        if self.ingest.events.version:
            self.training.refresh(self.ingest.events)
        if self.has_model:
            self._extend_history()
        else:
            self._start_history()
        return self.history.read()

    def _progress(self) -> dict:
        return {"labelled_from": list(self.training.table.folders.items())}

    def _start_history(self) -> None:
        self.history.write(
            create_local_dataframe(self.spark, [], _HISTORY_SCHEMA),
            notes=self._progress(),
        )
        if not self.training.periods:
            return
        cases_df = self.training.cases()
        if cases_df.select("retained").distinct().count() == 2:
            model = Classifier.fit_to_all(Examples.pack(cases_df), self.boosting)
            model.save(self.model_path, self.training.layout)

    def _features(self, periods: Collection[int], layout: Layout) -> DataFrame:
        """Return the model's features. Only an externally trained model may need them recomputed."""
        if self.training.holds(layout):
            return self.training.read_as(layout, periods).drop(*LABEL_COLUMNS)
        return build_feature_table(self.ingest.events.read(periods), layout)

    def _extend_history(self) -> None:
        current_folders = self.training.table.folders
        processed_folders = dict(self.history.notes["labelled_from"])
        new_periods = set(current_folders).difference(processed_folders)
        stale_periods = {
            p
            for p in self.history.folders
            if current_folders.get(p) != processed_folders[p]
        }
        if not new_periods and not stale_periods:
            return
        scores_df = self.history.read(stale_periods).drop("retained")
        if new_periods:
            model, layout = Classifier.load(self.spark, self.model_path)
            features_df = self._features(new_periods, layout)
            scores_df = scores_df.unionByName(
                model.score(Examples.pack(features_df, model.inputs))
            )
        labels_df = self.training.table.read(new_periods | stale_periods).select(
            *KEY, "retained"
        )
        self.history.write(
            scores_df.join(labels_df, list(KEY)),
            new_periods | stale_periods,
            self._progress(),
        )
