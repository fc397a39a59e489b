"""Per-account features, retention labels and churn models from app event logs."""

import argparse
import os
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import FAMILIES, MODEL_FAMILIES, select_features
from stayline.model.classifier import Boosting
from stayline.operators.metrics import exact_auc
from stayline.operators.summary import column_summary
from stayline.plans.daily import DailyScoring
from stayline.plans.exports import churn_model_from_export, retention_from_export
from stayline.plans.handover import read_current_rows, export_table
from stayline.plans.ingest import ingest_export
from stayline.plans.late_events import merge_late_events
from stayline.plans.modelling import backtest, score_newest_period, train_churn_model
from stayline.plans.training import TrainingTable, build_stacked_table
from stayline.session import build_session
from stayline.sources.csv_export import Export
from stayline.sources.logs import read_events, read_late_events
from stayline.sources.plain import write_plain
from stayline.sources.scratch import LOCAL_FOLDER_VARIABLE, materialize
from stayline.sources.store import Table
from stayline.streaming.ingest import ExportIngest, watch_export

TOP_RISK_DISPLAY_ROWS = 50

PATH_ARG_HELP = {
    "export": "a folder of numbered CSV files",
    "events": "a stored event table, or an event log in plain Parquet",
    "late": "late and corrected events in Parquet",
    "table": "a stored event table",
    "training": "a stored training table",
    "stored": "any stored table",
    "model": "a saved model",
    "output": "the folder to write to",
}


def _load_events(spark: SparkSession, path: str) -> tuple[DataFrame, list[int] | None]:
    """Return the events and, for a stored table, all periods, including those of empty files."""
    table = Table(spark, path)
    return (
        (table.read(), table.periods)
        if table.version
        else (read_events(spark, path), None)
    )


def _boosting_params(args: argparse.Namespace) -> dict:
    return {
        "n_trees": args.trees,
        "patience": args.patience or None,
        "max_depth": args.depth,
        "learning_rate": args.learning_rate,
    }


def _sort_and_save_report(report_df: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sort a per-period or per-file report by period and write it as CSV if ``--output`` is set."""
    report_df = materialize(report_df).coalesce(1).sortWithinPartitions("period")
    if args.output:
        write_plain(report_df, args.output, "csv")
    return report_df


def _audit(spark, args):
    """Validate an export's headers and count its valid and malformed lines."""
    return _sort_and_save_report(Export.from_folder(spark, args.export).audit(), args)


def _retention(spark, args):
    """Show the account retention rate for each period."""
    return _sort_and_save_report(retention_from_export(spark, args.export), args)


def _run(spark, args):
    """Run the full pipeline on an export to train, evaluate, explain and save a model."""
    churn_model_from_export(
        spark, args.export, args.output, args.families, **_boosting_params(args)
    )
    return Table(spark, f"{args.output}/report").read()


def _ingest(spark, args):
    """Ingest an export as typed events and quarantine malformed lines."""
    ingest_export(Export.from_folder(spark, args.export), args.output)


def _watch(spark, args):
    """Incrementally ingest the export files that have arrived since the last run."""
    job = ExportIngest(spark, args.output)
    job.start(watch_export(spark, args.export), availableNow=True).awaitTermination()


def _store(spark, args):
    """Copy an event log into a stored event table, which late events can be merged into."""
    events, periods = _load_events(spark, args.events)
    Table(spark, args.table).write(events, notes={"periods": periods or []})


def _merge(spark, args):
    """Upsert late and corrected events, keyed on seq, into a table created by `store`."""
    merge_late_events(Table(spark, args.table), read_late_events(spark, args.late))


def _features(spark, args):
    """Write the training table, refreshing incrementally if the source is a stored event table."""
    features = select_features(args.families, legacy_clock=args.legacy_clock)
    training_table = TrainingTable(spark, args.training, features)
    events, periods = _load_events(spark, args.events)
    if args.stacked:
        build_stacked_table(
            events, args.training, args.families, periods, args.legacy_clock
        )
    elif periods is None:
        training_table.build(events)
    else:
        training_table.refresh(Table(spark, args.events))


def _train(spark, args):
    """Train, evaluate and explain a model using a stored training table."""
    training_table = TrainingTable.open(spark, args.training)
    train_churn_model(training_table, args.output, Boosting(**_boosting_params(args)))
    return Table(spark, f"{args.output}/report").read()


def _score(spark, args):
    """Rank the latest period's accounts by churn risk, save the ranking and show the riskiest."""
    events, periods = _load_events(spark, args.events)
    scores_df = score_newest_period(
        events, args.model, Table(spark, args.output), periods
    )
    return scores_df.orderBy("risk_rank").limit(TOP_RISK_DISPLAY_ROWS)


def _backtest(spark, args):
    """Score each of the last three labelled periods with a model trained on earlier periods."""
    events, periods = _load_events(spark, args.events)
    boosting = Boosting(**_boosting_params(args))
    backtest(
        events, args.output, families=args.families, boosting=boosting, periods=periods
    )
    return Table(spark, f"{args.output}/auc").read().orderBy("period")


def _daily(spark, args):
    """Ingest new files, update the training table, score new data and show past scores' AUC."""
    job = DailyScoring(
        spark, args.output, args.families, Boosting(**_boosting_params(args))
    )
    labelled_df = job.run(args.export).where("retained IS NOT NULL")
    return exact_auc(labelled_df, ["period"]).orderBy("period")


def _export(spark, args):
    """Write a stored table's current rows as plain Parquet, and their summary as CSV."""
    export_table(spark, args.stored, args.output)


def _summary(spark, args):
    """Show a stored table's row count, and each column's type and non-missing value count."""
    return column_summary(read_current_rows(spark, args.stored))


def _importances(spark, args):
    """Show feature importances, highest first, for a model saved by `run` or `train`."""
    return Table(spark, f"{args.output}/importances").read().orderBy("rank")


def _parser() -> argparse.ArgumentParser:
    families_parser = argparse.ArgumentParser(add_help=False)
    families_parser.add_argument(
        "--families", nargs="+", choices=FAMILIES, default=MODEL_FAMILIES
    )
    boosting_parser = argparse.ArgumentParser(add_help=False)
    boosting_parser.add_argument("--trees", type=int, default=Boosting.n_trees)
    boosting_parser.add_argument("--depth", type=int, default=Boosting.max_depth)
    boosting_parser.add_argument(
        "--learning-rate", type=float, default=Boosting.learning_rate
    )
    boosting_parser.add_argument(
        "--patience", type=int, default=Boosting.patience, help="0 fits all trees"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a folder to write the report to, as CSV"
    )
    legacy_parser = argparse.ArgumentParser(add_help=False)
    legacy_parser.add_argument(
        "--legacy-clock", action="store_true", help="seconds in place of minutes"
    )
    legacy_parser.add_argument(
        "--stacked", action="store_true", help="a row per account and block"
    )

    parser = argparse.ArgumentParser(prog="stayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, path_args, parent_parsers in [
        ("run", _run, ["export", "output"], [families_parser, boosting_parser]),
        ("audit", _audit, ["export"], [output_parser]),
        ("retention", _retention, ["export"], [output_parser]),
        ("ingest", _ingest, ["export", "output"], []),
        ("watch", _watch, ["export", "output"], []),
        ("store", _store, ["events", "table"], []),
        ("merge", _merge, ["late", "table"], []),
        (
            "features",
            _features,
            ["events", "training"],
            [families_parser, legacy_parser],
        ),
        ("train", _train, ["training", "output"], [boosting_parser]),
        ("score", _score, ["events", "model", "output"], []),
        (
            "backtest",
            _backtest,
            ["events", "output"],
            [families_parser, boosting_parser],
        ),
        ("daily", _daily, ["export", "output"], [families_parser, boosting_parser]),
        ("export", _export, ["stored", "output"], []),
        ("summary", _summary, ["stored"], []),
        ("importances", _importances, ["output"], []),
    ]:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, parents=parent_parsers
        )
        for path in path_args:
            subparser.add_argument(path, help=PATH_ARG_HELP[path])
        subparser.set_defaults(job=job)
    return parser


@contextmanager
def _local_scratch_dir() -> Iterator[None]:
    """Provide a temporary scratch directory for local mode, unless one is already configured."""
    if LOCAL_FOLDER_VARIABLE in os.environ:
        yield
        return
    with tempfile.TemporaryDirectory(prefix="stayline-") as scratch_dir:
        os.environ[LOCAL_FOLDER_VARIABLE] = scratch_dir
        try:
            yield
        finally:
            del os.environ[LOCAL_FOLDER_VARIABLE]


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    with _local_scratch_dir():
        result = args.job(build_session(), args)
        if result is not None:
            # Reports are small (one row per period, file or column), so show all rows.
            result = materialize(result)
            result.show(result.count(), truncate=False)
