"""Full builds and incremental per-period updates of the stored training table."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from stayline.features.families import MODEL_FAMILIES, PROFILE, select_features
from stayline.features.growing import GrowingLayout
from stayline.features.layout import Layout
from stayline.features.spec import AnyFeature
from stayline.features.stacked import build_legacy_blocks, stack_feature_blocks
from stayline.features.wide import build_labelled_table
from stayline.functions.sql import identifier
from stayline.operators.cleaning import (
    APP_RULES,
    EventRules,
    filter_activity_events,
    filter_behaviour_events,
)
from stayline.operators.labels import attach_labels
from stayline.operators.periods import filter_periods, list_periods, pair_periods
from stayline.schema import KEY, LABEL_COLUMNS
from stayline.sources.store import Table, write_report


def build_cases(
    events: DataFrame,
    families: Iterable[str] = MODEL_FAMILIES,
    pairs: Mapping[int, int] | None = None,
    legacy_clock: bool = False,
) -> tuple[DataFrame, Layout]:
    """Return each case's profile, features and label, and the layout inferred from their periods.

    ``pairs`` maps feature periods to label periods. By default, labels come from the next period.
    """
    features = select_features(families, legacy_clock=legacy_clock)
    if pairs is None:
        pairs = pair_periods(list_periods(events))
    layout = Layout.discover(filter_periods(events, pairs), features)
    return build_labelled_table(events, layout, pairs), layout


class TrainingTable:
    """Features and next-period labels, partitioned by period.

    The latest period has null labels until the next period arrives. All writes are atomic and
    idempotent. Reads return the same schema and values whether the table was built in full or
    incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Iterable[AnyFeature],
        rules: EventRules = APP_RULES,
    ):
        self.table = Table(spark, path)
        self.rules = rules
        self._bare_columns = GrowingLayout.of(features)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, rules: EventRules = APP_RULES
    ) -> "TrainingTable":
        """Open an existing training table using the features saved in its metadata."""
        saved_layout = Table(spark, path).notes.get("columns")
        if saved_layout is None:
            raise FileNotFoundError(f"no training table has been written to {path}")
        return cls(
            spark, path, GrowingLayout.from_dict(saved_layout).shown.features, rules
        )

    @property
    def periods(self) -> list[int]:
        """The processed periods, including those with no active accounts."""
        return self.table.notes.get("periods", [])

    @property
    def layout(self) -> Layout:
        return self._columns.shown

    @property
    def _columns(self) -> GrowingLayout:
        saved_layout = self.table.notes.get("columns")
        table_layout = (
            GrowingLayout.from_dict(saved_layout)
            if saved_layout
            else self._bare_columns
        )
        is_missing_layout = self.table.version and not saved_layout
        if (
            is_missing_layout
            or table_layout.shown.features != self._bare_columns.shown.features
        ):
            raise ValueError(f"{self.table.path} holds other features; build it anew")
        return table_layout

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the given periods. Defaults to all, including the unlabelled latest period."""
        return self._columns.present(self.table.read(periods))

    def holds(self, layout: Layout) -> bool:
        """Return whether ``layout`` has the same features and a subset of the stored categories."""
        table_layout = self._columns
        stored_categories = {
            (index, value) for index, value, _ in table_layout.stored.categories
        }
        requested_categories = {(index, value) for index, value, _ in layout.categories}
        return (
            layout.features == table_layout.shown.features
            and requested_categories <= stored_categories
        )

    def read_as(
        self, layout: Layout, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but project to ``layout``, which must be compatible (see ``holds``)."""
        return replace(self._columns, shown=layout).present(self.table.read(periods))

    def cases(self) -> DataFrame:
        """Return the labelled rows."""
        return self.read(self.periods[:-1])

    def build(self, events: DataFrame, periods: Sequence[int] | None = None) -> None:
        """Build the full table. Pass ``periods`` if some of them may have no events."""
        periods = list_periods(events) if periods is None else sorted(periods)
        training_df, metadata = self._compute(
            events, self._bare_columns, periods, periods
        )
        self.table.write(training_df, notes=metadata | {"built_from": []})

    def extend(self, events: DataFrame, complete_periods: Iterable[int]) -> set[int]:
        """Add any unprocessed ``complete_periods`` and return the rewritten periods.

        Only the new periods' events are read, unless a period is backfilled and needs the
        following period for its labels.
        """
        new_periods = set(complete_periods).difference(self.periods)
        return self._update(
            events, sorted(new_periods.union(self.periods)), new_periods, {}
        )

    def refresh(self, events_table: Table) -> set[int]:
        """Incrementally apply all changes in ``events_table`` and return the rewritten periods."""
        current_folders = events_table.folders
        processed_folders = dict(self.table.notes.get("built_from", []))
        periods = events_table.periods
        changed_periods = {
            period
            for period in periods
            if current_folders.get(period) != processed_folders.get(period)
        }
        return self._update(
            events_table.read(),
            periods,
            changed_periods,
            {"built_from": list(current_folders.items())},
        )

    def _compute(
        self,
        events: DataFrame,
        table_layout: GrowingLayout,
        periods: list[int],
        target_periods: Collection[int],
    ) -> tuple[DataFrame, dict]:
        """Return the rows for ``target_periods`` in the storage schema, and the table metadata."""
        unchanged_periods = set(periods).difference(target_periods)
        table_layout = table_layout.updated(
            filter_periods(events, target_periods), unchanged_periods, self.rules
        )
        pairs = pair_periods(periods)
        df = build_labelled_table(
            events,
            table_layout.stored,
            {p: pairs.get(p) for p in target_periods},
            self.rules,
        )
        return df, {"periods": periods, "columns": table_layout.to_dict()}

    def _update(
        self,
        events: DataFrame,
        periods: list[int],
        changed_periods: set[int],
        extra_metadata: dict,
    ) -> set[int]:
        """Recompute ``changed_periods`` and relabel periods whose label period has changed."""
        processed_periods = self.periods
        pairs = pair_periods(periods)
        old_pairs = pair_periods(processed_periods)
        relabel_pairs = {
            period: pairs.get(period)
            for period in set(processed_periods).intersection(periods) - changed_periods
            if pairs.get(period) != old_pairs.get(period)
            or pairs.get(period) in changed_periods
        }
        affected_periods = {
            *changed_periods,
            *relabel_pairs,
            *set(processed_periods).symmetric_difference(periods),
        }
        if not affected_periods and self.table.version:
            return affected_periods
        training_df, metadata = self._compute(
            events, self._columns, periods, changed_periods
        )
        if relabel_pairs:
            features_df = self.table.read(relabel_pairs).drop(*LABEL_COLUMNS)
            relabelled_df = attach_labels(
                features_df, filter_activity_events(events, self.rules), relabel_pairs
            )
            training_df = training_df.unionByName(
                relabelled_df, allowMissingColumns=True
            )
        self.table.write(training_df, affected_periods, extra_metadata | metadata)
        return affected_periods


def build_training_table(
    events: DataFrame,
    path: str,
    families: Iterable[str] = MODEL_FAMILIES,
    periods: Sequence[int] | None = None,
    legacy_clock: bool = False,
) -> TrainingTable:
    """Write the profile, the feature families with the given codes and the label for all periods."""
    training_table = TrainingTable(
        events.sparkSession, path, select_features(families, legacy_clock=legacy_clock)
    )
    training_table.build(events, periods)
    return training_table


def build_stacked_table(
    events: DataFrame,
    folder: str,
    families: Iterable[str] = MODEL_FAMILIES,
    periods: Sequence[int] | None = None,
    legacy_clock: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``cases`` and ``rates`` tables in the legacy layout, for reconciliation.

    A case has one row per feature block it appears in, and each row includes the profile. Features
    exclude passive events. Despite its name, ``churn`` is 1 for *retained* accounts, and
    ``churn_rate`` averages it over a period's rows, not its accounts.
    """
    pairs = pair_periods(list_periods(events) if periods is None else periods)
    blocks = build_legacy_blocks(families, legacy_clock)
    stacked_df = stack_feature_blocks(
        filter_behaviour_events(filter_periods(events, pairs)),
        blocks,
        on_every_row=PROFILE,
    )
    labelled_df = attach_labels(
        stacked_df, filter_activity_events(events), pairs
    ).withColumnRenamed("retained", "churn")
    cases_table = Table(events.sparkSession, f"{folder}/cases")
    cases_table.write(labelled_df.drop(*LABEL_COLUMNS))
    rates_df = (
        cases_table.read().groupBy("period").agg(avg("churn").alias("churn_rate"))
    )
    return cases_table.read(), write_report(rates_df, f"{folder}/rates")


def diff_cases(
    before_df: DataFrame,
    after_df: DataFrame,
    columns: Sequence[str],
    periods: Collection[int],
) -> DataFrame:
    """Diff two snapshots, returning every case with its new ``columns`` values and a ``status``.

    The status is added, removed, changed or same. Only the given periods are compared; all others
    are assumed unchanged.
    """
    struct_expr = f"struct({', '.join(map(identifier, columns))})"
    old_df = filter_periods(before_df, periods).selectExpr(
        *KEY, f"{struct_expr} AS old"
    )
    new_df = after_df.selectExpr(*KEY, f"{struct_expr} AS new")
    status_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old = new THEN 'same' ELSE 'changed' END"""
    joined_df = filter_periods(new_df, periods).join(old_df, list(KEY), "full")
    unchanged_df = new_df.where(~col("period").isin(list(periods)))
    return joined_df.selectExpr(*KEY, "new.*", f"{status_expr} AS status").unionByName(
        unchanged_df.selectExpr(*KEY, "new.*", "'same' AS status")
    )
