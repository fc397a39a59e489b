"""Wide tables: one row per period and account, one column per feature and category."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stayline.features.cells import Cells
from stayline.features.direct import aggregate, build_event_filter
from stayline.features.layout import Layout
from stayline.features.spec import (
    AnyFeature,
    Feature,
    FeatureColumn,
    Last,
    count,
    is_split,
)
from stayline.functions.sql import identifier
from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.labels import attach_labels, build_account_labels
from stayline.operators.periods import filter_periods, list_periods, pair_periods
from stayline.schema import KEY, LABEL_COLUMNS, SHUFFLE_KEY

# Non-null for accounts with a behaviour event in the period. Only these accounts get a row.
BEHAVIOUR_COUNT_COLUMN = FeatureColumn("_behaviour", count("_behaviour", None))


def _needs_cells(columns: list[FeatureColumn]) -> bool:
    """Return whether a single conditional aggregation would be slow.

    This applies to features with one column per category, and to a distinct count combined with a
    latest-event lookup, which would duplicate that event for every distinct item.
    """
    features = [column.feature for column in columns]
    has_distinct_count = any(
        stat == "distinct_items"
        for f in features
        if isinstance(f, Feature)
        for _, stat in f.inputs
    )
    has_last = any(isinstance(feature, Last) for feature in features)
    return any(map(is_split, features)) or (has_distinct_count and has_last)


def _aggregate_features(
    events: DataFrame, layout: Layout
) -> tuple[DataFrame, list[str]]:
    """Return compact aggregates per period and account, and expressions that project the layout."""
    use_cells = _needs_cells(layout.columns)
    cell_columns = {
        c.name: c
        for c in layout.columns
        if use_cells and isinstance(c.feature, Feature)
    }
    direct_features = {
        c.name: c.feature
        for c in [*layout.columns, BEHAVIOUR_COUNT_COLUMN]
        if c.name not in cell_columns
    }
    if layout.columns and all(isinstance(c.feature, Last) for c in layout.columns):
        # No other counts are needed, so events with identical values can be deduplicated early.
        direct_features[BEHAVIOUR_COUNT_COLUMN.name] = Last(
            BEHAVIOUR_COUNT_COLUMN.name, "true"
        )

    agg_df = aggregate(
        events.where(build_event_filter(direct_features.values())),
        SHUFFLE_KEY,
        direct_features,
    )
    agg_df = agg_df.where(f"{BEHAVIOUR_COUNT_COLUMN.name} IS NOT NULL")
    output_exprs = {name: identifier(name) for name in layout.names}
    if cell_columns:
        cells = Cells(cell_columns.values())
        cells_df = cells.gather(Cells.combine(cells.parts(events)))
        agg_df = agg_df.join(cells_df, list(SHUFFLE_KEY), "left")
        output_exprs |= {
            name: f"{cells.sql(c)} AS {output_exprs[name]}"
            for name, c in cell_columns.items()
        }
    return agg_df, list(output_exprs.values())


def build_feature_table(
    events: DataFrame, layout: Layout, rules: EventRules = APP_RULES
) -> DataFrame:
    """Compute the layout's columns for every period and account with a behaviour event."""
    agg_df, output_exprs = _aggregate_features(
        filter_activity_events(events, rules), layout
    )
    return agg_df.selectExpr(*KEY, *output_exprs)


def build_labelled_table(
    events: DataFrame,
    layout: Layout,
    period_pairs: Mapping[int, int | None] | None = None,
    rules: EventRules = APP_RULES,
) -> DataFrame:
    """Compute features and join them to their labels. Each row is a *case*.

    ``period_pairs`` maps each feature period to its label period, or to None if the label is not
    known yet. By default, every period except the last is labelled by the next.
    """
    if period_pairs is None:
        period_pairs = pair_periods(list_periods(events))
    activity_events = filter_activity_events(events, rules)
    if not layout.columns:
        return build_account_labels(activity_events, period_pairs)
    agg_df, output_exprs = _aggregate_features(
        filter_periods(activity_events, period_pairs), layout
    )
    return attach_labels(agg_df, activity_events, period_pairs).selectExpr(
        *KEY, *output_exprs, *LABEL_COLUMNS
    )


def build_feature_block(
    events: DataFrame, features: Iterable[AnyFeature], rules: EventRules = APP_RULES
) -> DataFrame:
    """Compute a small set of unsplit features, only for accounts with a matching event."""
    features_by_name = {feature.name: feature for feature in features}
    if any(map(is_split, features_by_name.values())):
        raise ValueError("a split feature needs a Layout or one of the long layouts")
    matching_events = filter_activity_events(events, rules).where(
        build_event_filter(features_by_name.values())
    )
    return aggregate(matching_events, SHUFFLE_KEY, features_by_name).selectExpr(
        *KEY, *map(identifier, features_by_name)
    )
