"""Long-format tables. Categories are rows, so there is no vocabulary or cardinality limit."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayline.features.direct import aggregate, build_event_filter
from stayline.features.spec import Feature, Tally, presence
from stayline.functions.sql import any_of, identifier, text
from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.joins import lookup_join
from stayline.schema import KEY, SHUFFLE_KEY
from stayline.sources.scratch import materialize


def build_category_rows(
    events: DataFrame, columns: Mapping[str, Feature], rules: EventRules = APP_RULES
) -> DataFrame:
    """Aggregate features that share a split column by period, account and observed category."""
    split_columns = {feature.by for feature in columns.values()}
    if len(split_columns) != 1 or None in split_columns:
        raise ValueError("the features must all be split by the same column")
    (split_column,) = split_columns
    activity_df = (
        filter_activity_events(events, rules)
        .where(f"{split_column} IS NOT NULL")
        .where(build_event_filter(columns.values()))
    )
    aggregated_df = aggregate(activity_df, [*SHUFFLE_KEY, split_column], columns)
    return aggregated_df.selectExpr(*KEY, split_column, *map(identifier, columns))


def flag_categories(
    df: DataFrame, split_column: str, condition: str, flag_column: str
) -> DataFrame:
    """Add a flag for whether any row with the same period and category meets ``condition``."""
    df = materialize(df)
    flags_df = (
        df.where(condition)
        .select("period", split_column)
        .distinct()
        .withColumn(flag_column, lit(True))
    )
    return lookup_join(
        df, flags_df, ["period", split_column], "account_id", "left"
    ).fillna({flag_column: False})


def build_sparse_rows(
    events: DataFrame, features: Sequence[Feature], rules: EventRules = APP_RULES
) -> DataFrame:
    """Return one row per period, account and feature that the account has events for.

    The output has the key columns, ``event_name``, ``category``, ``feature`` (the name template
    with the category substituted verbatim) and ``value``.
    """
    return _with_feature_metadata(
        _aggregate_feature_values(filter_activity_events(events, rules), features),
        features,
    )


def build_dense_rows(
    events: DataFrame, features: Sequence[Feature], rules: EventRules = APP_RULES
) -> DataFrame:
    """Like ``build_sparse_rows``, for features that are zero-filled for the same accounts.

    Each of those accounts gets a row for every category observed in the period, across all accounts.
    """
    blocks = {feature.zero_for for feature in features}
    if len(blocks) != 1 or () in blocks:
        raise ValueError("the features must all be zero-filled for the same accounts")
    # Add an indicator feature to find the block's accounts in the same pass over the event log.
    features_with_indicator = [*features, presence("in_block", *blocks)]
    values_df = materialize(
        _aggregate_feature_values(
            filter_activity_events(events, rules), features_with_indicator
        )
    )
    is_indicator = col("feature") == len(features)
    accounts_df = values_df.where(is_indicator).select(*KEY)
    categories_df = (
        values_df.where(~is_indicator)
        .select("period", "feature", "_category")
        .distinct()
    )
    zero_fill_expr = _select_by_feature(
        f.formula.format(*["0"] * len(f.inputs)) for f in features
    )
    filled_df = (
        lookup_join(accounts_df, categories_df, ["period"], "account_id")
        .join(values_df, [*SHUFFLE_KEY, "feature", "_category"], "left")
        .withColumn("value", expr(f"coalesce(value, {zero_fill_expr})"))
    )
    return _with_feature_metadata(filled_df, features)


def _explode_by_split(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Explode each event into one row per applicable ``_split`` column, with its ``_category``."""
    struct_exprs = []
    for split_column in dict.fromkeys(feature.by for feature in features):
        condition = any_of(
            tally.condition
            for f in features
            if f.by == split_column
            for tally, _ in f.inputs
        )
        category_expr = f"CAST({split_column} AS STRING)" if split_column else "''"
        struct_exprs.append(
            f"({text(split_column or '')} AS _split, IF({condition}, {category_expr}, NULL) AS _category)"
        )
    exploded_df = df.where(build_event_filter(features)).selectExpr(
        "*", f"inline(array({', '.join(struct_exprs)}))"
    )
    return exploded_df.where("_category IS NOT NULL")


def _restrict_to_split(tally: Tally) -> Tally:
    return replace(tally, by=None).narrowed(f"_split = {text(tally.by or '')}")


def _aggregate_feature_values(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute ``value`` for each ``feature`` index and ``_category`` an account has events for."""
    columns, struct_exprs = {}, []
    for index, feature in enumerate(features):
        inputs = tuple(
            (_restrict_to_split(tally), kind) for tally, kind in feature.inputs
        )
        # The first input determines which categories are present. A category row does not show
        # zero-fill block membership, so inputs are zero-filled wherever the feature is present.
        presence_tallies = tuple(
            tally for tally, _ in (inputs[:1] if feature.by else inputs)
        )
        presence_column = f"has{index}"
        value_column = f"value{index}"
        columns[presence_column] = presence(presence_column, presence_tallies)
        columns[value_column] = Feature(
            value_column, inputs, feature.formula, feature.zero_for and presence_tallies
        )
        struct_exprs.append(
            f"({presence_column} IS NOT NULL AS is_there, {index} AS feature, {value_column} AS value)"
        )
    return (
        aggregate(
            _explode_by_split(df, features),
            [*SHUFFLE_KEY, "_split", "_category"],
            columns,
        )
        .selectExpr(*KEY, "_category", f"inline(array({', '.join(struct_exprs)}))")
        .where("is_there")
        .drop("is_there")
    )


def _select_by_feature(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})[feature]"


def _with_feature_metadata(
    values_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    name_template = _select_by_feature(text(feature.name) for feature in features)
    is_split = _select_by_feature(str(feature.by is not None) for feature in features)
    return values_df.selectExpr(
        *KEY,
        f"{_select_by_feature(text(feature.event) for feature in features)} AS event_name",
        f"IF({is_split}, _category, NULL) AS category",
        f"replace({name_template}, '{{}}', _category) AS feature",
        "value",
    )
