"""Compute a small set of features as conditional aggregates in a single ``groupBy``.

Every event is tested against every feature, which is the cheapest plan for a handful of columns.
For hundreds, see ``cells``.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayline.features.cells import Cells
from stayline.features.spec import (
    AnyFeature,
    Feature,
    FeatureColumn,
    Last,
    Statistic,
    Tally,
)
from stayline.functions.scalars import RECENCY_SORT_KEY, RECENCY_FIELDS, nan_to_null
from stayline.functions.sql import any_of, identifier
from stayline.operators.latest import drop_superseded

# Fixed-width numeric sort key that orders a day's events by time, then by arrival order.
_EVENT_ORDER_KEY = """zeroifnull(CAST(event_time - CAST(date(event_time) AS TIMESTAMP_NTZ) AS DECIMAL(11, 6)))
    * 1e26BD + coalesce(seq, -1e19BD)"""

# Types whose values are preserved exactly when used as grouping keys.
_GROUPABLE_TYPES = {"string", "boolean", "date", "tinyint", "smallint", "int", "bigint"}


def statistic_sql(tally: Tally, kind: Statistic) -> str:
    """Build the SQL aggregate for a statistic. It is null for groups with no matching events."""

    def if_matches(expr: str) -> str:
        return f"IF({tally.condition}, {expr}, NULL)"

    event_count = f"sum({if_matches('1')})"
    match kind:
        case "events":
            return event_count
        case "items":
            return f"sum({if_matches(f'nvl2({tally.item}, 1, 0)')})"
        case "distinct_items":
            return f"IF({event_count} IS NULL, NULL, count(DISTINCT {if_matches(tally.item)}))"
        case "sum":
            return f"sum({if_matches(f'coalesce({nan_to_null(tally.amount)}, 0)')})"
        case "mean" | "max" | "min":
            return f"{kind}({if_matches(nan_to_null(tally.amount))})"
    raise ValueError(f"unknown statistic {kind!r}")


def build_event_filter(features: Iterable[AnyFeature]) -> str:
    """Build a SQL predicate matching the events used by at least one of the features."""
    conditions = []
    for feature in features:
        sources = (
            [feature]
            if isinstance(feature, Last)
            else [tally for tally, _ in feature.reads]
        )
        conditions += [source.condition for source in sources]
    return any_of(conditions)


def _aggregate_in_two_stages(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, Feature]
) -> DataFrame:
    """Aggregate in two stages so Spark does not expand every row once per distinct count."""

    def remove_split(feature: Feature) -> Feature:
        inputs = tuple(
            (replace(tally, by=None), kind) for tally, kind in feature.inputs
        )
        return replace(feature, name="", inputs=inputs)

    feature_columns = [
        FeatureColumn(name, remove_split(feature)) for name, feature in columns.items()
    ]
    aliases = {f"_key{i}": key for i, key in enumerate(keys)}
    cells = Cells(feature_columns, list(aliases))
    partials_df = cells.parts(
        df.withColumns({alias: col(key) for alias, key in aliases.items()})
    )
    return cells.gather(Cells.combine(partials_df)).selectExpr(
        *(f"{alias} AS {key}" for alias, key in aliases.items()),
        *(
            f"{cells.sql(column)} AS {identifier(column.name)}"
            for column in feature_columns
        ),
    )


def _can_deduplicate_events(df: DataFrame, features: Collection[AnyFeature]) -> bool:
    """Return whether all features are ``Last`` and events can be deduplicated on their values."""
    if not all(
        isinstance(feature, Last) and feature.value != "seq" for feature in features
    ):
        return False
    value_types = {
        dtype for _, dtype in df.selectExpr(*(f.value for f in features)).dtypes
    }
    has_order_columns = {("event_time", "timestamp_ntz"), ("seq", "bigint")} <= set(
        df.dtypes
    )
    return has_order_columns and value_types <= _GROUPABLE_TYPES


def _aggregate_latest_values(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, Last]
) -> DataFrame:
    """Deduplicate to one row per day and distinct set of values, then select the latest values.

    Finding the latest string requires a sort aggregate over all of a task's rows. The maximum sort
    key for a set of values is numeric, so Spark uses a hash aggregate and duplicates take no extra
    memory. Values that a task has already seen superseded are dropped beforehand.
    """
    aliases = {f"_key{i}": key for i, key in enumerate(keys)}
    conditions = list(dict.fromkeys(feature.condition for feature in columns.values()))
    condition_ids = [
        conditions.index(feature.condition) for feature in columns.values()
    ]
    projected_df = df.selectExpr(
        *(f"{key} AS {alias}" for alias, key in aliases.items()),
        *(
            f"{condition} AS _in{condition_id}"
            for condition_id, condition in enumerate(conditions)
        ),
        *(
            f"IF({f.condition}, {f.value}, NULL) AS _{i}"
            for i, f in enumerate(columns.values())
        ),
        *RECENCY_FIELDS.values(),
    )
    dedup_keys = [
        *aliases,
        *(f"_in{condition_id}" for condition_id in range(len(conditions))),
    ]
    recent_df = drop_superseded(
        projected_df, dedup_keys, list(RECENCY_FIELDS)
    ).selectExpr(
        f"* EXCEPT ({', '.join(RECENCY_FIELDS)})",
        "date(event_time) AS _day",
        f"{_EVENT_ORDER_KEY} AS _turn",
    )
    deduped_df = recent_df.groupBy(recent_df.columns[:-1]).agg(
        F.max("_turn").alias("_turn")
    )

    def build_latest_agg(condition_id: int) -> Column:
        fields = ", ".join(
            f"_{i}"
            for i, feature_condition_id in enumerate(condition_ids)
            if feature_condition_id == condition_id
        )
        latest_expr = f"max_by(struct({fields}), struct(_day IS NULL, _day, _turn))"
        return F.expr(
            f"{latest_expr} FILTER (WHERE _in{condition_id}) AS _latest{condition_id}"
        )

    output_exprs = (
        f"_latest{condition_ids[i]}._{i} AS {identifier(name)}"
        for i, name in enumerate(columns)
    )
    return (
        deduped_df.groupBy(*aliases)
        .agg(*map(build_latest_agg, range(len(conditions))))
        .selectExpr(
            *(f"{alias} AS {key}" for alias, key in aliases.items()), *output_exprs
        )
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, AnyFeature]
) -> DataFrame:
    """Group activity events by ``keys`` and compute each feature under its name in ``columns``.

    To split by category, the caller must include the category column in ``keys``. Every row must
    match at least one feature; see ``build_event_filter``.
    """
    if all(isinstance(feature, Feature) for feature in columns.values()):
        input_stats = {stat for feature in columns.values() for stat in feature.inputs}
        if sum(kind == "distinct_items" for _, kind in input_stats) > 1:
            return _aggregate_in_two_stages(df, keys, columns)
    elif _can_deduplicate_events(df, columns.values()):
        return _aggregate_latest_values(df, keys, columns)
    agg_exprs, output_exprs = [], []
    fields_by_condition: dict[str, list[str]] = {}
    for index, (name, feature) in enumerate(columns.items()):
        if isinstance(feature, Last):
            # Features that read from the same event share one max_by aggregate.
            fields_by_condition.setdefault(feature.condition, []).append(
                f"{feature.value} AS _{index}"
            )
            source_column = (
                f"_latest{list(fields_by_condition).index(feature.condition)}._{index}"
            )
        else:
            counts = (statistic_sql(tally, "events") for tally in feature.zero_for)
            in_block = any_of(f"{count} IS NOT NULL" for count in counts)
            agg_exprs.append(f"{feature.sql(statistic_sql, in_block)} AS _{index}")
            source_column = f"_{index}"
        output_exprs.append(f"{source_column} AS {identifier(name)}")
    for index, (condition, fields) in enumerate(fields_by_condition.items()):
        latest_expr = f"max_by(struct({', '.join(fields)}), {RECENCY_SORT_KEY}) FILTER (WHERE {condition})"
        agg_exprs.append(f"{latest_expr} AS _latest{index}")
    return (
        df.groupBy(*keys).agg(*map(F.expr, agg_exprs)).selectExpr(*keys, *output_exprs)
    )
