"""Vocabularies: the category values that become columns, and the names of those columns.

A vocabulary is a DataFrame of ``event_name``, ``attribute`` and ``value``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from stayline.features.cells import explode_by_tally
from stayline.features.spec import AnyFeature, Feature, Tally, is_split
from stayline.operators.bounded import create_local_dataframe
from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.schema import KEY, LABEL_COLUMNS

# Wildcard `event_name` for vocabulary entries derived from all behaviour events.
ANY_EVENT = "*"


def get_vocabulary_key(split: Feature | Tally) -> tuple[str, str]:
    """Return the ``event_name`` and ``attribute`` used to look up a feature's categories."""
    return ANY_EVENT if split.event is None else split.event, split.by


def _get_distinct_splits(features: Iterable[AnyFeature]) -> list[Tally]:
    return list(dict.fromkeys(Tally(f.event, f.by) for f in features if is_split(f)))


def vocabulary_from_events(
    events: DataFrame,
    features: Iterable[AnyFeature],
    rules: EventRules = APP_RULES,
    *extra_aggs: Column
) -> DataFrame:
    """Return the event log's categories with ``n_events``, ``first_period`` and ``extra_aggs``."""
    splits = _get_distinct_splits(features)
    tally_lookup = create_local_dataframe(
        events.sparkSession,
        ((index, *get_vocabulary_key(split)) for index, split in enumerate(splits)),
        "_tally int, event_name string, attribute string",
    )
    return (
        explode_by_tally(filter_activity_events(events, rules), splits)
        .groupBy("_tally", "_category")
        .agg(
            count("*").alias("n_events"),
            F.min("period").alias("first_period"),
            *extra_aggs,
        )
        .join(broadcast(tally_lookup), "_tally")
        .selectExpr(
            *("event_name", "attribute", "_category AS value"),
            "* EXCEPT (event_name, attribute, _tally, _category)",
        )
    )


def vocabulary_from_values(
    spark: SparkSession,
    features: Iterable[AnyFeature],
    values_by_attribute: Mapping[str, Iterable[str]],
) -> DataFrame:
    """Build a vocabulary from a list of values per attribute, regardless of event name."""
    entries = {
        (*get_vocabulary_key(split), value)
        for split in _get_distinct_splits(features)
        for value in values_by_attribute.get(split.by, ())
    }
    return create_local_dataframe(
        spark, entries, "event_name string, attribute string, value string"
    )


def assign_column_names(
    vocabulary: DataFrame,
    features: Sequence[AnyFeature],
    existing_names: Iterable[str] = (),
) -> DataFrame:
    """Return one row per split feature and category, with its ``feature`` index and ``column_name``.

    ``base_name`` is the feature's name with the value substituted. It must be sanitised for Spark:
    dots and backticks become underscores, and names are compared case-insensitively. On a
    collision, key columns, labels, unsplit features and ``existing_names`` take precedence, then
    earlier features, then names that need no sanitising, then lowercase values. The rest get the
    suffixes ``__2``, ``__3`` and so on, continuing from any such suffix already present in a value.
    """
    spark = vocabulary.sparkSession
    templates = create_local_dataframe(
        spark,
        (
            (index, *get_vocabulary_key(f), *f.name.split("{}"))
            for index, f in enumerate(features)
            if is_split(f)
        ),
        "feature int, event_name string, attribute string, prefix string, suffix string",
    )
    reserved_names = (
        *KEY,
        *LABEL_COLUMNS,
        *existing_names,
        *(f.name for f in features if not is_split(f)),
    )
    reserved_df = create_local_dataframe(
        spark, ((name,) for name in reserved_names), "base_name string"
    )
    entry_columns = ("feature", "event_name", "attribute", "value")
    return (
        vocabulary.join(broadcast(templates), ["event_name", "attribute"])
        .selectExpr(*entry_columns, "concat(prefix, value, suffix) AS base_name")
        .unionByName(reserved_df, allowMissingColumns=True)
        .selectExpr("*", "translate(base_name, '.`', '__') AS safe")
        .selectExpr("*", r"regexp_replace(lower(safe), r'(__\d+)++\z', '') AS stem")
        .selectExpr(
            "*",
            r"""max(try_cast(regexp_extract(safe, r'__(\d{1,30})\z') AS DECIMAL(30)))
               OVER (PARTITION BY stem) AS last_ending""",
            """row_number() OVER (
                 PARTITION BY stem, lower(safe)
                 ORDER BY feature NULLS FIRST, safe != base_name, value != lower(value), value
               ) - 1 AS turn""",
        )
        .where("feature IS NOT NULL")
        .selectExpr(
            *entry_columns,
            "base_name",
            "IF(turn = 0, safe, safe || '__' || (greatest(last_ending, 1) + turn)) AS column_name",
        )
    )
