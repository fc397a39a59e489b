"""Column layout of a wide feature table."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from stayline.features.spec import (
    AnyFeature,
    Feature,
    FeatureColumn,
    Last,
    Tally,
    is_split,
)
from stayline.features.vocabulary import (
    assign_column_names,
    vocabulary_from_events,
    get_vocabulary_key,
)
from stayline.operators.bounded import collect_at_most, create_local_dataframe
from stayline.operators.cleaning import APP_RULES, EventRules

# Spark cannot plan a table much wider than this. The long layouts have no such limit.
MAX_COLUMNS = 20_000


@dataclass(frozen=True)
class Layout:
    """Feature definitions and their category-to-column mapping.

    The layout is saved with a table or model so that new data gets exactly the same columns.

    Attributes:
        categories: a (feature index, category, column name) tuple for each column of a split
            feature.
    """

    features: tuple[AnyFeature, ...]
    categories: tuple[tuple[int, str, str], ...] = ()

    @classmethod
    def of(
        cls, features: Iterable[AnyFeature], vocabulary: DataFrame | None = None
    ) -> "Layout":
        """Build a layout, with a column for each value in ``vocabulary`` if provided."""
        layout = cls(tuple(dict.fromkeys(features)))
        if len({name.lower() for name in layout.names}) < len(layout.names):
            raise ValueError("two different features have the same name")
        return layout if vocabulary is None else layout.extended(vocabulary)

    @classmethod
    def discover(
        cls,
        events: DataFrame,
        features: Iterable[AnyFeature],
        rules: EventRules = APP_RULES,
    ) -> "Layout":
        """Infer a layout with a column for each category that occurs in ``events``."""
        layout = cls.of(features)
        return layout.extended(vocabulary_from_events(events, layout.features, rules))

    @cached_property
    def columns(self) -> list[FeatureColumn]:
        unsplit_columns = [
            (i, None, f.name) for i, f in enumerate(self.features) if not is_split(f)
        ]
        return [
            FeatureColumn(name, self.features[index], category)
            for index, category, name in sorted([*unsplit_columns, *self.categories])
        ]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def extended(self, vocabulary: DataFrame) -> "Layout":
        """Return a layout with columns added for new values. Existing columns keep their names."""
        if not any(map(is_split, self.features)):
            return self
        existing_df = create_local_dataframe(
            vocabulary.sparkSession,
            {
                (*get_vocabulary_key(self.features[index]), value)
                for index, value, _ in self.categories
            },
            "event_name string, attribute string, value string",
        )
        new_values_df = vocabulary.join(existing_df, existing_df.columns, "left_anti")
        new_columns_df = assign_column_names(
            new_values_df, self.features, (name for _, _, name in self.categories)
        )
        rows = collect_at_most(
            new_columns_df.select("feature", "value", "column_name"),
            MAX_COLUMNS - len(self.columns),
            "further feature columns; supply a vocabulary or use a long layout",
        )
        new_categories = (
            tuple(row) for row in rows if not self._is_repeat(row.feature, row.value)
        )
        return replace(
            self, categories=tuple(sorted([*self.categories, *new_categories]))
        )

    def _is_repeat(self, index: int, value: str) -> bool:
        """Return whether a feature split by event name duplicates an unsplit one for ``value``."""
        feature = self.features[index]
        if feature.by != "event_name":
            return False
        inputs = tuple(
            (replace(t, event=value, by=None), kind) for t, kind in feature.inputs
        )
        signature = (
            feature.name.replace("{}", value),
            inputs,
            feature.formula,
            feature.zero_for,
        )
        return any(
            isinstance(other, Feature)
            and (other.name, other.inputs, other.formula, other.zero_for) == signature
            for other in self.features
        )

    def to_dict(self) -> dict:
        """Serialize for JSON, including definitions so changes to the families do not affect it."""
        return asdict(self)

    @classmethod
    def from_dict(cls, saved: dict) -> "Layout":
        features = tuple(map(_feature_from_dict, saved["features"]))
        return cls(features, tuple(map(tuple, saved["categories"])))


def _feature_from_dict(saved: dict) -> AnyFeature:
    if "inputs" not in saved:
        return Last(saved["name"], saved["value"], tuple(saved["events"]))
    return Feature(
        saved["name"],
        tuple((Tally(**tally), kind) for tally, kind in saved["inputs"]),
        saved["formula"],
        tuple(Tally(**tally) for tally in saved["zero_for"]),
    )
