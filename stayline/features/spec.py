"""Declarative feature definitions.

A feature is a specification of which events to read and which statistic to compute. This allows
any selection of features to be computed together, and lets the wide table, the long layouts and
the streaming job share one definition. Expressions are Spark SQL over the event columns.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from stayline.functions.sql import is_one_of, text

Statistic = Literal["events", "items", "distinct_items", "sum", "mean", "max", "min"]


@dataclass(frozen=True)
class Tally:
    """The events to aggregate per account and period. If none match, all statistics are null.

    Attributes:
        event: the event name, or None for all behaviour events.
        by: a column that splits the events into one group per non-null value.
        where: an additional filter on the events.
        item: the expression counted by ``items`` and ``distinct_items``, ignoring nulls.
        amount: the expression aggregated by ``sum``, ``mean``, ``max`` and ``min``, ignoring null
            and NaN. If no values remain, the sum is 0.
    """

    event: str | None = None
    by: str | None = None
    where: str | None = None
    item: str | None = None
    amount: str | None = None

    @property
    def condition(self) -> str:
        event_filter = (
            "is_behaviour" if self.event is None else f"event_name = {text(self.event)}"
        )
        return f"{event_filter} AND ({self.where})" if self.where else event_filter

    def per(self, column: str) -> "Tally":
        return replace(self, by=column)

    def narrowed(self, condition: str) -> "Tally":
        return replace(
            self, where=f"({self.where}) AND ({condition})" if self.where else condition
        )


@dataclass(frozen=True)
class Feature:
    """A numeric feature computed from the statistics of one or more tallies.

    Attributes:
        name: the column name. If the tallies are split, ``{}`` is a placeholder for the category,
            and there is one column for each category of the first input.
        inputs: the statistics that ``formula`` refers to as ``{0}``, ``{1}`` and so on.
        zero_for: if given, missing inputs default to 0 for an account with events in any of these
            tallies, and the feature is null for all other accounts.
    """

    name: str
    inputs: tuple[tuple[Tally, Statistic], ...]
    formula: str = "{0}"
    zero_for: tuple[Tally, ...] = ()

    def __post_init__(self):
        if len({tally.by for tally, _ in self.inputs}) != 1:
            raise ValueError(
                f"{self.name}: all inputs must be split by the same column"
            )
        if self.name.count("{}") != (self.by is not None):
            raise ValueError(
                f"{self.name}: a name holds {{}} once if it is split, else never"
            )
        if any(tally.by for tally in self.zero_for):
            raise ValueError(f"{self.name}: zero_for takes tallies that are not split")

    @property
    def event(self) -> str | None:
        return self.inputs[0][0].event

    @property
    def by(self) -> str | None:
        return self.inputs[0][0].by

    @property
    def reads(self) -> tuple[tuple[Tally, Statistic], ...]:
        """All statistics needed to compute the feature."""
        return (*self.inputs, *((tally, "events") for tally in self.zero_for))

    def sql(
        self, get_stat_expr: Callable[[Tally, Statistic], str], zero_fill_condition: str
    ) -> str:
        """Build the feature's SQL from a statistic resolver and the ``zero_for`` predicate."""
        input_exprs = [get_stat_expr(*source) for source in self.inputs]
        if not self.zero_for:
            return self.formula.format(*input_exprs)
        zero_filled_expr = self.formula.format(
            *(f"coalesce({expr}, 0L)" for expr in input_exprs)
        )
        return f"IF({zero_fill_condition}, {zero_filled_expr}, NULL)"


@dataclass(frozen=True)
class Last:
    """A feature that takes ``value``, even if null, from the account's latest event in ``events``.

    If ``events`` is empty, the latest behaviour event is used.
    """

    name: str
    value: str
    events: tuple[str, ...] = ()

    @property
    def condition(self) -> str:
        return is_one_of("event_name", self.events) if self.events else "is_behaviour"


AnyFeature = Feature | Last


class FeatureColumn(NamedTuple):
    """One column of a wide table: a feature and, if it is split, one of its categories."""

    name: str
    feature: AnyFeature
    category: str | None = None


def is_split(feature: AnyFeature) -> bool:
    """Return whether the feature has one column per category."""
    return isinstance(feature, Feature) and feature.by is not None


def statistic(name: str, tally: Tally, stat: Statistic) -> Feature:
    return Feature(name, ((tally, stat),))


def count(
    name: str, event: str | None, by: str | None = None, where: str | None = None
) -> Feature:
    return statistic(name, Tally(event, by, where), "events")


def distinct(
    name: str, event: str | None, item: str, where: str | None = None
) -> Feature:
    return statistic(name, Tally(event, where=where, item=item), "distinct_items")


def summary(name: str, tally: Tally) -> list[Feature]:
    """Define sum, mean, max and min features for an amount, replacing ``{stat}`` in the name."""
    stats = ("sum", "mean", "max", "min")
    return [statistic(name.replace("{stat}", stat), tally, stat) for stat in stats]


def span(name: str, tally: Tally) -> list[Feature]:
    """Define min, max and range features for an amount, replacing ``{stat}`` in the name."""
    return [
        statistic(name.replace("{stat}", "min"), tally, "min"),
        statistic(name.replace("{stat}", "max"), tally, "max"),
        Feature(
            name.replace("{stat}", "range"),
            ((tally, "max"), (tally, "min")),
            "{0} - {1}",
        ),
    ]


def rate(name: str, numerator: Tally, denominator: Tally, stat: Statistic) -> Feature:
    """Define the ratio of two tallies. It is null for a zero denominator and not capped at 1."""
    return Feature(
        name, ((numerator, stat), (denominator, stat)), "try_divide({0}, {1})"
    )


def presence(name: str, tallies: Iterable[Tally]) -> Feature:
    """Define a feature that is non-null exactly when the account has an event in any tally."""
    inputs = tuple((tally, "events") for tally in dict.fromkeys(tallies))
    placeholders = ", ".join(f"{{{index}}}" for index in range(len(inputs)))
    return Feature(name, inputs, f"coalesce({placeholders})")


def zero_filled(
    membership_tallies: Iterable[Tally], *features: Feature
) -> list[Feature]:
    return [
        replace(feature, zero_for=tuple(membership_tallies)) for feature in features
    ]
