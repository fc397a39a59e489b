"""Compute hundreds of features by aggregating in long format and pivoting to wide at the end.

A *cell* holds one account's statistics for one tally and category. Each event is exploded only into
the few cells it contributes to, so its cost does not grow with the number of columns. Cells are
aggregated in two stages, first per counted item and then per cell. Both use map-side partial
aggregation, so no task ever holds all the events or all the distinct items of a skewed account.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stayline.features.spec import FeatureColumn, Statistic, Tally
from stayline.functions.scalars import nan_to_null
from stayline.functions.sql import any_of, is_one_of, text
from stayline.operators.bounded import create_local_dataframe
from stayline.schema import SHUFFLE_KEY

# A cell's partial aggregates, as name -> (per-event expression, merge function).
_PARTIAL_AGGREGATES = {
    "n_events": ("1L", "sum"),
    "n_amounts": ("nvl2(amount, 1L, 0L)", "sum"),
    "total": ("coalesce(amount, 0)", "sum"),
    "high": ("amount", "max"),
    "low": ("amount", "min"),
}

_STATISTICS = {
    "events": "sum(n_events)",
    "items": "sum(nvl2(item, n_events, 0))",
    "distinct_items": "count(item)",
    "sum": "sum(total)",
    "mean": "try_divide(sum(total), sum(n_amounts))",
    "max": "max(high)",
    "min": "min(low)",
}


def _select_by_tally(expressions: Iterable[str | None], default: str) -> str:
    """Build SQL that selects the expression at the row's ``_tally`` index."""
    indexes_by_expr: dict[str, list[str]] = {}
    for index, expression in enumerate(expressions):
        if expression:
            indexes_by_expr.setdefault(expression, []).append(str(index))
    branches = [
        f"WHEN _tally IN ({', '.join(indexes)}) THEN {expr}"
        for expr, indexes in indexes_by_expr.items()
    ]
    return f"CASE {' '.join(branches)} ELSE {default} END" if branches else default


def explode_by_tally(df: DataFrame, tallies: Sequence[Tally]) -> DataFrame:
    """Explode each event into one row per matching tally, adding ``_tally`` and ``_category``.

    ``_tally`` is the tally's index. ``_category`` is the empty string if the tally is not split.
    """

    def candidate_indexes_sql(event_name: str | None) -> str:
        indexes = [
            str(i)
            for i, tally in enumerate(tallies)
            if tally.event in (None, event_name)
        ]
        return f"CAST(array({', '.join(indexes)}) AS ARRAY<INT>)"

    event_names = list(dict.fromkeys(tally.event for tally in tallies))
    if None not in event_names:
        df = df.where(is_one_of("event_name", event_names))
    branches = [
        f"WHEN {text(e)} THEN {candidate_indexes_sql(e)}"
        for e in event_names
        if e is not None
    ]
    indexes_expr = candidate_indexes_sql(None)
    if branches:
        indexes_expr = f"CASE event_name {' '.join(branches)} ELSE {indexes_expr} END"
    conditions = (t.condition if t.where or t.event is None else None for t in tallies)
    category_exprs = (tally.by and f"CAST({tally.by} AS STRING)" for tally in tallies)
    return (
        df.withColumn("_tally", F.expr(f"explode({indexes_expr})"))
        .withColumn("_category", F.expr(_select_by_tally(category_exprs, "''")))
        .where(f"_category IS NOT NULL AND {_select_by_tally(conditions, 'true')}")
    )


class Cells:
    """The cells needed to compute a list of feature columns, each indexed by a ``slot``."""

    def __init__(
        self, columns: Collection[FeatureColumn], keys: Sequence[str] = SHUFFLE_KEY
    ):
        self._keys = keys
        required_stats = [
            (column, *stat) for column in columns for stat in column.feature.reads
        ]
        cells = dict.fromkeys(
            self._cell(column, tally) for column, tally, _ in required_stats
        )
        self._slots: Mapping[tuple[Tally, str], int] = {
            c: slot for slot, c in enumerate(cells)
        }
        self._kinds: dict[Tally, set[Statistic]] = {}
        for _, tally, kind in required_stats:
            self._kinds.setdefault(tally, set()).add(kind)
        self._blocks = list(
            dict.fromkeys(column.feature.zero_for for column in columns)
        )

    def parts(self, df: DataFrame) -> DataFrame:
        """Map each activity event to its ``item`` and initial aggregate values per ``slot``."""
        tallies = list(self._kinds)
        # The lookup is small: a few rows per column, and layouts cap the column count.
        slots_df = create_local_dataframe(
            df.sparkSession,
            (
                (tallies.index(tally), category, slot)
                for (tally, category), slot in self._slots.items()
            ),
            "_tally int, _category string, slot int",
        )
        item_expr = _select_by_tally(map(self._item, tallies), "CAST(NULL AS STRING)")
        amount_expr = _select_by_tally(
            (t.amount and nan_to_null(t.amount) for t in tallies), nan_to_null("NULL")
        )
        partial_exprs = (
            f"{expr} AS {name}" for name, (expr, _) in _PARTIAL_AGGREGATES.items()
        )
        return (
            explode_by_tally(df, tallies)
            .selectExpr(
                *self._keys,
                "_tally",
                "_category",
                f"{item_expr} item",
                f"{amount_expr} amount",
            )
            .join(broadcast(slots_df), ["_tally", "_category"])
            .selectExpr(*self._keys, "slot", "item", *partial_exprs)
        )

    @staticmethod
    def combine(partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by period, account, slot and item. Results can be re-merged."""
        merge_exprs = (
            F.expr(f"{merge_fn}({name}) AS {name}")
            for name, (_, merge_fn) in _PARTIAL_AGGREGATES.items()
        )
        return partials_df.groupBy(*partials_df.drop(*_PARTIAL_AGGREGATES).columns).agg(
            *merge_exprs
        )

    def gather(self, partials_df: DataFrame) -> DataFrame:
        """Aggregate to one row per period and account, with a ``cells`` map keyed by slot."""
        kinds = sorted(set().union(*self._kinds.values()))
        cell_fields = ", ".join(f"{_STATISTICS[kind]} AS `{kind}`" for kind in kinds)
        in_block_exprs = (
            any_of(f"cells[{self._slots[tally, '']}] IS NOT NULL" for tally in block)
            + f" AS in_block{index}"
            for index, block in enumerate(self._blocks)
        )
        return (
            partials_df.groupBy(*self._keys, "slot")
            .agg(F.expr(f"struct({cell_fields}) AS cell"))
            .groupBy(*self._keys)
            .agg(F.expr("map_from_entries(collect_list(struct(slot, cell))) AS cells"))
            .selectExpr("*", *in_block_exprs)
        )

    def sql(self, column: FeatureColumn) -> str:
        """Return the SQL expression that computes a feature column from the ``cells`` map."""
        in_block = f"in_block{self._blocks.index(column.feature.zero_for)}"
        return column.feature.sql(partial(self._lookup, column), in_block)

    def _lookup(self, column: FeatureColumn, tally: Tally, kind: Statistic) -> str:
        return f"cells[{self._slots[self._cell(column, tally)]}].`{kind}`"

    def _item(self, tally: Tally) -> str | None:
        if "distinct_items" in self._kinds[tally]:
            return f"CAST({tally.item} AS STRING)"
        # Without a distinct count, all non-null items can share one grouping key.
        return tally.item and f"nvl2({tally.item}, '', NULL)"

    @staticmethod
    def _cell(column: FeatureColumn, tally: Tally) -> tuple[Tally, str]:
        return tally, column.category if tally.by else ""
