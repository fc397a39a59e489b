"""The legacy layout of the feature table, in which blocks of features are stacked as rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from stayline.features.families import select_features
from stayline.features.layout import Layout
from stayline.features.spec import AnyFeature, Last, Tally, presence
from stayline.features.wide import build_feature_table
from stayline.functions.sql import identifier, text
from stayline.operators.cleaning import APP_RULES, EventRules
from stayline.schema import KEY

# Maps each page-view feature to its legacy block name.
_PAGE_BLOCKS = {
    "VIEW_page_{}": "pages",
    "VIEW_page_shop": "shop",
    "VIEW_page_skill": "skill",
    "VIEW_page_my_home": "home",
    "VIEW_page_others_home": "home",
    "VIEW_page_others_home_nunique": "visited",
}


def _remove_split(tally: Tally) -> Tally:
    return (
        replace(tally, by=None).narrowed(f"{tally.by} IS NOT NULL")
        if tally.by
        else tally
    )


def _get_membership_tallies(feature: AnyFeature) -> Sequence[Tally]:
    """Return the tallies that determine whether an account belongs to the feature's block."""
    if isinstance(feature, Last):
        return [Tally(event_name) for event_name in feature.events or [None]]
    return feature.zero_for or [_remove_split(tally) for tally, _ in feature.inputs]


def build_legacy_blocks(
    family_codes: Iterable[str], legacy_clock: bool
) -> dict[str, list[AnyFeature]]:
    """Group the features of the given families into legacy blocks.

    In the feed, matchmaking and room families, features that aggregate the same count or amount
    over the same events share a block, named after its first feature.
    """
    blocks, block_names = {}, {}
    for code in dict.fromkeys(family_codes):
        for feature in select_features(
            [code], profile=False, legacy_clock=legacy_clock
        ):
            block_name = _PAGE_BLOCKS.get(feature.name, code)
            if isinstance(feature, Last):
                block_name = feature.name
            elif code == "cb":
                block_name = feature.event
            elif code in ("vcr", "gm", "ir"):
                tally, stat = feature.inputs[0]
                measure = (
                    stat if stat in ("events", "items", "distinct_items") else "amount"
                )
                block_name = block_names.setdefault(
                    (tally, measure), feature.name.replace("{}", "*")
                )
                feature = replace(
                    feature, zero_for=feature.zero_for and (_remove_split(tally),)
                )
            blocks.setdefault(block_name, []).append(feature)
    return blocks


def stack_feature_blocks(
    events: DataFrame,
    blocks: Mapping[str, Sequence[AnyFeature]],
    rules: EventRules = APP_RULES,
    on_every_row: Sequence[AnyFeature] = (),
) -> DataFrame:
    """Return one row per period, account and ``block`` it belongs to, with other blocks' columns null.

    If ``on_every_row`` features are given, an account in no block still gets one row for them.
    """
    block_by_feature = {
        feature: text(block)
        for block, features in blocks.items()
        for feature in features
    }
    indicators = {
        text(block): presence(
            f"_in{index}",
            (tally for f in features for tally in _get_membership_tallies(f)),
        )
        for index, (block, features) in enumerate(blocks.items())
    }
    layout = Layout.discover(
        events, [*on_every_row, *block_by_feature, *indicators.values()], rules
    )
    membership_exprs = (
        f"nvl2({indicator.name}, {block}, NULL)"
        for block, indicator in indicators.items()
    )
    output_exprs = (
        f"IF(block = {block_by_feature[feature]}, {identifier(name)}, NULL) AS {identifier(name)}"
        for name, feature, _ in layout.columns
        if feature in block_by_feature
    )
    shared_columns = (
        identifier(name)
        for name, feature, _ in layout.columns
        if feature in on_every_row
    )
    explode_fn = "explode_outer" if on_every_row else "explode"
    return (
        build_feature_table(events, layout, rules)
        .selectExpr(
            "*",
            f"{explode_fn}(array_compact(array({', '.join(membership_exprs)}))) AS block",
        )
        .selectExpr(*KEY, "block", *shared_columns, *output_exprs)
    )
