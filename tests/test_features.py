import json
from functools import cache

import pytest

from stayline.features import layout as layout_module
from stayline.features.families import (
    FAMILIES,
    PROFILE,
    select_features,
    get_features_by_name,
)
from stayline.features.layout import Layout
from stayline.features.long import build_dense_rows, build_sparse_rows
from stayline.features.spec import Feature, Tally, count, is_split, statistic
from stayline.features.stacked import stack_feature_blocks
from stayline.features.vocabulary import vocabulary_from_values
from stayline.features.wide import (
    build_feature_block,
    build_feature_table,
    build_labelled_table,
)
from stayline.operators.bounded import create_local_dataframe
from stayline.queries import layouts
from stayline.queries.tables import app_log
from stayline.sources.logs import normalize_event_log
from tests import brute_force
from tests.samples import EXAMPLE_LOG, edge_case_events
from tests.support import assert_same_rows, at, by_key, event, make_event_log


@pytest.fixture(scope="module")
def worked(spark):
    events = make_event_log(spark, EXAMPLE_LOG)
    return by_key(
        build_labelled_table(events, Layout.discover(events, select_features(FAMILIES)))
    )


def test_passive_event_counts_as_retention_but_creates_no_training_row(worked):
    labels = {
        key: (row["label_period"], row["retained"]) for key, row in worked.items()
    }
    assert labels == {
        (9, "A"): (10, 1),
        (9, "B"): (10, 1),
        (9, "C"): (10, 0),
        (10, "A"): (12, 1),
    }


@pytest.mark.parametrize(
    ("account", "column", "expected"),
    [
        ("A", "CNT_total", 6),
        ("A", "event_CNT_unique", 4),
        ("A", "time_min", 8.5),
        ("A", "time_max", 10.75),
        ("A", "city", None),
        ("A", "register_days", 8),
        ("A", "VIEW_rooms_TAB_hot", 3),
        ("A", "VIEW_rooms_TAB_hot_roomCnt", 2),
        ("A", "VIEW_rooms_TAB_hot_uniqueRoomCnt", 1),
        ("A", "is_slide_TAB_hot", 0),
        ("A", "RATE_click_rooms_TAB_hot", 0.5),
        ("A", "DURATION_room_sum", 0),
        ("A", "DURATION_room_mean", None),
        ("A", "Duration_sum", 120),
        ("A", "CLICK_in_game_page", 1),
        ("A", "CLICK_in_mine_page", 0),
        ("B", "city", "Y"),
        ("B", "CLICK_in_game_page", None),
        ("B", "CLICK_BUTTON_search", None),
        ("B", "CLICK_in_rooms_page", None),
        ("B", "VIEW_page_others_home_nunique", 0),
        ("B", "RATE_game_match_success_TYPE_wolf", 0.5),
        ("C", "ai_guide_LAST_from", "home"),
        ("C", "churned", 1),
    ],
)
def test_features_match_hand_computed_values(worked, account, column, expected):
    assert worked[9, account][column] == expected


def test_all_feature_columns_match_brute_force(spark, awkward_dir):
    layout = Layout.discover(
        app_log(spark, awkward_dir), select_features(FAMILIES, profile=False)
    )
    table = by_key(layouts.feature_table(spark, awkward_dir))
    visits = brute_force.group_events_by_visit(edge_case_events())
    compute_expected = cache(
        lambda key, category: brute_force.compute_features(visits[key], category)
    )

    assert set(table) == {
        key
        for key, rows in visits.items()
        if any(r["event_name"] != "ta_app_end" for r in rows)
    }
    assert {column.feature for column in layout.columns} == set(layout.features)
    assert {row["is_slide_TAB_hot"] for row in table.values()} == {None, 0, 1}
    for name, feature, category in layout.columns:
        feature_key = (
            (feature.name, feature.event) if "BUTTON" in feature.name else feature.name
        )
        expected = [compute_expected(key, category)[feature_key] for key in table]
        assert [row[name] for row in table.values()] == pytest.approx(expected), name


def test_direct_and_cell_based_aggregation_match(spark, awkward_dir):
    events = app_log(spark, awkward_dir)
    unsplit_features = [
        f
        for f in select_features(FAMILIES)
        if isinstance(f, Feature) and not is_split(f)
    ]
    direct_df = build_feature_table(events, Layout.of(unsplit_features))
    cell_based_df = build_feature_table(
        events.repartition(5), Layout.of([*unsplit_features, *PROFILE])
    )
    assert_same_rows(cell_based_df.select(direct_df.columns), direct_df)


def test_legacy_clock_uses_seconds(spark):
    features = select_features(["get"], profile=False, legacy_clock=True)
    row = by_key(build_feature_block(make_event_log(spark, EXAMPLE_LOG), features))[
        9, "A"
    ]
    assert (row["time_min"], row["time_max"]) == (8.25, 10.8)


def test_null_event_time_sorts_as_latest(spark):
    events = [
        event(1, "A", "x", city="X"),
        event(1, "A", "x", city="Y", event_time=at("23:00:00")),
    ]
    assert (
        build_feature_block(make_event_log(spark, events), PROFILE).first().city == "X"
    )


def test_scroll_flag_requires_more_than_five_distinct_rooms(spark):
    events = [
        event(1, account, "flow_exposure", tab="hot", rid=rid)
        for account, rooms in {"five": "abcdeee", "six": "abcdef"}.items()
        for rid in rooms
    ]
    events.append(event(1, "clicker", "flow_click", tab="new", rid="a"))
    flags = build_dense_rows(
        make_event_log(spark, events), get_features_by_name("is_slide_TAB_{}")
    )
    assert {
        tuple(row) for row in flags.select("account_id", "category", "value").collect()
    } == {
        ("five", "hot", 0),
        ("six", "hot", 1),
        ("clicker", "hot", 0),
    }


def test_stacked_blocks_populate_only_their_own_accounts_and_columns(spark):
    blocks = {
        "guide": get_features_by_name("ai_guide_LAST_from"),
        "stay": get_features_by_name("DURATION_room_sum"),
        "pages": get_features_by_name("VIEW_page_{}"),
    }
    events = [
        event(1, "A", "ai_guide"),
        event(1, "A", "view_page"),
        event(1, "B", "exit_room"),
        event(1, "B", "view_page", page_name="help"),
    ]
    assert sorted(
        map(
            tuple, stack_feature_blocks(make_event_log(spark, events), blocks).collect()
        )
    ) == [
        (1, "A", "guide", None, None, None),
        (1, "B", "pages", None, None, 1),
        (1, "B", "stay", None, 0.0, None),
    ]


def test_custom_log_supports_arbitrary_column_names(spark):
    rows = [(7, "buy", at("10:00:00"), n, "books", 2.5) for n in (1, 2)]
    schema = "who int, slot string, tally timestamp_ntz, split int, category string, amount double"
    events = normalize_event_log(
        create_local_dataframe(spark, rows, schema), "who", "slot", "tally", "split"
    )
    features = [
        statistic("spend_{}", Tally("buy", by="category", amount="amount"), "sum")
    ]
    wide_df = build_feature_table(events, Layout.discover(events, features))
    assert wide_df.first().asDict() == {
        "period": 20200609,
        "account_id": 7,
        "spend_books": 5.0,
    }
    assert tuple(build_sparse_rows(events, features).first())[-2:] == (
        "spend_books",
        5.0,
    )


def test_event_names_are_not_interpreted_as_sql(spark):
    name = "it's \\ ${spark.master} {0}"
    sparse_df = build_sparse_rows(
        make_event_log(spark, [event(1, "A", name), event(1, "A", "x")]),
        [count("n", name)],
    )
    assert [(row.event_name, row.value) for row in sparse_df.collect()] == [(name, 1)]


def test_invalid_feature_configuration_raises():
    with pytest.raises(ValueError, match="unknown feature family 'xyz'"):
        select_features(["ai", "xyz"])
    with pytest.raises(ValueError, match="2 features"):
        get_features_by_name("CLICK_BUTTON_{}")
    with pytest.raises(ValueError, match="same name"):
        Layout.of([count("n", "a"), count("N", "b")])
    with pytest.raises(ValueError, match="split by the same column"):
        Feature("n_{}", ((Tally("a", "tab"), "events"), (Tally("a"), "events")))


def _page_names(spark, values, layout=None):
    layout = layout or Layout.of(FAMILIES["vp"])
    layout = layout.extended(
        vocabulary_from_values(spark, layout.features, {"page_name": values})
    )
    return layout, {
        value: name.removeprefix("VIEW_page_") for _, value, name in layout.categories
    }


def test_colliding_categories_get_unique_column_names(spark):
    _, names = _page_names(
        spark, ["A", "a", "a__2", "a.b", "a`b", "a_b", "shop", "页", ""]
    )
    assert names == {
        "a": "a",
        "a__2": "a__2",
        "A": "A__3",
        "a_b": "a_b",
        "a.b": "a_b__2",
        "a`b": "a_b__3",
        "shop": "shop__2",
        "页": "页",
        "": "",
    }


def test_new_categories_do_not_rename_existing_columns(spark):
    layout, _ = _page_names(spark, ["A"])
    assert _page_names(spark, ["a", "A"], layout)[1] == {"A": "A", "a": "a__2"}


def test_generated_column_names_are_unique_and_start_with_base_name(spark, awkward_dir):
    rows = layouts.feature_names(spark, awkward_dir).collect()
    names = {row.column_name.lower() for row in rows}
    assert len(names) == len(rows) == 23
    assert "view_page_shop" not in names
    for row in rows:
        assert row.column_name.startswith(
            row.base_name.replace(".", "_").replace("`", "_")
        )


def test_count_shared_by_two_families_is_deduplicated(spark):
    events = make_event_log(
        spark, [event(1, "A", "enter_room"), event(1, "A", "total")]
    )
    names = Layout.discover(events, select_features(["cte", "cee", "ir"])).names
    count_columns = {
        name for name in names if name.startswith(("CNT_enter_room", "CNT_total"))
    }
    assert count_columns == {"CNT_enter_room", "CNT_total", "CNT_total__2"}


def test_stored_vocabulary_reproduces_discovered_layout(spark, awkward_dir):
    layout = Layout.of(
        select_features(), layouts.feature_vocabulary(spark, awkward_dir)
    )
    assert layout == Layout.discover(app_log(spark, awkward_dir), select_features())
    assert layout == Layout.from_dict(json.loads(json.dumps(layout.to_dict())))


def test_exceeding_column_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(layout_module, "MAX_COLUMNS", 7)
    with pytest.raises(ValueError, match="long layout"):
        _page_names(spark, ["a", "b", "c"])
