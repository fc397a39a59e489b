"""Tests that incrementally updated tables match a full rebuild."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayline.features.families import select_features, get_features_by_name
from stayline.features.layout import Layout
from stayline.features.wide import build_labelled_table
from stayline.operators.cleaning import filter_behaviour_events
from stayline.operators.periods import list_periods
from stayline.plans.ingest import store_clean_events
from stayline.plans.late_events import merge_late_events
from stayline.plans.training import TrainingTable
from stayline.queries.tables import app_log
from stayline.schema import LATE_EVENT_SCHEMA
from stayline.sources.store import Table
from tests.samples import EXAMPLE_LOG, edge_case_events, edge_case_late_events
from tests.support import (
    Stopped,
    assert_same_rows,
    by_key,
    event,
    make_event_log,
    stop_before_publishing,
)

FEATURES = get_features_by_name("city", "CNT_total", "VIEW_rooms_uniqueRoomCnt")


def _build_training_table(spark, events, path) -> TrainingTable:
    training = TrainingTable(spark, str(path), FEATURES)
    training.build(events)
    return training


def test_extend_requires_only_new_period_events(spark, tmp_path):
    events = make_event_log(spark, EXAMPLE_LOG)
    training = TrainingTable(spark, f"{tmp_path}/training", FEATURES)
    training.extend(events, [9, 10])
    first_period_folders = training.table.folders[9]

    new_events = events.where("period = 12")
    with pytest.raises(Stopped), stop_before_publishing("training"):
        training.extend(new_events, [12])
    assert training.periods == [9, 10]

    reopened = TrainingTable.open(spark, f"{tmp_path}/training")
    assert reopened.extend(new_events, [12]) == {10, 12}
    assert reopened.extend(new_events, [12]) == set()
    assert reopened.table.folders[9] == first_period_folders
    assert_same_rows(
        reopened.table.read(),
        _build_training_table(spark, events, tmp_path / "full").table.read(),
    )


def test_backfill_relabels_previous_period(spark, tmp_path):
    events = make_event_log(spark, EXAMPLE_LOG)
    training = TrainingTable(spark, f"{tmp_path}/training", [])
    training.extend(events, [9, 12])
    assert by_key(training.cases())[9, "B"]["retained"] == 0
    assert training.extend(events, [9, 10, 12]) == {9, 10}
    labels = {key: row["retained"] for key, row in by_key(training.cases()).items()}
    assert labels == {(9, "A"): 1, (9, "B"): 1, (9, "C"): 0, (10, "A"): 1}


def test_new_category_adds_column(spark, tmp_path):
    events = make_event_log(spark, EXAMPLE_LOG)
    training = TrainingTable(
        spark,
        f"{tmp_path}/training",
        get_features_by_name("CLICK_BUTTON_{}", event="click"),
    )
    training.extend(events, [9])
    training.extend(events, [10])
    rows = by_key(training.read())
    assert training.layout.names == ["CLICK_BUTTON_visitor", "CLICK_BUTTON_wolf"]
    assert [rows[9, "A"][name] for name in training.layout.names] == [0, 1]
    assert [rows[10, "A"][name] for name in training.layout.names] == [1, 0]
    with pytest.raises(ValueError, match="other features"):
        TrainingTable(spark, f"{tmp_path}/training", select_features()).extend(
            events, [12]
        )


def test_late_event_merge_is_order_independent_and_idempotent(spark, tmp_path):
    events = edge_case_events(300)
    late_events = make_event_log(
        spark, edge_case_late_events(events), LATE_EVENT_SCHEMA
    )
    batch_table = Table(spark, f"{tmp_path}/once")
    incremental_table = Table(spark, f"{tmp_path}/piecemeal")
    for table in (batch_table, incremental_table):
        table.write(make_event_log(spark, events))

    merge_late_events(batch_table, late_events)
    with pytest.raises(Stopped), stop_before_publishing("piecemeal"):
        merge_late_events(incremental_table, late_events)
    for delivery_filter in ("delivery = 3", "delivery < 3"):
        merge_late_events(incremental_table, late_events.where(delivery_filter))
    assert merge_late_events(incremental_table, late_events) == []
    assert_same_rows(incremental_table.read(), batch_table.read())


def test_refresh_rewrites_only_partitions_affected_by_late_events(spark, tmp_path):
    events_table = Table(spark, f"{tmp_path}/events")
    events_table.write(
        make_event_log(spark, [event(period, "A", "click") for period in range(1, 6)])
    )
    training = TrainingTable(spark, f"{tmp_path}/training", FEATURES)
    training.refresh(events_table)
    folders_before = training.table.folders

    correction = event(3, "B", "flow_exposure", rid="r", seq=2, delivery=1)
    assert merge_late_events(
        events_table, make_event_log(spark, [correction], LATE_EVENT_SCHEMA)
    ) == [3]
    with pytest.raises(Stopped), stop_before_publishing("training"):
        training.refresh(events_table)
    assert training.refresh(events_table) == {2, 3}
    assert training.refresh(events_table) == set()

    assert [
        p for p in folders_before if training.table.folders[p] == folders_before[p]
    ] == [1, 4, 5]
    rebuilt = _build_training_table(spark, events_table.read(), tmp_path / "full")
    assert_same_rows(training.table.read(), rebuilt.table.read())


def test_refresh_matches_rebuild_when_categories_are_added_and_removed(spark, tmp_path):
    initial_events = [
        event(1, "A", "click", click_page="Wolf"),
        event(1, "A", "flow_exposure", tab="hot", rid="r"),
        event(1, "B", "game_match", game_type="relay"),
        event(2, "A", "on_mic"),
        event(3, "A", "click", click_page="mistake"),
    ]
    late_events = [
        event(3, "A", "click", click_page="wolf", seq=4),
        event(3, "A", "flow_click", tab="hot", rid="r", seq=5),
        event(3, "A", "flow_exposure", tab="festival", rid="r", seq=6),
        event(4, "B", "game_match_success", game_type="relay", duration=2.0, seq=7),
    ]
    events_table = Table(spark, f"{tmp_path}/events")
    features = select_features(["cb", "vcr", "gm"])
    events_table.write(make_event_log(spark, initial_events))
    training = TrainingTable(spark, f"{tmp_path}/training", features)
    training.refresh(events_table)
    first_period_folders = training.table.folders[1]
    merge_late_events(
        events_table,
        make_event_log(
            spark, [e | {"delivery": 1} for e in late_events], LATE_EVENT_SCHEMA
        ),
    )
    assert training.refresh(events_table) == {2, 3, 4}
    assert training.table.folders[1] == first_period_folders

    layout = Layout.discover(events_table.read(), features)
    assert training.layout == layout
    assert (
        "CLICK_BUTTON_Wolf__2" in layout.names
        and "CLICK_BUTTON_mistake" not in layout.names
    )
    rebuilt = build_labelled_table(
        events_table.read(), layout, {1: 2, 2: 3, 3: 4, 4: None}
    )
    assert_same_rows(TrainingTable.open(spark, training.table.path).read(), rebuilt)


def test_extend_on_sample_log_matches_rebuild_in_all_columns(spark, data_dir, tmp_path):
    events = app_log(spark, f"{data_dir}/sf0.001")
    periods = list_periods(events)
    training = TrainingTable(spark, f"{tmp_path}/training", select_features())
    training.extend(events, periods[:4])
    training.extend(events, periods)
    assert_same_rows(
        training.cases(),
        build_labelled_table(events, Layout.discover(events, select_features())),
    )


def test_merge_does_not_read_unaffected_partitions(spark, tmp_path):
    events_table = Table(spark, f"{tmp_path}/events")
    events_table.write(
        make_event_log(
            spark, [event(period, "A", "click") for period in (1, 1, 2, 2, 3, 3)]
        )
    )
    # Deliberately corrupt the files for period 2 so that any attempt to read them fails.
    for part_file in Path(events_table.path, events_table.folders[2][0]).glob(
        "*.parquet"
    ):
        part_file.write_bytes(b"unreadable")
    late_events = [event(3, "B", "click", seq=seq, delivery=1) for seq in (1, 4)]
    assert merge_late_events(
        events_table, make_event_log(spark, late_events, LATE_EVENT_SCHEMA)
    ) == [1, 3]
    assert dict(events_table.read([1, 3]).select("seq", "period").collect()) == {
        0: 1,
        1: 3,
        4: 3,
        5: 3,
    }


def test_clean_events_are_stored_sorted_by_account_and_time(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/clean")
    store_clean_events(make_event_log(spark, EXAMPLE_LOG[::-1]), table)
    part_files = sorted(Path(table.path, table.folders[9][0]).glob("*.parquet"))
    stored_rows = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    sort_keys = [
        (row["account_id"] or "", row["event_time"], row["seq"]) for row in stored_rows
    ]
    assert len(sort_keys) == 13
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(filter_behaviour_events(table.read()), table.read())
