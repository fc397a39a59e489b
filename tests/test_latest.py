"""Tests for selecting values from each account's latest event."""

from datetime import datetime
from itertools import combinations, product

from stayline.features.families import PROFILE
from stayline.features.layout import Layout
from stayline.features.wide import build_feature_block, build_labelled_table
from stayline.operators import latest
from stayline.queries.tables import app_log
from stayline.streaming.accounts import Profiles
from tests.support import event, make_event_log


def test_profile_values_are_deduplicated_before_sorting(spark, awkward_dir, capsys):
    events = app_log(spark, awkward_dir)
    for table in (
        build_feature_block(events, PROFILE),
        build_labelled_table(events, Layout.of(PROFILE)),
    ):
        table.explain()
        plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
        first_stage = plan_above_scan.rpartition("Exchange")[2]
        assert "HashAggregate" in first_stage
        assert "Sort" not in first_stage


def test_selects_latest_event_with_boundary_timestamps_and_sequence_numbers(
    spark, settings
):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        # DST gap: Europe/Berlin skips from 02:00 to 03:00 on this date.
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 3, 31, 3, 15),
        datetime(2024, 3, 31, 3, 15, 0, 1),
        datetime.max,
        None,
    ]
    ascending_keys = [
        (time, seq) for time in times for seq in (None, -(2**63), 0, 1, 2**63 - 1)
    ]
    events = [
        event(1, str(account), "click") | {"event_time": time, "seq": seq, "city": city}
        for account, pair in enumerate(combinations(ascending_keys, 2))
        for (time, seq), city in zip(pair, ("earlier", "later"))
    ]
    cities = [
        row.city
        for row in build_feature_block(make_event_log(spark, events), PROFILE).collect()
    ]
    assert cities == ["later"] * (len(events) // 2)


def test_streaming_profiles_drop_superseded_rows_before_sorting(
    spark, awkward_dir, tmp_path, capsys
):
    Profiles(spark, str(tmp_path)).changes(app_log(spark, awkward_dir)).explain()
    assert "MapInArrow" in capsys.readouterr().out.rpartition("Sort ")[2]


def test_deduplication_keeps_latest_profile_with_null_sort_keys(spark, tmp_path):
    times = [datetime(1, 1, 1), datetime.max, None]
    ascending_keys = product((None, -1, 2), times, (None, -(2**63), 2**63 - 1))
    events = [
        event(period, str(account), "click", event_time=time, seq=seq, city=city)
        for account, pair in enumerate(combinations(ascending_keys, 2))
        for (period, time, seq), city in zip(pair, ("earlier", "later"))
    ]
    profiles = Profiles(spark, str(tmp_path)).changes(
        make_event_log(spark, events[::-1]).coalesce(1)
    )
    assert [row.city for row in profiles.collect()] == ["later"] * (len(events) // 2)


def test_drop_superseded_keeps_all_keys_when_buffer_limit_is_exceeded(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(latest, "HELD_ROWS", 40)
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id DIV 20 AS k", "struct(-id AS n) AS at"
    )
    remaining_rows = (
        latest.drop_superseded(df, ["k"], ["at"]).select("k", "at.n").collect()
    )
    assert {(k, -20 * k) for k in range(100)} <= set(remaining_rows)
    assert len(remaining_rows) < 120


def test_superseded_profiles_are_dropped_before_aggregation(spark, capsys):
    events = make_event_log(
        spark, [event(1, "A", "click", city=f"c{n}") for n in range(50)]
    )
    profiles = build_feature_block(events, PROFILE)
    profiles.explain()
    assert "MapInArrow" in capsys.readouterr().out.rpartition("HashAggregate")[2]
    assert [row.city for row in profiles.collect()] == ["c49"]
