"""Interrupt each streaming job mid-batch, restart it, and compare with the batch result."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stayline.features.families import PROFILE, select_features
from stayline.features.layout import Layout
from stayline.features.wide import (
    build_feature_block,
    build_feature_table,
    build_labelled_table,
)
from stayline.operators.labels import get_active_accounts
from stayline.plans.ingest import ingest_export
from stayline.schema import EVENT_SCHEMA
from stayline.sources.csv_export import Export
from stayline.streaming import job as job_module
from stayline.streaming.accounts import ActiveAccounts, Features, Profiles
from stayline.streaming.ingest import ExportIngest, watch_export
from stayline.streaming.job import KeyedTable
from stayline.streaming.labels import RetentionLabels
from stayline.streaming.matchmaking import HourlyMatchmaking
from tests.samples import (
    EXAMPLE_LOG,
    edge_case_events,
    build_csv_export,
    write_files,
    write_log,
)
from tests.support import (
    assert_same_rows,
    at,
    by_key,
    event,
    make_event_log,
    stop_before_publishing,
)

EVENTS = edge_case_events(600)


@pytest.fixture(autouse=True)
def compact_often(monkeypatch):
    monkeypatch.setattr(job_module, "MAX_FOLDERS", 2)


class StreamHarness:
    """Feed event batches to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder: Path, job_cls, *job_args):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        reader = spark.readStream.schema(EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(str(self.inbox))
        self.job = lambda: job_cls(spark, f"{folder}/job", *job_args)

    def deliver(self, events: list[dict], fail_on_table: str | None = None) -> None:
        batch_dir = self.inbox / f"batch{len(list(self.inbox.iterdir()))}"
        batch_dir.mkdir()
        write_log(batch_dir, events)
        _run_available_now(self.job, self.stream, fail_on_table)


def _run_available_now(job_factory, stream, fail_on_table: str | None = None) -> None:
    if fail_on_table:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            with stop_before_publishing(fail_on_table):
                _run_available_now(job_factory, stream)
    job_factory().start(stream, availableNow=True).awaitTermination()


def _read_after_two_batches(harness: StreamHarness, fail_on_table: str):
    harness.deliver(EVENTS[300:])
    harness.deliver(EVENTS[:300], fail_on_table)
    return harness.job().read()


def test_active_accounts_match_batch_result(spark, tmp_path):
    actual = _read_after_two_batches(
        StreamHarness(spark, tmp_path, ActiveAccounts), "active"
    )
    assert_same_rows(actual, get_active_accounts(make_event_log(spark, EVENTS)))


def test_small_batch_prunes_active_account_buckets(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path, ActiveAccounts)
    harness.deliver(
        [event(period, f"A{n}", "click") for period in (1, 2) for n in range(200)]
    )
    accounts_df = harness.job().accounts_near(
        make_event_log(spark, [event(1, "A7", "click")])
    )
    assert [(row.period, row.account_id) for row in accounts_df.collect()] == [
        (1, "A7")
    ]
    accounts_df.explain()
    assert "EqualTo(bucket" in capsys.readouterr().out


def test_features_are_idempotent_on_batch_replay(spark, tmp_path):
    events = make_event_log(spark, EVENTS)
    layout = Layout.discover(
        events, select_features(["cte", "vcr", "dur"], profile=False)
    )
    actual = _read_after_two_batches(
        StreamHarness(spark, tmp_path, Features, layout), "features"
    )
    assert_same_rows(actual, build_feature_table(events, layout))
    with pytest.raises(ValueError, match="another layout"):
        Features(spark, f"{tmp_path}/job", Layout.of(layout.features))


def test_small_batch_prunes_feature_cell_buckets(spark, tmp_path, capsys):
    harness = StreamHarness(
        spark, tmp_path, Features, Layout.of(select_features(["cte"], profile=False))
    )
    harness.deliver([event(1, f"A{n}", "click") for n in range(200)])
    cells_df = harness.job().cells_near(
        make_event_log(spark, [event(1, "A7", "click")])
    )
    assert {row.account_id for row in cells_df.collect()} == {"A7"}
    cells_df.explain()
    assert "EqualTo(bucket" in capsys.readouterr().out


def test_older_event_does_not_overwrite_profile(spark, tmp_path):
    actual = _read_after_two_batches(
        StreamHarness(spark, tmp_path, Profiles), "profiles"
    )
    period_profiles = by_key(
        build_feature_block(make_event_log(spark, EVENTS), PROFILE)
    )
    latest_profiles = {
        account: period_profiles[period, account]
        for period, account in sorted(period_profiles)
    }
    assert by_key(actual.drop("seq"), "account_id") == latest_profiles


def test_future_timestamp_does_not_close_earlier_hourly_windows(spark, tmp_path):
    def make_match_event(name, time, **fields):
        return event(1, "A", name, event_time=time, game_type="wolf", **fields)

    future_time = at("10:00:00").replace(year=2090)
    harness = StreamHarness(spark, tmp_path, HourlyMatchmaking)
    harness.deliver(
        [
            make_match_event("game_match", at("10:00:00")),
            make_match_event("game_match_success", future_time),
        ]
    )
    late_events = [
        make_match_event("game_match", at("10:30:00")),
        make_match_event("game_match", None),
    ]
    harness.deliver(
        [
            *late_events,
            make_match_event("game_match_success", at("10:59:59"), duration=8.0),
        ],
        "hourly",
    )
    assert sorted(map(tuple, harness.job().read().collect())) == [
        (at("10:00:00"), "wolf", 2, 1, 0.5, 8.0),
        (future_time, "wolf", 0, 1, None, None),
    ]


def test_labels_are_emitted_only_after_next_period_completes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, RetentionLabels)
    harness.deliver(EXAMPLE_LOG[:16])
    assert harness.job().read().count() == 0

    harness.deliver(EXAMPLE_LOG[16:], "labels")
    labels = {key: row["retained"] for key, row in by_key(harness.job().read()).items()}
    assert labels == {(9, "A"): 1, (9, "B"): 1, (9, "C"): 0}

    late_event = event(10, "C", "click")
    harness.deliver([late_event])
    harness.job().finish()
    expected = build_labelled_table(
        make_event_log(spark, [*EXAMPLE_LOG, late_event]), Layout.of([])
    )
    assert_same_rows(harness.job().read(), expected)


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    files = build_csv_export(EXAMPLE_LOG)
    input_dir = tmp_path / "in box"
    # Add a synthetic malformed line.
    files["9.csv"].append("cut,short")
    write_files(
        input_dir,
        {"12.csv": files["12.csv"], "notes.txt": ["x"], "old/3.csv": files["9.csv"]},
    )
    stream = watch_export(spark, str(input_dir))

    def create_job():
        return ExportIngest(spark, f"{tmp_path}/job")

    _run_available_now(create_job, stream)
    write_files(input_dir, {"9.csv": files["9.csv"], "10.csv/part-0": files["10.csv"]})
    os.utime(input_dir / "9.csv", (1e9, 1e9))
    _run_available_now(create_job, stream, "events")

    job = create_job()
    export = Export.from_folder(spark, str(input_dir))
    assert_same_rows(job.read().drop("seq"), export.events().drop("seq"))
    quarantined_rows = job.quarantine.read().select("file_name", "line_text").collect()
    assert [tuple(row) for row in quarantined_rows] == [("9.csv", "cut,short")]
    assert by_key(job.overview(), "period")[9]["n_accounts"] == 4


def test_batch_and_streaming_ingest_cannot_share_output_folder(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1.csv": ["#account_id", "A"]})
    export = Export.from_folder(spark, input_dir)
    ingest_export(export, f"{tmp_path}/loaded")
    with pytest.raises(ValueError, match="loaded at once"):
        ExportIngest(spark, f"{tmp_path}/loaded")

    _run_available_now(
        lambda: ExportIngest(spark, f"{tmp_path}/watched"),
        watch_export(spark, input_dir),
    )
    with pytest.raises(ValueError, match="streaming job"):
        ingest_export(export, f"{tmp_path}/watched")


@pytest.mark.parametrize("keys", [["id"], ["period", "id"]])
def test_compaction_skips_large_folder_until_newer_data_is_as_large(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(job_module, "MAX_FOLDERS", 4)
    keyed_table = KeyedTable(spark, str(tmp_path), keys)

    def upsert(n_rows: int) -> list[str]:
        keyed_table.upsert(
            spark.range(n_rows).selectExpr("1L AS period", "id", f"{n_rows} AS batch")
        )
        (folders,) = keyed_table.table.folders.values()
        return folders

    def count_rows_by_batch() -> dict[int, int]:
        return dict(keyed_table.read().groupBy("batch").count().collect())

    (large_folder,) = upsert(20_000)
    upsert(30)
    upsert(20)
    oldest_folder, _ = upsert(10)
    assert oldest_folder == large_folder
    assert large_folder not in {
        path.removeprefix(f"{tmp_path}/") for path in keyed_table.table.superseded()
    }
    assert count_rows_by_batch() == {10: 10, 20: 10, 30: 10, 20_000: 19_970}

    upsert(30_000)
    assert len(upsert(5)) == 1
    assert count_rows_by_batch() == {5: 5, 30_000: 29_995}
