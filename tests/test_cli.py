import duckdb
import pytest

from stayline import cli
from stayline.plans.training import TrainingTable
from stayline.schema import LATE_EVENT_SCHEMA
from stayline.sources.store import Table
from tests.samples import (
    EXAMPLE_LOG,
    build_csv_export,
    events_with_signal,
    write_files,
    write_log,
)
from tests.support import by_key, event, make_event_log


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def _read_csv(csv_dir: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{csv_dir}/*.csv'").fetchall()


def test_daily_run_ingests_new_files(spark, run, tmp_path):
    files = build_csv_export(EXAMPLE_LOG)
    export_dir = tmp_path / "export"
    output_dir = tmp_path / "out"
    for file_names in (["9.csv", "10.csv"], ["12.csv"]):
        write_files(export_dir, {name: files[name] for name in file_names})
        run(f"watch {export_dir} {output_dir}")
        run(f"features {output_dir}/events {output_dir}/training --families cte")
    cases = by_key(TrainingTable.open(spark, f"{output_dir}/training").cases())
    assert {
        key: (c["city"], c["CNT_total"], c["retained"]) for key, c in cases.items()
    } == {
        (9, "A"): (None, 6, 1),
        (9, "B"): ("Y", 5, 1),
        (9, "C"): (None, 1, 0),
        (10, "A"): (None, 1, 1),
    }


def test_merges_late_events_into_stored_log(spark, run, tmp_path):
    write_log(tmp_path, [event(1, "A", "click", seq=1)])
    late_events = [event(2, "A", "click", seq=2, delivery=1)]
    make_event_log(spark, late_events, LATE_EVENT_SCHEMA).write.parquet(
        f"{tmp_path}/late"
    )
    run(f"store {tmp_path}/app_log.parquet {tmp_path}/events")
    run(f"merge {tmp_path}/late {tmp_path}/events")
    stored_df = Table(spark, f"{tmp_path}/events").read()
    assert dict(stored_df.select("period", "delivery").collect()) == {1: None, 2: 1}


def test_store_and_backtest_preserve_period_of_header_only_file(spark, run, tmp_path):
    files = build_csv_export(events_with_signal(n_periods=4, n_accounts=60))
    output_dir = tmp_path / "out"
    files["3.csv"] = files["3.csv"][:1]
    run(f"ingest {write_files(tmp_path / 'export', files)} {output_dir}")
    run(f"store {output_dir}/events {output_dir}/copy")
    run(f"backtest {output_dir}/copy {output_dir} --families cte --trees 1")
    scores_df = Table(spark, f"{output_dir}/scores").read()
    assert list(
        map(tuple, scores_df.groupBy("period", "retained").count().collect())
    ) == [(2, 0, 60)]
    with pytest.raises(ValueError, match="loaded from CSV"):
        run(f"merge {write_log(tmp_path, [])}/app_log.parquet {output_dir}/events")


def test_reports_include_all_sixty_periods(run, tmp_path):
    files = build_csv_export(
        [event(period, "A", "click") for period in range(101, 161)]
    )
    export_dir = write_files(tmp_path / "export", files)
    assert "160.csv" in run(f"audit {export_dir}")
    assert "|159 " in run(f"retention {export_dir} --output {tmp_path}/rates")
    assert _read_csv(f"{tmp_path}/rates", "period") == [
        (period,) for period in range(101, 160)
    ]


def test_export_contains_only_current_rows(spark, run, tmp_path):
    table = Table(spark, f"{tmp_path}/events")
    output_dir = tmp_path / "out"
    for cities in (["old"], [None, ""]):
        table.write(
            make_event_log(
                spark, [event(1, "A", "click", city=city) for city in cities]
            )
        )
        run(f"export {table.path} {output_dir}")
    exported = duckdb.sql(
        f"SELECT period, city FROM '{output_dir}/rows/*.parquet' ORDER BY seq"
    )
    assert exported.fetchall() == [(1, None), (1, "")]
    assert ("city", "string", 2, 1) in _read_csv(f"{output_dir}/summary", "*")
    assert "msg_type" in run(f"summary {table.path}")

    (tmp_path / "taken" / "rows").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run(f"export {table.path} {tmp_path}/taken")


def test_legacy_layout_supports_any_feature_family(spark, run, awkward_dir, tmp_path):
    events_path = f"{awkward_dir}/app_log.parquet"
    run(
        f"features {events_path} {tmp_path} --stacked --legacy-clock --families ai cb vp vcr gm ir dur"
    )
    blocks_df = Table(spark, f"{tmp_path}/cases").read().select("block")
    assert blocks_df.dropna().distinct().count() == 47


def test_rejects_unknown_feature_family(run):
    with pytest.raises(SystemExit):
        run("run in out --families xyz")
