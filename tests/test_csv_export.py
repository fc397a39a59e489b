"""Tests for reading CSV exports. All input lines, including the malformed ones, are synthetic."""

import csv
import random
from datetime import datetime

import pytest

from stayline.operators.bounded import create_local_dataframe
from stayline.plans.exports import retention_from_export
from stayline.plans.ingest import ingest_export
from stayline.schema import EVENT_FIELDS
from stayline.sources.csv_export import Export
from stayline.sources.csv_format import NULL_TOKENS
from stayline.sources.store import Table
from tests.samples import EXAMPLE_LOG, csv_line, build_csv_export, write_files
from tests.support import assert_same_rows, by_key, make_event_log

HEADER = "#account_id,#event_time,#screen_width,#duration,myself"

LINES = {
    "a,2023-06-01 10:00:00,1080,1.5,true": "good",
    "a,2024-02-29 23:59:59.123456789,1080.0,-1,FALSE": "good",
    '"a","NA","N/A","","null"': "good",
    ",,-2147483648,,": "good",
    "": "blank",
    " ": "bad_width",
    "a,,,": "bad_width",
    "a,,,,,": "bad_width",
    'a,,,,"true': "bad_width",
    'a,,,,,,"cut': "bad_width",
    '"a"b,,,,': "bad_width",
    HEADER: "bad_value",
    "a,2023-06-31 10:00:00,,,": "bad_value",
    "a,0000-01-01 00:00:00,,,": "bad_value",
    "a,2023-06-01 24:00:00,,,": "bad_value",
    "a,2023-06-01,,,": "bad_value",
    "a,2023-06-01T10:00:00,,,": "bad_value",
    "a,,812.5,,": "bad_value",
    "a,,2147483648,,": "bad_value",
    "a,, 7,,": "bad_value",
    "a,,,12d,": "bad_value",
    "a,,,Infinity,": "bad_value",
    "a,,,,yes": "bad_value",
}


def _parse_csv_lines(spark, header: str, lines: list[str]) -> list[dict]:
    headers_df = create_local_dataframe(
        spark, [("1.csv", header)], "file_name string, header_line string"
    )
    rows = (("1.csv", *line) for line in enumerate(lines))
    lines_df = create_local_dataframe(
        spark, rows, "file_name string, line_id long, line_text string"
    )
    parsed_by_seq = by_key(Export.from_tables(headers_df, lines_df).lines, "seq")
    return [parsed_by_seq[seq] for seq in range(len(lines))]


@pytest.fixture(scope="module")
def typed(spark):
    return dict(zip(LINES, _parse_csv_lines(spark, HEADER, list(LINES))))


@pytest.mark.parametrize(("line", "status"), LINES.items())
def test_line_status(typed, line, status):
    assert typed[line]["status"] == status


def test_values_are_cast_to_schema_types(typed):
    row = typed["a,2024-02-29 23:59:59.123456789,1080.0,-1,FALSE"]
    assert {name: row[name] for name in EVENT_FIELDS if row[name] is not None} == {
        "account_id": "a",
        "event_time": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "screen_width": 1080,
        "duration": -1.0,
        "myself": False,
    }


def test_special_characters_round_trip(spark):
    rng = random.Random(3)
    tokens = ('"', '""', ",", "\\", " ", "NA", "nan", "é", "😀", "\u2028", "\t", "x")
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(800)
    ]
    rows.append(['a",' * 20_000, "", "b"])
    lines = [csv_line(row, quote_all=rng.random() < 0.3) for row in rows]
    assert list(csv.reader(lines)) == rows
    for row, parsed in zip(
        rows, _parse_csv_lines(spark, "stage,tab,rid", lines), strict=True
    ):
        expected = [None if field in NULL_TOKENS else field for field in row]
        assert [parsed["status"], parsed["stage"], parsed["tab"], parsed["rid"]] == [
            "good",
            *expected,
        ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = write_files(tmp_path / "odd name [é] 100%", build_csv_export(EXAMPLE_LOG))
    events = Export.from_folder(spark, folder).events()
    assert_same_rows(events.drop("seq"), make_event_log(spark, EXAMPLE_LOG).drop("seq"))


@pytest.fixture
def untidy_folder(tmp_path):
    return write_files(
        tmp_path / "export",
        {
            "9.csv": ['\ufeff"#account_id",#event_time', "a,", "", "b,soon", "c", "a,"],
            "10.csv/part-0": [
                "note,#account_id,myself",
                "x,a,",
                "note,#account_id,myself",
            ],
            "10.csv/part-1": ["#account_id", "b"],
            "10.csv/_SUCCESS": [],
            "11.csv": ["#account_id"],
            "12.csv": [],
            "13.CSV": ["#account_id", "z"],
            "14.csv.tmp": ["#account_id", "z"],
        },
    )


def test_audit_reports_counts_per_file(spark, untidy_folder):
    assert sorted(
        map(tuple, Export.from_folder(spark, untidy_folder).audit().collect())
    ) == [
        ("10.csv", 10, 31, 1, 3, 0, 0, 1, 2, 0, 2),
        ("11.csv", 11, 31, 0, 0, 0, 0, 0, 0, 0, 0),
        ("12.csv", 12, 32, 0, 0, 0, 0, 0, 0, 0, 0),
        ("9.csv", 9, 30, 0, 5, 1, 1, 1, 2, 0, 2),
    ]


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, untidy_folder, tmp_path, as_if_large
):
    for _ in range(2):
        events_table = ingest_export(
            Export.from_folder(spark, untidy_folder), f"{tmp_path}/out"
        )
    stored_rows = events_table.read().select("period", "account_id").collect()
    assert sorted(map(tuple, stored_rows)) == [(9, "a"), (9, "a"), (10, "a"), (10, "b")]
    assert events_table.notes["periods"] == [9, 10, 11, 12]
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine").read()
    assert sorted(
        map(tuple, quarantine_df.select("file_name", "problem", "line_text").collect())
    ) == [
        ("10.csv", "bad_value", "note,#account_id,myself"),
        ("9.csv", "bad_value", "b,soon"),
        ("9.csv", "bad_width", "c"),
    ]


def test_file_without_events_counts_as_period(spark, untidy_folder):
    rates = by_key(retention_from_export(spark, untidy_folder), "period")
    assert {period: row["retention_rate"] for period, row in rates.items()} == {
        9: 1.0,
        10: 0.0,
        11: None,
    }


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    accounts = [str(n) for n in range(1000)]
    folder = write_files(tmp_path, {"1.csv": ["#account_id", *accounts]})
    events = Export.from_folder(spark, folder).events()
    assert events.select("seq.offset").distinct().count() > 5
    assert [row.account_id for row in events.orderBy("seq").collect()] == accounts


def test_windows_line_endings(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"tab,myself\r\nhot,true\r\n")
    events = Export.from_folder(spark, str(tmp_path)).events()
    assert [tuple(row) for row in events.select("tab", "myself").collect()] == [
        ("hot", True)
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert retention_from_export(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        Export.from_folder(spark, f"{tmp_path}/nowhere")
