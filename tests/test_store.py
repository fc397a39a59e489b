from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from stayline.operators.bounded import collect_at_most, create_local_dataframe
from stayline.sources import files
from stayline.sources.scratch import shared_folder
from stayline.sources.store import Table
from tests.support import Stopped, stop_before_publishing


def _make_df(spark, *rows):
    return create_local_dataframe(spark, rows, "period long, value string")


def _read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, f"{tmp_path}/odd [name]/table")
    seeded_table.write(_make_df(spark, (1, "a"), (2, "b"), (3, "c")), notes={"step": 1})
    return seeded_table


def test_write_overwrites_only_specified_partitions(spark, table):
    original_folders = table.folders
    table.write(_make_df(spark, (2, "new")), periods=[2, 3])
    assert _read_sorted_rows(table) == [(1, "a"), (2, "new")]
    assert table.folders[1] == original_folders[1]
    assert table.superseded() == [
        f"{table.path}/{original_folders[period][0]}" for period in (2, 3)
    ]
    assert all(Path(folder).exists() for folder in table.superseded())


def test_interrupted_write_leaves_data_and_metadata_unchanged(spark, table):
    with pytest.raises(Stopped), stop_before_publishing("table"):
        table.write(_make_df(spark, (1, "lost")), notes={"step": 2})
    reopened = Table(spark, table.path)
    assert (_read_sorted_rows(reopened), reopened.notes) == (
        [(1, "a"), (2, "b"), (3, "c")],
        {"step": 1},
    )
    reopened.append(_make_df(spark, (1, "more")))
    assert _read_sorted_rows(table) == [(1, "a"), (1, "more"), (2, "b"), (3, "c")]


def test_new_column_is_null_in_older_partitions(spark, table):
    table.write(_make_df(spark, (3, "c")).selectExpr("*", "7 AS extra"), periods=[2, 3])
    assert _read_sorted_rows(table) == [(1, "a", None), (3, "c", 7)]


def test_empty_overwrite_preserves_schema(spark, table):
    table.write(_make_df(spark))
    assert (table.read().columns, table.read().count()) == (["period", "value"], 0)


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    files.publish_line(spark, f"{tmp_path}/record", "first")
    with pytest.raises(FileExistsError):
        files.publish_line(spark, f"{tmp_path}/record", "second")
    assert files.first_line(spark, f"{tmp_path}/record") == "first"


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def _fake_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = _fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_fake_cluster_session({}))
