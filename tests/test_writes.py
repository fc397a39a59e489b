"""Tests that events are written and upserted without a global sort or full shuffle."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stayline.operators import joins
from stayline.plans.late_events import merge_late_events
from stayline.queries import training
from stayline.sources.store import Table
from tests.support import Stopped


def test_concurrent_file_writers_stay_enabled_until_last_active_write_ends(
    spark, tmp_path
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_limits = []
    original_parquet = DataFrameWriter.parquet
    df = spark.range(0, 200, 1, 1).selectExpr("id % 40 AS period", "id")

    def parquet_with_nested_write(writer, path, **options):
        if "/first/" in path:
            Table(spark, f"{tmp_path}/second").write(df.limit(1), rebalance=False)
            observed_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path, **options)

    table = Table(spark, f"{tmp_path}/first")
    with patch.object(DataFrameWriter, "parquet", parquet_with_nested_write):
        table.write(df, rebalance=False)
    assert 0 < observed_limits[0] < 40
    assert spark.conf.get(config_key) == "0"
    assert sorted(table.read().collect()) == sorted(df.collect())


@pytest.mark.parametrize("n_words", [1, 1024])
def test_merge_keeps_most_events_in_one_file(spark, tmp_path, as_if_large, n_words):
    table = Table(spark, str(tmp_path))
    table.write(
        spark.range(0, 1000, 1, 1).selectExpr(
            "id AS seq", "1L AS period", "'old' AS kind"
        )
    )
    late_events = spark.range(995, 1003).selectExpr(
        "id seq", "1L period", "'new' kind", "1 delivery"
    )
    with patch.object(joins, "BITMAP_WORDS", n_words, create=True):
        assert merge_late_events(table, late_events) == [1]
    merged_rows = table.read().select("seq", "kind").collect()
    assert sorted(merged_rows) == [
        (seq, "old" if seq < 995 else "new") for seq in range(1003)
    ]
    part_files = Path(tmp_path, *table.folders[1]).glob("*.parquet")
    assert max(pq.read_metadata(part_file).num_rows for part_file in part_files) > 800


@pytest.mark.parametrize(
    "query", [training.stored_table_export, training.training_table_refresh]
)
def test_event_log_is_written_without_shuffle(spark, awkward_dir, query):
    with patch.object(
        Table, "_write_files", side_effect=Stopped
    ) as mock_write_files, pytest.raises(Stopped):
        query(spark, awkward_dir)
    _, _, rebalance = mock_write_files.call_args.args
    assert not rebalance
