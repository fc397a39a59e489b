"""Tests for the physical plan properties that let jobs scale to large event logs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from stayline.features.families import FAMILIES, select_features, get_features_by_name
from stayline.features.layout import Layout
from stayline.features.long import build_dense_rows
from stayline.features.wide import build_feature_block, build_labelled_table
from stayline.operators.joins import lookup_join
from stayline.operators.periods import filter_periods
from stayline.queries import exports, feed, rooms, training
from stayline.queries.tables import app_log
from stayline.sources.store import Table
from stayline.streaming.accounts import Features


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("families", [["vcr"], list(FAMILIES)])
def test_more_families_add_no_scans_or_shuffles(
    spark, awkward_dir, plan_of, as_if_large, families
):
    events = app_log(spark, awkward_dir)
    plan = plan_of(
        build_labelled_table(events, Layout.discover(events, select_features(families)))
    )
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange hashpartitioning") == 5
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|Window|Expand", plan
    )


def _assert_partial_aggregation_before_shuffles(plan: str) -> None:
    shuffle_inputs = [
        next_line
        for line, next_line in pairwise(plan.splitlines())
        if "Exchange hash" in line
    ]
    assert shuffle_inputs
    assert all("Aggregate" in line for line in shuffle_inputs)


def test_training_table_aggregates_before_shuffling(
    spark, awkward_dir, plan_of, as_if_large
):
    events = app_log(spark, awkward_dir)
    table = build_labelled_table(events, Layout.discover(events, select_features()))
    _assert_partial_aggregation_before_shuffles(plan_of(table))


def test_streaming_features_aggregate_before_shuffling(
    spark, awkward_dir, tmp_path, plan_of, as_if_large
):
    job = Features(
        spark,
        str(tmp_path),
        Layout.of(get_features_by_name("VIEW_rooms_uniqueRoomCnt")),
    )
    partial_aggregates = job.changes(app_log(spark, awkward_dir))
    _assert_partial_aggregation_before_shuffles(
        plan_of(job.recompute(partial_aggregates, partial_aggregates))
    )


def test_single_family_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        build_feature_block(
            app_log(spark, awkward_dir), get_features_by_name("DURATION_room_sum")
        )
    )
    assert "EqualTo(event_name,exit_room)" in plan
    assert (
        "struct<period:bigint,account_id:string,event_name:string,duration:double>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_dense_layout_does_not_rescan_event_log(spark, awkward_dir, plan_of):
    flags = build_dense_rows(
        app_log(spark, awkward_dir), get_features_by_name("is_slide_TAB_{}")
    )
    assert "FileScan" not in plan_of(flags)


def test_period_filter_prunes_partitions(spark, awkward_dir, tmp_path, plan_of):
    table = Table(spark, str(tmp_path))
    table.write(app_log(spark, awkward_dir).select("period", "seq"))
    assert re.search(
        r"PartitionFilters: \[period\S* IN",
        plan_of(filter_periods(table.read(), [2, 9])),
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr("id", "id DIV 19999 AS period")
    lookup_df = spark.range(2).selectExpr("id AS period", "'x' AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["period"], "id").select(
        spark_partition_id().alias("at")
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("at").count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    "query", [feed.room_flow_by_tab, feed.room_flow_totals, rooms.room_entries]
)
def test_distinct_counts_avoid_expand_operator(spark, awkward_dir, plan_of, query):
    assert "Expand" not in plan_of(query(spark, awkward_dir))


def test_labels_use_one_scan_and_one_shuffle(spark, awkward_dir, plan_of, as_if_large):
    plan = plan_of(training.retention_label(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_malformed_lines_are_read_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(exports.csv_malformed_lines(spark, awkward_dir)).count("export_lines")
        == 1
    )
