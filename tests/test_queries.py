"""Compare each built-in query with the reference SQL defined in the same module."""

import importlib
import pkgutil

import pytest

import stayline.queries
from tests.samples import write_log
from tests.support import assert_same_rows, event, run_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(stayline.queries.__path__):
        members = vars(importlib.import_module(f"stayline.queries.{module_info.name}"))
        for name, sql in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, sql, id=query.__name__)


QUERIES = list(_queries_with_sql())

QUERIES_REQUIRING_NEXT_PERIOD = {
    "period_pairs",
    "retention_by_period",
    "retention_by_event",
    "training_table",
    "training_table_incremental",
    "validation_auc",
    "roc_curve",
    "cohort_retention",
    "account_flows",
    "category_drift",
}


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.01"
    assert_same_rows(query(spark, folder), run_sql(sql, folder))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_cases_with_large_input_plan(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("query", "sql"), [q for q in QUERIES if q.id in QUERIES_REQUIRING_NEXT_PERIOD]
)
def test_matches_sql_on_single_period(spark, tmp_path, query, sql):
    folder = write_log(tmp_path, [event(5, "A", "click", seq=1)])
    assert_same_rows(query(spark, folder), run_sql(sql, folder))
