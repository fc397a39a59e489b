"""Contract tests for the built-in model queries, using the sample tables and a small ensemble."""

import inspect
import math

import pytest
from stayline.queries import modelling
from stayline.queries.tables import WITH_CASES
from tests.brute_force import pairwise_auc
from tests.support import event, run_sql


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def visits(folder) -> dict:
    """Return the row count and, if known, the label and split for each (period, account_id)."""
    sql = f"""{WITH_CASES}
        SELECT period, account_id, retained, side, count(*) AS n_rows
        FROM profiles JOIN kept USING (period, account_id)
        LEFT JOIN cases USING (period, account_id) GROUP BY ALL"""
    return {
        (row["period"], row["account_id"]): row
        for row in run_sql(sql, folder).to_pylist()
    }


def _filter_by_split(visits: dict, split: str | None) -> dict:
    return {key: row for key, row in visits.items() if row["side"] == split}


def _event_count_auc(cases: dict) -> float:
    return pairwise_auc([(row["retained"], row["n_rows"]) for row in cases.values()])


def _auc_floor(cases: dict) -> float:
    return _event_count_auc(cases) - 2 / math.sqrt(len(cases))


def _split_sizes(visits: dict) -> tuple[int, int]:
    return len(_filter_by_split(visits, "train")), len(
        _filter_by_split(visits, "validation")
    )


def test_model_queries_default_to_3000_trees():
    functions = (
        member for _, member in inspect.getmembers(modelling, inspect.isfunction)
    )
    boosting_params = (
        inspect.signature(function).parameters.get("boosting") for function in functions
    )
    assert {
        p.default.n_trees for p in boosting_params if p and p.default is not p.empty
    } == {3000}
