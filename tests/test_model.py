import math
from dataclasses import replace

import numpy as np
import pytest

from stayline.features.wide import build_feature_table
from stayline.model.inputs import Examples
from stayline.plans.training import build_cases
from stayline.queries import modelling
from stayline.sources.store import Table
from tests import brute_force
from tests.samples import events_with_signal
from tests.support import by_key, event, make_event_log

FAMILIES = ("cb", "ir")
EVENTS = events_with_signal()
MIC_USERS = {
    (e["period"], e["account_id"]) for e in EVENTS if e["event_name"] == "on_mic"
}


def _auc(scores) -> float:
    return brute_force.pairwise_auc(scores.select("retained", "score").collect())


@pytest.fixture(scope="module")
def planted(spark):
    cases, layout = build_cases(make_event_log(spark, EVENTS), FAMILIES)
    return Examples.pack(cases), layout


@pytest.fixture(scope="module")
def validation(planted):
    return planted[0].split()[1]


def test_model_inputs_exclude_keys_and_labels(planted):
    examples, layout = planted
    assert sorted(examples.inputs.names) == sorted(layout.names)
    assert {"city", "register_time"} <= set(examples.inputs.categorical)
    assert {"register_days", "CNT_on_mic"} <= set(examples.inputs.numeric)


def test_model_outperforms_event_count_baseline_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    baseline = by_key(modelling.validation_auc(spark, folder), "score_name")["rows"]
    scores = modelling.validation_scores(spark, folder)
    assert scores.count() == baseline["n_retained"] + baseline["n_churned"]
    assert _auc(scores) > baseline["auc"] + 0.05
