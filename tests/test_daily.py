import pytest

from stayline.features import wide
from stayline.features.families import select_features
from stayline.features.layout import Layout
from stayline.plans.training import TrainingTable
from stayline.schema import LABEL_COLUMNS
from tests.brute_force import pairwise_auc
from tests.support import assert_same_rows, event, make_event_log


def test_reading_with_older_layout_matches_recomputed_features(spark, tmp_path):
    def make_period_events(period: int, *categories: str) -> list[dict]:
        event_names = ("click", "flow_exposure", "flow_click")
        return [
            event(period, c, n, click_page=c, tab=c, rid="r")
            for c in categories
            for n in event_names
        ]

    unclicked_exposure = event(2, "B", "flow_exposure", tab="gone", rid="r")
    events = make_event_log(
        spark,
        [
            *make_period_events(1, "a.b", "gone"),
            *make_period_events(2, "a.b", "a_b", "new"),
            unclicked_exposure,
        ],
    )
    training = TrainingTable(
        spark, str(tmp_path), select_features(["cb", "vcr"], profile=False)
    )
    training.extend(events, [1])
    old_layout = training.layout
    assert not training.holds(Layout.discover(events, old_layout.features))

    training.extend(events, [2])
    assert training.holds(old_layout) and not training.holds(
        Layout.of(select_features(["cte"]))
    )
    expected = wide.build_feature_table(events.where("period = 2"), old_layout)
    assert_same_rows(training.read_as(old_layout, [2]).drop(*LABEL_COLUMNS), expected)
