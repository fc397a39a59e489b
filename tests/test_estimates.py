"""Compare approximate aggregates with exact results, at cardinalities above sketch capacity."""

import math

import pytest

from stayline.queries import estimates as queries
from stayline.reports import estimates
from tests import brute_force
from tests.samples import PERIODS, INACTIVE_PERIOD, edge_case_events
from tests.support import by_key

VISITS = brute_force.group_events_by_visit(edge_case_events())
LISTED_PERIODS = sorted([*PERIODS, INACTIVE_PERIOD])
ACTIVE_ACCOUNTS_BY_PERIOD = {
    period: {account for visit_period, account in VISITS if visit_period == period}
    for period in LISTED_PERIODS
}


def _valid_durations(rows: list[dict], event_name: str) -> list[float]:
    values = (
        row[estimates.TIMED_EVENTS[event_name]]
        for row in rows
        if row["event_name"] == event_name
    )
    return [value for value in values if value is not None and not math.isnan(value)]


def test_active_account_counts_per_window(spark, awkward_dir):
    counts = by_key(queries.approx_active_accounts(spark, awkward_dir), "period")
    assert sorted(counts) == LISTED_PERIODS
    for end, period in enumerate(LISTED_PERIODS, 1):
        assert counts[period]["n_events"] == sum(
            len(VISITS[period, a]) for a in ACTIVE_ACCOUNTS_BY_PERIOD[period]
        )
        for column, window_size in {
            "accounts_1": 1,
            "accounts_7": 7,
            "accounts_to_date": end,
        }.items():
            accounts = set().union(
                *(
                    ACTIVE_ACCOUNTS_BY_PERIOD[p]
                    for p in LISTED_PERIODS[:end][-window_size:]
                )
            )
            assert counts[period][column] == len(accounts)


def test_account_overlap_for_all_period_pairs(spark, awkward_dir):
    overlaps = by_key(
        queries.approx_retention(spark, awkward_dir), "period", "later_period"
    )
    expected = {
        (a, b): len(ACTIVE_ACCOUNTS_BY_PERIOD[a] & ACTIVE_ACCOUNTS_BY_PERIOD[b])
        for a in LISTED_PERIODS
        for b in LISTED_PERIODS
        if a < b
    }
    assert {pair: row["n_both"] for pair, row in overlaps.items()} == expected
    assert overlaps[2, 9]["return_rate"] == expected[2, 9] / len(
        ACTIVE_ACCOUNTS_BY_PERIOD[2]
    )
    assert overlaps[INACTIVE_PERIOD, 13]["return_rate"] is None


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "id DIV 300000 AS period",
        "string(id - 100000 * period) AS account_id",
        "'click' AS event_name",
    )
    summaries = estimates.period_summaries(events)
    assert (
        summaries.selectExpr("max(length(hll) + length(theta))").first()[0] < 1_100_000
    )
    counts = by_key(estimates.active_account_counts(summaries), "period")
    assert counts[1]["accounts_1"] == pytest.approx(300_000, rel=0.03)
    assert counts[1]["accounts_to_date"] == pytest.approx(500_000, rel=0.03)
    assert estimates.period_overlaps(summaries).first().n_both == pytest.approx(
        100_000, abs=5000
    )


def test_account_reach_matches_exact_distinct_counts(spark, awkward_dir):
    reach = by_key(queries.approx_distinct_features(spark, awkward_dir), "account_id")
    rows = [row for visit in VISITS.values() for row in visit]
    sources = {
        "rooms_seen": [(r, "rid") for r in rows if r["event_name"] == "flow_exposure"],
        "rooms_clicked": [(r, "rid") for r in rows if r["event_name"] == "flow_click"],
        "people_visited": [
            (r, "target_uid")
            for r in rows
            if r["event_name"] == "view_user_homepage" and r["myself"] is False
        ],
    }
    assert sum(row["n_events"] for row in reach.values()) == sum(
        map(len, sources.values())
    )
    for account, row in reach.items():
        for column, items in sources.items():
            distinct_values = {
                r[field] for r, field in items if r["account_id"] == account
            }
            assert row[column] == len(distinct_values - {None})


def test_account_reach_at_high_cardinality(spark):
    events = spark.range(400_000).selectExpr(
        "'shared' AS account_id",
        "'flow_exposure' AS event_name",
        "string(id DIV 2) AS rid",
        "true AS myself",
        "'' AS target_uid",
    )
    row = estimates.account_reach(events).first()
    assert (row.rooms_seen, row.rooms_clicked) == (pytest.approx(200_000, rel=0.03), 0)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    quantiles = by_key(
        queries.approx_duration_quantiles(spark, awkward_dir), "period", "event_name"
    )
    for period in LISTED_PERIODS:
        for name in estimates.TIMED_EVENTS:
            values = _valid_durations(
                [
                    row
                    for a in ACTIVE_ACCOUNTS_BY_PERIOD[period]
                    for row in VISITS[period, a]
                ],
                name,
            )
            row = quantiles.get((period, name), {"n_values": 0})
            assert row["n_values"] == len(values)
            for percentile in (50, 90, 99) if values else ():
                lower_rank = sorted(values).index(row[f"p{percentile}"])
                upper_rank = lower_rank + values.count(row[f"p{percentile}"])
                assert (
                    lower_rank / len(values) - 0.005
                    <= percentile / 100
                    <= upper_rank / len(values) + 0.005
                )


def test_approx_duration_auc_matches_pairwise_auc(spark, awkward_dir):
    auc_by_event = by_key(queries.approx_feature_auc(spark, awkward_dir), "event_name")
    next_period = dict(zip(LISTED_PERIODS, LISTED_PERIODS[1:]))
    for name in estimates.TIMED_EVENTS:
        labelled_scores = [
            (
                int(account in ACTIVE_ACCOUNTS_BY_PERIOD[next_period[period]]),
                max(_valid_durations(rows, name), default=None),
            )
            for (period, account), rows in VISITS.items()
            if period in next_period
            and any(row["event_name"] != "ta_app_end" for row in rows)
        ]
        assert auc_by_event[name]["n_scored"] == sum(
            score is not None for _, score in labelled_scores
        )
        assert auc_by_event[name]["auc"] == pytest.approx(
            brute_force.pairwise_auc(labelled_scores), abs=0.006
        )
