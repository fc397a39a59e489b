import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from stayline.operators.bounded import create_local_dataframe
from stayline.operators.ordering import with_running_totals
from tests.brute_force import pairwise_auc
from tests.support import by_key

pytestmark = pytest.mark.usefixtures("as_if_large")


def _scores() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    labels = [int(rng.random() < 0.7) for _ in range(1500)]
    return {
        "smooth": [(label, rng.gauss(label, 1)) for label in labels],
        "tied": [
            (label, rng.choice((None, 0.0, 0.0, float(label), -1e300)))
            for label in labels
        ],
        "one label": [(1, 0.5), (1, 0.7)],
    }


def test_running_totals_span_range_partitions_within_large_group(spark):
    groups = {"large": range(900), None: range(90), "single": range(1)}
    df = create_local_dataframe(
        spark, ((g, n) for g in groups for n in groups[g]), "g string, n int"
    )
    totals = by_key(
        with_running_totals(df, [desc("n")], {"total": "n"}, ["g"]), "g", "n"
    )
    for group, numbers in groups.items():
        descending = numbers[::-1]
        assert [totals[group, n]["total"] for n in descending] == list(
            accumulate(descending)
        )
