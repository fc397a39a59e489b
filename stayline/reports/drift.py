"""Data drift between the latest period and the earlier periods used for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stayline.operators.cleaning import APP_RULES, EventRules, filter_activity_events
from stayline.operators.joins import lookup_join
from stayline.sources.scratch import materialize

MONITORED_ATTRIBUTES = (
    "event_name",
    "app_version",
    "channel",
    "click_page",
    "tab",
    "room_type",
    "refer",
    "game_type",
    "msg_type",
)


def compute_category_drift(
    events: DataFrame,
    attributes: Sequence[str] = MONITORED_ATTRIBUTES,
    rules: EventRules = APP_RULES,
) -> DataFrame:
    """Compare each category's count and share in the latest period with all earlier periods."""
    is_latest = col("period") == lit(events.agg(F.max("period")).first()[0])
    counts = materialize(
        filter_activity_events(events, rules)
        .unpivot("period", list(attributes), "attribute", "value")
        .where("value IS NOT NULL")
        .groupBy("attribute", "value")
        .agg(count_if(~is_latest).alias("n_old"), count_if(is_latest).alias("n_new"))
    )
    totals = counts.groupBy("attribute").agg(
        F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new")
    )
    return lookup_join(counts, totals, ["attribute"], "value").selectExpr(
        *counts.columns,
        "try_divide(n_old, all_old) AS share_old",
        "try_divide(n_new, all_new) AS share_new",
        "CASE WHEN n_old = 0 THEN 'new' WHEN n_new = 0 THEN 'gone' ELSE 'known' END AS status",
    )
