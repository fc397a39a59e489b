"""Engagement metrics for each tab of the room feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from stayline.features.families import alias_features
from stayline.features.long import build_category_rows
from stayline.operators.cleaning import filter_activity_events


def tab_report(events: DataFrame) -> DataFrame:
    """Aggregate reach, scrolling, clicks, room exposures and click rate by period and tab."""
    account_features = alias_features(
        views="VIEW_rooms_TAB_{}",
        clicks="CLICK_rooms_TAB_{}",
        scrolled="is_slide_TAB_{}",
        rooms_shown="VIEW_rooms_TAB_{}_roomCnt",
        rooms_clicked="CLICK_rooms_TAB_{}_roomCnt",
    )
    tab_metrics = (
        build_category_rows(events, account_features)
        .groupBy("period", "tab")
        .agg(
            expr("count_if(views > 0) AS n_viewers"),
            expr("count_if(clicks > 0) AS n_clickers"),
            expr("sum(scrolled) AS n_scrollers"),
            expr("sum(rooms_shown) AS n_exposures"),
            expr("sum(rooms_clicked) AS n_clicks"),
        )
    )
    # Distinct room counts are not additive across accounts, so compute them from the events.
    room_counts = (
        filter_activity_events(events)
        .where("event_name = 'flow_exposure'")
        .groupBy("period", "tab")
        .agg(count_distinct("rid").alias("n_rooms"))
    )
    return tab_metrics.join(room_counts, ["period", "tab"], "left").selectExpr(
        *tab_metrics.columns,
        "zeroifnull(n_rooms) AS n_rooms",
        "try_divide(n_clicks, n_exposures) AS click_rate",
    )
