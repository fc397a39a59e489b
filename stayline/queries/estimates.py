"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from stayline.queries.tables import app_log
from stayline.reports import estimates
from stayline.sources.scratch import new_folder
from stayline.sources.store import write_report


def _store_period_summaries(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    summaries_df = estimates.period_summaries(app_log(spark, sf_dir)).select(
        "period", *columns
    )
    return write_report(summaries_df, new_folder(spark, "period-summaries"))


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-period, rolling 7-period and cumulative active accounts from stored sketches."""
    return estimates.active_account_counts(
        _store_period_summaries(spark, sf_dir, "n_events", "hll")
    )


def approx_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate accounts retained from each period to each later one, using stored theta sketches."""
    return estimates.period_overlaps(
        _store_period_summaries(spark, sf_dir, "n_active", "theta")
    )


def approx_distinct_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct rooms viewed, rooms clicked and users visited per account, at any scale."""
    return estimates.account_reach(app_log(spark, sf_dir))


def approx_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate outlier-robust quantiles of app, room, microphone and wait durations."""
    return estimates.duration_quantiles(app_log(spark, sf_dir))


def approx_feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each duration feature's univariate AUC for retained versus churned accounts."""
    auc_df = estimates.duration_auc(app_log(spark, sf_dir))
    return auc_df.select("event_name", "n_scored", "auc")
