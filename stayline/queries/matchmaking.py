"""Matchmaking feature queries (family ``gm``)."""

from pyspark.sql import DataFrame, SparkSession

from stayline.features.families import get_features_by_name, alias_features
from stayline.features.long import (
    build_category_rows,
    build_dense_rows,
    flag_categories,
)
from stayline.features.wide import build_feature_block
from stayline.queries.tables import app_log
from stayline.schema import KEY

_WITH_MATCHES = """WITH matches AS (
    SELECT period, account_id, event_name, game_type, event_name = 'game_match_success' AS success,
           IF(success, IF(isnan(duration), NULL, duration), NULL) AS wait
    FROM app_log
    WHERE account_id IS NOT NULL
      AND (success OR event_name = 'game_match' AND game_type IS NOT NULL)
)"""


def match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count match attempts and successes per period, account and game type, including zeros."""
    features = get_features_by_name("game_match_TYPE_{}", "game_match_success_TYPE_{}")
    return build_dense_rows(app_log(spark, sf_dir), features).select(
        *KEY, "feature", "value"
    )


MATCH_COUNTS_SQL = f"""{_WITH_MATCHES}, counts AS (
    SELECT period, account_id, event_name || '_TYPE_' || game_type AS feature, count(*) AS n
    FROM matches WHERE game_type IS NOT NULL GROUP BY ALL
)
SELECT period, account_id, feature, coalesce(n, 0) AS value
FROM (SELECT DISTINCT period, account_id FROM matches)
JOIN (SELECT DISTINCT period, feature FROM counts) USING (period)
LEFT JOIN counts USING (period, account_id, feature)"""


def match_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute match attempts, successes and success rate per period, account and game type.

    The rate is null for game types with no successful match by any account in the period.
    """
    columns = alias_features(
        n_matches="game_match_TYPE_{}",
        n_successes="game_match_success_TYPE_{}",
        rate="RATE_game_match_success_TYPE_{}",
    )
    rates_df = build_category_rows(app_log(spark, sf_dir), columns)
    return flag_categories(
        rates_df, "game_type", "n_successes > 0", "is_played"
    ).selectExpr(
        *KEY,
        "game_type",
        "n_matches",
        "n_successes",
        "IF(is_played, rate, NULL) AS success_rate",
    )


MATCH_SUCCESS_RATE_SQL = f"""{_WITH_MATCHES}, counts AS (
    SELECT period, account_id, game_type, count(*) FILTER (NOT success) AS n_matches,
           count(*) FILTER (success) AS n_successes
    FROM matches WHERE game_type IS NOT NULL GROUP BY ALL
)
SELECT *, IF(sum(n_successes) OVER (PARTITION BY period, game_type) > 0,
             n_successes / nullif(n_matches, 0), NULL) AS success_rate
FROM counts"""


def match_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate match wait times per period and account, overall and by game type."""
    events = app_log(spark, sf_dir)
    aliases = {
        f"duration_{stat}": f"DURATION_game_match_success_{stat}"
        for stat in ("sum", "mean", "max", "min")
    }
    type_aliases = {column: name + "_TYPE_{}" for column, name in aliases.items()}
    overall_df = build_feature_block(
        events, get_features_by_name(*aliases.values())
    ).toDF(*KEY, *aliases)
    by_type_df = build_category_rows(
        events.where("event_name = 'game_match_success'"),
        alias_features(**type_aliases),
    )
    return overall_df.selectExpr(*KEY, "'all' AS scope", *aliases).unionByName(
        by_type_df.selectExpr(*KEY, "'TYPE_' || game_type AS scope", *aliases)
    )


MATCH_DURATION_SQL = f"""{_WITH_MATCHES}
SELECT period, account_id, scope, coalesce(sum(wait), 0) AS duration_sum,
       coalesce(avg(wait), 0) AS duration_mean, coalesce(max(wait), 0) AS duration_max,
       coalesce(min(wait), 0) AS duration_min
FROM (SELECT *, unnest(['all', IF(success, 'TYPE_' || game_type, NULL)]) AS scope FROM matches)
WHERE scope IS NOT NULL GROUP BY ALL"""
