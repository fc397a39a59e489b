"""Queries for training, evaluating and scoring with the churn model.

Models train up to 3000 trees with early stopping on validation AUC, unless overridden by the
``boosting`` settings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stayline.features.families import PROFILE, get_features_by_name
from stayline.features.layout import Layout
from stayline.features.wide import build_labelled_table
from stayline.model import baselines, experiments
from stayline.model.classifier import Boosting, Classifier
from stayline.model.encoding import Encoder
from stayline.model.inputs import Examples, Inputs, side
from stayline.model.reasons import top_reasons
from stayline.operators.metrics import risk_bands, roc_points
from stayline.plans.modelling import (
    backtest,
    newest_examples,
    score_newest_period,
    train_churn_model,
)
from stayline.plans.training import build_cases, build_training_table
from stayline.queries.tables import WITH_CASES, app_log, output_table
from stayline.schema import KEY
from stayline.sources.scratch import new_folder
from stayline.sources.store import Table, write_report

_CATEGORIES = (
    "province",
    "city",
    "manufacturer",
    "app_version",
    "os",
    "carrier",
    "network_type",
    "register_time",
    "channel",
)
_AS_CATEGORIES = ", ".join(
    f"coalesce({name}::VARCHAR, 'nan') AS {name}" for name in _CATEGORIES
)


def _build_examples(spark: SparkSession, sf_dir: str) -> tuple[Examples, Layout]:
    labelled_df, layout = build_cases(app_log(spark, sf_dir))
    return Examples.pack(labelled_df), layout


def _train_model(
    spark: SparkSession, sf_dir: str, boosting: Boosting
) -> tuple[Classifier, DataFrame, Examples]:
    """Fit on the training set; return the best-iteration model, AUC curve and validation set."""
    train, validation = _build_examples(spark, sf_dir)[0].split()
    return *Classifier.fit_best(train, validation, boosting), validation


def _encode_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the encoder, then return each example's categorical feature encodings."""
    labelled_df = build_labelled_table(app_log(spark, sf_dir), Layout.of(PROFILE))
    train, validation = Examples.pack(labelled_df).split()
    encoding_df = write_report(
        Encoder.fit(train).table, new_folder(spark, "categories")
    )
    encoder = Encoder(train.inputs, encoding_df)
    return encoder.describe(train, trained_on=True).union(encoder.describe(validation))


def model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare labelled profiles for training: categoricals as strings, numerics as doubles."""
    labelled_df = build_labelled_table(app_log(spark, sf_dir), Layout.of(PROFILE))
    return Inputs.of(labelled_df).prepare(labelled_df)


MODEL_INPUTS_SQL = f"""{WITH_CASES}
SELECT period, account_id, {_AS_CATEGORIES}, screen_width::DOUBLE AS screen_width,
       screen_height::DOUBLE AS screen_height, register_days::DOUBLE AS register_days,
       retained AS label
FROM cases"""


def train_validation_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each example to training or validation using a deterministic 80/20 split."""
    labelled_df = build_labelled_table(app_log(spark, sf_dir), Layout.of([]))
    return labelled_df.select(*KEY, "retained", side().alias("side"))


TRAIN_VALIDATION_SPLIT_SQL = (
    f"{WITH_CASES} SELECT period, account_id, retained, side FROM cases"
)


def category_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return integer codes for categorical profile values, fitted on the training set only."""
    return (
        _encode_profiles(spark, sf_dir)
        .groupBy("column_name", "value", "n_train", "code")
        .agg(expr("count(*) - n_train AS n_validation"))
        .select("column_name", "value", "n_train", "n_validation", "code")
    )


CATEGORY_ENCODING_SQL = f"""{WITH_CASES}, counts AS (
    SELECT column_name, value, count(*) FILTER (side = 'train') AS n_train,
           count(*) FILTER (side = 'validation') AS n_validation
    FROM (UNPIVOT (SELECT side, {_AS_CATEGORIES} FROM cases) ON COLUMNS(* EXCLUDE side)
          INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT *, IF(n_train = 0, 0,
             row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, value))::INT AS code
FROM counts"""


def category_label_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency and out-of-fold target encodings used as model inputs."""
    return _encode_profiles(spark, sf_dir).drop("at", "code")


CATEGORY_LABEL_RATES_SQL = f"""{WITH_CASES}, long AS (
    UNPIVOT (SELECT period, account_id, side, retained, {_AS_CATEGORIES},
                    ('0x' || md5('1234:' || period || ':' || account_id)[:8])::BIGINT % 5 AS fold
             FROM cases)
    ON {", ".join(_CATEGORIES)} INTO NAME column_name VALUE value
), folds AS (
    SELECT column_name, value, fold AS other, count(*) AS n, sum(retained) AS back
    FROM long WHERE side = 'train' GROUP BY ALL
)
SELECT period, account_id, column_name, value, coalesce(sum(n), 0)::BIGINT AS n_train,
       (coalesce(sum(back) FILTER (side != 'train' OR other != fold), 0)::DOUBLE + 0.5)
           / (coalesce(sum(n) FILTER (side != 'train' OR other != fold), 0) + 1) AS label_rate
FROM long LEFT JOIN folds USING (column_name, value) GROUP BY ALL"""


def validation_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact validation AUC of three activity-count baselines."""
    return baselines.baseline_aucs(app_log(spark, sf_dir))


VALIDATION_AUC_SQL = f"""{WITH_CASES}, scored AS (
    UNPIVOT (SELECT period, account_id, retained, count(*) AS "rows",
                    count(DISTINCT k.event_name) AS names,
                    count(*) FILTER (k.event_name = 'enter_room') AS entries
             FROM cases JOIN kept k USING (period, account_id)
             WHERE side = 'validation' GROUP BY ALL)
    ON "rows", names, entries INTO NAME score_name VALUE score
), ranks AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
              + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT score_name, count(*) FILTER (retained = 1) AS n_retained,
       count(*) FILTER (retained = 0) AS n_churned,
       (sum(mid_rank * retained) - n_retained * (n_retained + 1) / 2)
           / nullif(n_retained * n_churned, 0) AS auc
FROM (SELECT unnest(['rows', 'names', 'entries']) AS score_name)
LEFT JOIN ranks USING (score_name) GROUP BY 1"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full ROC curve for threshold selection, scoring by maximum room dwell time."""
    labelled_df = build_labelled_table(
        app_log(spark, sf_dir), Layout.of(get_features_by_name("DURATION_room_max"))
    )
    return roc_points(
        labelled_df.selectExpr("retained", "zeroifnull(DURATION_room_max) AS score")
    )


ROC_CURVE_SQL = f"""{WITH_CASES}, scored AS (
    SELECT period, account_id, retained,
           coalesce(max(k.duration) FILTER (k.event_name = 'exit_room' AND NOT isnan(k.duration)),
                    0) AS score
    FROM cases JOIN kept k USING (period, account_id) GROUP BY ALL
)
SELECT DISTINCT score AS threshold, (sum(retained) OVER at_least)::BIGINT AS n_retained,
       (sum(1 - retained) OVER at_least)::BIGINT AS n_churned,
       n_retained / nullif(sum(retained) OVER (), 0) AS true_positive_rate,
       n_churned / nullif(sum(1 - retained) OVER (), 0) AS false_positive_rate
FROM scored WINDOW at_least AS (ORDER BY score DESC)"""


def validation_scores(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict each validation example's retention probability using the best iteration."""
    model, _, validation = _train_model(spark, sf_dir, boosting)
    return model.score(validation)


def auc_by_iteration(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the learning curve: validation AUC per boosting iteration, and the best iteration."""
    _, curve, _ = _train_model(spark, sf_dir, boosting)
    return curve


def churn_risk_deciles(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Group validation examples into risk deciles to assess calibration and campaign reach."""
    model, _, validation = _train_model(spark, sf_dir, boosting)
    return risk_bands(model.score(validation))


def feature_importance(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Rank all features by their importance in the fitted model."""
    model, _, _ = _train_model(spark, sf_dir, boosting)
    return model.importances()


def model_report(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train and save a model; report its tree count, AUC and the event-count baseline AUC."""
    events = app_log(spark, sf_dir)
    output_dir = new_folder(spark, "report")
    train_churn_model(
        build_training_table(events, f"{output_dir}/training"), output_dir, boosting
    )
    baseline_auc = (
        baselines.baseline_aucs(events, baselines.ACTIVITY_SCORES[:1]).first().auc
    )
    report = Table(spark, f"{output_dir}/report").read()
    return report.withColumn("baseline_auc", lit(baseline_auc).cast("double"))


def score_latest_period(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit a model on all examples, save it and rank the latest period's accounts by churn risk."""
    examples, layout = _build_examples(spark, sf_dir)
    model_path = new_folder(spark, "model")
    Classifier.fit_to_all(examples, boosting).save(model_path, layout)
    return score_newest_period(
        app_log(spark, sf_dir), model_path, output_table(spark, "risks")
    )


def churn_reasons(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the top three features raising each account's churn risk in the latest period."""
    examples, layout = _build_examples(spark, sf_dir)
    model = Classifier.fit_to_all(examples, boosting)
    return top_reasons(model, newest_examples(app_log(spark, sf_dir), model, layout))


def walk_forward_backtest(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Backtest the last three labelled periods, training each model on earlier data only."""
    return backtest(
        app_log(spark, sf_dir), new_folder(spark, "backtest"), boosting=boosting
    )


def family_ablation(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Measure the drop in validation AUC from training without each feature family."""
    return experiments.ablate_families(
        *_build_examples(spark, sf_dir), boosting=boosting
    )


def model_tuning(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Grid search two tree depths and two learning rates; report validation AUCs and the best."""
    examples, _ = _build_examples(spark, sf_dir)
    return experiments.tune(examples, boosting=boosting)


def logistic_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients of a logistic retention baseline on six behavioural features."""
    return baselines.logistic_weights(app_log(spark, sf_dir))
