"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

The built-in lexicons are supplemented with abusive words and stems mined from the labelled
documents, which works for any language. Training features use an out-of-fold lexicon, so the trees
learn how well a mined lexicon generalizes to unseen text. Scoring takes a single pass over the
texts with no shuffle.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, pmod, xxhash64

from stayline.llm.labelled import sample_labelled_documents
from stayline.llm.texts import text_udf, sanitised_text
from stayline.llm.toxic_features import count_terms, dense_features, family_of
from stayline.operators.bounded import create_local_dataframe
from stayline.sources.scratch import materialize

N_FOLDS = 5
# A term is mined if at least this fraction of texts containing it is toxic, at 95% confidence.
MIN_STRENGTH = 0.4


def _wilson_lower_bound_sql(n_toxic: str, n_clean: str) -> str:
    """Build SQL for the Wilson lower bound of the toxic rate, or 0 if below ``MIN_STRENGTH``."""
    n = f"({n_toxic} + {n_clean})"
    margin = f"1.96D * sqrt({n_toxic} * {n_clean} / greatest({n}, 1) + 0.96D)"
    bound = f"({n_toxic} + 1.92D - {margin}) / ({n} + 3.84D)"
    return f"IF({bound} >= {MIN_STRENGTH}, {bound}, 0D)"


@dataclass(frozen=True)
class MinedLexicon:
    """Sorted ``terms`` and ``strengths``: one column per excluded fold, then one for all data."""

    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def mine(cls, examples: DataFrame, max_terms: int) -> "MinedLexicon":
        cells = range(2 * N_FOLDS)

        def doc_count_sql(label: int, excluded_fold: int) -> str:
            included = (
                cell
                for cell in cells
                if cell % 2 == label and cell // 2 != excluded_fold
            )
            return f"({' + '.join(f'n{cell}' for cell in included)})"

        strengths = [
            _wilson_lower_bound_sql(doc_count_sql(1, f), doc_count_sql(0, f))
            for f in range(N_FOLDS + 1)
        ]
        top_terms = (
            examples.selectExpr("text", "2 * fold + label AS cell")
            .mapInArrow(count_terms, "term long, cell long, n long")
            .groupBy("term")
            .agg(*(expr(f"sum(IF(cell = {cell}, n, 0)) AS n{cell}") for cell in cells))
            .where(f"{doc_count_sql(1, N_FOLDS)} > 1")
            .selectExpr("term", f"array({', '.join(strengths)}) AS strengths")
            .where("array_max(strengths) > 0")
            .orderBy(array_max("strengths").desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        terms = top_terms["term"].to_numpy().view(np.uint64)
        matrix = (
            top_terms["strengths"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FOLDS + 1)
        )
        return cls(np.sort(terms), matrix[np.argsort(terms)])

    def features(self, text: Column, excluded_fold: int = N_FOLDS) -> Column:
        extract_features = partial(
            dense_features, self.terms, self.strengths[:, excluded_fold]
        )
        return array_to_vector(text_udf(extract_features, "array<double>")(text)).alias(
            "features"
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample one text per label and near-duplicate group, so rare words aren't mined as abusive."""
    return materialize(
        sample_labelled_documents(docs, labels, max_examples)
        .withColumn("family", text_udf(family_of, "long")("text"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(N_FOLDS)))
    )


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. Predicts ``prior`` if the training data lacks a class."""

    lexicon: MinedLexicon
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        n_trees: int = 20,
        max_depth: int = 3,
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``label``: 1 for toxic, 0 otherwise).

        Uses at most ``max_examples`` labelled documents and the ``max_terms`` strongest terms mined
        from them. The trees are fitted on all folds but one, which is held out for calibration.
        """
        examples = _build_training_examples(docs, labels, max_examples)
        lexicon = MinedLexicon.mine(examples, max_terms)
        prior, n_classes = examples.selectExpr(
            "double(zeroifnull(avg(label)))",
            "size(collect_set(IF(fold > 0, label, NULL)))",
        ).first()
        if n_classes < 2:
            return cls(lexicon, prior)

        folds = (
            examples.where(f"fold = {fold}").select(
                "family", "label", "fold", lexicon.features(col("text"), fold)
            )
            for fold in range(N_FOLDS)
        )
        features = materialize(reduce(DataFrame.union, folds))
        # Sort the bounded sample in a single partition so training is reproducible on any cluster.
        features = materialize(
            features.coalesce(1).sortWithinPartitions("family", "label")
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=128, seed=1
        )
        trees = classifier.setMinInstancesPerNode(3).fit(features.where("fold > 0"))

        held_out = _with_raw_score(trees, features.where("fold = 0")).select(
            "raw_score", "label"
        )
        # The endpoints keep the calibration curve increasing if the held-out fold lacks a class.
        endpoints = create_local_dataframe(
            docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
        )
        isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
        return cls(lexicon, prior, trees, isotonic.fit(held_out.union(endpoints)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated toxicity probability, for each row.

        Scores depend only on the text, so duplicate rows get the same score. Null or empty text is
        scored as an all-zero feature vector.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.prior).alias("score"))
        features = docs.select("doc_id", self.lexicon.features(sanitised_text()))
        scored = self.calibration.transform(_with_raw_score(self.trees, features))
        return scored.select("doc_id", "score")
