"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stayline.llm import bpe
from stayline.llm.decontamination import drop_contaminated
from stayline.llm.exact_dedup import drop_exact_duplicates
from stayline.llm.jaccard import drop_near_duplicates
from stayline.llm.quality import QualityModel
from stayline.llm.queries import (
    PREDICTION_THRESHOLD,
    load_corpus_tokenizer,
    whitespace_dedup_options,
    load_training_labels,
)
from stayline.queries.tables import table
from stayline.sources.scratch import new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = QualityModel.fit(docs, load_training_labels(spark, sf_dir, "quality"))
    return model.keep_good(docs, PREDICTION_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs, **whitespace_dedup_options())


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, as the surrounding text may leak the answer."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids``, and hashes of the IDs and decoded text."""
    return bpe.round_trip(docs, load_corpus_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
