"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Queries with an exactly specified result have an independent DuckDB SQL reference implementation,
defined as a constant. The tests compare each query against its reference SQL.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, zeroifnull
from tokenizers import Tokenizer

from stayline.functions.sql import is_one_of
from stayline.llm import bpe
from stayline.llm.decontamination import find_contamination
from stayline.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from stayline.llm.jaccard import group_near_duplicates
from stayline.llm.language_model import score_documents
from stayline.llm.license_templates import BASE_PHRASES
from stayline.llm.licenses import scan_licenses
from stayline.llm.line_dedup import remove_repeated_runs
from stayline.llm.passage_dedup import remove_repeated_passages
from stayline.llm.quality import QualityModel
from stayline.llm.toxicity import ToxicityModel
from stayline.queries.tables import table

PREDICTION_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
# Per label type, the predicate selecting documents held out from training for evaluation.
HOLDOUT_CONDITIONS = {
    "toxic": "crc32(CAST(doc_id AS STRING)) % 4 <=> 2",
    "quality": "crc32(CAST(doc_id AS STRING)) % 5 <=> 0",
}


def load_training_labels(
    spark: SparkSession, sf_dir: str, label_type: str
) -> DataFrame:
    labels = table(spark, sf_dir, "labels").where(
        f"NOT ({HOLDOUT_CONDITIONS[label_type]})"
    )
    return labels.select("doc_id", col(label_type).alias("label"))


def load_corpus_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def whitespace_dedup_options() -> dict[str, Column]:
    """Return deduplication options that ignore whitespace and keep the longest text."""
    text = col("text")
    return {"content": remove_whitespace(text), "prefer": -zeroifnull(length(text))}


def _scores_to_predictions(scores: DataFrame, label_type: str) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITIONS[label_type]} AS held_out",
        "score",
        f"int(score >= {PREDICTION_THRESHOLD}D) AS predicted",
    )


def _words_sql(pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_ALPHANUMERIC_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_SPLIT_WORDS = _words_sql(r"[^\x20\x09-\x0D]+")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines: runs of at least 3 lines or 50 words, and full-document copies."""
    return remove_repeated_runs(table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes, and the positions of base phrases."""
    is_base = is_one_of("found.template", (phrase.name for phrase in BASE_PHRASES))
    return (
        scan_licenses(table(spark, sf_dir, "documents"))
        .withColumn("base", expr(f"filter(matches, found -> {is_base})"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


BASE_LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases(label, words) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(w)) IF w[i + 1 : i + len(words)] = words]) AS place
    FROM texts JOIN phrases ON list_has_all(w, words)
)
SELECT doc_id, len(any_value(w)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the held-out labels."""
    docs = table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(docs, load_training_labels(spark, sf_dir, "toxic"))
    return _scores_to_predictions(model.score(docs), "toxic")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, unnest([w[i + 1 : i + n] FOR i IN range(len(w) - n + 1)]) AS phrase
    FROM items WHERE n > 0
), phrases AS (
    SELECT doc_id, n, unnest(range(len(w) - n + 1)) AS place,
           unnest([w[i + 1 : i + n] FOR i IN range(len(w) - n + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT n FROM items WHERE n > 0) ON n <= len(w)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = table(spark, sf_dir, "documents")
    return bpe.round_trip(docs, load_corpus_tokenizer(tokenizer_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        table(spark, sf_dir, "documents"), **whitespace_dedup_options()
    )


EXACT_DEDUP_SQL = r"""
SELECT doc_id, first(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return remove_repeated_passages(table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each document's fraction of good prose, training without the held-out labels."""
    docs = table(spark, sf_dir, "documents")
    model = QualityModel.fit(docs, load_training_labels(spark, sf_dir, "quality"))
    return _scores_to_predictions(model.score(docs), "quality")


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return group_near_duplicates(table(spark, sf_dir, "documents"))


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i + 1 : i + 5], ' ')
                                  FOR i IN range(greatest(len(w) - 4, least(len(w), 1)))]) AS s
    FROM texts
), postings AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM postings x JOIN postings y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(any_value(s)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""
