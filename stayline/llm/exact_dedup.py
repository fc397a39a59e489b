"""Exact deduplication in pure Spark SQL, using a 128-bit content hash verified by byte comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from stayline.llm.groups import with_group_aggregates
from stayline.llm.texts import document_key
from stayline.sources.scratch import materialize

HASH_BYTES = 16


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace from ``text``. Literal replacements are faster than a single regex."""
    for character in " \t\n\v\f\r":
        text = replace(text, lit(character))
    return text


def _content_bytes(content: Column | None) -> Column:
    return coalesce(col("text") if content is None else content, lit("")).cast("binary")


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _content_hash(sha256: Column) -> Column:
    return substring(sha256, 1, HASH_BYTES)


def _ranking_key(prefer: Column | None) -> Column:
    prefer = lit(0) if prefer is None else prefer
    return struct(
        prefer.isNull().alias("unrated"),
        prefer.alias("prefer"),
        document_key().alias("doc"),
    )


def _compute_digests(docs: DataFrame, content: Column) -> DataFrame:
    return materialize(
        docs.select(document_key().alias("doc"), _sha256(content).alias("sha256"))
    )


def _find_duplicate_candidates(digests: DataFrame) -> DataFrame:
    """Return documents that share a hash with another row. Only these need a byte comparison."""
    hashes = digests.select("doc", _content_hash(col("sha256")).alias("hash"))
    return materialize(
        with_group_aggregates(hashes, ["hash"], ["doc"], min_size=2).select("doc")
    )


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Rows are duplicates if their ``content`` (an expression over the text, by default the text
    itself) is byte-identical. Each group keeps the row with the lowest ``prefer``, breaking ties by
    lowest id, with nulls last in both. Null and empty texts form one group. Identical rows are
    treated like any other duplicates, and exactly one row per group is marked ``kept``.
    """
    content = _content_bytes(content)
    digests = _compute_digests(docs, content)
    candidates = _find_duplicate_candidates(digests)
    unique_docs = digests.join(candidates, "doc", "left_anti").selectExpr(
        "doc.doc_id",
        "doc.doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "sha256",
    )

    candidate_contents = materialize(
        docs.select(
            document_key().alias("doc"), _ranking_key(prefer).alias("rank"), "text"
        )
        .join(candidates, "doc", "left_semi")
        .select(
            "rank", content.alias("content"), monotonically_increasing_id().alias("row")
        )
        .withColumn("sha256", _sha256(col("content")))
    ).withColumn("hash", _content_hash(col("sha256")))
    best_row = F.min(struct("rank", "row")).alias("best")
    verified = with_group_aggregates(
        candidate_contents, ["hash", "content"], ["row"], best_row
    ).selectExpr(
        "rank.doc.doc_id",
        "best.rank.doc.doc_id",
        "group_size",
        "row = best.row",
        "sha256",
    )
    return (
        unique_docs.union(verified)
        .withColumn("text_sha256", lower(F.hex("sha256")))
        .drop("sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    content = _content_bytes(content)
    candidates = _find_duplicate_candidates(_compute_digests(docs, content))
    keyed_docs = docs.select(
        document_key().alias("doc"),
        _ranking_key(prefer).alias("rank"),
        struct("*").alias("row"),
    )
    deduplicated = (
        keyed_docs.join(candidates, "doc", "left_semi")
        .withColumn("text", col("row.text"))
        .withColumn("content", content)
        .groupBy(_content_hash(_sha256(col("content"))), "content")
        .agg(min_by("row", "rank").alias("row"))
    )
    return (
        keyed_docs.join(candidates, "doc", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
