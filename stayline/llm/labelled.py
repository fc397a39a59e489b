"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from stayline.llm.texts import sanitised_text


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` labelled ids and return their documents' ``text`` and ``label``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids
    with conflicting labels are uninformative and ignored. Ids are sampled by hash, so the result is
    independent of partitioning and row order. The limit keeps the sample small enough to broadcast.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select(
        sanitised_text().alias("text"), col("label").cast("int")
    )
