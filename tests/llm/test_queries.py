"""Tests for the built-in queries and the pipeline, using sample tables and a synthetic corpus."""

import random
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from stayline.llm import queries
from stayline.operators.bounded import create_local_dataframe
from stayline.queries.tables import table
from tests.llm.samples import (
    assert_rows,
    documents,
    edge_case_rows,
    random_prose,
    random_sentence,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries.BASE_LICENSE_PHRASES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, f"{data_dir}/sf0.01")
    assert_same_rows(
        query(spark, f"{data_dir}/sf0.01").select(expected.column_names), expected
    )


def test_bpe_round_trip_digests_match_tokenizer(spark, data_dir):
    tokenizer = queries.load_corpus_tokenizer()
    expected = []
    for row in table(spark, f"{data_dir}/sf0.001", "documents").collect():
        token_ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids, "<u4"
        )
        digests = (
            sha256(data).hexdigest()
            for data in (token_ids.tobytes(), row.text.encode())
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, f"{data_dir}/sf0.001"), expected)


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, data_dir, query, kind):
    dataset_dir = f"{data_dir}/sf0.01"
    rows = (
        query(spark, dataset_dir)
        .join(table(spark, dataset_dir, "labels"), "doc_id")
        .collect()
    )
    training_ids = {
        row.doc_id
        for row in queries.load_training_labels(spark, dataset_dir, kind).collect()
    }
    assert training_ids == {row.doc_id for row in rows if not row.held_out}
    assert np.mean([row.predicted == row[kind] for row in rows if row.held_out]) > 0.94


@pytest.fixture(scope="module")
def planned_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory.

    Documents with IDs below 100 are clean. Each document with an ID from 100 to 199 is designed
    to be removed by a specific pipeline stage.
    """
    rng = random.Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_prose(rng, 8) for _ in range(60)]
    benchmark_text = random_sentence(rng, 14)
    rows = [
        *enumerate(clean_texts),
        *((n, random_prose(rng).replace(" ", "### ")) for n in range(100, 120)),
        (120, clean_texts[0].replace(" ", "", 1)),
        (121, clean_texts[1] + " Ba ce di."),
        (122, f"{random_prose(rng)} {benchmark_text}"),
        (123, None),
    ]
    labels = [(n, int(n < 100)) for n in (*range(40), *range(100, 115))]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_encodes_only_clean_documents(spark, planned_dir):
    clean_df = table(spark, planned_dir, "documents").where("doc_id < 100")
    assert_same_rows(
        corpus_pipeline.run(spark, planned_dir).select("doc_id", "decoded_sha256"),
        clean_df.selectExpr("doc_id", "sha2(text, 256) AS decoded_sha256"),
    )


EDGE_CASE_ROW_COUNTS = {"quality_classifier": 9, "exact_dedup": 8, "jaccard_join": 11}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planned_dir, name, stage):
    docs = documents(spark, edge_case_rows())
    result = stage(spark, docs, planned_dir)
    assert len(result.collect()) == EDGE_CASE_ROW_COUNTS.get(
        name, len(edge_case_rows())
    )
    assert result.dtypes == docs.dtypes or (name, stage) == corpus_pipeline.STAGES[-1]
    assert stage(spark, documents(spark, []), planned_dir).collect() == []
