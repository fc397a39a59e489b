"""Tests for exact and near-duplicate detection against a brute-force Python reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stayline.llm import exact_dedup, jaccard
from stayline.llm.components import connected_components
from stayline.llm.groups import with_group_aggregates
from stayline.llm.jaccard import SimilarityConfig
from stayline.llm.queries import whitespace_dedup_options
from stayline.operators.bounded import create_local_dataframe
from tests.llm.samples import (
    assert_rows,
    distinct_sorted_by_id,
    documents,
    edge_case_rows,
    words,
)

WHITESPACE_VARIANTS = [
    (1, "a b"),
    (2, "a \tb\n"),
    (3, "a\vb\f\r"),
    (4, "A b"),
    (5, "a b"),
    (6, "ab"),
]


@pytest.mark.parametrize(
    "hash_bytes", [16, 0], ids=["sound hash", "every hash collides"]
)
def test_exact_dedup_keeps_one_row_per_duplicate_group(spark, monkeypatch, hash_bytes):
    monkeypatch.setattr(exact_dedup, "HASH_BYTES", hash_bytes)
    rows = WHITESPACE_VARIANTS + edge_case_rows()
    groups = {}
    for row in rows:
        groups.setdefault(b"".join((row[1] or "").encode().split()), []).append(row)
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
    docs = documents(spark, rows)
    assert_rows(
        exact_dedup.find_exact_duplicates(docs, **whitespace_dedup_options()).drop(
            "text_sha256"
        ),
        [
            (row[0], g[0][0], len(g), i == 0)
            for g in groups.values()
            for i, row in enumerate(g)
        ],
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        docs, **whitespace_dedup_options()
    )
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [group[0] for group in groups.values()],
    )


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000).selectExpr("id", "0 AS key")
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], ["id"], F.max("id").alias("last")
    )
    partitions = (
        aggregated_df.groupBy(spark_partition_id(), "group_size", "last")
        .count()
        .collect()
    )
    assert {(partition.group_size, partition.last) for partition in partitions} == {
        (8000, 7999)
    }
    assert sum(partition["count"] for partition in partitions) == 8000
    assert max(partition["count"] for partition in partitions) < 1500


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [*((n, n + 1) for n in range(20)), *((150, n) for n in range(100, 200))]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_rows(stats_df.drop("component"), [(0, 20, 21), (100, 199, 100)])


def _make_near_duplicates() -> list[tuple]:
    """Generate clusters of texts of varying length by randomly editing earlier cluster members."""
    rng, texts = random.Random(4), []
    for length in (1, 4, 6, 7, 8, 10, 14, 20, 30, 45, 70, 150):
        cluster = [words(rng, length)]
        for _ in range(14):
            edited = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 30)):
                pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
                edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
            cluster.append(edited)
        texts += [
            rng.choice(" \n").join(variant).replace("k", rng.choice("kK"))
            for variant in cluster
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def _shingles(text: str | None) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def _similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = ((a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b])
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= threshold
    ]


@pytest.mark.parametrize(("threshold", "boundary"), [(0.75, 12), (0.5, 1000)])
def test_finds_all_similar_pairs_regardless_of_size_boundary(
    spark, monkeypatch, threshold, boundary
):
    monkeypatch.setattr(jaccard, "TILE", 4)
    rows = _make_near_duplicates()
    first_id_by_shingles = {_shingles(text): doc_id for doc_id, text in reversed(rows)}
    sets = dict(
        sorted((doc_id, shingles) for shingles, doc_id in first_id_by_shingles.items())
    )
    pairs_df = jaccard.find_similar_pairs(
        documents(spark, rows), SimilarityConfig(threshold, boundary=boundary)
    )
    expected = _similar_pairs(sets, Fraction(threshold))
    assert any(similarity == threshold for _, _, similarity in expected)
    assert_rows(pairs_df, expected)


def test_near_duplicate_groups_match_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 4)
    rows = _make_near_duplicates() + edge_case_rows()
    ranked = distinct_sorted_by_id(rows)
    sets = {i: _shingles(text) for i, (_, text) in enumerate(ranked)}
    roots = list(sets)
    for a, b, _ in _similar_pairs(sets, Fraction(3, 4)):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    indices = map(ranked.index, rows)
    expected = [(ranked[i][0], len(sets[i]), ranked[roots[i]][0]) for i in indices]
    assert_rows(jaccard.group_near_duplicates(documents(spark, rows)), expected)


def test_counts_links_per_row_and_maps_identical_sets_to_one_representative(spark):
    rows = _make_near_duplicates() + edge_case_rows()
    sets = {i: _shingles(text) for i, (_, text) in enumerate(rows)}
    n_links = Counter(
        node for a, b, _ in _similar_pairs(sets, Fraction(3, 4)) for node in (a, b)
    )
    first_id_by_shingles = {
        _shingles(text): doc_id
        for doc_id, text in reversed(distinct_sorted_by_id(rows))
    }
    expected = [
        (doc_id, first_id_by_shingles[sets[i]] if sets[i] else doc_id, n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert_rows(jaccard.count_links(documents(spark, rows)), expected)


def test_count_links_handles_empty_input(spark):
    assert_rows(jaccard.count_links(documents(spark, [])), [])


def test_size_boundary_covers_small_sets_only_when_posting_lists_are_long(spark):
    def compute_boundary(max_list_length: int) -> int:
        rows = [(size, list(range(size)), max_list_length) for size in (4, 8, 400)]
        nodes_df = create_local_dataframe(
            spark, rows, "n_shingles long, shared array<long>, longest_list long"
        )
        return jaccard.choose_size_boundary(nodes_df, SimilarityConfig())

    assert (compute_boundary(2), compute_boundary(500)) == (0, 8)
