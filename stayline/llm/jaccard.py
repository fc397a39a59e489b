"""An exact Jaccard similarity self-join on word shingles, using the size-aware heavy-light method.

Shingles are sorted by ascending frequency for prefix filtering: similar sets must overlap within
short prefixes. Following Deng, Tao and Li (2018), small (*light*) sets are joined on fixed-size
subsets of their prefixes, large (*heavy*) sets scan the posting lists of single shingles, and the
size boundary is chosen to minimise estimated cost. Every candidate is verified on the actual sets.

Clustering avoids enumerating all pairs. Identical sets are deduplicated into one node. Members of
each posting list are compared with its most typical member (the pivot), which connects a dense
cluster of near duplicates in linear work. All remaining candidate pairs that span different
components are then verified.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from stayline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_row_indices,
    get_positions_in_row,
    unpack_varints,
)
from stayline.llm.components import connected_components, assign_components
from stayline.llm.groups import N_SALT_BUCKETS, with_group_aggregates
from stayline.llm.ngrams import Block, Corpus, build_count_table, join_counts
from stayline.llm.texts import document_key, ngram_hashes
from stayline.sources.scratch import materialize

# Approximate number of entries per tile when scanning a posting list.
TILE = 1024
# Shuffling one extra posting costs about as much as scanning this many posting list entries.
POSTING_COST = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    ``subset_size`` and ``boundary`` (the maximum light set size, chosen by estimated cost by
    default) affect performance only, never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.subset_size < 2
        ):
            raise ValueError(
                "need 0 < threshold <= 1, shingle_words >= 1 and subset_size >= 2"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never excludes a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def least_overlap(self) -> str:
        """SQL expression for the minimum overlap a set of size ``n_shingles`` needs to match."""
        numerator, denominator = self.ratio
        return f"((n_shingles * {numerator} + {denominator - 1}) DIV {denominator})"


def _shingle_end_mask(offsets: np.ndarray, n_words: int) -> np.ndarray:
    """Mark the words that end a shingle, including the last word of a text shorter than one."""
    is_end = get_positions_in_row(offsets) >= n_words - 1
    is_end[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return is_end


def _hash_shingles(n_words: int, block: Block) -> np.ndarray:
    return ngram_hashes(block.words, block.offsets, n_words)[
        _shingle_end_mask(block.offsets, n_words)
    ]


def _summarise_shingle_sets(
    similarity: SimilarityConfig, block: Block, joined: pa.Table
) -> pa.Table:
    n_docs = len(block.keys)
    n_words = similarity.shingle_words
    shingles, shingle_indices = np.unique(
        _hash_shingles(n_words, block), return_inverse=True
    )
    doc_indices = get_row_indices(block.offsets)[
        _shingle_end_mask(block.offsets, n_words)
    ]
    pair_keys, in_doc_counts = np.unique(
        doc_indices << 32 | shingle_indices, return_counts=True
    )
    doc_indices = pair_keys >> 32
    shingle_indices = pair_keys & 0xFFFFFFFF
    counts = unpack_varints(joined["counts"])[0][shingle_indices]

    numerator, denominator = similarity.ratio
    set_sizes = np.bincount(doc_indices, minlength=n_docs)
    is_shared = counts > in_doc_counts
    min_overlaps = np.maximum(
        (set_sizes * numerator + denominator - 1) // denominator, 1
    )
    prefix_lengths = (
        np.bincount(doc_indices[is_shared], minlength=n_docs) - min_overlaps + 1
    )
    selected = np.flatnonzero(is_shared & (prefix_lengths > 0)[doc_indices])
    selected = selected[
        np.lexsort((shingle_indices[selected], counts[selected], doc_indices[selected]))
    ]
    doc_indices = doc_indices[selected]
    counts = counts[selected]
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=n_docs))

    longest_list = np.zeros(n_docs, np.int64)
    longest_list[prefix_lengths > 0] = counts[
        (offsets[:-1] + prefix_lengths - 1)[prefix_lengths > 0]
    ]
    return pa.table(
        {
            "doc": block.keys,
            "n_shingles": set_sizes,
            "shared": to_list_array(
                shingles[shingle_indices[selected]].view(np.int64), offsets
            ),
            "longest_list": longest_list,
            "typicality": np.bincount(doc_indices, np.log(counts), n_docs)
            / np.maximum(set_sizes, 1),
        }
    )


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's shingle set size and the shingles ``shared`` with other rows, rarest first.

    ``shared`` is left empty if too small to meet the threshold. Otherwise, identical sets have the
    same ``identity``.
    """
    corpus = Corpus.of(docs, document_key())
    exploded = corpus.explode(
        partial(_hash_shingles, similarity.shingle_words), corpus.n_parts
    )
    shingle_sets = corpus.map_blocks(
        join_counts(exploded, build_count_table(exploded, min_count=2)),
        partial(_summarise_shingle_sets, similarity),
        f"""doc {corpus.key_type}, n_shingles long, shared array<long>, longest_list long,
            typicality double""",
    )
    identity_sql = """IF(size(shared) = n_shingles AND n_shingles > 0,
                     struct(xxhash64(1, shared) AS high, xxhash64(2, shared) AS low),
                     struct(0L AS high, row AS low))"""
    with_row_ids = shingle_sets.withColumn("row", monotonically_increasing_id())
    return materialize(with_row_ids.withColumn("identity", expr(identity_sql)))


def _build_nodes(shingle_sets: DataFrame) -> DataFrame:
    """Return one node, with its ``first_doc``, per distinct set that could match another row."""
    set_columns = ("n_shingles", "shared", "longest_list", "typicality")
    return materialize(
        shingle_sets.where("size(shared) > 0")
        .groupBy("identity")
        .agg(
            F.min("row").alias("node"),
            F.min("doc").alias("first_doc"),
            *(first(name).alias(name) for name in set_columns),
        )
    )


def choose_size_boundary(nodes: DataFrame, similarity: SimilarityConfig) -> int:
    """Estimate the set size up to which enumerating subsets is cheaper than scanning posting lists.

    A light set costs one posting per subset. A heavy set costs one posting per prefix shingle plus
    a scan of one tile of its longest list, as lists of overlapping shingles are mostly duplicates.
    Costs are summed over all sets in at most 250 log-scale buckets, eight per doubling of size.
    """
    size = similarity.subset_size
    n_subsets = " * ".join(f"(prefix + {step}D) / {step + 1}" for step in range(size))
    extra_cost = (
        f"{POSTING_COST} * ({n_subsets} - prefix) - least(longest_list, {TILE})"
    )
    size_buckets = sorted(
        nodes.withColumn(
            "prefix", expr(f"size(shared) - {similarity.least_overlap} + 1")
        )
        .groupBy(floor(8 * log2("n_shingles")))
        .agg(
            F.max("n_shingles").alias("largest"),
            expr(f"sum({extra_cost}) AS extra_if_light"),
        )
        .select("largest", "extra_if_light")
        .collect()
    )
    costs = accumulate((row.extra_if_light for row in size_buckets), initial=0)
    return min(zip(costs, [0, *(row.largest for row in size_buckets)]))[1]


def _build_prefix_subset_postings(
    nodes: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Emit a posting for each subset that could be the ``size`` rarest shingles shared with a match.

    Only later shingles can add to that overlap, which bounds the size of such a match (``reach``).
    """
    numerator, denominator = similarity.ratio
    subsets = nodes.selectExpr(
        "*", "size(shared) AS n_shared", "0 AS used", f"{size}L AS signature"
    )
    for depth in range(1, size + 1):
        n_choices = f"int(n_shared - greatest({similarity.least_overlap}, {size}) + {depth} - used)"
        subsets = (
            subsets.selectExpr(
                "*", f"posexplode(slice(shared, used + 1, greatest({n_choices}, 0)))"
            )
            .withColumn("used", expr("used + pos + 1"))
            .withColumn("signature", xxhash64("signature", "col"))
            .drop("pos", "col")
        )
    return subsets.selectExpr(
        "signature",
        f"{size} AS subset_size",
        "node",
        "n_shingles",
        "typicality",
        f"(n_shared - used + {size}L) * {numerator + denominator} DIV {numerator} - n_shingles AS reach",
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index light sets by subset, and any set that could match a heavy set by single shingle.

    Sets whose minimum overlap is below the subset size are also indexed by single shingle.
    """
    (numerator, denominator), boundary = similarity.ratio, similarity.boundary
    if boundary is None:
        boundary = choose_size_boundary(nodes, similarity)
    light_nodes = nodes.where(f"n_shingles <= {boundary}")
    scanned_nodes = nodes.where(
        f"""n_shingles * {denominator} DIV {numerator} > {boundary}
            OR {similarity.least_overlap} < {similarity.subset_size}"""
    )
    subset_postings = _build_prefix_subset_postings(
        light_nodes, similarity, similarity.subset_size
    )
    return subset_postings.union(
        _build_prefix_subset_postings(scanned_nodes, similarity, 1)
    )


def _build_posting_list_entries(postings: DataFrame) -> DataFrame:
    """Return the postings of multi-member lists, each with its list's ``length`` and ``pivot``.

    A shared passage produces many lists with identical members. These are deduplicated to the one
    with the largest ``reach``, which yields every candidate pair that the others do.
    """
    salted = postings.withColumn("salt", pmod(F.hash("node"), lit(N_SALT_BUCKETS)))
    distinct_lists = (
        salted.groupBy("signature", "subset_size")
        .agg(
            expr("count(*) AS length"),
            expr("bit_xor(xxhash64(node)) AS members"),
            expr("max(struct(typicality, node, n_shingles, reach)) AS pivot"),
            expr("collect_set(salt) AS salts"),
        )
        .where("length > 1")
        .groupBy("subset_size", "length", "members", "pivot.node")
        .agg(
            expr(
                "max_by(struct(signature, pivot, salts), (pivot.reach, signature)) AS list"
            )
        )
        .selectExpr(
            "list.signature", "length", "list.pivot", "explode(list.salts) AS salt"
        )
    )
    entries = salted.join(distinct_lists.hint("merge"), ["signature", "salt"])
    return materialize(entries.drop("salt", "subset_size", "typicality"))


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return node pairs ``a``, ``b`` that share a posting list but differ in ``component``.

    Only ``outsider`` entries probe their list, so every pair includes at least one outsider. Lists
    are split into tiles so that no task holds the whole of a long list.
    """
    n_tiles = f"int(ceil(length / {TILE}))"
    members = entries.withColumn("tile", expr(f"pmod(hash(node), {n_tiles})"))
    probes = entries.where("outsider").withColumn(
        "tile", expr(f"explode(sequence(0, {n_tiles} - 1))")
    )
    return (
        probes.alias("x")
        .join(members.alias("y").hint("merge"), ["signature", "tile"])
        .where("x.component != y.component AND (x.node < y.node OR NOT y.outsider)")
        .where("x.n_shingles <= y.reach AND y.n_shingles <= x.reach")
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    numerator, denominator = similarity.ratio
    node_fields = struct("first_doc", "n_shingles", "shared")
    return (
        candidates.distinct()
        .join(
            nodes.select(col("node").alias("b"), node_fields.alias("y")).hint("merge"),
            "b",
        )
        .join(
            nodes.select(col("node").alias("a"), node_fields.alias("x")).hint("merge"),
            "a",
        )
        .withColumn(
            "n_common", expr("bigint(size(array_intersect(x.shared, y.shared)))")
        )
        .where(
            f"n_common * {numerator + denominator} >= (x.n_shingles + y.n_shingles) * {numerator}"
        )
    )


def _cluster_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``identity`` to its ``leader``, the lowest document key in its connected component."""
    entries = _build_posting_list_entries(_build_postings(nodes, similarity)).where(
        "node != pivot.node"
    )
    pivot_candidates = entries.where(
        "n_shingles <= pivot.reach AND pivot.n_shingles <= reach"
    )
    components = connected_components(
        _verify_candidates(
            pivot_candidates.selectExpr("node AS a", "pivot.node AS b"),
            nodes,
            similarity,
        )
    )

    remaining = entries.where("length > 2").withColumn("pivot", col("pivot.node"))
    remaining = assign_components(
        assign_components(remaining, components, "pivot", "pivot"),
        components,
        "node",
        "component",
    )
    remaining = materialize(
        remaining.withColumn("outsider", expr("component != pivot"))
    )
    cross_edges = _verify_candidates(
        _generate_candidate_pairs(remaining), nodes, similarity
    ).select("a", "b")
    merged = connected_components(
        assign_components(
            assign_components(cross_edges, components, "a", "a"), components, "b", "b"
        )
    )

    clustered = assign_components(
        nodes.select("identity", "first_doc", "node"), components, "node", "component"
    )
    clustered = materialize(
        assign_components(clustered, merged, "component", "component")
    )
    leader = F.min("first_doc").alias("leader")
    return with_group_aggregates(clustered, ["component"], ["node"], leader).select(
        "identity", "leader"
    )


def _with_leaders(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_sets = _build_shingle_sets(docs, similarity)
    return shingle_sets.join(
        _cluster_nodes(_build_nodes(shingle_sets), similarity), "identity", "left"
    ).select("doc", "n_shingles", coalesce("leader", "doc").alias("leader"))


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id) per row.

    Text is ASCII-lowercased and split on whitespace. A text shorter than one shingle becomes a
    single shingle. Null texts and texts without words match nothing. Duplicate rows match each
    other. ``component_id`` is null if every id in the connected component is null.
    """
    return _with_leaders(docs, similarity).selectExpr(
        "doc.doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each ``group_near_duplicates`` group, with all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    duplicates = materialize(
        _with_leaders(docs, similarity).where("doc != leader").select("doc")
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )


def _find_all_links(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    entries = _build_posting_list_entries(_build_postings(nodes, similarity))
    candidates = _generate_candidate_pairs(
        entries.selectExpr("*", "node AS component", "true AS outsider")
    )
    return _verify_candidates(candidates, nodes, similarity)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for each similar pair of distinct sets.

    Documents with identical shingle sets are represented by their lowest id, which ``count_links``
    reports for each row. Output size is quadratic in the size of a near-duplicate group, so prefer
    ``group_near_duplicates`` when only group membership is needed.
    """
    return _find_all_links(
        _build_nodes(_build_shingle_sets(docs, similarity)), similarity
    ).selectExpr(
        "least(x.first_doc, y.first_doc).doc_id AS doc_id",
        "greatest(x.first_doc, y.first_doc).doc_id AS other_id",
        "n_common / (x.n_shingles + y.n_shingles - n_common) AS jaccard",
    )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``representative_id`` and ``n_links`` per row.

    ``representative_id`` identifies the row's set in ``find_similar_pairs``. ``n_links`` counts the
    other rows that meet the threshold, including duplicates. Null texts and texts without words
    have no links and represent themselves. Identical sets are counted rather than paired, so the
    cost is the same as for ``find_similar_pairs``.
    """
    shingle_sets = _build_shingle_sets(docs, similarity)
    nodes = _build_nodes(shingle_sets)
    set_counts = shingle_sets.groupBy("identity").agg(count("*").alias("n_copies"))
    node_weights = materialize(
        nodes.select("identity", "node", "first_doc").join(set_counts, "identity")
    )
    neighbour_counts = (
        _find_all_links(nodes, similarity)
        .selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        .join(node_weights.selectExpr("node AS other", "n_copies"), "other")
        .groupBy("node")
        .agg(F.sum("n_copies").alias("n_partners"))
    )
    totals = node_weights.join(neighbour_counts, "node", "left")
    return shingle_sets.join(totals, "identity", "left").selectExpr(
        "doc.doc_id",
        "coalesce(first_doc, doc).doc_id AS representative_id",
        "zeroifnull(n_copies - 1) + zeroifnull(n_partners) AS n_links",
    )
