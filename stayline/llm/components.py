"""Distributed connected components by iterative contraction, without collecting the graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr

from stayline.sources.scratch import materialize


def assign_components(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``. An unmatched node is its own component.

    Uses a plain shuffle join so that adaptive query execution can split skewed partitions.
    """
    lookup_df = components.select(
        col("node").alias(node_col), col("component").alias("_found")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(output_col, coalesce("_found", node_col)).drop("_found")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: whichever of itself and its neighbours has the lowest seeded hash."""
    leader = expr(f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader")
    return (
        edges.select(explode(array("a", "b")).alias("node"), leader)
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for the edge endpoints ``a``, ``b``.

    Each iteration merges nodes with the same leader, which shrinks even a long chain by a constant
    fraction. Each seed is used for two consecutive iterations, enough to contract any star graph.
    """
    leader_mappings = []
    while True:
        canonical_edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        distinct_edges = materialize(canonical_edges.distinct())
        if distinct_edges.isEmpty():
            break
        leaders = materialize(
            _choose_leaders(distinct_edges, seed=len(leader_mappings) // 2)
        )
        leader_mappings.append(leaders)
        edges = assign_components(
            assign_components(distinct_edges, leaders, "a", "a"), leaders, "b", "b"
        )

    components = (
        leader_mappings.pop()
        if leader_mappings
        else distinct_edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        components = assign_components(leaders, components, "component", "component")
    return materialize(components.select("node", "component"))
