"""Graph algorithms built on joins and aggregations, without materializing adjacency lists."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderwake.operators.joins import join_dimension
from orderwake.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component`, given edges between string ids `a` and `b`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is mapped to the node
    with the lowest hash among itself and its neighbours, and the edges are relabelled. The graph
    shrinks by a constant factor per iteration, so even a long chain takes a logarithmic number of
    iterations. Each component is labelled with one of its nodes.
    """
    edges = checkpoint(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(checkpoint(_find_min_neighbours(edges, iteration)))
        for endpoint in ("a", "b"):
            joined = join_dimension(
                edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = checkpoint(_normalize_edges(edges))
        if edges.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse joins the full node set only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = join_dimension(
            mapping, components.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a <> b").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("number"), col(endpoint).alias("holder")
        )
        for endpoint in ("a", "b")
    ]
    node = explode(array("a", "b")).alias("node")
    candidates = edges.select(least(*hashed_endpoints).alias("ticket"), node)
    return candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("component"))


def bipartite_page_rank(
    edges: DataFrame, ranked_side: str, other_side: str, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on a bipartite graph of distinct undirected edges, from uniform initial scores.

    Returns the nodes in column `ranked_side` with their `degree` and `score`. A side's scores
    depend only on the other side's previous scores, so each iteration computes only the side that
    the result needs, which halves the work.
    """
    edges = checkpoint(edges)

    def compute_scores(
        side: str, contributions: DataFrame, score: float = 1.0
    ) -> DataFrame:
        return contributions.groupBy(side).agg(
            F.count("*").alias("degree"), lit(score).alias("score")
        )

    # Scores are scaled by the node count while iterating and normalized at the end.
    src, dst = (
        (other_side, ranked_side) if iterations % 2 else (ranked_side, other_side)
    )
    scores = compute_scores(src, edges)
    for _ in range(iterations):
        shares = scores.select(src, (col("score") / col("degree")).alias("share"))
        contributions = join_dimension(edges, shares, src, "inner")
        scores = compute_scores(
            dst, contributions, (1 - damping) + damping * F.sum("share")
        )
        src, dst = dst, src

    num_nodes = edges.agg(
        count_distinct(ranked_side) + count_distinct(other_side)
    ).scalar()
    return scores.withColumn("score", col("score") / num_nodes)
