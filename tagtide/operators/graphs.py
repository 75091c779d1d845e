"""Graph algorithms implemented as iterative joins and aggregations, checkpointed after every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from tagtide.operators.joins import lookup_join, repeated_join
from tagtide.staging import materialize, materialize_with_metrics, materialize_with_size


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct ``source, target`` edges, returning ``node, n_in, n_out, score``.

    Each score is a base value shared by all nodes plus the contributions from incoming edges. Only the
    contributions are stored as a table. The base value is chosen so that the scores sum to 1, which
    accounts for both random jumps and dangling nodes.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        stack(lit(2), "source", lit(True), "target", lit(False)).alias(
            "node", "is_source"
        )
    )
    nodes = materialize_with_size(
        endpoints.groupBy("node").agg(
            count_if(~col("is_source")).alias("n_in"),
            count_if("is_source").alias("n_out"),
        )
    )
    out_edges = materialize(
        lookup_join(edges.withColumnRenamed("source", "node"), nodes, ["node"]).drop(
            "n_in"
        )
    )

    n_nodes = max(nodes.n_rows, 1)
    contributions = nodes.rows.select("node", lit(0.0).alias("received"))
    score = lit(1 / n_nodes)
    with repeated_join(
        out_edges, nodes, ["node"], "left", times=iterations
    ) as join_edges:
        for _ in range(iterations):
            by_target = join_edges(contributions).groupBy(col("target").alias("node"))
            next_contributions = by_target.agg(
                F.sum(score / col("n_out")).alias("received")
            )
            contributions, metrics = materialize_with_metrics(
                next_contributions, received=F.sum("received")
            )
            base_score = (1 - damping * (metrics["received"] or 0)) / n_nodes
            score = base_score + damping * zeroifnull("received")
    return nodes.rows.join(contributions, "node", "left").select(
        "node", "n_in", "n_out", score.alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column undirected edge list. A component's ID is its smallest node.

    Uses star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), so the number of iterations grows logarithmically rather than linearly with path length.
    """
    src_col, dst_col = edges.columns
    pairs = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    canonical_edges = materialize(pairs.filter(col("node") != col("other")).distinct())
    while True:
        symmetric_edges = canonical_edges.union(canonical_edges.select("other", "node"))
        bounds = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.max("other").alias("greatest")
        )
        # At convergence, a node with a smaller neighbor has no other neighbors.
        is_unconverged = (col("least") < col("node")) & (
            col("least") != col("greatest")
        )
        neighbors = materialize_with_size(bounds, n_open=count_if(is_unconverged))
        min_node = least("node", "least")
        if not neighbors.totals["n_open"]:
            return neighbors.rows.select("node", min_node.alias("component"))

        # Large star: connect each node's larger neighbors to the smallest node in its neighborhood, including itself.
        reversed_edges = canonical_edges.select(
            col("other").alias("node"), col("node").alias("greater")
        )
        large_star_edges = lookup_join(reversed_edges, neighbors, ["node"]).select(
            col("greater").alias("node"), min_node.alias("other")
        )
        # Small star: connect each node and its other smaller neighbors to its smallest neighbor.
        joined_df = lookup_join(
            large_star_edges,
            large_star_edges.groupBy("node").agg(F.min("other").alias("least")),
            ["node"],
        )
        leaf = when(col("other") == col("least"), col("node")).otherwise(col("other"))
        canonical_edges = materialize(
            joined_df.select(leaf.alias("node"), col("least").alias("other")).distinct()
        )
