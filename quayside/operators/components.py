"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the minimum hash of itself and its neighbors. Edges within a merged
node are dropped, so the graph shrinks by a constant factor and a path of any length takes a logarithmic
number of iterations. The neighbors of a high-degree node are only aggregated, never collected. Hash
collisions cannot merge unrelated nodes because ``xxhash64`` is a bijection on a single 64-bit integer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize


def _assign_component_labels(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to the ``component`` it merges into in this iteration."""
    min_hash = F.least(F.xxhash64("left"), F.xxhash64("right"))
    return (
        edges_df.select(
            F.explode(F.array("left", "right")).alias("node"), min_hash.alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower").alias("component"))
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their components, then drop self-loops and duplicate edges."""
    return (
        edges_df.join(broadcast_if_small(labels_df.toDF("left", "a")), "left")
        .join(broadcast_if_small(labels_df.toDF("right", "b")), "right")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"))
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each integer ``node`` in the ``left`` or ``right`` column of the edge list."""
    edges_df = materialize(
        edges_df.select(
            *(F.col(endpoint).cast("bigint") for endpoint in ("left", "right"))
        ),
        "links",
    )
    label_dfs = []
    while not label_dfs or not edges_df.isEmpty():
        label_dfs.append(materialize(_assign_component_labels(edges_df), "components"))
        edges_df = materialize(_contract_edges(edges_df, label_dfs[-1]), "links")
    # Compose the label mappings in reverse order to keep the joins as small as the contracted graphs.
    # Components that converged early are rehashed once per later iteration to avoid ID collisions.
    components_df = label_dfs.pop()
    converged_label = F.col("component")
    for labels_df in reversed(label_dfs):
        converged_label = F.xxhash64(converged_label)
        components_df = labels_df.join(
            components_df.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", converged_label).alias("component"))
    return components_df
