"""Connected components by randomized contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeload.functions.measures import row_count
from lakeload.runtime.scratch import ScratchDir, store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in an edge list of two integer columns.

    Each pass merges every node into its minimum-hash neighbour and drops the resulting self-loops.
    The graph shrinks by a constant factor per pass, so even a long chain converges in a logarithmic
    number of passes, and finished components need no further work. Each pass is materialized to
    shared storage so that it survives executor loss. This also makes both sides of each join plain
    scans, whose skewed partitions Spark splits automatically.
    """
    with ScratchDir(edge_list.sparkSession) as scratch:
        edges = scratch.store(edge_list.toDF("a", "b").dropna())
        passes: list[DataFrame] = []
        while True:
            passes.append(
                scratch.store(_find_min_hash_neighbours(edges, seed=len(passes)))
            )
            metrics = Observation()
            edges = scratch.store(
                _contract_edges(edges, passes[-1]).observe(metrics, row_count())
            )
            if not metrics.get["row_count"]:
                return store(_compose_passes(passes))


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their component labels, dropping self-loops and duplicate edges."""
    return (
        edges.join(labels.toDF("a", "merged_a"), "a")
        .join(labels.toDF("b", "merged_b"), "b")
        .filter(F.col("merged_a") != F.col("merged_b"))
        .select(F.least("merged_a", "merged_b"), F.greatest("merged_a", "merged_b"))
        .toDF("a", "b")
        .distinct()
    )


def _compose_passes(passes: list[DataFrame]) -> DataFrame:
    """Compose the per-pass label mappings, from the last (smallest) back to the first."""
    labels = passes[-1]
    for pass_labels in reversed(passes[:-1]):
        joined_df = pass_labels.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
