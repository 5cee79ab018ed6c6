"""Label connected components by their minimum node id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.steps import materialize
from lakeload.operators.components import connected_components

_HOOKING_PASSES = 3


def smallest_reachable(pairs: DataFrame, passes: int = _HOOKING_PASSES) -> DataFrame:
    """Map each ``node`` in the edge list ``pairs`` to its minimum reachable id, ``component_id``.

    Duplicates mostly form star graphs around their minimum id, which contract when every node is
    hooked to its smallest neighbour. Hooking converges slowly on long chains, so after ``passes``
    rounds the remaining graph falls back to the general algorithm, which is logarithmic on any graph.
    """
    edges = materialize(pairs.toDF("a", "b").filter("a != b"))
    if edges.isEmpty():
        return edges.toDF("node", "component_id").limit(0)
    if not passes:
        labels = connected_components(edges)
        component_ids = materialize(
            labels.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        return materialize(
            labels.join(component_ids, "component").select("node", "component_id")
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("to")
    )
    hooks = materialize(candidates.groupBy("node").agg(F.min("to").alias("hook")))
    contracted = edges.join(hooks.toDF("a", "hook_a"), "a").join(
        hooks.toDF("b", "hook_b"), "b"
    )
    hook_components = smallest_reachable(
        contracted.select("hook_a", "hook_b").distinct(), passes - 1
    )
    labelled = hooks.join(hook_components.toDF("hook", "component_id"), "hook", "left")
    return labelled.select(
        "node", F.coalesce("component_id", "hook").alias("component_id")
    )
