"""Subtree totals of a forest by centroid decomposition, load-balanced for any depth or width.

The nodes whose subtrees contain more than half of a component form a path from its root to its
*centroid*. The centroid's subtree is contained in the subtree of every node on that path, so its
total is added to each of them. Removing the centroid leaves components of at most half the size,
which are processed recursively. Each node's total therefore has at most log2(n) partial sums.

Large components are split with joins; small ones use the same algorithm locally within a task.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join
from reviewrank.operators.joins import hash_bucket, lookup_join
from reviewrank.session import get_shuffle_partitions
from reviewrank.sources.scratch import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_aggregate,
)

# Bounds on the size limit for single-task components. A lower limit gives more parallelism.
_LEAST_TASK_NODES, _MOST_TASK_NODES = 256, 65_536


def compute_subtree_totals(
    walks: DataFrame, weights: Sequence[str], task_nodes: int | None = None
) -> DataFrame:
    """Return each ``node`` with the sum of each integer weight over its subtree, including itself.

    The forest is given as downward walks, one row per step: ``(walk, depth, node, parent)``, with
    the walk's starting root as ``component``. Exactly one step ``owns`` each node and carries its
    weights, and the owning steps of a walk form a suffix of it.
    """
    columns = "component", "walk", "depth", "node", "parent", "owns", *weights
    steps = walks.select(*columns, F.xxhash64("walk", "depth").alias("lot"))
    steps, stats = stage_and_aggregate(steps, "count_if(owns) AS n_nodes")
    nodes_per_partition = stats.n_nodes // get_shuffle_partitions(walks.sparkSession)
    task_nodes = task_nodes or min(
        max(nodes_per_partition, _LEAST_TASK_NODES), _MOST_TASK_NODES
    )

    subtotals = []
    while True:
        active = steps.filter("component IS NOT NULL").drop("former")
        sizes = active.groupBy("component").agg(
            _n_rows(), F.count_if("owns").alias("n_nodes")
        )
        large, n_large = stage_and_count(sizes.filter(f"n_nodes > {task_nodes}"))
        small = lookup_join(
            active.filter("owns"),
            large,
            "component",
            "anti",
            bound=large,
            load="n_nodes",
        )
        subtotals.append(
            stage(
                _decompose_small_components(
                    small, weights, stats.n_nodes // task_nodes + 1
                )
            )
        )
        if not n_large:
            release_staged(steps, large)
            return (
                reduce(DataFrame.union, subtotals).groupBy("node").agg(*_sums(weights))
            )
        paths = _find_centroid_paths(active, large)
        split_steps = _split(active, paths)
        subtotals.append(stage(_add_path_weights(paths, split_steps, large, weights)))
        release_staged(steps, large, paths)
        steps = split_steps


def _find_centroid_paths(steps: DataFrame, large: DataFrame) -> DataFrame:
    """Find and stage the nodes on the root-to-centroid path of each large component.

    A walk's steps within a component form one *segment*. A node's subtree size is the number of
    nodes that the segments passing through it own at its depth or deeper.
    """
    steps = _with_segment(broadcast_or_salted_join(steps, large, "component", "lot"))
    steps = steps.withColumnRenamed("n_rows", "n_steps")
    segment_aggs = (
        _n_rows(),
        F.max("depth").alias("last"),
        F.count_if("owns").alias("n_owned"),
    )
    segments = stage(steps.groupBy("segment").agg(*segment_aggs).filter("n_owned > 0"))
    paths = (
        broadcast_or_salted_join(steps, segments, "segment", "lot")
        .groupBy("component", "n_steps", "n_nodes", "node", "depth")
        .agg(F.expr("sum(least(n_owned, last - depth + 1)) AS n_below"))
        .filter("2 * n_below > n_nodes")
    )
    return stage(paths, replaces=segments)


def _split(steps: DataFrame, paths: DataFrame) -> DataFrame:
    """Split large components at their centroids and stage the relabelled steps.

    ``former`` holds the previous component. A centroid gets a null component, and each of its
    children becomes the root of a new one. Nodes outside its subtree keep their component id.
    """
    centroid_aggs = F.expr("max_by(node, depth) AS centroid"), F.expr(
        "max(depth) AS cut_depth"
    )
    centroids = stage(
        paths.groupBy("component", F.col("n_steps").alias("n_rows")).agg(*centroid_aggs)
    )
    joined = _with_segment(
        broadcast_or_salted_join(steps, centroids, "component", "lot")
    ).drop("n_rows")
    branch_aggs = _n_rows(), F.expr("max(if(parent = centroid, node, NULL)) AS branch")
    segments = joined.groupBy("segment").agg(
        *branch_aggs, F.expr("any(owns) AS owns_any")
    )
    segments = stage(segments.filter("owns_any"))
    upper_component = "if(node = centroid, NULL, component)"
    component = F.expr(
        f"if(depth > cut_depth, coalesce(branch, component), {upper_component})"
    )
    split_steps = broadcast_or_salted_join(joined, segments, "segment", "lot")
    split_steps = split_steps.withColumns(
        {"former": F.col("component"), "component": component}
    )
    split_steps = stage(split_steps.select(*steps.columns, "former"))
    release_staged(centroids, segments)
    return split_steps


def _add_path_weights(
    paths: DataFrame, split_steps: DataFrame, large: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Assign each path node the summed weights of its centroid and the centroid's child components."""
    totals = (
        split_steps.filter("owns").groupBy("former", "component").agg(*_sums(weights))
    )
    centroid_totals = (
        totals.filter("component IS DISTINCT FROM former")
        .groupBy("former")
        .agg(*_sums(weights))
    )
    centroid_totals = centroid_totals.withColumnRenamed("former", "component")
    return lookup_join(
        paths, centroid_totals, "component", bound=large, load="n_nodes"
    ).select("node", *weights)


def _decompose_small_components(
    nodes: DataFrame, weights: Sequence[str], n_buckets: int
) -> DataFrame:
    """Fully decompose small components, one hash bucket of components at a time."""

    def decompose_bucket(bucket: pa.Table) -> pa.Table:
        parent = pc.index_in(
            bucket["parent"], bucket["node"].combine_chunks()
        ).fill_null(-1)
        node_weights = np.column_stack([bucket[name].to_numpy() for name in weights])
        totals = _decompose(parent.to_numpy(), node_weights)
        return pa.table([bucket["node"], *totals.T], ["node", *weights])

    weight_cols = (
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in weights
    )
    bucketed = nodes.select(
        hash_bucket("component", n_buckets).alias("bundle"),
        "parent",
        "node",
        *weight_cols,
    )
    schema = bucketed.drop("bundle", "parent").schema.toNullable()
    return bucketed.groupBy("bundle").applyInArrow(decompose_bucket, schema)


def _decompose(parent: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a forest's subtree totals, vectorized over components. Roots have ``parent`` -1."""
    totals = np.zeros_like(weights)
    remaining = np.arange(len(parent))
    while len(remaining):
        root, size = _find_roots_and_sizes(parent)
        on_path = 2 * size > size[root]
        is_centroid = on_path.copy()
        is_centroid[parent[on_path & (parent >= 0)]] = False

        parent = np.where(is_centroid | (parent < 0) | is_centroid[parent], -1, parent)
        in_centroid_subtree = is_centroid | (_find_roots_and_sizes(parent)[0] != root)
        centroid_totals = np.zeros_like(weights)
        np.add.at(
            centroid_totals, root[in_centroid_subtree], weights[in_centroid_subtree]
        )
        totals[remaining[on_path]] += centroid_totals[root[on_path]]

        keep_mask = ~is_centroid
        parent = np.where(parent < 0, -1, np.cumsum(keep_mask)[parent] - 1)[keep_mask]
        remaining = remaining[keep_mask]
        weights = weights[keep_mask]
    return totals


def _find_roots_and_sizes(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's root and subtree size by pointer jumping."""
    root = np.where(parent < 0, np.arange(len(parent)), parent)
    size, ancestor = np.ones(len(parent)), parent
    while (has_ancestor := ancestor >= 0).any():
        size = size + np.bincount(
            ancestor[has_ancestor], size[has_ancestor], len(parent)
        )
        root = root[root]
        ancestor = np.where(has_ancestor, ancestor[ancestor], -1)
    return root, size


def _with_segment(steps: DataFrame) -> DataFrame:
    return steps.withColumn("segment", F.struct("component", "walk"))


def _n_rows() -> Column:
    return F.count("*").alias("n_rows")


def _sums(weights: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in weights]
