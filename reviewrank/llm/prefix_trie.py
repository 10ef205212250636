"""Build a trie of conversation prefixes to measure how much a shared prefix cache would save.

Each distinct sequence of leading turns is a node, and the conversations that start with it are its
members. A node's id is the 128-bit XOR of the hashes of its turns and their depths. Ids can therefore
be computed as a running aggregate, and no conversation has to fit in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.llm.centroids import compute_subtree_totals
from reviewrank.llm.corpus import join_groups, broadcast_or_salted_join
from reviewrank.llm.words import WORD_PATTERN
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.ordering import with_row_numbers_ordered_by
from reviewrank.sources.scratch import short_lived_shuffles, stage, stage_result

# Maximum turns of a conversation aggregated in one task, and maximum ids per row of ``endings``.
BLOCK_TURNS = 4096

_DIGEST_HALVES = ("high", "low")
_ROOT_DIGEST = bytes(16)


@dataclass(frozen=True)
class PrefixTrie:
    """Trie nodes and the conversations that end at each node.

    Besides ``node``, ``parent`` and ``depth`` (0 at the root), ``nodes`` has these columns:

    - ``conv_id``: the smallest member id; its turn at this depth is the node's turn
    - ``parent_conv_id``: the parent's ``conv_id``
    - ``n_convs``, ``n_children``: the number of members and of child nodes
    - ``n_words``: the word count of the node's own turn
    - ``n_leaves``: the number of leaves in its subtree
    - ``saved_tokens``: words saved in its subtree by storing each turn once instead of per member

    ``endings`` is ``(node, block, conv_ids)``. A node's conversation ids are sorted ascending within
    and across its blocks.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the SHA-256 of the comma-joined ids ending at each.

        SHA-256 cannot be parallelized, so a node's blocks are serialized first and then streamed
        through a single task.
        """
        serialized_ids = F.array_join(
            F.col("conv_ids").cast("array<string>"), ","
        ).cast("binary")
        blocks = self.endings.select("node", "block", serialized_ids.alias("ids"))
        sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
        digests = sorted_blocks.mapInArrow(
            _hash_blocks, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    task_nodes: int | None = None,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)``. ``conversations`` may add ids with no turns.

    Turns are sorted by ``turn`` (any sortable type) ascending, nulls first. Ties are broken by role
    and then text, and duplicate rows count as separate turns. A null role or text is treated as
    empty, and texts are compared in full regardless of length. Rows with a null ``conv_id`` are
    dropped and extra columns are ignored. With no conversations, the trie is empty and has no root.
    """
    spark = turns.sparkSession
    with short_lived_shuffles(spark):
        visits = stage_result(
            spark,
            lambda: _assign_step_nodes(_build_steps(turns, conversations), block_turns),
        )
        nodes = stage_result(spark, lambda: _build_nodes(visits, task_nodes))
    ending_groups = visits.filter("is_last").groupBy(
        "node", F.expr(f"position div {block_turns} AS block")
    )
    return PrefixTrie(
        nodes,
        ending_groups.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids")),
    )


def _build_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build a root row per conversation and a digest row per turn, with ``position`` and ``depth``."""
    turns = turns.select("conv_id", "turn", "role", "text").filter(
        "conv_id IS NOT NULL"
    )
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())

    # Include the text in the sort key only where it is needed as a tie-breaker.
    turns = turns.fillna("", ["role", "text"]).withColumn(
        "slot", F.struct("conv_id", "turn")
    )
    ties = stage(turns.groupBy("slot").count().filter("count > 1"))
    hashed_turns = lookup_join(
        turns, ties, "slot", "left", bound=ties, load="count"
    ).select(
        "conv_id",
        F.expr("(turn, if(count > 1, (role, text), NULL) AS tie_break) AS order"),
        F.expr(
            "unhex(sha2(octet_length(role) || ':' || role || text, 256)) AS content"
        ),
        F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words"),
    )
    steps = hashed_turns.unionByName(conv_ids.distinct(), allowMissingColumns=True)
    steps = with_row_numbers_ordered_by(steps, ["conv_id", "order"], "position").drop(
        "order"
    )
    spans = steps.groupBy("conv_id").agg(
        F.expr("min(position) first"), F.expr("count(*) n_rows")
    )
    steps_with_spans = broadcast_or_salted_join(
        steps, stage(spans), "conv_id", "position"
    )
    return steps_with_spans.withColumn("depth", F.expr("position - first"))


def _assign_step_nodes(steps: DataFrame, block_turns: int) -> DataFrame:
    """Compute the ``node`` and ``parent`` ids for each step."""

    def cumulative_xor(order_col: str, *partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {half: F.bit_xor(half).over(window) for half in _DIGEST_HALVES}

    def node_id_sql(template: str) -> str:
        halves = (
            f"lpad(hex({template.format(half)}), 16, '0')" for half in _DIGEST_HALVES
        )
        return f"unhex({' || '.join(halves)})"

    step_hashes = {
        h: F.expr(f"if(depth = 0, 0, xxhash64('{h}', depth, content))")
        for h in _DIGEST_HALVES
    }
    hashed_steps = steps.withColumns(
        {**step_hashes, "block": F.expr(f"depth div {block_turns}")}
    )
    # In long conversations, carry the XOR of all preceding blocks into each block as its first row.
    carry_rows = (
        hashed_steps.filter(f"n_rows > {block_turns}")
        .groupBy("conv_id", F.expr("block + 1 AS block"))
        .agg(*(F.bit_xor(half).alias(half) for half in _DIGEST_HALVES))
        .withColumns(cumulative_xor("block", "conv_id"))
    )
    return (
        hashed_steps.withColumns(
            {f"own_{half}": F.col(half) for half in _DIGEST_HALVES}
        )
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(cumulative_xor("depth", "conv_id", "block"))
        .filter("depth IS NOT NULL")
        .selectExpr(
            "conv_id",
            "position",
            "depth",
            "depth = n_rows - 1 AS is_last",
            "bigint(coalesce(n_words, 0)) AS n_words",
            f"{node_id_sql('{0}')} AS node",
            f"if(depth > 0, {node_id_sql('{0} ^ own_{0}')}, NULL) AS parent",
        )
    )


def _build_nodes(visits: DataFrame, task_nodes: int | None) -> DataFrame:
    member_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    base_nodes = stage(
        visits.groupBy("node", "parent", "depth", "n_words").agg(*member_aggs)
    )
    child_counts = base_nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stage(
        base_nodes.join(child_counts, "node", "left").fillna({"n_children": 0}),
        replaces=base_nodes,
    )

    # A node's smallest member is also the smallest in the child it visits next, so both nodes'
    # weights can be assigned to that conversation.
    weights = {
        "n_leaves": "bigint(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * n_words",
    }
    node_weights = nodes.selectExpr(
        "conv_id", "depth", *(f"{sql} AS {name}" for name, sql in weights.items())
    )
    walks = visits.join(node_weights, ["conv_id", "depth"], "left").withColumns(
        {
            "walk": F.col("conv_id"),
            "component": F.lit(_ROOT_DIGEST),
            "owns": F.isnotnull("n_leaves"),
        }
    )
    parents = nodes.filter("n_children > 0")
    parents = parents.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children n_rows"
    )
    nodes_with_parents = join_groups(nodes, parents, "parent", "node", "left").drop(
        "n_rows"
    )
    return nodes_with_parents.join(
        compute_subtree_totals(walks, list(weights), task_nodes), "node"
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, blocks in groupby(rows, itemgetter("node")):
            digest = sha256(next(blocks)["ids"])
            for block in blocks:
                digest.update(b"," + block["ids"])
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), BLOCK_TURNS)
    )
