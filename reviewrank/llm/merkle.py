"""A Merkle manifest: a root digest that commits to a corpus, with per-document inclusion proofs.

Each source has a tree over its documents, sorted by id. A top-level tree combines their roots
(*subroots*), sorted by source name with nulls first. A node is the SHA-256 of its children's
concatenated hex digests. The last sibling group in a level may be incomplete, and is hashed even if
it contains a single node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join
from reviewrank.llm.multiproof import NODE_KEY_COLUMNS, TOP, MultiproofPaths
from reviewrank.operators.joins import is_broadcastable, salted_join
from reviewrank.operators.ordering import with_row_numbers_ordered_by
from reviewrank.sources.scratch import stage, stage_and_aggregate

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Number of leaves per multiproof, and the maximum number of nodes aggregated into one row.
BATCH_LEAVES = 4096

_NODE_COLUMNS = ["tree", "level", "width", "index", "digest"]
_NODE_REQUEST_SCHEMA = "batch bigint, tree bigint, level bigint, index bigint"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(field: str) -> Column:
        text = F.col(field).cast("string")
        byte_length = F.octet_length(text).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf's proof. It matches the manifest only if the row is intact."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, ordered bottom-up and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` is None if there are no documents.

    - ``leaves``: ``(doc_id, source, leaf, note)`` with the leaf's global ``position``, its
      ``tree``, its ``index`` within that tree, and the tree's ``width``
    - ``nodes``: ``(tree, level, width, index, digest)`` for all nodes, including leaves
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_sources: int
    arity: int
    batch_leaves: int

    def multiproofs(self, selected_leaves: DataFrame | None = None) -> DataFrame:
        """Return ``(batch, tree, level, index, digest)`` for the extra nodes each batch needs.

        ``selected_leaves`` is any subset of ``leaves``, by default all. A batch is a range of
        leaf positions.
        """
        tree_shape = self.n_sources, self.arity

        def find_missing_nodes(
            batch_key: tuple[pa.Scalar, ...], leaves: pa.Table
        ) -> pa.Table:
            rows = [
                (batch_key[0].as_py(), *node)
                for node in MultiproofPaths(leaves, *tree_shape).missing()
            ]
            row_type = pa.struct(
                {name: pa.int64() for name in ("batch", *NODE_KEY_COLUMNS)}
            )
            return pa.Table.from_struct_array(pa.array(rows, row_type))

        batches = (
            self._batched(selected_leaves)
            .select("batch", "tree", "width", "index")
            .groupBy("batch")
        )
        node_requests = stage(
            batches.applyInArrow(find_missing_nodes, _NODE_REQUEST_SCHEMA)
        )
        nodes = self.nodes.drop("width")
        if is_broadcastable(node_requests):
            return nodes.join(F.broadcast(node_requests), NODE_KEY_COLUMNS).select(
                *node_requests.columns, "digest"
            )
        # Salt the join to handle skew: nearly every batch needs the few nodes near the root.
        request_counts = node_requests.groupBy(NODE_KEY_COLUMNS).count()
        proof_nodes = salted_join(
            node_requests, nodes, NODE_KEY_COLUMNS, "inner", request_counts
        )
        return proof_nodes.select(*node_requests.columns, "digest")

    def proofs(self, selected_leaves: DataFrame | None = None) -> DataFrame:
        """Return ``(doc_id, source, leaf, note, subroot, proof, root)`` for each selected leaf.

        Defaults to all leaves. A proof has one step per level, containing the concatenated digests
        of the ``left`` and ``right`` siblings. Each batch expands its proofs from its multiproof,
        which avoids shuffling individual proofs.
        """
        tree_shape = (self.n_sources, self.arity)
        leaf_columns = ["doc_id", "source", "leaf", "note"]

        def expand_proofs(leaves: pa.Table, proof_nodes: pa.Table) -> pa.Table:
            proof_columns = MultiproofPaths(leaves, *tree_shape).expand(
                leaves, proof_nodes
            )
            return pa.table(
                {name: leaves[name] for name in leaf_columns} | proof_columns
            )

        null_proof_expr = (
            "CAST(NULL AS array<struct<left: string, right: string>>) AS proof"
        )
        schema = self.leaves.selectExpr(
            *leaf_columns, "string(NULL) AS subroot", null_proof_expr
        ).schema
        batches = self._batched(selected_leaves).groupBy("batch")
        proof_nodes = stage(self.multiproofs(selected_leaves))
        leaf_proofs = batches.cogroup(proof_nodes.groupBy("batch")).applyInArrow(
            expand_proofs, schema
        )
        return leaf_proofs.withColumn("root", F.lit(self.root).cast("string"))

    def _batched(self, selected_leaves: DataFrame | None) -> DataFrame:
        leaves = self.leaves if selected_leaves is None else selected_leaves
        return leaves.withColumn("batch", F.expr(f"position div {self.batch_leaves}"))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    note: Column | None = None,
    batch_leaves: int = BATCH_LEAVES,
) -> Manifest:
    """Build a manifest over each row's ``fields``. ``note`` is stored with the leaf, not hashed.

    Texts are read once and hashed without truncation; only digests are shuffled. Null and empty
    fields hash differently. Null is treated as a regular source, and null ids sort first. Ties on
    id are broken by digest, and duplicate rows each get their own leaf.
    Other columns are ignored. Empty input produces no leaves and no root.
    """
    if not 2 <= arity <= batch_leaves:
        raise ValueError("arity must be at least 2, and at most batch_leaves")
    note = F.lit(None).cast("string") if note is None else note
    hashed = docs.select(
        "doc_id", "source", leaf_digest(fields).alias("leaf"), note.alias("note")
    )
    numbered = with_row_numbers_ordered_by(
        hashed, ["source", "doc_id", "leaf"], "position"
    )
    numbered = numbered.withColumn("key", F.struct("source"))

    source_ranges = numbered.groupBy("key").agg(
        F.expr("min(position) AS first"), F.expr("count(*) n_rows")
    )
    sources, stats = stage_and_aggregate(
        with_row_numbers_ordered_by(source_ranges, ["key"], "tree"),
        "count(*) AS n",
        "coalesce(max(n_rows), 0) widest",
    )
    leaves = broadcast_or_salted_join(numbered, sources, "key", "position")
    position_exprs = "position", "tree", "n_rows AS width", "position - first AS index"
    leaves = stage(leaves.selectExpr(*hashed.columns, *position_exprs))

    source_trees = _build_trees(
        leaves.withColumnRenamed("leaf", "digest"), stats.widest, arity, batch_leaves
    )
    subroots = source_trees.filter("width = 1").selectExpr(
        "tree AS index", "digest", f"{stats.n}L AS width"
    )
    subroots = stage(subroots.withColumn("tree", F.lit(TOP).cast("bigint")))
    top_tree = _build_trees(subroots, stats.n, arity, batch_leaves)
    root = top_tree.filter("width = 1").first()
    return Manifest(
        leaves,
        source_trees.union(top_tree),
        root and root.digest,
        stats.n,
        arity,
        batch_leaves,
    )


def audit_texts(
    docs: DataFrame, received_column: str, **manifest_options: int
) -> DataFrame:
    """Build a manifest and verify the copy of each text in ``received_column`` against it.

    Returns ``Manifest.proofs`` plus ``folded_root``, recomputed from the copy and the original's
    proof, and ``verified``, true if it matches the root. See ``build_manifest`` for edge cases.
    """
    received_digest = leaf_digest(
        [received_column if field == "text" else field for field in FIELDS]
    )
    proofs = build_manifest(docs, note=received_digest, **manifest_options).proofs()
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof("note", "proof")
    ).drop("note")
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def _build_trees(
    leaves: DataFrame, max_width: int, arity: int, max_nodes: int
) -> DataFrame:
    """Build all tree nodes bottom-up, computing as many levels per shuffle as fit in one row."""
    height = max(h for h in range(1, max_nodes.bit_length()) if arity**h <= max_nodes)
    node_dfs = [
        leaves.withColumn("level", F.lit(0).cast("bigint")).select(_NODE_COLUMNS)
    ]
    level = 0
    while arity**level < max_width:
        frontier = node_dfs[-1].filter(f"level = {level} AND width > 1")
        node_dfs.append(stage(_build_parent_levels(frontier, arity, height)))
        level += height
    return reduce(DataFrame.union, node_dfs)


def _build_parent_levels(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """Compute the next levels by grouping nodes that share an ancestor ``height`` levels up."""
    blocks = nodes.groupBy(
        "tree", "level", "width", F.expr(f"index div {arity**height} AS block")
    )
    subtrees = blocks.agg(
        F.expr("sort_array(collect_list((index, digest))).digest AS up0")
    )
    for offset in range(height):
        children_expr = f"array_join(slice(up{offset}, first, {arity}), '')"
        parents_expr = f"transform(sequence(1, size(up{offset}), {arity}), first -> sha2({children_expr}, 256))"
        subtrees = subtrees.withColumn(f"up{offset + 1}", F.expr(parents_expr))
    stack_args = ", ".join(
        f"{offset}, {arity**offset}L, up{offset}" for offset in range(1, height + 1)
    )
    return (
        subtrees.selectExpr(
            "*", f"stack({height}, {stack_args}) AS (up, span, digests)"
        )
        .filter(f"width > span div {arity}")
        .select("*", F.posexplode("digests").alias("at", "digest"))
        .selectExpr(
            "tree",
            "level + up AS level",
            "(width + span - 1) div span AS width",
            f"block * ({arity**height} div span) + at AS index",
            "digest",
        )
    )
