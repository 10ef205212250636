"""Octopus multiproofs for the batch of Merkle manifest leaves processed by one task.

The leaf-to-root paths of a batch converge quickly, and most siblings along them are either leaves
in the batch or computable from them. Only the remaining *missing* nodes have to be fetched.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa

# Id of the top tree, whose leaves are the subroots. Per-source trees are numbered from 0.
TOP = -1

NODE_KEY_COLUMNS = ["tree", "level", "index"]

type Node = tuple[int, int, int]


class MultiproofPaths:
    """The union of the leaf-to-root paths for leaves given as ``(tree, width, index)``."""

    def __init__(self, leaves: pa.Table, n_sources: int, arity: int):
        trees, widths, indexes = _columns_to_lists(leaves, "tree", "width", "index")
        self.arity = arity
        self.widths = {TOP: n_sources, **dict(zip(trees, widths))}
        self.leaves = [
            self._node(tree, 0, index) for tree, index in zip(trees, indexes)
        ]
        self.children = dict(self._climb())

    def missing(self) -> list[Node]:
        """Return the minimal set of nodes needed, besides the leaves, to compute the root."""
        required = set(chain.from_iterable(self.children.values()))
        return sorted(required.difference(self.leaves, self.children))

    def expand(self, leaves: pa.Table, fetched_nodes: pa.Table) -> dict[str, pa.Array]:
        """Build each leaf's ``subroot`` and ``proof`` using the digests of the missing nodes."""
        *coordinates, fetched_digests = _columns_to_lists(
            fetched_nodes, *NODE_KEY_COLUMNS, "digest"
        )
        trees, leaf_digests = _columns_to_lists(leaves, "tree", "leaf")
        digests = dict(zip(zip(*coordinates), fetched_digests)) | dict(
            zip(self.leaves, leaf_digests)
        )
        for parent, children in self.children.items():
            digests[parent] = sha256(
                "".join(digests[node] for node in children).encode()
            ).hexdigest()

        steps, paths = [], {}
        for parent, children in reversed(self.children.items()):
            child_digests = [digests[node] for node in children]
            for i, node in enumerate(children):
                paths[node] = [len(steps), *paths.get(parent, ())]
                steps.append(
                    ("".join(child_digests[:i]), "".join(child_digests[i + 1 :]))
                )
        leaf_paths = [paths.get(node, ()) for node in self.leaves]
        step_array = pa.array(
            steps, pa.struct({"left": pa.string(), "right": pa.string()})
        )
        proofs = pa.ListArray.from_arrays(
            list(accumulate(map(len, leaf_paths), initial=0)),
            step_array.take(pa.array(chain.from_iterable(leaf_paths), pa.int32())),
        )
        return {
            "subroot": pa.array(digests[TOP, 0, tree] for tree in trees),
            "proof": proofs,
        }

    def _climb(self) -> Iterator[tuple[Node, list[Node]]]:
        """Yield ``(parent, children)`` for every ancestor of the leaves, in bottom-up order."""
        frontier = set(self.leaves)
        while below_root := {node for node in frontier if self._width(*node[:2]) > 1}:
            # Defer the top tree until all source trees are done, so it is traversed level by level.
            current_level = {
                node for node in below_root if node[0] != TOP
            } or below_root
            frontier -= current_level
            for tree, level, group in {
                (*node[:2], node[2] // self.arity) for node in current_level
            }:
                end = min((group + 1) * self.arity, self._width(tree, level))
                frontier.add(parent := self._node(tree, level + 1, group))
                yield parent, [
                    (tree, level, index) for index in range(group * self.arity, end)
                ]

    def _width(self, tree: int, level: int) -> int:
        return -(-self.widths[tree] // self.arity**level)

    def _node(self, tree: int, level: int, index: int) -> Node:
        """Return a node's canonical coordinates, addressing a subroot as a leaf of the top tree."""
        is_subroot = tree != TOP and self._width(tree, level) == 1
        return (TOP, 0, tree) if is_subroot else (tree, level, index)


def _columns_to_lists(table: pa.Table, *columns: str) -> list[list]:
    return [table[column].to_pylist() for column in columns]
