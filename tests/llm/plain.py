"""Pure-Python reference implementations that share no code with the operators under test."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import combinations, product


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [sha256_hex(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        )
    return levels


def merkle_path(levels: list[list[str]], index: int, arity: int) -> list[dict]:
    steps = []
    for nodes in levels[:-1]:
        group_start = index - index % arity
        left = nodes[group_start:index]
        right = nodes[index + 1 : group_start + arity]
        steps.append({"left": "".join(left), "right": "".join(right)})
        index //= arity
    return steps


def merkle_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return ``(row, leaf, subroot, proof, root)`` for each ``(id, source, ...)`` row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        merkle_levels([hash_leaf(row) for row in group], arity) for group in groups
    ]
    top_tree = merkle_levels([tree[-1][0] for tree in trees], arity)
    proofs = []
    for group_index, (group, tree) in enumerate(zip(groups, trees)):
        for leaf_index, row in enumerate(group):
            path = merkle_path(tree, leaf_index, arity) + merkle_path(
                top_tree, group_index, arity
            )
            proofs.append(
                (row, tree[0][leaf_index], tree[-1][0], path, top_tree[-1][0])
            )
    return proofs


def compute_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = sha256_hex(step["left"], node_hash, step["right"])
    return node_hash


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group ``(conv_id, turn, role, text)`` rows by ID into ordered ``(role, text)`` turns."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build a prefix trie of conversations and return one tuple per node.

    Each tuple holds the node's lowest conversation ID, its depth, its parent's lowest conversation
    ID, its member, child and leaf counts, the words saved in its subtree, and a hash of the IDs of
    the conversations that end at it.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, members):
        children[prefix[:-1]].append(prefix)

    def count_saved_words(prefix: tuple) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1]) if prefix else []
        return (len(members[prefix]) - 1) * len(words)

    nodes = []
    for prefix, ids in members.items():
        subtree = [prefix]
        for node in subtree:
            subtree += children[node]
        parent = members[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not children[node] for node in subtree)
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(prefix)
        )
        counts = (
            len(ids),
            len(children[prefix]),
            n_leaves,
            sum(map(count_saved_words, subtree)),
        )
        nodes.append((ids[0], len(prefix), parent, *counts, sha256_hex(terminal_ids)))
    return nodes


@cache
def word_edits(a: tuple, b: tuple) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = word_edits(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution_cost, word_edits(a[1:], b) + 1, word_edits(a, b[1:]) + 1)


def find_duplicate_word_positions(texts: dict[int, list[str]]) -> set[tuple[int, int]]:
    """Return ``(doc_id, position)`` for every word in a near-duplicate passage.

    Passages are found by chaining 4-grams shared with an earlier document.
    """
    duplicate_positions = set()
    for (_, source), (doc_id, text) in combinations(sorted(texts.items()), 2):
        pairs = product(range(len(text) - 3), range(len(source) - 3))
        pairs = [(i, j) for i, j in pairs if text[i] == source[j]]
        seeds = [(i, j) for i, j in pairs if text[i : i + 4] == source[j : j + 4]]
        # For each seed, track the minimum edit count from every possible chain start.
        edits = {seed: {seed: 0} for seed in seeds}
        for (i, j), (k, m) in combinations(seeds, 2):
            if (k - i, m - j) == (1, 1):
                cost = 0
            elif 4 <= k - i <= 24 and 1 <= m - j <= 24 and (i + 1, j + 1) not in edits:
                gaps = tuple(text[i + 4 : k]), tuple(source[j + 4 : m])
                cost = word_edits(*gaps) + max(j + 4 - m, 0)
            else:
                continue
            for start, n_edits in edits[i, j].items():
                edits[k, m][start] = min(
                    edits[k, m].get(start, n_edits + cost), n_edits + cost
                )
        spans = {
            (i, k + 4)
            for (k, m), edits_by_start in edits.items()
            for (i, j), n_edits in edits_by_start.items()
            if k + 4 - i >= 50 and 5 * n_edits <= max(k - i, m - j) + 4
        }
        duplicate_positions |= {
            (doc_id, position) for span in spans for position in range(*span)
        }
    return duplicate_positions
