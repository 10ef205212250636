"""Chain the exact matches between two word sequences, and align the chains into passages."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import accumulate, pairwise, product
from math import inf
from typing import NamedTuple

import numpy as np

from reviewrank.llm.words import enumerate_runs, hash_ngrams, mix64

# Minimum length, in words, for an exact match between two texts to count as an anchor.
MIN_ANCHOR_WORDS = 4

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_PREV_WORD_MASK = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for detecting duplicate passages."""

    min_words: int = 50
    # Minimum fraction of a passage's words that must align without an edit.
    min_identity: float = 0.8
    # Maximum number of consecutive words without an anchor; a longer gap ends the passage.
    max_gap: int = 20
    # Chain score penalty per skipped word in either text. Each matched word scores 1.
    gap_cost: float = 0.5
    # The fast first pass picks one seed per ``seed_window`` consecutive n-grams of ``seed_words``
    # words. Anything it misses is handled by a later pass that uses every anchor as a seed.
    seed_words: int = 8
    seed_window: int = 10


class Anchor(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned word ranges, with their number of insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int
    identity: float


class HashedSequence:
    """Word codes with a polynomial rolling hash for comparing any two ranges in constant time."""

    def __init__(self, codes: np.ndarray):
        self.words = mix64(codes.astype(np.uint64) + 1)
        kmers = hash_ngrams(self.words, MIN_ANCHOR_WORDS)
        # Each key has the k-mer hash in its high bits and the previous word's hash in its low bits.
        self.keys = kmers & ~_PREV_WORD_MASK
        self.keys[1:] |= self.words[:-MIN_ANCHOR_WORDS] & _PREV_WORD_MASK | 1

    @cached_property
    def by_key(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys and their original positions."""
        order = np.argsort(self.keys)
        return self.keys[order], order

    def digest(self, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the ``length`` words from each start."""
        return (self._sums[starts + length] - self._sums[starts]) * self._powers[starts]

    @cached_property
    def _powers(self) -> np.ndarray:
        return np.full(len(self.words) + 1, _HASH_BASE, np.uint64).cumprod()

    @cached_property
    def _sums(self) -> np.ndarray:
        inverses = np.full(len(self.words), _HASH_BASE_INVERSE, np.uint64).cumprod()
        return np.cumulative_sum(self.words * inverses, include_initial=True)


class MaxFenwickTree:
    """A Fenwick tree for O(log n) prefix maximum queries over indices 1 to ``size``."""

    def __init__(self, size: int):
        self._values = [-inf] * (size + 1)
        self._owners = [None] * (size + 1)

    def put(self, index: int, value: float, owner: int) -> None:
        """Insert a value. Ties are broken in favour of the higher owner id."""
        values = self._values
        owners = self._owners
        size = len(self._values)
        # A node is never less than those it covers, so the update stops at the first greater one.
        while index < size and (value, owner) > (values[index], owners[index]):
            values[index], owners[index] = value, owner
            index += index & -index

    def up_to(self, index: int) -> tuple[float, int | None]:
        """Return the maximum value up to and including ``index``, and its owner id."""
        values = self._values
        owners = self._owners
        best = -inf
        owner = None
        while index:
            if (
                values[index] > best
                or values[index] == best > -inf
                and owners[index] > owner
            ):
                best, owner = values[index], owners[index]
            index &= index - 1
        return best, owner


def match_passages(
    text: HashedSequence,
    source: HashedSequence,
    test: PassageConfig,
    wanted: np.ndarray | None = None,
) -> Iterator[Passage]:
    """Yield the passages of ``text`` that also appear in ``source``, verbatim or edited.

    Passages whose anchors are all covered by others are skipped, as are the many shifted matches of
    a periodic text. ``wanted`` is an optional per-k-mer mask that restricts the search to spans
    sharing a selected k-mer.
    """
    starts, ends = _find_shared_spans(text, source, test, wanted)
    if not len(starts):
        return
    matches = find_maximal_matches(text, source)
    in_span = starts.searchsorted(matches[:, 0], "right") > ends.searchsorted(
        matches[:, 0]
    )
    anchors = _prune_matches(matches[in_span], len(text.words), test)
    is_linked = _has_neighbour(anchors, test.max_gap)
    chains = list(
        chain_anchors([*map(Anchor._make, anchors[is_linked].tolist())], test.gap_cost)
    )
    chains += _merge_adjacent_chains(chains, test.max_gap)
    isolated = anchors[~is_linked & (anchors[:, 2] >= test.min_words)]
    chains += [
        [Anchor(*row)]
        for row in isolated[
            _max_preceding_end(isolated) < isolated[:, 0] + isolated[:, 2]
        ].tolist()
    ]
    candidates = (
        p for chain in chains for p in _align_chain(chain, text, source, test)
    )
    selected = []
    for passage in sorted(
        candidates, key=lambda p: (p.start, -p.end, p.source_start, p.n_edits)
    ):
        if not selected or passage.end > selected[-1].end:
            if (
                len(selected) > 1
                and passage.start + MIN_ANCHOR_WORDS <= selected[-2].end
            ):
                selected.pop()
            selected.append(passage)
    yield from selected


def _find_shared_spans(
    text: HashedSequence,
    source: HashedSequence,
    test: PassageConfig,
    wanted: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first and last shared k-mers that span ``min_words`` with no gap over ``max_gap``."""
    keys, _ = source.by_key
    next_keys = np.append(keys, np.uint64(0))[
        keys.searchsorted(text.keys & ~_PREV_WORD_MASK)
    ]
    positions = np.flatnonzero(next_keys ^ text.keys <= _PREV_WORD_MASK)
    if not len(positions):
        return positions, positions
    breaks = np.flatnonzero(
        positions[1:] - positions[:-1] > test.max_gap + MIN_ANCHOR_WORDS
    )
    first_idx = np.concatenate([[0], breaks + 1])
    last_idx = np.concatenate([breaks, [-1]])
    keep_mask = (
        positions[last_idx] - positions[first_idx] >= test.min_words - MIN_ANCHOR_WORDS
    )
    if wanted is not None:
        keep_mask &= np.logical_or.reduceat(wanted[positions], first_idx)
    return positions[first_idx[keep_mask]], positions[last_idx[keep_mask]]


def find_maximal_matches(text: HashedSequence, source: HashedSequence) -> np.ndarray:
    """Return all maximal exact matches of at least ``MIN_ANCHOR_WORDS`` words, as anchor rows.

    A match starts where two equal k-mers follow different words. Pairs inside a match are never
    enumerated, so runtime is proportional to length even for a text of one repeated word.
    """
    keys, order = source.by_key
    # The text's first word has no predecessor, so give it a sentinel key that no position has.
    text_keys = np.append(text.keys[:1] | 2, text.keys[1:])
    # Lookups are several times faster when the search keys are sorted.
    text_order = np.argsort(text_keys)
    text_keys = text_keys[text_order]
    lower = np.append(
        keys.searchsorted(text_keys & ~_PREV_WORD_MASK),
        keys.searchsorted(text_keys, "right"),
    )
    upper = np.append(
        keys.searchsorted(text_keys),
        keys.searchsorted(text_keys | _PREV_WORD_MASK, "right"),
    )
    run, offset = enumerate_runs(upper - lower)
    start = text_order[run % max(len(text_keys), 1)]
    source_start = order[lower[run] + offset]

    max_length = np.minimum(len(text.words) - start, len(source.words) - source_start)
    length = np.zeros_like(max_length)
    for bit in reversed(range(int(max_length.max(initial=0)).bit_length())):
        candidate = np.minimum(length + (1 << bit), max_length)
        length = np.where(
            text.digest(start, candidate) == source.digest(source_start, candidate),
            candidate,
            length,
        )
    matches = np.column_stack([start, source_start, length])[
        np.lexsort((source_start, -length, start))
    ]
    return matches[matches[:, 2] >= MIN_ANCHOR_WORDS]


def _prune_matches(
    matches: np.ndarray, n_words: int, test: PassageConfig
) -> np.ndarray:
    """Drop redundant matches nested well inside a longer one, and return the rest in text order.

    If a match starts inside the furthest-reaching earlier match, its non-overlapping suffix is
    added as a separate anchor.
    """
    starts = matches[:, 0]
    lengths = matches[:, 2]
    margin = test.min_words + test.max_gap
    ends = starts + lengths
    overlap = _max_preceding_end(matches) - starts
    has_suffix = (overlap > 0) & (overlap <= lengths - MIN_ANCHOR_WORDS)
    suffixes = matches[has_suffix] + overlap[has_suffix, None] * [1, 1, -1]

    long_idx = np.flatnonzero((overlap < lengths) & (lengths >= test.min_words))
    interior_starts = starts[long_idx] + margin * (starts[long_idx] > 0)
    interior_ends = np.concatenate(
        [[0], ends[long_idx] - margin * (ends[long_idx] < n_words)]
    )
    keep_mask = ends > interior_ends[interior_starts.searchsorted(starts, "right")]
    keep_mask[long_idx] = True
    anchors = np.concatenate([matches[keep_mask], suffixes])
    return anchors[np.lexsort(anchors.T[::-1])]


def _max_preceding_end(anchors: np.ndarray) -> np.ndarray:
    """Return, for each anchor, the maximum text end position of all preceding anchors."""
    return np.maximum.accumulate(np.concatenate([[0], anchors[:, 0] + anchors[:, 2]]))[
        :-1
    ]


def _has_neighbour(anchors: np.ndarray, max_gap: int) -> np.ndarray:
    """Flag anchors with a possible predecessor, or successor, within ``max_gap`` in both texts."""

    def any_between(
        values: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        values = np.sort(values)
        return values.searchsorted(lower) < values.searchsorted(upper, "right")

    has_predecessor = has_successor = True
    for starts, overlap in ((anchors[:, 0], 0), (anchors[:, 1], MIN_ANCHOR_WORDS - 1)):
        ends = starts + anchors[:, 2]
        has_predecessor = has_predecessor & any_between(
            ends, starts - max_gap, starts + overlap
        )
        has_successor = has_successor & any_between(
            starts, ends - overlap, ends + max_gap
        )
    return has_predecessor | has_successor


def chain_anchors(anchors: list[Anchor], gap_cost: float) -> Iterator[list[Anchor]]:
    """Group anchors, given in text order, into collinear chains, highest score first.

    The gap penalty is linear in both texts, so it separates into one term per anchor. The best
    predecessor is then a prefix maximum over source end positions, among anchors that have already
    ended in the text. Adjacent anchors may overlap in the source by less than a k-mer, as happens
    around an inserted word that repeats.
    """
    overlap = MIN_ANCHOR_WORDS - 1
    tree = MaxFenwickTree(max((anchor.source_end for anchor in anchors), default=0))
    scores, predecessors, pending = [], [], []
    for index, (start, source_start, length) in enumerate(anchors):
        end = start + length
        source_end = source_start + length
        while pending and pending[0][0] <= start:
            tree.put(*heappop(pending)[1:])
        adjusted_score, predecessor = tree.up_to(source_start)
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)
        adjusted_score = scores[-1] + gap_cost * (end + source_end)
        heappush(pending, (end, source_end - overlap, adjusted_score, index))

    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(a: list, b: list) -> int:
    """Return the Levenshtein distance between two lists."""
    if set(a).isdisjoint(b):
        return max(len(a), len(b))
    row = list(range(len(b) + 1))
    for i, item_a in enumerate(a, 1):
        prev_row, row, cost = row, [i], i
        for item_b, diagonal, up in zip(b, prev_row, prev_row[1:]):
            if item_a == item_b:
                cost = diagonal
            else:
                min_cost = diagonal if diagonal < up else up
                cost = 1 + (min_cost if min_cost < cost else cost)
            row.append(cost)
    return row[-1]


def _merge_adjacent_chains(
    chains: list[list[Anchor]], max_gap: int
) -> list[list[Anchor]]:
    """Merge chains that follow each other within ``max_gap`` in both texts.

    A short anchor at either end does not offset its gap penalty, but a passage may need its words.
    """
    # Index groups by the grid cell they end in, so each chain only has to check four cells.
    groups = []
    ends = {}
    grid = defaultdict(set)
    cell_size = max_gap + 1
    for chain in sorted(chains):
        start, source_start, _ = chain[0]
        row = start // cell_size
        column = source_start // cell_size
        group_id = len(groups)
        for cell in product((row - 1, row), (column - 1, column)):
            for candidate_id in grid.get(cell, ()):
                end, source_end = ends[candidate_id]
                if (
                    0 <= start - end < cell_size
                    and 0 <= source_start - source_end < cell_size
                ):
                    group_id = min(group_id, candidate_id)
        if group_id < len(groups):
            end, source_end = ends[group_id]
            grid[end // cell_size, source_end // cell_size].remove(group_id)
            groups[group_id].append(chain)
        else:
            groups.append([chain])
        end, source_end = ends[group_id] = chain[-1].end, chain[-1].source_end
        grid[end // cell_size, source_end // cell_size].add(group_id)
    return [
        [anchor for chain in group for anchor in chain]
        for group in groups
        if len(group) > 1
    ]


def _align_chain(
    chain: list[Anchor],
    text: HashedSequence,
    source: HashedSequence,
    test: PassageConfig,
) -> Iterator[Passage]:
    """Align the gaps of a chain. If its identity is too low, use its maximal similar subchains."""
    start, source_start, length = chain[0]
    if len(chain) == 1 and not _common_suffix_length(text, start, source, source_start):
        if length >= test.min_words:
            yield Passage(
                start, start + length, source_start, source_start + length, 0, 1.0
            )
        return

    costs, split_points = [], [0]
    for index, (a, b) in enumerate(pairwise(chain), 1):
        text_gap = text.words[a.end : b.start]
        source_gap = source.words[a.source_end : b.source_start]
        if max(len(text_gap), len(source_gap)) > test.max_gap:
            split_points.append(index)
            costs.append(0)
        else:
            n_inserted = max(a.source_end - b.source_start, 0)
            costs.append(
                edit_distance(text_gap.tolist(), source_gap.tolist()) + n_inserted
            )

    edits = list(accumulate(costs, initial=0))

    def build_passage(first: int, last: int) -> Passage | None:
        start, source_start, _ = chain[first]
        # The first anchor may be only the suffix of a match, so extend it to the left.
        extension = _common_suffix_length(text, start, source, source_start)
        start = start - extension
        source_start = source_start - extension
        end = chain[last].end
        source_end = chain[last].source_end
        n_edits = edits[last] - edits[first]
        identity = 1 - n_edits / max(end - start, source_end - source_start)
        if end - start < test.min_words or identity < test.min_identity:
            return None
        return Passage(start, end, source_start, source_end, n_edits, identity)

    for first, stop in pairwise([*split_points, len(chain)]):
        if passage := build_passage(first, stop - 1):
            yield passage
        elif stop - first > 1:
            subchains = _find_similar_subchains(
                chain[first:stop], edits[first:stop], test.min_identity
            )
            yield from filter(
                None, (build_passage(first + a, first + b) for a, b in subchains)
            )


def _find_similar_subchains(
    chain: list[Anchor], edits: list[int], min_identity: float
) -> Iterator[tuple]:
    """Yield the first and last anchor index of each maximal subchain that meets ``min_identity``.

    ``edits`` holds the cumulative edit count before each anchor. A subchain's edit budget is a
    fraction of its length in either text.
    """
    max_edit_rate = 1 - min_identity
    last_indices = list(range(len(chain)))
    max_last = -1
    *starts_per_text, lengths = zip(*chain)
    for starts in starts_per_text:
        end_costs = [
            n - max_edit_rate * (pos + length)
            for n, pos, length in zip(edits, starts, lengths)
        ]
        suffix_min = list(accumulate(reversed(end_costs), min))[::-1]
        for first, (n, pos) in enumerate(zip(edits, starts)):
            last_indices[first] = max(
                last_indices[first],
                bisect_left(suffix_min, n - max_edit_rate * pos + 1e-6) - 1,
            )
    for first, last in enumerate(last_indices):
        if last > max_last:
            yield first, last
            max_last = last


def _common_suffix_length(
    text: HashedSequence, end: int, source: HashedSequence, source_end: int
) -> int:
    """Count the consecutive matching words immediately before ``end`` and ``source_end``."""
    if not end or not source_end or text.words[end - 1] != source.words[source_end - 1]:
        return 0
    n = min(end, source_end)
    mismatches = text.words[end - n : end] != source.words[source_end - n : source_end]
    return int(mismatches[::-1].argmax()) or n
