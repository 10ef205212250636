"""Generate the join keys that match a region to candidate source documents for its passages.

Both sides of a match rank a passage's seeds identically, by corpus frequency. Each side therefore
only emits seeds that can be the *rarest* in a passage: a frequent seed is pruned unless seeds at
least as frequent could form a passage on their own.

A *periodic seed*, one word repeated several times, fills a long span with a single frequent seed. If
it is a passage's rarest seed, the chain either has it next to a different seed or contains nothing
else. It is therefore keyed by its pairs with nearby seeds, and by itself only where it can form a
passage alone.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reviewrank.llm.chaining import MIN_ANCHOR_WORDS, PassageConfig
from reviewrank.llm.seeding import HELD, get_config_for_role, label_passage_regions
from reviewrank.llm.words import enumerate_runs, hash_ngrams, mix64

_PERIODIC_BIT = 1
# Seeds are bucketed on a log scale, with this many levels per doubling of frequency.
_LEVELS_PER_DOUBLING = 2


class Seeds(NamedTuple):
    """One document's seeds in text order, with the corpus frequency of each."""

    at: np.ndarray
    seed: np.ndarray
    n_rows: np.ndarray

    def n_key_holders(self) -> np.ndarray:
        """Estimate how many sources each seed would match as a passage's rarest seed.

        Periodic seeds are discounted because their pair keys match far fewer sources.
        """
        return np.where(self.seed & _PERIODIC_BIT, np.sqrt(self.n_rows), self.n_rows)


def hash_seeds_at(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash the seeds at the given positions. The lowest bit flags periodic seeds."""
    is_periodic = (
        words[positions + np.arange(MIN_ANCHOR_WORDS)[:, None]] == words[positions]
    ).all(axis=0)
    return (
        hash_ngrams(words, MIN_ANCHOR_WORDS)[positions].view(np.int64) & ~_PERIODIC_BIT
        | is_periodic
    )


def source_keys(seeds: Seeds, test: PassageConfig) -> np.ndarray:
    """Return a source document's distinct keys for joining with the output of ``generate_probes``."""
    test = get_config_for_role(test, HELD)
    rarest = _rarest_keys(seeds, np.ones(len(seeds.at), bool), test)
    return np.unique(
        np.append(seeds.seed[label_passage_regions(seeds.at, test) >= 0], rarest[0])
    )


def generate_probes(
    seeds: Seeds, wanted: np.ndarray, initially_wanted: np.ndarray, test: PassageConfig
) -> Iterator[dict[str, np.ndarray]]:
    """Yield probe keys, with word spans, that match the source of every passage with a ``wanted`` seed.

    Such a source both contains a wanted seed and shares a rarest-seed key. Either key set finds all
    sources, so each ``region`` uses the one with fewer estimated matches under ``initially_wanted``.
    As ``wanted`` shrinks, a region's key set can then only shrink.
    """
    region = label_passage_regions(seeds.at, test, wanted)
    in_region_idx = np.flatnonzero(region >= 0)
    if not len(in_region_idx):
        return
    seeds, region = (
        Seeds(*(column[in_region_idx] for column in seeds)),
        region[in_region_idx],
    )
    wanted, initially_wanted = wanted[in_region_idx], initially_wanted[in_region_idx]

    def build_key_sets(wanted: np.ndarray) -> Iterator[np.ndarray]:
        wanted_spans = _with_region_bounds(
            seeds.at, np.arange(len(in_region_idx)), region, wanted
        )
        for key_set in np.vstack(
            [seeds.seed[wanted_spans[0]], wanted_spans]
        ), _rarest_keys(seeds, wanted, test):
            yield key_set[
                :, np.unique(key_set[0] + (key_set[2] << 32), return_index=True)[1]
            ]

    def estimate_cost(key_set: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        return np.bincount(region[key_set[1]], frequencies[key_set[1]], region[-1] + 1)

    wanted_keys, rarest_keys = build_key_sets(initially_wanted)
    use_wanted_keys = estimate_cost(wanted_keys, seeds.n_rows) < estimate_cost(
        rarest_keys, seeds.n_key_holders()
    )
    if (wanted != initially_wanted).any():
        wanted_keys, rarest_keys = build_key_sets(wanted)
    for key_set, is_selected in (
        (wanted_keys, use_wanted_keys),
        (rarest_keys, ~use_wanted_keys),
    ):
        key, seed_idx, offset, stop = key_set[:, is_selected[region[key_set[1]]]]
        yield {"seed": key, "region": region[seed_idx], "offset": offset, "stop": stop}


def _rarest_keys(seeds: Seeds, wanted: np.ndarray, test: PassageConfig) -> np.ndarray:
    """Return the rarest-seed keys as four rows: key, seed index, and region start and stop in words."""
    levels = (_LEVELS_PER_DOUBLING * np.log2(seeds.n_key_holders())).astype(int)
    remaining = np.arange(len(levels))
    spans_by_level = [np.empty((3, 0), int)]
    while len(remaining):
        region = label_passage_regions(seeds.at[remaining], test, wanted[remaining])
        remaining = remaining[region >= 0]
        region = region[region >= 0]
        if len(remaining):
            is_rarest = levels[remaining] == levels[remaining].min()
            spans_by_level.append(
                _with_region_bounds(seeds.at, remaining, region, is_rarest)
            )
            remaining = remaining[~is_rarest]

    rarest_spans = np.hstack(spans_by_level)
    is_periodic = seeds.seed[rarest_spans[0]] & _PERIODIC_BIT > 0
    single_spans = rarest_spans[:, ~is_periodic]
    pair_keys = np.empty((4, 0), int)
    if is_periodic.any():
        periodic_spans = rarest_spans[:, is_periodic]
        single_spans = np.hstack(
            [
                single_spans,
                _standalone_periodic_seeds(seeds, periodic_spans, wanted, test),
            ]
        )
        pair_keys = _neighbour_pair_keys(seeds, periodic_spans, levels, test)
    # Invert the hash bits so a seed only matches sources where it can also be the rarest.
    return np.hstack(
        [np.vstack([~seeds.seed[single_spans[0]], single_spans]), pair_keys]
    )


def _with_region_bounds(
    positions: np.ndarray,
    seed_idx: np.ndarray,
    region: np.ndarray,
    is_selected: np.ndarray,
) -> np.ndarray:
    """Return the selected seeds as three rows: seed index, region start and region stop."""
    first, stop = (
        region.searchsorted(region[is_selected], side) for side in ("left", "right")
    )
    return np.array(
        [
            seed_idx[is_selected],
            positions[seed_idx[first]],
            positions[seed_idx[stop - 1]] + MIN_ANCHOR_WORDS,
        ]
    )


def _standalone_periodic_seeds(
    seeds: Seeds, periodic_spans: np.ndarray, wanted: np.ndarray, test: PassageConfig
) -> np.ndarray:
    """Return the periodic seeds that could form a passage without any other seed."""
    group_id = np.unique(seeds.seed[periodic_spans[0]], return_inverse=True)[1]
    shifted = seeds.at[periodic_spans[0]] + group_id * (
        int(seeds.at[-1]) + test.max_gap + MIN_ANCHOR_WORDS + 1
    )
    order = np.argsort(shifted)
    return periodic_spans[
        :,
        order[
            label_passage_regions(
                shifted[order], test, wanted[periodic_spans[0, order]]
            )
            >= 0
        ],
    ]


def _neighbour_pair_keys(
    seeds: Seeds, periodic_spans: np.ndarray, levels: np.ndarray, test: PassageConfig
) -> np.ndarray:
    """Build a key for each pair of a periodic seed and a different seed that can be chained next to it.

    Only neighbours at the same or a higher frequency level are paired.
    """
    is_run_start = np.append(
        True, (seeds.seed[1:] != seeds.seed[:-1]) | (np.diff(seeds.at) > 1)
    )
    run_start_idx = np.flatnonzero(is_run_start)
    max_distance = test.max_gap + MIN_ANCHOR_WORDS
    starts = seeds.at[run_start_idx]
    ends = seeds.at[np.append(run_start_idx[1:], 0) - 1]
    periodic_spans = periodic_spans[:, is_run_start[periodic_spans[0]]]
    run = run_start_idx.searchsorted(periodic_spans[0])
    first_neighbour = ends.searchsorted(starts[run] - max_distance)
    span_idx, run_offset = enumerate_runs(
        starts.searchsorted(ends[run] + max_distance, "right") - first_neighbour
    )
    seed_idx = periodic_spans[0, span_idx]
    neighbour_idx = run_start_idx[first_neighbour[span_idx] + run_offset]
    keys = (
        mix64(seeds.seed[seed_idx].view(np.uint64)).view(np.int64)
        + seeds.seed[neighbour_idx]
    )
    is_valid_pair = (seeds.seed[neighbour_idx] != seeds.seed[seed_idx]) & (
        levels[neighbour_idx] >= levels[seed_idx]
    )
    return np.vstack([keys + (neighbour_idx > seed_idx), periodic_spans[:, span_idx]])[
        :, is_valid_pair
    ]
