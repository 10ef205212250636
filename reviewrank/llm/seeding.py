"""Use every n-gram of ``MIN_ANCHOR_WORDS`` words as a seed, and prune those no passage can contain.

A passage is a chain of these n-grams, so seeding has no false negatives. Most seed matches between
two documents are coincidental, and in a large corpus nearly all seeds repeat. Matches are filtered
losslessly using *extensions*: a seed plus three of the next four words. Seven words rarely repeat
by chance, yet an alignment of ``n`` words with ``e`` edits has matching extensions for at least
``n - 4e - 6`` seeds.

A seed has up to two roles: query (``ASKED``) if it may be in a passage copied from an earlier
document, and source (``HELD``) if it may be in the source of a later document's passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.chaining import MIN_ANCHOR_WORDS, PassageConfig
from reviewrank.llm.packs import (
    PACK_SCHEMA,
    concat_bytes,
    split_bytes,
    decode_packs,
    encode_packs,
)
from reviewrank.llm.words import (
    hash_ngrams,
    mix64,
    split_words,
    iter_text_batches,
    find_ngram_starts,
)
from reviewrank.session import get_parallelism, get_limit
from reviewrank.sources.scratch import stage

ASKED, HELD = 1, 2

_ROLE_BITS, _BOTH_ROLES = 2, ASKED | HELD
_BYTES_PER_BUCKET = 2 << 20
# Buffer this many seeds before packing, so each row holds many seeds even with many buckets.
_SEEDS_PER_BATCH = 1_000_000
# A seed that occurs more often than this in one text batch is a known duplicate and skips matching.
_HOT_KEY_THRESHOLD = 16
_KNOWN_TO_REPEAT = 0
# A key is the hash of a seed, followed by one byte for each of the next words.
_NEXT_WORDS = 4
_NEXT_BITS = 8 * _NEXT_WORDS
_EXTENSION_WORDS = MIN_ANCHOR_WORDS + _NEXT_WORDS - 1

# Parallel arrays of buckets, document ids, marks (bit-packed position and roles) and keys.
_Records = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def seed_roles(texts: DataFrame, test: PassageConfig) -> DataFrame:
    """Return ``(doc_id, roles)`` for documents that may share a passage, one byte per position.

    Roles may include false positives, but no false negatives. In a large corpus, seeds take more
    bytes and repeat more often by chance, so they are matched in two sequential passes.
    """
    n_bytes = _total_bytes(texts, "text")
    n_buckets = _get_num_buckets(texts, n_bytes)

    def extract_seeds(
        batches: Iterator[pa.RecordBatch], half: int | None
    ) -> Iterator[_Records]:
        n_pass_buckets = n_buckets if half is None else n_buckets // 2
        for batch in batches:
            for chunk in iter_text_batches(batch["text"]):
                words = split_words(pc.utf8_lower(batch["text"][chunk]))
                roles = np.zeros(len(words.starts), np.uint8)
                roles[find_ngram_starts(words.owners(), MIN_ANCHOR_WORDS)] = _BOTH_ROLES
                doc_ids = batch["doc_id"][chunk]
                yield _build_seed_records(
                    doc_ids, words.hashes(), words.bounds, roles, n_pass_buckets, half
                )

    def find_matches(half: int | None = None) -> DataFrame:
        return _match_seeds(
            _pack_seed_records(texts, partial(extract_seeds, half=half)), n_buckets
        )

    if n_bytes <= get_limit(texts.sparkSession, "seedPassBytes"):
        return _filter_matches_by_document(find_matches(), test)
    return _filter_matches_by_document(
        stage(find_matches(0)).union(stage(find_matches(1))), test
    )


def assign_remaining_roles(docs: DataFrame, test: PassageConfig) -> DataFrame:
    """Recompute ``seed_roles`` for regions not covered by known passages, and for their sources.

    ``docs`` has ``doc_id``, the four-byte codes of its ``words``, its current ``roles``, and the
    ``spans`` of its passages.
    """
    n_buckets = _get_num_buckets(docs, _total_bytes(docs, "words"))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[_Records]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["words"])
        ):
            codes = concat_bytes(rows["words"]).view("<u4")
            word_counts = pc.binary_length(rows["words"]).to_numpy() // codes.itemsize
            doc_states = zip(
                rows["roles"].to_pylist(),
                rows["spans"].to_pylist(),
                word_counts.tolist(),
            )
            roles = np.concatenate(
                [_get_unresolved_roles(*row, test) for row in doc_states]
            )
            bounds = np.cumulative_sum(word_counts, include_initial=True)
            yield _build_seed_records(
                rows["doc_id"], codes.astype(np.uint64), bounds, roles, n_buckets
            )

    return _filter_matches_by_document(
        _match_seeds(_pack_seed_records(docs, extract_seeds), n_buckets), test
    )


def get_seed_positions(roles: bytes, role: int, n_words: int) -> np.ndarray:
    """Return the start positions of seeds with the given role in a text of ``n_words`` words."""
    n_seeds = max(n_words - MIN_ANCHOR_WORDS + 1, 0)
    return np.flatnonzero(np.frombuffer(roles, np.uint8)[:n_seeds] & role).astype(
        np.int32
    )


def get_config_for_role(test: PassageConfig, role: int) -> PassageConfig:
    """Return the config for one side of a passage. A source may be shorter by the allowed edits."""
    min_source_words = max(int(test.min_words * test.min_identity), MIN_ANCHOR_WORDS)
    return replace(test, min_words=min_source_words) if role == HELD else test


def label_passage_regions(
    at: np.ndarray, test: PassageConfig, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Assign region ids to ascending seed positions, or -1 if the region cannot contain a passage.

    A passage starts and ends with a shared seed, has no gap over ``max_gap``, and loses at most
    ``MIN_ANCHOR_WORDS`` seeds per edit. If the ``wanted`` mask is given, a region must also contain
    at least one of the seeds it selects.
    """
    min_span = test.min_words - MIN_ANCHOR_WORDS
    if not len(at) or at[-1] - at[0] < min_span:
        return np.full(len(at), -1)
    region_ids = _assign_region_ids(at, test)
    # A word found only in the source costs one seed fewer, but adds to the passage length.
    seeds_per_edit = max(
        MIN_ANCHOR_WORDS, (MIN_ANCHOR_WORDS - 1) / max(test.min_identity, 0.5)
    )
    min_density = max(1 - seeds_per_edit * (1 - test.min_identity), 0)
    # Offset each region below all earlier ones, so the running minimum resets at its start.
    surplus = np.arange(len(at)) - min_density * at - region_ids * 2.0 * (at[-1] + 1)
    starts = at.searchsorted(at - min_span, "right") - 1
    gain = surplus - np.minimum.accumulate(surplus)[starts]
    is_end = (
        (starts >= 0)
        & (region_ids[starts] == region_ids)
        & (gain > MIN_ANCHOR_WORDS * (min_density - 1) - 0.01)
    )
    is_candidate = np.bincount(region_ids, is_end) > 0
    if wanted is not None:
        is_candidate &= np.bincount(region_ids, wanted) > 0
    return np.where(is_candidate[region_ids], region_ids, -1)


def is_outside_spans(at: np.ndarray, spans: list[list[int]] | None) -> np.ndarray:
    """Return a mask of the seeds with at least one word not covered by any span."""
    if not spans:
        return np.ones(len(at), bool)
    # Sorting starts and ends independently preserves the union of the intervals.
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return at + MIN_ANCHOR_WORDS > np.append(0, ends)[starts.searchsorted(at, "right")]


def _total_bytes(docs: DataFrame, column: str) -> int:
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def _get_num_buckets(docs: DataFrame, n_bytes: int) -> int:
    return max(n_bytes // _BYTES_PER_BUCKET, 4 * get_parallelism(docs.sparkSession))


def _assign_region_ids(at: np.ndarray, test: PassageConfig) -> np.ndarray:
    return np.cumulative_sum(
        np.diff(at) > test.max_gap + MIN_ANCHOR_WORDS, include_initial=True
    )


def _get_unresolved_roles(
    roles: bytes, spans: list[list[int]] | None, n_words: int, test: PassageConfig
) -> np.ndarray:
    """Return a document's roles with ``ASKED`` cleared in regions covered by known passages."""
    unresolved = np.zeros(n_words, np.uint8)
    unresolved[get_seed_positions(roles, HELD, n_words)] = HELD
    query_positions = get_seed_positions(roles, ASKED, n_words)
    if (is_uncovered := is_outside_spans(query_positions, spans)).any():
        unresolved[
            query_positions[
                label_passage_regions(query_positions, test, is_uncovered) >= 0
            ]
        ] |= ASKED
    return unresolved


def _pack_seed_records(
    docs: DataFrame, extract_seeds: Callable[..., Iterator[_Records]]
) -> DataFrame:
    """Run ``extract_seeds`` on each partition and encode its records as ``PACK_SCHEMA`` rows."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for records in extract_seeds(batches):
            buffer.append(records)
            n_buffered += len(records[0])
            if n_buffered >= _SEEDS_PER_BATCH:
                yield encode_packs(*map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield encode_packs(*map(np.concatenate, zip(*buffer)))

    return docs.mapInArrow(pack_partition, PACK_SCHEMA)


def _build_seed_records(
    doc_ids: pa.Array,
    words: np.ndarray,
    bounds: np.ndarray,
    roles: np.ndarray,
    n_buckets: int,
    half: int | None = None,
) -> _Records:
    """Build bucketed records for the seeds that have a role.

    Hot seeds are salted across buckets, leaving a sentinel record in their original bucket. If
    ``half`` is given, only seeds whose hash has that top bit are included.
    """
    starts = np.flatnonzero(roles)
    seeds = hash_ngrams(words, MIN_ANCHOR_WORDS)[starts]
    if half is not None:
        selected = np.flatnonzero(seeds >> 63 == half)
        starts, seeds = starts[selected], seeds[selected]
    doc_indices = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))[starts]
    ids, positions = doc_ids.to_numpy()[doc_indices], starts - bounds[doc_indices]
    low_bytes = np.pad(words.astype(np.uint8), (0, MIN_ANCHOR_WORDS + _NEXT_WORDS))
    next_words = np.ndarray(len(words), "<u4", low_bytes, MIN_ANCHOR_WORDS, (1,))[
        starts
    ]

    unique_seeds, counts = np.unique(seeds, return_counts=True)
    hot_seeds = unique_seeds[counts > _HOT_KEY_THRESHOLD]
    hot_indices = np.flatnonzero(pc.is_in(pa.array(seeds), pa.array(hot_seeds)))
    keys = np.append(seeds << _NEXT_BITS | next_words, hot_seeds << _NEXT_BITS)
    buckets = ((np.append(seeds, hot_seeds) >> _NEXT_BITS) % n_buckets).astype(np.int32)
    buckets[hot_indices], keys[hot_indices] = (
        buckets[hot_indices] + hot_indices
    ) % n_buckets, _KNOWN_TO_REPEAT
    # A sentinel is a record with no role.
    ids, marks = (
        np.pad(x, (0, len(hot_seeds)))
        for x in (ids, positions << _ROLE_BITS | roles[starts])
    )
    return buckets, ids, marks, keys


def _match_seeds(packs: DataFrame, n_buckets: int) -> DataFrame:
    """Group seeds by hash bucket to find duplicates, and repack the matches by document."""
    return packs.groupBy("bucket").applyInArrow(
        lambda group: _mark_duplicate_seeds(group, n_buckets), PACK_SCHEMA
    )


def _filter_matches_by_document(marks: DataFrame, test: PassageConfig) -> DataFrame:
    """Group matches by document and drop those too sparse to form a passage."""
    by_document = marks.groupBy("bucket")
    return by_document.applyInArrow(
        lambda group: _filter_sparse_matches(group, test), "doc_id bigint, roles binary"
    )


def _mark_duplicate_seeds(packs: pa.Table, n_buckets: int) -> pa.Table:
    """Pack matched seeds by document. A mark encodes position, extension roles and seed roles."""
    ids, marks, keys = decode_packs(packs)
    seeds = keys >> _NEXT_BITS
    roles = (marks & _BOTH_ROLES).astype(np.uint8)
    is_hot = np.isin(seeds, np.append(seeds[roles == 0], np.uint64(_KNOWN_TO_REPEAT)))
    roles = np.where(is_hot, roles, _get_matched_roles(seeds, ids, roles))
    matched = np.flatnonzero(roles)
    matched = matched[np.argsort(ids[matched])]
    ids, positions, keys, roles = (
        ids[matched],
        marks[matched] >> _ROLE_BITS,
        keys[matched],
        roles[matched],
    )

    extensions = np.concatenate(
        [_remove_next_word_hash(keys, n) for n in range(_NEXT_WORDS)]
    )
    extension_matches = _get_matched_roles(
        extensions, np.tile(ids, _NEXT_WORDS), np.tile(roles, _NEXT_WORDS)
    )
    extension_roles = np.where(
        is_hot[matched],
        roles,
        np.bitwise_or.reduce(extension_matches.reshape(_NEXT_WORDS, -1)),
    )
    marks = (positions << _ROLE_BITS | extension_roles) << _ROLE_BITS | roles
    return pa.Table.from_batches(
        [encode_packs(mix64(ids.view(np.uint64)) % n_buckets, ids, marks)]
    )


def _remove_next_word_hash(keys: np.ndarray, n: int) -> np.ndarray:
    low_mask = (1 << 8 * n) - 1
    return keys >> 8 * (n + 1) << 8 * n | keys & low_mask


def _get_matched_roles(
    keys: np.ndarray, ids: np.ndarray, roles: np.ndarray
) -> np.ndarray:
    """Keep ``ASKED`` where the key has an earlier source, and ``HELD`` where it has a later query."""
    order = np.argsort(keys)
    limits = np.iinfo(np.int64)
    matched_roles = np.zeros_like(roles)
    # Most keys are unique and can be skipped.
    equals_next = np.diff(keys[order]) == 0
    if not equals_next.any():
        return matched_roles
    order = order[np.append(equals_next, False) | np.append(False, equals_next)]
    keys = keys[order]
    ids = ids[order]
    roles = roles[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    min_source_id = np.minimum.reduceat(
        np.where(roles & HELD, ids, limits.max), starts
    ).repeat(sizes)
    max_query_id = np.maximum.reduceat(
        np.where(roles & ASKED, ids, limits.min), starts
    ).repeat(sizes)
    matched_roles[order] = roles & (
        (ids > min_source_id) * np.uint8(ASKED) | (ids < max_query_id) * np.uint8(HELD)
    )
    return matched_roles


def _filter_sparse_matches(packs: pa.Table, test: PassageConfig) -> pa.Table:
    """Return the roles of matches in dense regions. Documents are concatenated with padding."""
    ids, marks, _ = decode_packs(packs)
    doc_ids, doc_indices = np.unique(ids, return_inverse=True)
    max_positions = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(max_positions, doc_indices, marks >> 2 * _ROLE_BITS)
    doc_offsets = np.cumulative_sum(
        max_positions + test.max_gap + MIN_ANCHOR_WORDS + 1, include_initial=True
    )
    marks = np.sort(marks + (doc_offsets[doc_indices] << 2 * _ROLE_BITS))
    roles = np.zeros(doc_offsets[-1], np.uint8)
    for role in (ASKED, HELD):
        role_marks = marks[marks & role > 0]
        config = get_config_for_role(test, role)
        positions = _in_dense_extension_region(
            role_marks >> 2 * _ROLE_BITS, role_marks >> _ROLE_BITS & role > 0, config
        )
        positions = positions[np.diff(positions, prepend=-1) > 0]
        roles[positions[label_passage_regions(positions, config) >= 0]] |= role
    docs = pa.table({"doc_id": doc_ids, "roles": split_bytes(roles, doc_offsets)})
    return docs.filter(np.maximum.reduceat(roles, doc_offsets[:-1]) > 0)


def _in_dense_extension_region(
    at: np.ndarray, is_extended: np.ndarray, test: PassageConfig
) -> np.ndarray:
    """Filter ascending seed positions to those in a long window with enough matching extensions."""
    if not len(at):
        return at
    min_density = max(1 - MIN_ANCHOR_WORDS * (1 - test.min_identity), 0)
    # Offset each region below all earlier ones, so no window starts in an earlier region.
    region_offsets = (
        2.0 * (at[-1] + len(at) + _EXTENSION_WORDS) * _assign_region_ids(at, test)
    )
    surplus = np.cumsum(is_extended) - min_density * at - region_offsets
    running_min = np.minimum.accumulate(surplus - is_extended)
    tolerance = _EXTENSION_WORDS - 1 - min_density * MIN_ANCHOR_WORDS + 0.01
    starts = (-running_min).searchsorted(-surplus - tolerance)
    ends = np.flatnonzero(at - at[starts] >= test.min_words - MIN_ANCHOR_WORDS)
    start_counts, end_counts = (
        np.bincount(x, minlength=len(at) + 1) for x in (starts[ends], ends + 1)
    )
    return at[np.cumsum(start_counts - end_counts)[:-1] > 0]
