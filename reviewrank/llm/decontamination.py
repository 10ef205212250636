"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

1. Tokenize texts into lower-cased word shingles, weighted by IDF over the benchmark items.
2. Compute a 64-bit SimHash for every item-sized window that could reach the threshold. Prefix
   filtering losslessly prunes the rest, which contain none of the item's highest-weight shingles.
   Each window is compared only with that item, so its cost does not grow with the benchmark.
3. Split fingerprints into blocks. Two fingerprints within the Hamming radius differ in some block
   by at most ``radius // n_blocks`` bits. The index lists all such variants of the items' blocks,
   so an equi-join finds every such pair (multi-index hashing; Norouzi et al., 2012).
4. Verify each candidate pair using the exact weighted Jaccard similarity of its shingles.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, combinations, pairwise
from math import acos, ceil, comb, log, pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import (
    document_key,
    broadcast_or_salted_join,
    join_document_results,
)
from reviewrank.llm.words import UNSPACED_SCRIPTS
from reviewrank.operators.joins import hash_bucket, skew_join, repartition_if_small
from reviewrank.session import get_shuffle_partitions
from reviewrank.sources.scratch import stage, stage_and_count, stage_and_aggregate

_FINGERPRINT_BITS = 64

# A token is a run of letters and digits, or a single character of a script without spaces.
_SPACED_SCRIPT_CHAR = rf"(?=[^\x00-\x7f])[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPTS}]]"
_TOKEN = rf"(?:[a-z0-9]++|{_SPACED_SCRIPT_CHAR})++|\p{{L}}\p{{M}}*+"

# Partition key for the windows of one document that are compared with one item.
_WINDOW_KEYS = ("doc", "item", "size")


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria: a window must be within the Hamming radius and reach the Jaccard threshold.

    A verbatim item always matches. An edited item may have only one window that reaches the
    threshold, so the default radius is derived from the threshold by ``min_hamming_radius``.
    """

    threshold: float = 0.6
    shingle_words: int = 3
    radius: int | None = None
    n_blocks: int = 12
    # Maximum shingles per broadcast. A larger benchmark takes several passes over the corpus.
    probes_per_pass: int = 2_000_000


@dataclass(frozen=True)
class _SimHash:
    """Builds SimHash SQL expressions, with the 64 vote counters bit-packed into a few longs."""

    counter_bits: int

    @property
    def per_long(self) -> int:
        return (_FINGERPRINT_BITS - 1) // self.counter_bits

    def votes(self, weight: str) -> list[str]:
        """Return SQL per long that adds a ``shingle``'s weight to a random half of the counters."""
        low_bits_mask = sum(
            1 << self.counter_bits * counter for counter in range(self.per_long)
        )
        long_indices = range(ceil(_FINGERPRINT_BITS / self.per_long))
        return [
            f"{weight} * (xxhash64(shingle, {n}) & {low_bits_mask}L)"
            for n in long_indices
        ]

    def fingerprint(self) -> str:
        """Return SQL setting each bit whose ``votes`` counter exceeds half the total ``weight``."""
        shift = f"bit % {self.per_long} * {self.counter_bits}"
        counter = f"shiftright(votes[bit div {self.per_long}], {shift}) % {1 << self.counter_bits}"
        set_bit = (
            f"(bits, bit) -> bits | shiftleft(bigint(2 * ({counter}) > weight), bit)"
        )
        return f"aggregate(sequence(0, {_FINGERPRINT_BITS - 1}), 0L, {set_bit}) AS fingerprint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    test: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, start, distance, similarity)`` for each item found in a document.

    Each row describes the most similar window, the earliest on ties: the zero-based index of its
    first word and its Hamming distance from the item. Words are runs of letters and digits, so
    case, punctuation and spacing are ignored; in scripts without spaces, each character is a word.
    Windows may extend past either end of the document. An item shorter than a shingle is treated
    as a single shingle.

    Null texts and texts without words match nothing; others are searched in full. Duplicate rows
    count once, and null ids are passed through. Other columns are ignored. The result is empty if
    either input is empty.
    """
    return _detect_leaks(docs, benchmark, test).selectExpr(
        "doc.doc_id", "* EXCEPT (doc)"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    test: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a benchmark item and return the rest unchanged."""
    contaminated = _detect_leaks(docs, benchmark, test).select("doc").distinct()
    return join_document_results(docs, contaminated, "anti").select("row.*")


def min_hamming_radius(threshold: float, miss_rate: float = 0.01) -> int:
    """Return the smallest radius that misses at most ``miss_rate`` of windows at the threshold.

    A bit differs with probability equal to the angle between the two texts divided by pi. The angle
    assumes equal-sized texts and uniform weights. More similar windows are missed far less often.
    """
    flip_prob = acos(2 * threshold / (1 + threshold)) / pi
    distance_pmf = (
        comb(_FINGERPRINT_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (_FINGERPRINT_BITS - n)
        for n in range(_FINGERPRINT_BITS)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(distance_pmf))


def join_within_radius(
    queries: DataFrame,
    items: DataFrame,
    radius: int,
    n_blocks: int,
    on: Sequence[str] = ("size",),
) -> DataFrame:
    """Join rows with equal ``on`` keys whose ``fingerprint`` values are within the radius."""
    offsets = [_FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [
        [1 << bit for bit in range(start, stop)] for start, stop in pairwise(offsets)
    ]
    block_radius = radius // n_blocks
    flip_masks = [
        _long_array_literal(
            [
                sum(bits)
                for n in range(block_radius + 1)
                for bits in combinations(block, n)
            ]
        )
        for block in blocks
    ]
    masks = _long_array_literal([sum(block) for block in blocks])
    explode_blocks = f"posexplode({masks}) AS (block, mask)"
    index = stage(
        items.selectExpr("*", explode_blocks)
        .selectExpr("*", f"explode(array({', '.join(flip_masks)})[block]) AS flip")
        .selectExpr("* EXCEPT (flip, mask)", "(fingerprint & mask) ^ flip AS bits")
        .withColumnRenamed("fingerprint", "wanted")
    )
    query_blocks = queries.selectExpr("*", explode_blocks).selectExpr(
        "*", "fingerprint & mask AS bits"
    )
    candidates = skew_join(query_blocks, index, [*on, "block", "bits"], bound=index)
    # A pair joins once per matching block. Deduplicate by keeping only the first such block.
    block_matches = (
        f"bit_count(differing & {masks}[{block}]) <= {block_radius}"
        for block in range(n_blocks)
    )
    return (
        candidates.withColumn("differing", F.expr("fingerprint ^ wanted"))
        .withColumn("distance", F.bit_count("differing"))
        .filter(f"distance <= {radius}")
        .filter(f"array_position(array({', '.join(block_matches)}), true) = block + 1")
        .drop("block", "mask", "bits", "fingerprint", "wanted", "differing")
    )


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, test: ContaminationConfig
) -> DataFrame:
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    width = F.least(
        F.regexp_count(F.lower("text"), F.lit(_TOKEN)), F.lit(test.shingle_words)
    )
    items = benchmark.select(item_key, "text", width.alias("width")).dropDuplicates(
        ["item"]
    )
    items, stats = stage_and_aggregate(
        items, "count(*) AS n", "collect_set(width) AS widths"
    )
    matches_per_width = (
        _match_benchmark_items(
            docs, items.filter(f"width = {n}"), stats.n, replace(test, shingle_words=n)
        )
        for n in {test.shingle_words, *stats.widths} - {0}
    )
    return reduce(DataFrame.union, matches_per_width)


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, n_items: int, test: ContaminationConfig
) -> DataFrame:
    item_shingles, weights = _compute_shingle_weights(
        items, n_items, test.shingle_words
    )
    item_shingles, longest_item = stage_and_aggregate(
        item_shingles, "coalesce(max(size), 0) AS size"
    )
    max_weight = round(100 * (1 + log(max(n_items, 1))))
    simhash = _SimHash(((longest_item.size + 1) * max_weight).bit_length())

    nearby_shingles = _shingles_near_probes(
        docs, _select_probe_shingles(item_shingles, test.threshold), test
    )
    weighted = skew_join(
        nearby_shingles, weights.drop("n_rows"), ["shingle"], "left", bound=weights
    )
    weighted = weighted.withColumn("known", F.col("weight")).fillna(
        {"known": 0, "weight": max_weight}
    )
    # All later steps keep this partitioning, so neither votes nor window contents are shuffled.
    shingles = stage(weighted).repartition(
        get_shuffle_partitions(docs.sparkSession), *_WINDOW_KEYS
    )
    windows = _compute_window_fingerprints(shingles, simhash, test.threshold)
    item_fingerprints = _compute_item_fingerprints(item_shingles, simhash)
    radius = min_hamming_radius(test.threshold) if test.radius is None else test.radius
    pairs = join_within_radius(
        windows, item_fingerprints, radius, test.n_blocks, on=["item", "size"]
    )
    best_match = F.expr("min(struct(-similarity AS negated, start, distance)) AS best")
    return (
        _with_weighted_jaccard(pairs, shingles, item_shingles)
        .filter(F.col("similarity") >= test.threshold)
        .groupBy("doc", "item")
        .agg(best_match)
        .selectExpr(
            *("doc", "item.item_id", "greatest(best.start, 0) AS start"),
            *("best.distance", "-best.negated AS similarity"),
        )
    )


def _explode_shingle_positions(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Return one row per text and shingle position ``at``, along with the text's ``words``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), 0)
    positions = f"if(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    return texts.select(key, words.alias("words")).selectExpr(
        "*", f"explode({positions}) AS at"
    )


def _shingle_hash_expr(width: int) -> str:
    return f"xxhash64({', '.join(f'words[at + {i}]' for i in range(width))}) AS shingle"


def _long_array_literal(values: list[int]) -> str:
    """Format unsigned 64-bit patterns as a SQL array of signed longs."""
    return f"array({', '.join(f'{value - (value >> 63 << 64)}L' for value in values)})"


def _compute_shingle_weights(
    items: DataFrame, n_items: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items' weighted shingles and the weight of each distinct shingle.

    Weights are IDF values scaled by 100 and rounded to integers, so that sums are exact. A shingle
    that appears in no item has the same weight as one that appears in a single item.
    """
    n_letters = " + ".join(f"length(words[at + {i}])" for i in range(width))
    shingle_exprs = (
        f"size(words) - {width - 1} AS size",
        _shingle_hash_expr(width),
        f"{n_letters} AS n_letters",
    )
    shingle_counts = (
        _explode_shingle_positions(items, "item", width)
        .selectExpr("item", *shingle_exprs)
        .groupBy("item", "size", "shingle", "n_letters")
        .agg(F.expr("count(*) AS n_in_item"))
    )
    weight = F.expr(f"bigint(round(100 * (1 + ln({n_items} / n_rows))))")
    item_frequencies = shingle_counts.groupBy("shingle").agg(
        F.expr("count(*) AS n_rows")
    )
    weights = stage(item_frequencies.withColumn("weight", weight))
    weighted = broadcast_or_salted_join(
        shingle_counts, weights, "shingle", "item"
    ).drop("n_rows")
    return weighted.withColumn("mass", F.expr("n_in_item * weight")), weights


def _select_probe_shingles(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return ``(shingle, item, size)`` for each item's highest-weight shingles.

    Enough are selected that the remaining shingles alone cannot reach the threshold.
    """
    window_spec = "PARTITION BY item ORDER BY weight, n_letters, shingle"
    cumulative_share = F.expr(
        f"sum(mass) OVER ({window_spec}) / sum(mass) OVER (PARTITION BY item)"
    )
    probes = item_shingles.withColumn("share", cumulative_share).filter(
        F.col("share") >= threshold
    )
    return probes.select("shingle", "item", "size")


def _shingles_near_probes(
    docs: DataFrame, probes: DataFrame, test: ContaminationConfig
) -> DataFrame:
    """Return ``(doc, item, size, at, shingle, is_probe)`` for all windows containing a probe.

    The corpus is only scanned; just the shingles around each hit are shuffled. Each pass is
    staged before the next, so that only one batch of probes is broadcast at a time.
    """
    probes, n_probes = stage_and_count(probes)
    n_passes = max(1, ceil(n_probes / test.probes_per_pass))
    width = test.shingle_words
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        document_key(), "text"
    )
    doc_shingles = _explode_shingle_positions(texts, "doc", width).selectExpr(
        "doc", "words", "at AS hit", _shingle_hash_expr(width)
    )
    nearby_positions = f"sequence(greatest(hit - size + 1, 0), least(hit + size - 1, size(words) - {width}))"
    passes = (
        doc_shingles.join(
            F.broadcast(probes.filter(hash_bucket("item", n_passes) == bucket)),
            "shingle",
        )
        .selectExpr(*_WINDOW_KEYS, "words", "hit", f"explode({nearby_positions}) AS at")
        .selectExpr(
            *_WINDOW_KEYS, "at", _shingle_hash_expr(width), "int(at = hit) AS is_probe"
        )
        .groupBy(*_WINDOW_KEYS, "at", "shingle")
        .agg(F.expr("max(is_probe) AS is_probe"))
        for bucket in range(n_passes)
    )
    return reduce(DataFrame.union, map(stage, passes))


def _compute_item_fingerprints(
    item_shingles: DataFrame, simhash: _SimHash
) -> DataFrame:
    votes = F.array(*(F.sum(F.expr(vote)) for vote in simhash.votes("mass"))).alias(
        "votes"
    )
    totals = item_shingles.groupBy("item", "size").agg(
        F.expr("sum(mass) AS weight"), votes
    )
    return totals.selectExpr(
        "item", "size", "weight AS item_weight", simhash.fingerprint()
    )


def _compute_window_fingerprints(
    shingles: DataFrame, simhash: _SimHash, threshold: float
) -> DataFrame:
    """Compute a rolling SimHash, adding a shingle's votes on entry and subtracting them on exit.

    Windows with too little weight in benchmark shingles to reach the threshold are dropped.
    """
    events = shingles.selectExpr(
        "*", "stack(2, at - size + 1, 1, at + 1, -1) AS (start, sign)"
    )
    window_spec = "PARTITION BY doc, item, size ORDER BY start"

    def running_sum(value: str) -> str:
        return f"sum(sign * {value}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

    windows = events.selectExpr(
        *(
            *_WINDOW_KEYS,
            "start",
            f"lead(start) OVER ({window_spec}) > start AS is_complete",
        ),
        *(f"{running_sum('known')} AS known", f"{running_sum('weight')} AS weight"),
        *(
            f"{running_sum('1')} AS n_inside",
            f"{running_sum('-int(sign < 0)')} AS n_passed",
        ),
        f"{running_sum('is_probe')} AS n_probes",
        f"array({', '.join(map(running_sum, simhash.votes('weight')))}) AS votes",
    )
    is_candidate = (
        f"is_complete AND n_probes > 0 AND try_divide(known, weight) >= {threshold!r}D"
    )
    return windows.filter(is_candidate).selectExpr(
        *(*_WINDOW_KEYS, "start", "n_passed", "n_inside"),
        *("weight AS window_weight", simhash.fingerprint()),
    )


def _with_weighted_jaccard(
    pairs: DataFrame, shingles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add ``similarity``, the weighted Jaccard similarity between each window and its item."""
    pair_cols = (*_WINDOW_KEYS, "start", "distance", "window_weight", "item_weight")
    sorted_shingles = F.expr(
        "sort_array(collect_list((at, shingle))).shingle AS shingles"
    )
    window_shingles = (
        pairs.join(
            shingles.groupBy(*_WINDOW_KEYS).agg(sorted_shingles).hint("merge"),
            list(_WINDOW_KEYS),
        )
        .selectExpr(
            *pair_cols,
            "explode(slice(shingles, int(n_passed) + 1, int(n_inside))) AS shingle",
        )
        .groupBy(*pair_cols, "shingle")
        .agg(F.expr("count(*) AS n_in_window"))
    )
    return (
        skew_join(
            window_shingles,
            item_shingles,
            ["item", "size", "shingle"],
            bound=item_shingles,
        )
        .groupBy(*pair_cols)
        .agg(F.expr("sum(weight * least(n_in_window, n_in_item)) AS shared"))
        .withColumn(
            "similarity", F.expr("shared / (window_weight + item_weight - shared)")
        )
    )
