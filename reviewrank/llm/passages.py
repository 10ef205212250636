"""Find exact and near-duplicate passages across documents by collinear chaining.

1. ``seeding`` treats every anchor-length word n-gram as a *seed*, and keeps the regions where
   enough seeds, and their seven-word extensions, are duplicated to form a passage.
2. A fast pass joins a sample of those documents' k-mers (minimizers) to the first document that
   contains each one. A passage in n documents therefore yields n matches per k-mer, not n * n.
3. Where matches cluster, an excerpt is joined to each matching source document. ``chaining`` then
   links the exact matches into chains and aligns the chains into passages.
4. The fast pass misses heavily edited passages, and passages masked by earlier documents that each
   contain a fragment. Regions still unmatched are therefore compared with earlier documents that
   share their ``probing`` keys, starting with the first and continuing in growing rounds, until
   they are matched or no candidates remain.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.chaining import (
    Passage,
    PassageConfig,
    HashedSequence,
    match_passages,
)
from reviewrank.llm.corpus import (
    document_key,
    join_groups,
    broadcast_or_salted_join,
    join_document_results,
    replace_text,
)
from reviewrank.llm.packs import concat_bytes
from reviewrank.llm.probing import Seeds, generate_probes, hash_seeds_at, source_keys
from reviewrank.llm.seeding import (
    ASKED,
    HELD,
    get_seed_positions,
    assign_remaining_roles,
    seed_roles,
    is_outside_spans,
)
from reviewrank.llm.words import (
    WORD_PATTERN,
    enumerate_runs,
    map_texts,
    hash_ngrams,
    split_words,
    iter_text_batches,
    find_ngram_starts,
)
from reviewrank.operators.joins import (
    coalesce_small_partitions,
    skew_join,
    repartition_if_small,
    filter_by_keys,
)
from reviewrank.session import get_parallelism
from reviewrank.sources.scratch import (
    release_staged,
    short_lived_shuffles,
    stage,
    stage_and_count,
    stage_and_aggregate,
    stage_result,
)

_SEEDS_SCHEMA = "seed bigint, doc_id bigint, at int"
_PROBES_SCHEMA = "seed bigint, doc_id bigint, region bigint, offset bigint, stop bigint"
_SEED_ARRAYS = (*Seeds._fields, "role")
_CODE_BYTES = 4
# Approximate factor by which the number of candidate sources per seed grows each round.
_ROUND_GROWTH_FACTOR = 16
_ROWS_PER_BATCH = 100_000
# Duplicates align identical excerpts against the same source, so cache the most recent results.
_EXCERPT_CACHE_SIZE = 8
# Excerpts are small but expensive to align, so size tasks by row count rather than bytes.
_ALIGNMENTS_PER_TASK = 5000


def find_passages(docs: DataFrame, test: PassageConfig = PassageConfig()) -> DataFrame:
    """Return one row per passage a document shares with a lower-id document, ``source_doc_id``.

    ``start``/``end`` and ``source_start``/``source_end`` are zero-based, half-open word ranges.
    ``n_edits`` and ``identity`` describe their alignment. Words are split on whitespace and
    lowercased for comparison. Passages may overlap, but none is contained in another.

    Among documents sharing ``min_words`` consecutive words, at most one has no passage there.
    Edited passages are chains of exact matches of at least ``MIN_ANCHOR_WORDS`` words. They are
    searched for in all earlier documents, unless known passages already cover all those words. If
    several sources match the same range, the lowest id wins. Repeats within a document are ignored.

    Null, blank and short texts have no passages. Rows sharing an id count as one document, using
    the text with the lowest hash. Rows with a null id are skipped, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    return _detect_passages(docs, test).selectExpr("doc.doc_id", "* EXCEPT (doc)")


def remove_passages(
    docs: DataFrame, test: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return all rows, with the passages detected by ``find_passages`` removed from their texts.

    The first document containing a passage keeps it. Other texts and columns are unchanged.
    """
    spans = F.expr("sort_array(collect_set(array(start, end))) AS spans")
    docs_with_spans = join_document_results(
        docs, _detect_passages(docs, test).groupBy("doc").agg(spans)
    )
    return replace_text(
        docs_with_spans, F.arrow_udf(_remove_spans, "string")("row.text", "spans")
    )


def _detect_passages(docs: DataFrame, test: PassageConfig) -> DataFrame:
    if test.min_words < 2 * (test.seed_words + test.seed_window - 1):
        raise ValueError("min_words must leave room for two seed windows")
    texts = repartition_if_small(
        docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), "doc_id"
    )
    with short_lived_shuffles(docs.sparkSession):
        roles = stage_result(docs.sparkSession, partial(seed_roles, texts, test))
        texts = filter_by_keys(texts, stage(roles.select("doc_id")), "doc_id")
        encoded = _encode_documents(texts).join(roles.hint("merge"), "doc_id")
        # Every later step joins to the encoded words, so bucket them to avoid reshuffling.
        encoded = stage(encoded, replaces=roles, by="doc_id")
        words = coalesce_small_partitions(encoded.drop("doc"), encoded)
        seeds = words.mapInArrow(partial(_extract_minimizers, test=test), _SEEDS_SCHEMA)
        hits = stage(_filter_candidate_regions(_join_first_occurrence(seeds), test))
        passages = stage(
            _align_excerpts(_stage_excerpt_ranges(hits, test), encoded, None, test)
        )
        release_staged(hits)
        passages = _add_remaining_passages(encoded, passages, test)
    window_spec = "PARTITION BY doc ORDER BY start, end DESC, source_doc_id, source_start, n_edits"
    max_prior_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_prior_end = passages.withColumn(
        "reached", F.expr(f"coalesce({max_prior_end}, 0)")
    )
    return with_prior_end.filter("end > reached").drop("reached")


def _extract_minimizers(
    batches: Iterator[pa.RecordBatch], test: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each sliding window's minimizer (leftmost lowest-hash k-mer) if it has a seed role."""
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_text_batches(batch["words"])
    ):
        word_counts = pc.binary_length(rows["words"]).to_numpy() // _CODE_BYTES
        doc_idx, positions = enumerate_runs(word_counts)
        window_starts = find_ngram_starts(
            doc_idx, test.seed_words + test.seed_window - 1
        )
        if not len(window_starts):
            continue
        kmers = hash_ngrams(concat_bytes(rows["words"]).view("<u4"), test.seed_words)
        windows = np.lib.stride_tricks.sliding_window_view(kmers, test.seed_window)
        minimizer_idx = window_starts + windows.argmin(1)[window_starts]
        roles = (
            doc_roles[:n].ljust(n, b"\0")
            for doc_roles, n in zip(rows["roles"].to_pylist(), word_counts)
        )
        has_role = np.frombuffer(b"".join(roles), np.uint8) > 0
        selected = minimizer_idx[
            (np.diff(minimizer_idx, prepend=-1) > 0) & has_role[minimizer_idx]
        ]
        doc_ids = rows["doc_id"].take(doc_idx[selected])
        positions = positions[selected].astype(np.int32)
        yield pa.record_batch(
            {"seed": kmers[selected].view(np.int64), "doc_id": doc_ids, "at": positions}
        )


def _join_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Return ``(doc_id, at, source)`` for each seed that also occurs in a lower-id document."""
    seed_stats = seeds.groupBy("seed").agg(
        *map(
            F.expr,
            ("min(doc_id) AS source", "max(doc_id) AS last", "count(*) AS n_rows"),
        )
    )
    shared_seeds = stage(seed_stats.filter("source < last").drop("last"))
    matched = join_groups(seeds, shared_seeds, "seed", "doc_id")
    return matched.filter("source < doc_id").select("doc_id", "at", "source")


def _with_run_start(
    hits: DataFrame, per: str, max_gap: int, output_col: str
) -> DataFrame:
    """Add the start position of each hit's run, starting a new run at gaps above ``max_gap``."""
    over_clause = f"OVER (PARTITION BY {per} ORDER BY at)"
    with_starts = hits.withColumn(
        output_col, F.expr(f"if(at - lag(at) {over_clause} <= {max_gap}, NULL, at)")
    )
    return with_starts.withColumn(
        output_col, F.expr(f"max({output_col}) {over_clause}")
    )


def _filter_candidate_regions(hits: DataFrame, test: PassageConfig) -> DataFrame:
    """Keep hits whose ``region`` of nearby hits contains at least two that do not overlap."""
    last_position = F.expr("max(at) OVER (PARTITION BY doc_id, region)")
    with_regions = _with_run_start(hits, "doc_id", test.min_words, "region").withColumn(
        "last", last_position
    )
    return with_regions.filter(f"last - region >= {test.seed_words}")


def _encode_documents(texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc, words)`` per document, with each word encoded as a four-byte hash."""
    encoded = F.struct(
        document_key(), map_texts(_encode_words, F.col("text"), "binary").alias("words")
    )
    rows = texts.select("doc_id", encoded.alias("coded"))
    return (
        rows.groupBy("doc_id")
        .agg(F.expr("min(coded) AS one"))
        .select("doc_id", "one.*")
    )


def _encode_words(texts: pa.Array) -> pa.Array:
    words = split_words(pc.utf8_lower(texts))
    hashes_per_text = np.split(words.hashes().astype("<u4"), words.bounds[1:-1])
    return pa.array([hashes.tobytes() for hashes in hashes_per_text], pa.binary())


def _excerpt() -> Column:
    """Slice ``words`` from ``offset`` up to, but not including, ``stop``."""
    start = f"1 + offset * {_CODE_BYTES}"
    length = f"(stop - offset) * {_CODE_BYTES}"
    return F.expr(f"substr(words, {start}, {length}) AS excerpt")


def _stage_excerpt_ranges(hits: DataFrame, test: PassageConfig) -> DataFrame:
    """Stage the word range around each run of hits as ``(doc_id, source, offset, stop)``."""
    margin = test.min_words + test.max_gap
    return stage(
        _with_run_start(hits, "doc_id, source", 2 * margin, "run")
        .groupBy("doc_id", "source", "run")
        .agg(F.expr(f"max(at) + {margin} AS stop"))
        .selectExpr(
            "doc_id", "source", f"greatest(run - {margin}, 0) AS offset", "stop"
        )
    )


def _align_excerpts(
    requests: DataFrame,
    encoded: DataFrame,
    known_passages: DataFrame | None,
    test: PassageConfig,
) -> DataFrame:
    """Join each requested excerpt to its source and align what ``known_passages`` do not cover."""
    request_counts = requests.groupBy("source").agg(F.expr("count(*) AS n_rows"))
    sources, total = stage_and_aggregate(
        request_counts.join(encoded.selectExpr("doc_id AS source", "words"), "source"),
        "sum(n_rows) AS n",
    )
    n_tasks = max(
        2 * get_parallelism(encoded.sparkSession),
        (total.n or 0) // _ALIGNMENTS_PER_TASK,
    )
    spans = F.expr("CAST(NULL AS array<array<int>>) AS spans")
    if known_passages is not None:
        requests = _with_spans(requests, known_passages)
        overlaps_excerpt = "s -> s[0] < stop AND s[1] > offset"
        to_relative = "s -> array(s[0] - offset, s[1] - offset)"
        spans = F.expr(
            f"transform(filter(spans, {overlaps_excerpt}), {to_relative}) AS spans"
        )
    excerpts = requests.join(encoded, "doc_id").select(
        "doc", "source", "offset", _excerpt(), spans
    )
    fields = (
        f"{name} {'double' if name == 'identity' else 'int'}"
        for name in Passage._fields
    )

    def align_batch(excerpt: pa.Array, source: pa.Array, spans: pa.Array) -> pa.Array:
        # Rows arrive ordered by source, so each source is decoded only once.
        decode_source = lru_cache(1)(_decode_sequence)

        @lru_cache(_EXCERPT_CACHE_SIZE)
        def align_pair(
            excerpt_bytes: bytes, source_seq: HashedSequence, *spans: tuple[int, int]
        ) -> list[Passage]:
            excerpt_seq = _decode_sequence(excerpt_bytes)
            is_uncovered = (
                is_outside_spans(np.arange(len(excerpt_seq.keys)), spans)
                if spans
                else None
            )
            return list(match_passages(excerpt_seq, source_seq, test, is_uncovered))

        rows = zip(excerpt, source, spans.to_pylist())
        passages = [
            align_pair(a.as_py(), decode_source(b.as_py()), *map(tuple, s or ()))
            for a, b, s in rows
        ]
        arrow_types = {int: pa.int32(), float: pa.float64()}
        passage_type = pa.struct(
            {
                name: arrow_types[py_type]
                for name, py_type in Passage.__annotations__.items()
            }
        )
        return pa.array(passages, pa.list_(passage_type))

    align_udf = F.arrow_udf(align_batch, f"array<struct<{', '.join(fields)}>>")
    return (
        join_groups(excerpts, sources, "source", "doc", n_tasks=n_tasks)
        # A join runs at least one task per shuffle partition, and each pays Python startup costs.
        .coalesce(n_tasks)
        .select(
            "doc", "source", "offset", F.inline(align_udf("excerpt", "words", "spans"))
        )
        .selectExpr(
            *(
                "doc",
                "start + offset AS start",
                "end + offset AS end",
                "source AS source_doc_id",
            ),
            *("source_start", "source_end", "n_edits", "identity"),
        )
    )


def _decode_sequence(words: bytes) -> HashedSequence:
    return HashedSequence(np.frombuffer(words, "<u4"))


def _add_remaining_passages(
    encoded: DataFrame, passages: DataFrame, test: PassageConfig
) -> DataFrame:
    """Add passages with a seed not yet covered by ``passages``, and release ``encoded``."""
    docs_with_spans = coalesce_small_partitions(
        _with_spans(encoded.drop("doc"), passages), encoded
    )
    roles = stage(assign_remaining_roles(docs_with_spans, test))
    remaining = encoded.drop("roles").join(roles.hint("merge"), "doc_id")
    encoded = stage(remaining, replaces=encoded, by="doc_id")
    shared_seeds = _find_shared_seeds(encoded)
    first_spans = stage(_collect_spans(passages, "first_spans"))

    def emit_source_keys(row: dict) -> Iterator[dict]:
        yield {"seed": source_keys(_filter_seeds_by_role(row, HELD), test)}

    def emit_probes(row: dict) -> Iterator[dict]:
        seeds = _filter_seeds_by_role(row, ASKED)
        uncovered_masks = (
            is_outside_spans(seeds.at, row[name]) for name in ("spans", "first_spans")
        )
        return generate_probes(seeds, *uncovered_masks, test)

    def build_pending_probes(docs: DataFrame) -> DataFrame:
        docs = _with_spans(docs.join(first_spans, "doc_id", "left"), passages)
        return _flat_map_documents(
            coalesce_small_partitions(docs, shared_seeds), emit_probes, _PROBES_SCHEMA
        )

    probes = stage(build_pending_probes(shared_seeds))
    all_keys = _flat_map_documents(
        coalesce_small_partitions(shared_seeds, shared_seeds),
        emit_source_keys,
        "seed bigint, doc_id bigint",
    )
    probed_keys = stage(filter_by_keys(all_keys, probes, "seed"))
    candidates, last_round = _assign_probe_rounds(probed_keys)
    release_staged(roles, probed_keys)
    range_aggs = F.expr("int(min(offset)) AS offset"), F.expr("int(max(stop)) AS stop")
    for round_idx in range(last_round + 1):
        sources = candidates.filter(f"turn = {round_idx}").drop("turn")
        hits = skew_join(probes, sources, ["seed"], bound=candidates).filter(
            "source < doc_id"
        )
        pairs = hits.groupBy("doc_id", "source", "region").agg(*range_aggs)
        requests, n_requests = stage_and_count(pairs)
        if n_requests:
            passages = stage(
                passages.union(_align_excerpts(requests, encoded, passages, test)),
                replaces=passages,
            )
        if n_requests and round_idx < last_round:
            probes = stage(
                build_pending_probes(filter_by_keys(shared_seeds, probes, "doc_id")),
                replaces=probes,
            )
        release_staged(requests)
    release_staged(shared_seeds, first_spans, probes, candidates, encoded)
    return passages


def _find_shared_seeds(encoded: DataFrame) -> DataFrame:
    """Stage each document's ``at``, ``seed``, ``n_rows`` and ``role`` arrays, sorted by position.

    A seed keeps a role only if another document has the same seed in the complementary role.
    """

    def emit_seeds(row: dict) -> Iterator[dict]:
        words = np.frombuffer(row["words"], "<u4")
        roles = np.frombuffer(row["roles"], np.int8)
        positions = get_seed_positions(row["roles"], ASKED | HELD, len(words))
        yield {
            "seed": hash_seeds_at(words, positions),
            "at": positions,
            "role": roles[positions],
        }

    seeds = _flat_map_documents(
        coalesce_small_partitions(encoded.drop("doc"), encoded),
        emit_seeds,
        f"{_SEEDS_SCHEMA}, role tinyint",
    )
    seed_stats = seeds.groupBy("seed").agg(
        F.expr(f"min(if(role & {HELD} > 0, doc_id, NULL)) AS first"),
        F.expr(f"max(if(role & {ASKED} > 0, doc_id, NULL)) AS last"),
        F.expr("count(*) AS n_rows"),
    )
    seed_stats = stage(seed_stats.filter("first < last"))
    matched_role = F.expr(
        f"role & (if(doc_id > first, {ASKED}, 0) | if(doc_id < last, {HELD}, 0))"
    )
    seeds_by_doc = stage(
        broadcast_or_salted_join(seeds, seed_stats, "seed", "doc_id")
        .withColumn("role", matched_role)
        .filter("role > 0")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(at, seed, n_rows, role))) AS hits"))
        .select("doc_id", *(f"hits.{name}" for name in _SEED_ARRAYS)),
        by="doc_id",
    )
    release_staged(seed_stats)
    return seeds_by_doc


def _filter_seeds_by_role(row: dict, role: int) -> Seeds:
    return Seeds(*(row[name][row["role"] & role > 0] for name in Seeds._fields))


def _assign_probe_rounds(keys: DataFrame) -> tuple[DataFrame, int]:
    """Return each candidate source's probe round as ``(seed, source, turn)``, and the last round.

    Sources after the first are ordered by hashed id, which avoids sorting the sources of each key.
    """
    aggs = F.expr("min(doc_id) AS first"), F.expr("count(*) AS n_rows")
    seed_stats = stage(keys.groupBy("seed").agg(*aggs))
    rank = "pmod(xxhash64(doc_id), 1048576) / 1048576 * n_rows"
    round_expr = f"if(doc_id = first, 0, 1 + int(log({_ROUND_GROWTH_FACTOR}, 1 + {rank}))) AS turn"
    keys_with_stats = broadcast_or_salted_join(keys, seed_stats, "seed", "doc_id")
    rounds = keys_with_stats.selectExpr("seed", "doc_id AS source", round_expr)
    candidates, last_round = stage_and_aggregate(
        rounds, "coalesce(max(turn), -1) AS turn"
    )
    release_staged(seed_stats)
    return candidates, last_round.turn


def _collect_spans(passages: DataFrame, output_col: str) -> DataFrame:
    return passages.groupBy("doc.doc_id").agg(
        F.expr(f"collect_set(array(start, end)) AS {output_col}")
    )


def _with_spans(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the ``spans`` of each document's passages, or null if it has none."""
    return docs.join(_collect_spans(passages, "spans"), "doc_id", "left")


def _flat_map_documents(
    docs: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Flatten the arrays ``func`` yields per document into rows, inserting ``doc_id`` second."""

    def convert_scalar(name: str, scalar: pa.Scalar):
        return scalar.values.to_numpy() if name in _SEED_ARRAYS else scalar.as_py()

    def concat_chunks(chunks: list[dict]) -> pa.RecordBatch:
        return pa.record_batch(
            {key: np.concatenate([c[key] for c in chunks]) for key in chunks[0]}
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_rows = [], 0
        for batch in batches:
            names = batch.schema.names
            for scalars in zip(*batch.columns):
                row = dict(zip(names, map(convert_scalar, names, scalars)))
                for chunk in func(row):
                    if size := len(chunk["seed"]):
                        doc_ids = np.full(size, row["doc_id"])
                        chunks.append(
                            {"seed": chunk["seed"], "doc_id": doc_ids} | chunk
                        )
                        n_rows += size
                if n_rows >= _ROWS_PER_BATCH:
                    yield concat_chunks(chunks)
                    chunks, n_rows = [], 0
        if chunks:
            yield concat_chunks(chunks)

    return docs.mapInArrow(map_partition, schema)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted word ranges, including their trailing whitespace, from each text."""
    results = texts.to_pylist()
    for row_idx, ranges in enumerate(spans.to_pylist()):
        if ranges:
            text, segments, cursor = results[row_idx], [], 0
            offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
                len(text)
            ]
            for start, end in ranges:
                segments.append(text[cursor : offsets[start]])
                cursor = max(cursor, offsets[end])
            results[row_idx] = "".join(segments) + text[cursor:]
    return pa.array(results, pa.string())
