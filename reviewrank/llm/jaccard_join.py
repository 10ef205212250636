"""N-gram Jaccard self-join with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts, so any number of exact duplicates costs the same as one.
2. Find candidates with MinHash LSH: texts whose signatures match on a band. Each text is assigned
   to the *family* of the lowest-ranking text it shares a bucket with. Candidate pairs then fall in
   the same or neighbouring families and are compared once, however many bands they share. For
   oversized buckets, such as those caused by a template, a prefix filter first removes texts whose
   rarest shingles are all unique.
3. Split families into blocks of bounded size. Each *tile* (a pair of blocks) is one unit of work:
   it compares signatures incrementally, prunes pairs whose posterior probability of reaching the
   threshold falls below the tolerance, and verifies the rest on their shingle sets.
4. Emit one row per text and tile, with its link counts and one edge that preserves connectivity.

Text pairs are never materialized as rows. Counting the links of n distinct near-duplicates exactly
still takes n * n / 2 comparisons inside the tiles, which are distributed across the cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.components import connected_components
from reviewrank.llm.corpus import document_key, join_groups, join_document_results
from reviewrank.llm.minhash import JaccardConfig, prune_pairs
from reviewrank.llm.prefix_filter import apply_prefix_filter
from reviewrank.llm.words import map_texts
from reviewrank.operators.joins import repartition_if_small
from reviewrank.session import get_shuffle_partitions
from reviewrank.sources.scratch import release_staged, stage, stage_and_aggregate

BLOCK_BYTES = 3 << 20

# Minimum size counted per text when sizing blocks, which also bounds the number of pairs per tile.
_MIN_TEXT_BYTES = 2 << 10


def cluster_near_duplicates(
    docs: DataFrame,
    test: JaccardConfig = JaccardConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links, n_copies, n_similar_texts)`` for each ``doc_id``.

    Two documents are linked if their texts are identical or the Jaccard similarity of their
    lower-cased word shingles reaches the threshold. ``class_id`` is the lowest id in a document's
    connected component. ``n_links`` counts the other documents linked to it, ``n_copies`` the exact
    duplicates among them, and ``n_similar_texts`` the distinct texts among the rest.

    A text shorter than a shingle is treated as a single shingle. A text without words is linked
    only to exact duplicates, and null is treated as empty text. Rows that share an id count as one
    document, using the text with the lowest digest. Rows with a null id are excluded. Other columns
    are ignored. Texts are never truncated, and an empty input returns no rows.
    """
    signatures, _ = _compute_document_signatures(docs, test)
    return _assign_clusters(docs, signatures, test, block_bytes).drop("doc")


def drop_near_duplicates(
    docs: DataFrame,
    test: JaccardConfig = JaccardConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each cluster found by ``cluster_near_duplicates``.

    Rows with a null id are always kept.
    """
    signatures, has_duplicate_ids = _compute_document_signatures(docs, test)
    clusters = _assign_clusters(docs, signatures, test, block_bytes)
    if not has_duplicate_ids:
        duplicates = clusters.filter("doc_id != class_id").select("doc")
        return join_document_results(docs, duplicates, "anti").select("row.*")
    canonical = join_document_results(
        docs, clusters.filter("doc_id = class_id").select("doc"), "semi"
    )
    return (
        canonical.dropDuplicates(["doc"])
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_document_signatures(
    docs: DataFrame, test: JaccardConfig
) -> tuple[DataFrame, bool]:
    """Return one row per id with its digest and signature, and whether any id is duplicated."""
    texts = repartition_if_small(
        docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), "doc_id"
    )
    text = F.coalesce("text", F.lit(""))
    summary = F.struct(
        F.unhex(F.md5(text)).alias("digest"),
        document_key(),
        F.greatest(F.octet_length(text), F.lit(_MIN_TEXT_BYTES)).alias("n_bytes"),
        map_texts(test.signatures, text, "binary").alias("signature"),
    )
    by_id = (
        texts.select("doc_id", summary.alias("summary"))
        .groupBy("doc_id")
        .agg(F.expr("min(summary) AS summary"), F.expr("count(*) - 1 AS n_repeats"))
    )
    signatures, stats = stage_and_aggregate(
        by_id.select("doc_id", "n_repeats", "summary.*"), "sum(n_repeats) AS n_repeats"
    )
    return signatures, bool(stats.n_repeats)


def _assign_clusters(
    docs: DataFrame, signatures: DataFrame, test: JaccardConfig, block_bytes: int
) -> DataFrame:
    canonical_doc = F.expr(
        "min(struct(doc_id AS text_id, doc, n_bytes, signature)) AS first"
    )
    by_text = signatures.groupBy("digest").agg(
        canonical_doc, F.expr("count(*) AS n_docs")
    )
    texts = stage(by_text.select("digest", "n_docs", "first.*"))
    candidates = _find_lsh_candidates(texts, test)
    skewed_candidates = candidates.filter(f"crowd > {block_bytes // _MIN_TEXT_BYTES}")
    if not skewed_candidates.isEmpty():
        prefix_matches = apply_prefix_filter(
            _join_candidate_texts(docs, candidates),
            _join_candidate_texts(docs, skewed_candidates),
            test,
        )
        candidates = stage(
            candidates.join(prefix_matches, "text_id", "semi"), replaces=candidates
        )
    tile_results = stage(_compare_tiles(_tiles(docs, candidates, block_bytes), test))
    release_staged(candidates)

    edges = (
        tile_results.filter("text_id > root")
        .selectExpr("text_id AS high", "root AS low")
        .distinct()
    )
    roots = connected_components(edges).withColumnRenamed("node", "text_id")
    link_counts = tile_results.groupBy("text_id").agg(
        F.expr("sum(n_links) AS n_links"), F.expr("sum(n_texts) AS n_texts")
    )
    assignments = stage(
        texts.selectExpr("digest", "text_id", "n_docs AS n_rows")
        .join(roots, "text_id", "left")
        .join(link_counts, "text_id", "left")
    )
    release_staged(texts, tile_results)
    return join_groups(signatures, assignments, "digest", "doc_id").selectExpr(
        "doc_id",
        "coalesce(root, text_id) AS class_id",
        "n_rows - 1 + coalesce(n_links, 0) AS n_links",
        "n_rows - 1 AS n_copies",
        "coalesce(n_texts, 0) AS n_similar_texts",
        "doc",
    )


def _find_lsh_candidates(texts: DataFrame, test: JaccardConfig) -> DataFrame:
    """Return the texts that share an LSH bucket with another text.

    ``leaders`` holds the lowest rank in each shared bucket, and ``crowd`` the largest bucket size.
    """
    band_bytes = 2 * test.band_values
    band_expr = f"substr(signature, 1 + band * {band_bytes}, {band_bytes})"
    banded = (
        texts.filter("signature IS NOT NULL")
        .withColumn("band", F.explode(F.lit(list(range(test.n_bands)))))
        .selectExpr("text_id", f"xxhash64(band, {band_expr}) AS key")
    )
    # Rank by hash to keep the number of families per leader small, however the ids were assigned.
    buckets = banded.groupBy("key").agg(
        F.expr("min(xxhash64(text_id)) AS leader"), F.expr("count(*) AS n_rows")
    )
    shared_buckets = stage(buckets.filter("n_rows > 1"))
    leaders = (
        join_groups(banded, shared_buckets, "key", "text_id")
        .groupBy("text_id")
        .agg(
            F.expr("collect_set(leader) AS leaders"),
            F.expr("min(leader) AS family"),
            F.expr("max(n_rows) AS crowd"),
        )
    )
    candidates = stage(texts.drop("digest").join(leaders, "text_id"))
    release_staged(shared_buckets)
    return candidates


def _join_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(doc, text_id, text)`` for the candidates, preserving duplicate input rows."""
    candidate_docs = join_document_results(
        docs.select("doc_id", "text"), candidates.select("doc"), "semi"
    )
    return candidate_docs.selectExpr("doc", "doc.doc_id AS text_id", "row.text")


def _plan_tile_routes(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``hosts`` each family is routed to: itself and its lower-ranking neighbours.

    A host has ``n_own`` blocks for its own texts and ``n_guest`` blocks shared by other families.
    """
    family_sizes = candidates.groupBy("family").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(n_bytes) AS n_bytes")
    )
    leader_families = candidates.selectExpr(
        "explode(leaders) AS leader", "family"
    ).distinct()
    routes = (
        leader_families.join(
            leader_families.withColumnRenamed("family", "host"), "leader"
        )
        .filter("host <= family")
        .select("host", "family")
        .distinct()
        .join(family_sizes, "family")
    )

    def count_blocks(condition: str) -> Column:
        total_bytes = f"sum(if({condition}, n_bytes, 0)) OVER (PARTITION BY host)"
        return F.ceil(F.expr(total_bytes) / block_bytes)

    block_counts = {
        "n_own": count_blocks("host = family"),
        "n_guest": count_blocks("host < family"),
    }
    hosts = F.expr("collect_list(struct(host, n_own, n_guest)) AS hosts")
    return stage(
        routes.withColumns(block_counts).groupBy("family", "n_rows").agg(hosts)
    )


def _tiles(docs: DataFrame, candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each candidate and its text to every tile ``(host, low, high)`` using its block."""
    texts = (
        _join_candidate_texts(docs, candidates).drop("text_id").dropDuplicates(["doc"])
    )
    texts = texts.join(candidates, "doc")
    routed = join_groups(
        texts, _plan_tile_routes(candidates, block_bytes), "family", "text_id"
    )
    block = (
        "if(host = family, pmod(hash(doc), n_own), n_own + pmod(hash(doc), n_guest))"
    )
    paired_blocks = "sequence(0, n_own + if(host = family, n_guest, 0) - 1)"
    payload_cols = ("text_id", "n_docs", "signature", "text")
    return (
        routed.selectExpr(*payload_cols, "doc", "family", "inline(hosts)")
        .selectExpr(
            *payload_cols,
            "host",
            f"{block} AS block",
            f"explode({paired_blocks}) AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _compare_tiles(tiles: DataFrame, test: JaccardConfig) -> DataFrame:
    """Return ``(text_id, root, n_links, n_texts)`` for each linked text in each tile."""
    find_pairs = partial(_find_similar_pairs, test=test, checkpoints=test.checkpoints())

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, low, high = key
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in (low, high)
        )
        return _aggregate_tile_edges(
            left, right, *find_pairs(left, right, same_block=low == high)
        )

    tile_keys = ("host", "low", "high")
    # Tile cost depends on pair count, so repartition explicitly to prevent size-based coalescing.
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_keys
    )
    schema = "text_id bigint, root bigint, n_links bigint, n_texts bigint"
    return partitioned.groupBy(*tile_keys).applyInArrow(compare_tile, schema)


def _find_similar_pairs(
    left: pa.Table,
    right: pa.Table,
    same_block: bool,
    test: JaccardConfig,
    checkpoints: dict,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the pairs that pass pruning and verification."""
    left_signatures, right_signatures = (
        np.frombuffer(b"".join(side["signature"].to_pylist()), "<u2").reshape(
            -1, test.n_values
        )
        for side in (left, right)
    )
    pairs = np.ones((len(left), len(right)), bool)
    pair_mask = prune_pairs(
        np.triu(pairs, 1) if same_block else pairs,
        left_signatures,
        right_signatures,
        checkpoints,
    )
    left_idx = np.flatnonzero(pair_mask.any(1))
    right_idx = np.flatnonzero(pair_mask.any(0))
    if len(left_idx):
        similarities = test.similarities(
            left["text"].take(left_idx).combine_chunks(),
            right["text"].take(right_idx).combine_chunks(),
        )
        pair_mask[np.ix_(left_idx, right_idx)] &= similarities >= test.threshold
    return np.nonzero(pair_mask)


def _aggregate_tile_edges(
    left: pa.Table, right: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.Table:
    """Aggregate a tile's edges into link counts per text and the lowest id in its component."""
    combined = pa.concat_tables([left, right])
    ids, first_idx, row_to_node = np.unique(
        combined["text_id"].to_numpy(), return_index=True, return_inverse=True
    )
    n_docs = combined["n_docs"].to_numpy()[first_idx]
    src = row_to_node[left_idx]
    dst = row_to_node[len(left) + right_idx]
    n = len(ids)
    n_texts = np.bincount(src, minlength=n) + np.bincount(dst, minlength=n)
    n_links = np.bincount(src, n_docs[dst], n) + np.bincount(dst, n_docs[src], n)
    root = np.arange(n)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    columns = {
        "text_id": ids,
        "root": ids[root],
        "n_links": n_links,
        "n_texts": n_texts,
    }
    return pa.table(
        {name: values[n_texts > 0].astype(np.int64) for name, values in columns.items()}
    )
