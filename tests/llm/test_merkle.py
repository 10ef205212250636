"""Tests that manifests and proofs match a reference Merkle tree and multiproofs are minimal."""

import pytest

from reviewrank.llm.merkle import audit_texts, build_manifest
from tests.llm import plain
from tests.llm.texts import with_conflicting_columns
from tests.support import LARGE_DATA_LIMITS, as_rows, assert_same_rows, make_df

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
PROOF_COLUMNS = ("doc_id", "source", "leaf", "subroot", "proof", "root")

# The last two source names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "hot": 82,
    "b": 3,
    "B": 9,
    "é": 10,
    "～": 2,
    "\U0001f600": 28,
}


def make_corpus(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 1009 - 500, source, "en", i, f"line\n{i}")
        for i, source in enumerate(sources)
    ]


EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "b", "-", 0, ""),
    (2**62, "b", "fr", -1, "été 🙂" * 200_000),
    *[(7000, "hot", "en", 1, "same")] * 30,
    (7000, "hot", "en", 1, "same id, other text"),
]


def expected_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    return [
        (*row[:2], *proof_fields)
        for row, *proof_fields in plain.merkle_proofs(rows, arity)
    ]


@pytest.mark.parametrize(
    ("arity", "batch", "limits"), [(3, 4096, {}), (2, 7, LARGE_DATA_LIMITS)]
)
def test_proofs_match_reference_tree(spark, set_limits, arity, batch, limits):
    set_limits(**limits)
    rows = make_corpus(SOURCE_SIZES) + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 leaf", "2 position"
    )
    manifest = build_manifest(docs_df.repartition(5), arity=arity, batch_leaves=batch)
    assert_same_rows(
        manifest.proofs().select(*PROOF_COLUMNS), expected_proofs(rows, arity)
    )


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 4}, {"a": 1, "b": 1}])
def test_handles_empty_and_small_trees(spark, sizes):
    manifest = build_manifest(make_df(spark, make_corpus(sizes), SCHEMA))
    assert_same_rows(
        manifest.proofs().select(*PROOF_COLUMNS), expected_proofs(make_corpus(sizes))
    )
    assert (manifest.root is None) == (not sizes)


def test_multiproof_omits_derivable_nodes(spark):
    rows = [(i, "a", "en", 1, "x") for i in range(27)]
    manifest = build_manifest(make_df(spark, rows, SCHEMA))
    assert manifest.multiproofs().count() == 0

    selected_df = manifest.leaves.filter("doc_id IN (0, 1, 2, 4, 26)")
    leaves = [(0, i) for i in (3, 5, 24, 25)]
    internal_nodes = [(1, 2), (1, 6), (1, 7), (2, 1)]
    assert_same_rows(
        manifest.multiproofs(selected_df).select("level", "index"),
        leaves + internal_nodes,
    )
    expected = [
        proof for proof in expected_proofs(rows) if proof[0] in (0, 1, 2, 4, 26)
    ]
    assert_same_rows(manifest.proofs(selected_df).select(*PROOF_COLUMNS), expected)


def test_only_intact_copies_verify_against_root(spark):
    # The corrupted copies are synthetic test data.
    texts = [
        ("a\nb", "a\nb"),
        ("a\nb", "ab"),
        (None, None),
        (None, ""),
        ("", None),
        ("-", None),
    ]
    rows = [(i, f"s{i % 2}", "en", 3, *pair) for i, pair in enumerate(texts)]
    audit_df = audit_texts(
        make_df(spark, rows, f"{SCHEMA}, copy string"), "copy", batch_leaves=3
    )
    computed_roots = {
        row[0]: plain.compute_root_from_proof(
            plain.hash_leaf((*row[:4], texts[row[0]][1])), proof
        )
        for row, _, _, proof, _ in plain.merkle_proofs([row[:5] for row in rows])
    }
    expected = [
        (i, computed_roots[i], original == copy)
        for i, (original, copy) in enumerate(texts)
    ]
    assert (
        sorted(as_rows(audit_df.select("doc_id", "folded_root", "verified")))
        == expected
    )
