"""Test that stored index searches match a per-query refit and prune unneeded partitions."""

from pathlib import Path

import pytest

from reviewrank.operators.stored_index import StoredIndex
from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.sources.store import Store
from tests import naive
from tests.corpora import random_texts
from tests.support import as_rows, assert_same_rows, make_df, make_term_index
from tests.test_rankers import MODELS

DOCUMENTS = dict(enumerate(random_texts(seed=4, n_texts=150, n_words=900, longest=40)))
QUERIES = [
    (0, 3, "w0 w7 w7 w31"),
    (1, 40, "w2 w55 unknown"),
    (2, 3, None),
    (3, 404, "w0"),
]


def find_matching_partitions(
    table_dir: Path, spark, column: str, values: set
) -> set[int]:
    rows = as_rows(spark.read.parquet(str(table_dir)).select(column, "part").distinct())
    return {partition_id for value, partition_id in rows if value in values}


def corrupt_other_partitions(table_dir: Path, keep_ids: set[int]) -> float:
    """Corrupt partitions not in ``keep_ids`` so reading them fails. Return the fraction corrupted."""
    partition_dirs = [path for path in table_dir.iterdir() if path.is_dir()]
    other_dirs = [
        path
        for path in partition_dirs
        if int(path.name.removeprefix("part=")) not in keep_ids
    ]
    for file in (file for path in other_dirs for file in path.glob("*.parquet")):
        file.write_bytes(bytes(file.stat().st_size))
    return len(other_dirs) / len(partition_dirs)


@pytest.mark.parametrize("model", MODELS)
def test_search_prunes_unneeded_partitions(spark, tmp_path, set_limits, model):
    set_limits(partPostings=40, broadcastBytes=8000)
    ranker_cls, tokenizer, score_fn = MODELS[model]
    store = Store(spark, str(tmp_path))
    ranker_cls(make_term_index(spark, DOCUMENTS, tokenizer)).write_index(store)
    index = StoredIndex.open(store)
    index_dir = Path(store.newest())

    query_terms = {term for *_, text in QUERIES for term in (text or "").split()}
    unknown_term_partition = spark.sql(
        f"SELECT pmod(xxhash64('unknown'), {index.totals.n_parts})"
    ).first()
    keep_ids = find_matching_partitions(
        index_dir / "terms", spark, "term", query_terms
    ) | {*unknown_term_partition}
    assert (
        min(
            corrupt_other_partitions(index_dir / name, keep_ids)
            for name in ("postings", "terms")
        )
        > 0.75
    )
    if model == "tfidf":
        place_ids = {
            row[2] for row in naive.top_matches(score_fn, DOCUMENTS, QUERIES, 5)
        } | {3, 40}
        unknown_place_partition = spark.sql(
            f"SELECT pmod(xxhash64(404L), {index.totals.n_parts})"
        ).first()
        keep_ids = find_matching_partitions(
            index_dir / "place_postings", spark, "offering_id", place_ids
        ) | {*unknown_place_partition}
        assert corrupt_other_partitions(index_dir / "place_postings", keep_ids) > 0.4

    matches_df = ranker_cls(index).top_matches(
        make_df(spark, QUERIES, TABLE_SCHEMAS["eval_queries"]), 2
    )
    assert_same_rows(matches_df, naive.top_matches(score_fn, DOCUMENTS, QUERIES, 2))


@pytest.mark.parametrize("model", MODELS)
def test_index_is_searchable_without_model_specific_tables(
    spark, tmp_path, set_limits, model
):
    set_limits(partPostings=100, broadcastBytes=8000)
    ranker_cls, tokenizer, score_fn = MODELS[model]
    store = Store(spark, str(tmp_path))
    StoredIndex.write(make_term_index(spark, DOCUMENTS, tokenizer), store)
    queries_df = make_df(spark, QUERIES, TABLE_SCHEMAS["eval_queries"])
    matches_df = ranker_cls(StoredIndex.open(store)).top_matches(queries_df, 2)
    assert_same_rows(matches_df, naive.top_matches(score_fn, DOCUMENTS, QUERIES, 2))
