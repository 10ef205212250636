"""Tests that bulk jobs' shuffle and write volumes do not scale with blocks, pairs or iterations."""

import time
from pathlib import Path

import numpy as np
import pytest

from reviewrank.functions.text import word_terms
from reviewrank.operators import tiles, topics
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.embeddings import EmbeddingSearch
from reviewrank.operators.matrices import SparseMatrix
from reviewrank.operators.ordering import with_average_ranks
from reviewrank.operators.ranking import get_top_matches
from reviewrank.operators.tfidf import TfIdf
from reviewrank.plans.bm25 import evaluate_all_reviews_bm25
from reviewrank.schemas import TABLE_SCHEMAS
from tests.corpora import random_texts
from tests.support import (
    as_rows,
    assert_same_rows,
    make_df,
    make_term_index,
    make_review,
    traffic,
    write_tables,
)

DOCUMENTS = dict(enumerate(random_texts(seed=7, n_texts=120, n_words=400, longest=400)))
QUERIES = [(place + 1000, place, text) for place, text in DOCUMENTS.items()]


@pytest.fixture(scope="module")
def index(spark):
    return make_term_index(spark, DOCUMENTS, word_terms)


@pytest.fixture(scope="module")
def queries(spark):
    return make_df(spark, QUERIES, TABLE_SCHEMAS["eval_queries"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, which the small test tables would otherwise trigger."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_tiling_bytes_bounded(search, k: int, set_limits) -> None:
    spark = search.weights.sparkSession
    with traffic(spark) as single_tile_metrics:
        expected = as_rows(get_top_matches(search.contenders(k), k))
    set_limits(tilePlaces=12, tileQueryTerms=search.n_entries // 9)
    with traffic(spark) as multi_tile_metrics:
        assert_same_rows(get_top_matches(search.contenders(k), k), expected)
    assert 0 < multi_tile_metrics["bytes"] < 2 * single_tile_metrics["bytes"]


def test_shortlists_do_not_explode_to_one_row_per_candidate_and_term(
    spark, index, queries, set_limits
):
    expected = as_rows(TfIdf(index).top_matches(queries, 10))
    set_limits(broadcastBytes=-1)
    with traffic(spark) as metrics:
        assert_same_rows(TfIdf(index).bulk_top_matches(queries, 10), expected)
    assert metrics["rows"] < 60 * index.totals.n_postings


def test_topic_model_iteration_does_not_shuffle_reviews(spark, monkeypatch):
    rows = [(n, n % 9 or None, text) for n, text in DOCUMENTS.items()]
    texts = make_df(spark, rows, "review_id bigint, offering_id bigint, text string")
    places = spark.range(9).toDF("offering_id")

    def count_rows_written(n_iterations: int) -> int:
        monkeypatch.setattr(
            topics, "_has_converged", lambda history, _: len(history) == n_iterations
        )
        with traffic(spark) as metrics:
            assert len(topics.fit_topic_mixtures(texts, places, 3).collect()) == 27
        return metrics["rows"]

    n_postings = sum(len(set(text.split())) for text in DOCUMENTS.values())
    assert 0 < count_rows_written(2) - count_rows_written(1) < n_postings / 2


def test_matrix_product_does_not_replicate_vectors_per_block(spark, set_limits):
    set_limits(matrixBlockRows=10)
    entries = spark.range(100 * 100).selectExpr("id div 100", "id % 100", "sin(id)")
    matrix = SparseMatrix(entries, 100, 100)
    dense = np.sin(np.arange(100 * 100)).reshape(100, 100)
    vectors = spark.range(100).selectExpr("id", "array(double(id), 1D) AS vector")
    expected = dense @ np.column_stack([np.arange(100), np.ones(100)])
    with traffic(spark) as metrics:
        assert np.allclose(
            [row[1] for row in sorted(as_rows(matrix.times(vectors)))], expected
        )
    assert metrics["rows"] < 3 * 100
    chained_product = matrix.times(vectors, first=matrix)
    assert np.allclose(
        [row[1] for row in sorted(as_rows(chained_product))], dense @ expected
    )


def test_average_ranks_shuffle_rows_once(spark, set_limits):
    set_limits(rowsPerSalt=100)
    df = spark.range(9000).selectExpr(
        "id", "id % 2 AS side", "if(id % 5 = 0, 0, id div 3) AS x"
    )
    expected = df.toPandas()
    expected["rank"] = expected.groupby("side")["x"].rank()
    with traffic(spark) as metrics:
        ranked = with_average_ranks(df, ["side"], "x", "rank").select(*expected.columns)
        assert_same_rows(ranked, list(expected.itertuples(index=False)))
    assert metrics["rows"] < 1.5 * len(expected)


def test_top_k_candidates_are_emitted_per_lane_not_per_shard(
    index, queries, set_limits
):
    set_limits(tilePlaces=12, tileQueryTerms=2000)
    assert Bm25(index).tile_search(queries, 10).contenders(10).count() == 10 * len(
        QUERIES
    )


def test_bm25_search_does_not_write_tiles(index, queries, set_limits):
    assert_tiling_bytes_bounded(Bm25(index).tile_search(queries), 1, set_limits)


def assert_link_rows_bounded(job, spark, base_dir, set_limits) -> None:
    # Map digits to letters so that text cleaning keeps the synthetic words.
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    reviews = [
        make_review(n, n, text.translate(digits_to_letters))
        for n, text in DOCUMENTS.items()
    ]
    data_dir = write_tables(base_dir, reviews=reviews)
    with traffic(spark) as single_tile_metrics:
        expected = as_rows(job(spark, data_dir))
    set_limits(tilePlaces=12, tileQueryTerms=1000)
    with traffic(spark) as multi_tile_metrics:
        assert_same_rows(job(spark, data_dir), expected, 1e-6)
    assert 0 < multi_tile_metrics["rows"] < 1.2 * single_tile_metrics["rows"]


def test_latent_space_shuffle_volume_is_bounded_with_many_blocks(spark, set_limits):
    search = EmbeddingSearch(
        make_term_index(spark, {n: DOCUMENTS[n % 3] for n in range(160)}, word_terms)
    )
    with traffic(spark) as single_block_metrics:
        search.latent_space(2)
    set_limits(matrixBlockRows=20)
    with traffic(spark) as multi_block_metrics:
        search.latent_space(2)
    assert (
        0
        < multi_block_metrics["rows"]
        < single_block_metrics["rows"] + 4 * search.shape[1]
    )


def test_blocks_and_shards_are_not_shuffled_as_one_row_per_entry(
    spark, index, queries, set_limits
):
    search = Bm25(index).tile_search(queries)
    set_limits(tilePlaces=40, tileQueryTerms=search.n_entries // 3)
    with traffic(spark) as metrics:
        actual = as_rows(get_top_matches(search.contenders(1)))
    assert_same_rows(actual, Bm25(index).top_matches(queries))
    assert metrics["rows"] < search.n_entries / 10


def test_out_of_vocabulary_query_terms_are_not_shuffled(
    spark, index, queries, set_limits, no_broadcasts
):
    oov_text = " ".join(f"Unknown{n}" for n in range(500))
    oov_queries = queries.selectExpr(
        "row_id", "offering_id", f"text || ' {oov_text}' AS text"
    )
    expected = as_rows(Bm25(index).query_weights(queries))
    set_limits(broadcastBytes=2000)
    with traffic(spark) as baseline_metrics:
        assert_same_rows(Bm25(index).query_weights(queries), expected)
    with traffic(spark) as oov_metrics:
        assert_same_rows(Bm25(index).query_weights(oov_queries), expected)
    assert oov_metrics["rows"] - baseline_metrics["rows"] < 500 * len(QUERIES) / 20


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_evaluate_all_reviews_cleans_up_intermediate_shuffle_files(
    spark, worked_example
):
    existing_files = list_shuffle_files(spark)
    evaluate_all_reviews_bm25(spark, worked_example)
    # Shuffle files are deleted asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
