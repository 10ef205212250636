"""Test learned models against exact linear algebra, synthetic patterns and held-out data."""

import random
from itertools import product

import numpy as np
import pytest
from reviewrank.operators.matrices import SparseMatrix, compute_gram_matrix
from reviewrank.plans.bm25_sql import BM25_RECOMMENDATIONS
from tests.support import (
    as_rows,
    make_df,
    make_review,
    stars,
    write_tables,
)

THEMES = [
    "beach sand wave surf shore tide".split(),
    "ski slope snow lift chalet piste".split(),
    "airport flight runway gate shuttle pilot".split(),
]


@pytest.fixture(scope="module")
def themed(tmp_path_factory) -> str:
    """Write synthetic reviews whose topic vocabulary is determined by place ID modulo 3."""
    rng = random.Random(1)
    reviews = [
        make_review(i, i % 30, " ".join(rng.choices(THEMES[i % 3], k=20)))
        for i in range(900)
    ]
    queries = [(i, i, THEMES[i % 3][i // 3].upper()) for i in range(18)]
    return write_tables(
        tmp_path_factory.mktemp("themed"), reviews=reviews, eval_queries=queries
    )


@pytest.fixture(scope="module")
def long_tailed(tmp_path_factory) -> str:
    """Write synthetic reviews where only the rarest 600 of 6,000 words predict place type and rating."""
    rng = random.Random(2)
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrtvwxz", repeat=3)]
    common_words = words[:5400] * 16
    predictive_words = (words[5400:5700], words[5700:6000])
    rng.shuffle(common_words)
    noise_reviews = [
        make_review(-i - 1, 100 + i % 9, " ".join(common_words[i::2400]))
        for i in range(2400)
    ]
    texts = [" ".join(rng.choices(predictive_words[i % 2], k=8)) for i in range(620)]
    reviews = [
        make_review(i, i % 22, texts[i], stars(1 + 4 * (i % 2))) for i in range(600)
    ]
    queries = [(i, i, texts[600 + i]) for i in range(20)]
    data_dir = tmp_path_factory.mktemp("long_tailed")
    return write_tables(data_dir, reviews=noise_reviews + reviews, eval_queries=queries)


def error_relative_to_baseline(predictions_df, label_col: str) -> float:
    """Return the ratio of the model's held-out error to that of predicting the training mean."""
    rows = predictions_df.toPandas()
    assert rows["predicted"].between(1, 5).all()
    test_rows = rows[rows["held_out"]].dropna()
    train_mean = rows[~rows["held_out"]][label_col].mean()
    error = np.linalg.norm(test_rows[label_col] - test_rows["predicted"])
    return error / np.linalg.norm(test_rows[label_col] - train_mean)


def test_matrix_products_with_salted_blocks(spark, set_limits):
    set_limits(matrixBlockRows=16, rowsPerSalt=25)
    rng = np.random.default_rng(1)
    sparse = rng.random((40, 60)) * (rng.random((40, 60)) < 0.3)
    dense = rng.normal(size=(60, 3))
    sparse[0] = 1
    entries = [(int(i), int(j), sparse[i, j]) for i, j in zip(*sparse.nonzero())]
    matrix = SparseMatrix(
        make_df(spark, entries, "i bigint, j bigint, x double"), 40, 60
    )
    schema = "id bigint, a double, b double, c double"
    dense_df = make_df(spark, [(j, *vector) for j, vector in enumerate(dense)], schema)

    product_df = matrix.times(dense_df.selectExpr("id", "array(a, b, c) AS vector"))
    assert np.allclose(
        [vector for _, vector in sorted(as_rows(product_df))], sparse @ dense
    )
    assert np.allclose(
        compute_gram_matrix(product_df, 3), (sparse @ dense).T @ (sparse @ dense)
    )
