"""Embedding-based search, which also matches semantically related words.

An embedding table is a tall matrix with one low-dimensional vector per term. Places and queries are
embedded as the TF-IDF-weighted sum of their term vectors and compared by cosine similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import word_terms
from reviewrank.operators.index import TermIndex
from reviewrank.operators.joins import lookup_join, repartition_if_small
from reviewrank.operators.matrices import SparseMatrix
from reviewrank.operators.ranking import get_top_matches
from reviewrank.operators.singular import compute_scaled_left_vectors
from reviewrank.operators.tiles import TileSearch
from reviewrank.operators.vectors import as_postings, place_vectors, text_vectors
from reviewrank.session import run_concurrently
from reviewrank.sources.scratch import stage, stage_and_count, stage_and_aggregate

# Matrices identify terms by a 64-bit hash. A rare collision merges two terms' vectors.
_TERM_ID = "xxhash64(term)"

# Maximum distance between two words that count as co-occurring.
_CONTEXT_WINDOW = 3


class EmbeddingSearch:
    """Ranks the places in a word index by embedding similarity, and can fit embeddings to them."""

    def __init__(self, index: TermIndex):
        self.index = index
        self.shape = (index.n_places, index.totals.n_terms)
        self.entries = stage(
            place_vectors(index).selectExpr(
                "offering_id", f"{_TERM_ID} AS term", "weight", "df"
            )
        )

    def latent_space(self, dim: int, seed: int = 42) -> DataFrame:
        """Compute the top ``dim`` right singular vectors of the place-by-term matrix.

        Dimensions beyond the matrix's rank are 0.
        """
        # Terms unique to one place affect the other places like a single term. Merging them
        # preserves the left singular vectors and eliminates most of the rows.
        merged_term = F.expr("if(df > 1, term, offering_id) AS term")
        merged_weight = F.expr("sqrt(sum(weight * weight)) AS weight")
        merged = stage(
            self.entries.groupBy("offering_id", merged_term).agg(merged_weight)
        )

        def build_transpose(entries: DataFrame) -> SparseMatrix:
            return SparseMatrix(
                entries.select("term", "offering_id", "weight"), *self.shape[::-1]
            )

        matrix, transpose, full_transpose = run_concurrently(
            merged.sparkSession,
            lambda: SparseMatrix(merged, *self.shape),
            lambda: build_transpose(merged),
            lambda: build_transpose(self.entries),
        )
        ids = self.index.places.selectExpr("offering_id AS id")
        return stage(
            full_transpose.times(
                compute_scaled_left_vectors(matrix, transpose, ids, dim, seed)
            )
        )

    def top_matches(
        self, queries: DataFrame, embeddings: DataFrame, dim: int, k: int = 1
    ) -> DataFrame:
        """Return each cleaned query's ``k`` nearest other places, in ``get_top_matches`` format."""
        n_places = self.index.n_places
        (weights, n_queries), postings = run_concurrently(
            embeddings.sparkSession,
            lambda: self._embed_queries(queries, embeddings, dim),
            lambda: self._embed_places(embeddings, dim),
        )
        search = TileSearch(
            weights, postings, n_queries * dim, n_places * dim, n_places
        )
        return get_top_matches(search.contenders(k), k)

    def _embed_queries(
        self, queries: DataFrame, embeddings: DataFrame, dim: int
    ) -> tuple[DataFrame, int]:
        index = self.index
        valid_queries, n_queries = stage_and_count(
            index.by_place(queries, index.places, "semi")
        )
        entries = text_vectors(index, valid_queries).selectExpr(
            "row_id", _TERM_ID, "weight"
        )
        vectors = SparseMatrix(entries, n_queries, index.totals.n_terms).times(
            embeddings
        )
        return (
            _to_unit_vector_entries(valid_queries.drop("text"), "row_id", vectors, dim),
            n_queries,
        )

    def _embed_places(self, embeddings: DataFrame, dim: int) -> DataFrame:
        vectors = SparseMatrix(self.entries.drop("df"), *self.shape).times(embeddings)
        places = self.index.places.select("offering_id")
        return as_postings(_to_unit_vector_entries(places, "offering_id", vectors, dim))


def train_word_embeddings(texts: DataFrame, dim: int, seed: int = 42) -> DataFrame:
    """Train an embedding for every word that co-occurs with another in staged, cleaned ``text``.

    Factorizes the word-context pointwise mutual information matrix, as skip-gram training does
    implicitly (Levy and Goldberg, 2014). Counts and vectors stay in DataFrames, so the vocabulary
    size is unbounded and the result does not depend on the number of tasks.
    """
    right_context = f"explode(slice(words, at + 2, {_CONTEXT_WINDOW})) AS other"
    pairs = stage(
        repartition_if_small(texts)
        .select(
            F.transform(word_terms("text"), lambda term: F.xxhash64(term)).alias(
                "words"
            )
        )
        .selectExpr("words", "posexplode_outer(words) AS (at, one)")
        .selectExpr("one", right_context)
        .selectExpr("stack(2, one, other, other, one) AS (word, context)")
        .groupBy("word", "context")
        .count()
    )
    words, totals = stage_and_aggregate(
        pairs.groupBy("word").agg(
            F.expr("sum(count) AS n"), F.expr("count(*) AS n_contexts")
        ),
        "count(*) AS n_words",
        "sum(n) AS n_pairs",
    )
    for key in ("word", "context"):
        marginals = words.toDF(key, f"n_{key}", "load")
        pairs = lookup_join(
            pairs, marginals.drop("load"), key, bound=marginals, load="load"
        )
    # Adding 1 keeps every entry positive, and the last factor down-weights rare pairs.
    association = (
        f"ln(1 + count / n_word * {totals.n_pairs or 0}D / n_context) * ln(1 + count)"
    )
    entries = pairs.selectExpr("word", "context", association)
    matrix = SparseMatrix(entries, totals.n_words, totals.n_words)
    ids = words.selectExpr("word AS id")
    if not totals.n_words:
        return ids.withColumn("vector", F.array(F.lit(0.0)))
    # The matrix is symmetric, so two more products weight each component by its singular value.
    return stage(
        matrix.times(
            compute_scaled_left_vectors(matrix, matrix, ids, dim, seed), first=matrix
        )
    )


def _to_unit_vector_entries(
    rows: DataFrame, key: str, vectors: DataFrame, dim: int
) -> DataFrame:
    """Explode each row's unit vector (zeros if missing) to ``term`` (dimension) and ``weight``."""
    return (
        rows.join(vectors.toDF(key, "vector").hint("merge"), key, "left")
        .withColumn("vector", F.expr(f"coalesce(vector, array_repeat(0D, {dim}))"))
        .withColumn(
            "length", F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr(*rows.columns, "length", "posexplode(vector) AS (term, x)")
        .selectExpr(
            *rows.columns, "term", "if(length > 1e-9, x / length, 0D) AS weight"
        )
    )
