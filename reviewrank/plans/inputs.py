"""Shared job inputs: the source tables and the indexes derived from them."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.text import Tokenizer, whitespace_terms, word_terms, words
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.cleaning import Cleaner, remove_stop_words
from reviewrank.operators.index import TermIndex, count_terms
from reviewrank.operators.joins import repartition_if_small
from reviewrank.operators.profiles import compute_aspect_means
from reviewrank.operators.results import ResultsTable
from reviewrank.operators.reviews import filter_exact_aspects, get_reviews_with_place
from reviewrank.operators.stored_index import StoredIndex
from reviewrank.operators.tfidf import TfIdf
from reviewrank.sources import files
from reviewrank.sources.scratch import resolve_output_dir
from reviewrank.sources.store import Store
from reviewrank.sources.tables import read_table, table_path

_WORD_LIST_TABLES = ("stop_words", "noun_lexicon", "noun_exceptions")

# Indexes stored with a different layout version are rebuilt.
_LAYOUT_VERSION = 2


@dataclass(frozen=True)
class Inputs:
    """Accessor for a directory of input tables. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def queries(self) -> DataFrame:
        """Return the reviews used as queries for finding similar places."""
        return self.table("eval_queries")

    def open_results(self, output_dir: str | None) -> ResultsTable:
        """Open the results table under ``output_dir``, seeded from ``prior_results`` if present."""
        root = f"{resolve_output_dir(self.spark, output_dir)}/results"
        has_prior = files.exists(self.spark, table_path(self.data_dir, "prior_results"))
        return ResultsTable(
            self.spark, root, self.table("prior_results") if has_prior else None
        )

    def reviews(self) -> DataFrame:
        """Return all reviews, repartitioned if needed to parallelize text processing."""
        return repartition_if_small(self.table("reviews"), "review_id")

    def placed_texts(self) -> DataFrame:
        """Return ``(review_id, offering_id, text)`` for valid reviews with a non-null place ID."""
        reviews_with_place = filter_exact_aspects(self.reviews()).filter(
            "offering_id IS NOT NULL"
        )
        return reviews_with_place.select("review_id", "offering_id", "text")

    def vocabulary(self) -> DataFrame:
        """Return ``(word, n_uses)`` counts across all reviews, including stop words."""
        tokens = self.reviews().select(F.explode(words("text")).alias("word"))
        return tokens.groupBy("word").agg(F.count("*").alias("n_uses"))

    def content_words(self, stop_words: DataFrame) -> DataFrame:
        """Return ``(review_id, words, content_words)`` for all reviews."""
        tokenized_reviews = self.reviews().select(
            "review_id", words("text").alias("words")
        )
        return remove_stop_words(tokenized_reviews, stop_words, "review_id")

    def means(self) -> DataFrame:
        """Compute each place's review count and mean ratings without reading the text column."""
        return compute_aspect_means(get_reviews_with_place(self.table("reviews")))

    def cleaner(self) -> Cleaner:
        """Build a text cleaner from the three word list tables."""
        return Cleaner.from_word_lists(*map(self.table, _WORD_LIST_TABLES))

    def bm25_index(self) -> TermIndex:
        """Return the index of the cleaned profiles, using the BM25 tokenizer.

        Reuses an up-to-date index from the data directory if one exists; otherwise builds it.
        """
        return self._stored_index("bm25_index") or self._build_index(whitespace_terms)

    def tfidf_index(self) -> TermIndex:
        """Load the TF-IDF index if stored, else derive it from a stored BM25 index or build it."""
        if stored_index := self._stored_index("tfidf_index"):
            return stored_index
        stored_index = self._stored_index("bm25_index")
        return (
            stored_index.split_by(word_terms)
            if stored_index
            else self._build_index(word_terms)
        )

    def store_bm25_index(self, base_dir: str) -> StoredIndex:
        """Open the current tables' BM25 index under ``base_dir``, writing it first if missing."""
        store = self.derived_store(base_dir, "bm25_index")
        if not store.exists():
            Bm25(self.bm25_index()).write_index(store)
        return StoredIndex.open(store)

    def store_tfidf_index(self, base_dir: str) -> StoredIndex:
        """Open the current tables' TF-IDF index under ``base_dir``, writing it first if missing."""
        store = self.derived_store(base_dir, "tfidf_index")
        if not store.exists():
            TfIdf(self.tfidf_index()).write_index(store)
        return StoredIndex.open(store)

    def derived_store(self, base_dir: str, name: str) -> Store:
        """Return a store keyed by the input tables' fingerprint, so a stale index is never used."""
        paths = (
            table_path(self.data_dir, table)
            for table in ("reviews", *_WORD_LIST_TABLES)
        )
        fingerprint = repr(
            [
                _LAYOUT_VERSION,
                *(files.get_path_fingerprint(self.spark, path) for path in paths),
            ]
        )
        return Store(
            self.spark,
            f"{base_dir}/{name}/{sha256(fingerprint.encode()).hexdigest()[:16]}",
        )

    def stored_with_tables(self, name: str) -> Store | None:
        """Return the ``derived_store`` in the data directory, or None if missing or incomplete."""
        if not files.exists(self.spark, f"{self.data_dir}/{name}"):
            return None
        store = self.derived_store(self.data_dir, name)
        return store if store.exists() else None

    def _stored_index(self, name: str) -> StoredIndex | None:
        store = self.stored_with_tables(name)
        return store and StoredIndex.open(store)

    def _build_index(self, tokenizer: Tokenizer) -> TermIndex:
        lemmas = self.cleaner().lemmas(self.placed_texts())
        return TermIndex.build(count_terms(lemmas, tokenizer), self.means())
