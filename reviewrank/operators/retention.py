"""A stored search index that supports deleting reviews without a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import whitespace_terms
from reviewrank.operators.cleaning import Cleaner
from reviewrank.operators.index import TermIndex, count_terms
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.profiles import compute_aspect_means
from reviewrank.operators.stored_index import StoredIndex
from reviewrank.schemas import ASPECTS
from reviewrank.sources.scratch import stage_and_count
from reviewrank.sources.store import Store


@dataclass(frozen=True)
class RetainedIndex:
    """A ``StoredIndex`` plus a ``ledger`` table of each review's ratings and deletion status.

    The ledger makes deletes idempotent. It also allows the remaining means to be recomputed
    exactly, whereas subtracting from sums would lose precision if a deleted rating is very large.
    """

    store: Store
    cleaner: Cleaner

    def ensure(self, reviews: DataFrame) -> None:
        """Build the index from valid ``reviews`` unless a complete index already exists."""
        if not self.store.exists():
            ledger = reviews.selectExpr(
                "review_id", "offering_id", *ASPECTS, "false AS withdrawn"
            )
            index = TermIndex.build(
                self._postings(reviews), compute_aspect_means(reviews)
            )
            StoredIndex.write(index, self.store, ledger=ledger)

    def withdraw(self, reviews: DataFrame) -> None:
        """Delete any of ``reviews`` that are still indexed. Only their text is cleaned."""
        ledger = self.store.read("ledger")
        indexed = reviews.join(ledger.filter("NOT withdrawn"), "review_id", "semi")
        to_delete, n_to_delete = stage_and_count(
            indexed.select("review_id", "offering_id", "text")
        )
        if not n_to_delete:
            return
        tombstones = to_delete.selectExpr("review_id", "true AS leaves")
        flagged = lookup_join(ledger, tombstones, "review_id", "left", bound=to_delete)
        ledger = flagged.withColumn(
            "withdrawn", F.coalesce("leaves", "withdrawn")
        ).drop("leaves")
        places = compute_aspect_means(ledger.filter("NOT withdrawn"))
        index = StoredIndex.open(self.store).without(self._postings(to_delete), places)
        StoredIndex.write(index, self.store, ledger=ledger)

    def by_place(self) -> DataFrame:
        """Return the deleted review count and current statistics for every place ever indexed."""
        index = StoredIndex.open(self.store)
        n_expired = F.expr("count_if(withdrawn) AS n_expired")
        term_counts = (
            F.expr("count(*) AS n_terms"),
            F.expr("count_if(df = 1) AS n_own_terms"),
        )
        vocabulary_sizes = (
            index.with_df(index.postings).groupBy("offering_id").agg(*term_counts)
        )
        places = self.store.read("ledger").groupBy("offering_id").agg(n_expired)
        for table in (index.places, index.lengths, vocabulary_sizes):
            places = places.join(table, "offering_id", "left")
        count_cols = ["n_reviews", "dl", "n_terms", "n_own_terms"]
        return places.fillna(0, count_cols).select(
            "offering_id", "n_expired", *count_cols, *ASPECTS
        )

    def _postings(self, reviews: DataFrame) -> DataFrame:
        return count_terms(self.cleaner.lemmas(reviews), whitespace_terms)
