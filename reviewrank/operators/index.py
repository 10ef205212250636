"""The inverted index that both recommenders search."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewrank.functions.scoring import okapi_idf
from reviewrank.functions.text import Tokenizer
from reviewrank.operators.joins import (
    is_broadcastable,
    lookup_join,
    partial_broadcast_join,
    skew_join,
    stored_bytes,
    filter_by_keys,
    filter_by_bloom,
)
from reviewrank.operators.ranking import exclude_own_place
from reviewrank.session import run_concurrently, get_parallelism, get_shuffle_partitions
from reviewrank.sources.scratch import stage, stage_and_count, stage_and_aggregate

# The empty string is never a real term, so it serves as a sentinel. This blank term is added to
# every query with weight 0, and to places that could rank with a score of 0, so the join on terms
# includes them.
IS_BLANK = "term = ''"
CAN_MATCH = f"df > 0 OR {IS_BLANK}"

# Each posting joins to many queries, so tasks get less input than they would from a regular scan.
_POSTING_BYTES_PER_TASK = 4 << 20


def count_terms(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute ``(offering_id, term, tf)`` from any number of ``text`` fragments per place.

    Counts are partially aggregated before the shuffle, which partitions by both place and term,
    so a place's full text is never materialized.
    """
    tokens = texts.select("offering_id", F.explode(tokenizer("text")).alias("term"))
    return tokens.groupBy("offering_id", "term").agg(F.expr("count(*) AS tf"))


def count_query_terms(queries: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute ``(row_id, offering_id, term, query_tf)`` for the queries, adding the blank term.

    Each query is a single row, so run-length encoding its sorted terms avoids a shuffle.
    """
    terms = F.sort_array(F.concat(tokenizer("text"), F.expr("array('')")))
    run_ends = "filter(sequence(1, size(terms)), i -> i = size(terms) OR terms[i] != terms[i - 1])"
    runs = "transform(ends, (i, n) -> (terms[i - 1], bigint(i - if(n = 0, 0, ends[n - 1]))))"
    return (
        queries.withColumn("terms", terms)
        .withColumn("ends", F.expr(run_ends))
        .selectExpr("row_id", "offering_id", f"inline({runs}) AS (term, query_tf)")
    )


def merge_postings(postings: DataFrame) -> DataFrame:
    """Sum the term frequencies of postings with the same place and term."""
    return postings.groupBy("offering_id", "term").agg(F.expr("sum(tf) AS tf"))


def retokenize_postings(postings: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply a finer-grained tokenizer to the postings without rereading the text."""
    return merge_postings(postings.withColumn("term", F.explode(tokenizer("term"))))


def compute_term_stats(postings: DataFrame) -> DataFrame:
    """Compute ``(term, df, n_uses)``: each term's document frequency and total occurrences."""
    return postings.groupBy("term").agg(
        F.expr("count(*) AS df"), F.expr("sum(tf) AS n_uses")
    )


@dataclass(frozen=True)
class TermIndex:
    """An inverted index of term frequencies, with corpus statistics.

    - ``postings``: ``(offering_id, term, tf)``
    - ``terms``: ``(term, df, n_uses)``
    - ``places``: ``n_reviews`` and the mean ratings of every place, including those without text
    - ``lengths``: ``(offering_id, dl)`` for the same places
    - ``totals``: ``n_places``, ``n_terms``, ``n_postings``, ``n_uses`` and ``idf_sum``, the sum of
      all terms' Okapi IDF weights for a corpus of ``n_places - 1`` places
    """

    postings: DataFrame
    terms: DataFrame
    places: DataFrame
    lengths: DataFrame
    totals: Row

    @classmethod
    def build(cls, postings: DataFrame, places: DataFrame) -> "TermIndex":
        """Stage the postings and places, and compute their statistics."""
        staged_postings, (staged_places, n_places) = run_concurrently(
            places.sparkSession,
            lambda: stage(postings),
            lambda: stage_and_count(places),
        )
        return cls._complete(staged_postings, staged_places, n_places)

    @classmethod
    def _complete(
        cls, postings: DataFrame, places: DataFrame, n_places: int
    ) -> "TermIndex":
        term_freqs = places.selectExpr("offering_id", "0L AS tf").union(
            postings.drop("term")
        )
        (terms, totals), lengths = run_concurrently(
            places.sparkSession,
            lambda: stage_and_aggregate(
                compute_term_stats(postings), *_build_total_aggregates(n_places)
            ),
            lambda: stage(
                term_freqs.groupBy("offering_id").agg(F.expr("sum(tf) AS dl"))
            ),
        )
        return cls(postings, terms, places, lengths, totals)

    @property
    def n_places(self) -> int:
        """The number of places, including those without text."""
        return self.totals.n_places

    def totals_table(self) -> DataFrame:
        """Return ``totals`` as a single-row DataFrame."""
        return self.terms.selectExpr(*_build_total_aggregates(self.n_places))

    def narrowed_to(self, queries: DataFrame, tokenizer: Tokenizer) -> "TermIndex":
        """Return an index with the same totals and at least the postings of the query terms."""
        return self

    def summary(
        self, name: str, build: Callable[["TermIndex"], DataFrame]
    ) -> DataFrame:
        """Return a model's per-place summary table. A stored index may cache it under ``name``."""
        return build(self)

    def postings_around(self, places: DataFrame) -> DataFrame:
        """Return a superset of the postings for the ``offering_id`` values in a staged table."""
        return self.postings

    def terms_of_places(self, places: DataFrame) -> DataFrame:
        """Return only the postings of the given places, with their document frequency ``df``."""
        return self.with_df(filter_to_query_places(self.postings, places))

    def with_postings(self, postings: DataFrame) -> "TermIndex":
        """Build an index of the same places from different postings."""
        return TermIndex._complete(stage(postings), self.places, self.n_places)

    def without(self, removed_postings: DataFrame, places: DataFrame) -> "TermIndex":
        """Subtract the given term counts and build an index of the remaining ``places``."""
        deltas = removed_postings.selectExpr("offering_id", "term", "-tf AS tf")
        remaining = merge_postings(self.postings.unionByName(deltas)).filter("tf > 0")
        return TermIndex.build(remaining, places)

    def split_by(self, tokenizer: Tokenizer) -> "TermIndex":
        """Build an index of the same text with a finer-grained tokenizer."""
        return self.with_postings(retokenize_postings(self.postings, tokenizer))

    def with_df(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``df``, the number of places that contain each row's ``term``, to stored rows."""
        doc_freqs = self.terms.drop("n_uses")
        return partial_broadcast_join(
            rows, doc_freqs, "term", how, bound=self.terms, load="df"
        )

    def by_place(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        key: str = "offering_id",
    ) -> DataFrame:
        """Join on the place ID in column ``key`` to a table with at most one row per place."""
        places = self.places
        if key != "offering_id":
            table, places = (
                t.withColumnRenamed("offering_id", key) for t in (table, places)
            )
        return lookup_join(rows, table, key, how, bound=places, load="n_reviews")

    def query_terms(self, queries: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Return ``count_query_terms`` with ``df``, which is 0 for out-of-vocabulary terms."""
        return self._with_df_or_zero(count_query_terms(queries, tokenizer))

    def known_query_terms(self, queries: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Return the ``query_terms`` that are in the vocabulary, plus the blank term.

        Most words in raw text match nothing, so they are filtered out before any shuffle.
        """
        query_terms = count_query_terms(queries, tokenizer)
        if not is_broadcastable(self.terms):
            blank = queries.sparkSession.range(1, numPartitions=1).selectExpr("''")
            query_terms = filter_by_bloom(
                query_terms, self.terms.select("term").union(blank), "term"
            )
        return self._with_df_or_zero(query_terms).filter(CAN_MATCH)

    def leave_own_place_out(
        self, query_terms: DataFrame, queries: DataFrame
    ) -> DataFrame:
        """Decrement ``df`` where the query's own place contains the term."""
        own_postings = filter_to_query_places(self.postings, queries)
        keys = ["offering_id", "term"]
        joined = lookup_join(
            query_terms, own_postings, keys, "left", bound=self.postings, load="tf"
        )
        return joined.withColumn("df", F.expr("df - int(tf IS NOT NULL)")).drop("tf")

    def blank_postings(self, k: int) -> DataFrame:
        """Return blank-term postings for the places that may rank with a score of 0.

        Ties are broken by lowest ID, so a top ``k`` needs only the ``k`` lowest IDs, plus one in
        case the query's own place is among them.
        """
        places = self.places.orderBy("offering_id").limit(k + 1)
        return places.selectExpr("offering_id", "'' AS term", "1L AS tf")

    def holders(
        self, query_terms: DataFrame, blank_postings: DataFrame | None = None
    ) -> DataFrame:
        """Return ``(candidate_id, term, tf)`` postings for staged query terms, plus any blanks."""
        postings = filter_by_keys(self.postings, query_terms, "term")
        if blank_postings is not None:
            postings = postings.unionByName(blank_postings)
        postings = postings.withColumnRenamed("offering_id", "candidate_id")
        if not is_broadcastable(query_terms):
            return postings
        # Co-locate each candidate's few matching postings so that summing them needs no shuffle.
        spark = postings.sparkSession
        tasks_by_size = stored_bytes(self.postings) // _POSTING_BYTES_PER_TASK
        n_tasks = max(
            get_parallelism(spark), min(tasks_by_size, get_shuffle_partitions(spark))
        )
        return postings.repartition(n_tasks, "candidate_id").sortWithinPartitions(
            "candidate_id"
        )

    def _with_df_or_zero(self, query_terms: DataFrame) -> DataFrame:
        doc_freqs = self.terms.drop("n_uses")
        terms = lookup_join(
            query_terms, doc_freqs, "term", "left", bound=self.terms, load="df"
        )
        return terms.withColumn("df", F.expr("coalesce(df, 0)"))


def join_on_shared_terms(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join staged ``(offering_id, term, ...)`` rows to the other places that contain the term."""
    return exclude_own_place(
        skew_join(postings, query_terms, ["term"], bound=query_terms)
    )


def get_query_places(queries: DataFrame) -> DataFrame:
    """Return the queries if broadcastable, otherwise their distinct place IDs.

    Intended as input to ``filter_to_query_places``, since many queries share the same few places.
    """
    return (
        queries
        if is_broadcastable(queries)
        else stage(queries.select("offering_id").distinct())
    )


def filter_to_query_places(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep the rows whose ``offering_id`` appears in ``queries``."""
    return filter_by_keys(rows, queries, "offering_id")


def _build_total_aggregates(n_places: int) -> list[str]:
    """Build the SQL expressions that aggregate the terms into ``TermIndex.totals``."""
    return [
        f"{n_places}L AS n_places",
        "count(*) AS n_terms",
        "coalesce(sum(df), 0) AS n_postings",
        "coalesce(sum(n_uses), 0) AS n_uses",
        f"coalesce(sum({okapi_idf('df', n_places - 1)}), 0) AS idf_sum",
    ]
