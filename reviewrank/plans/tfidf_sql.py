"""DuckDB SQL for the jobs in ``tfidf``.

The SQL refits all vectors for each query, so it is independent of the Spark code's derivation.
"""

from reviewrank.plans.bm25_sql import ALL_REVIEWS, postings_cte
from reviewrank.plans.profiles_sql import PROFILE_CTES, build_ranked_cte
from reviewrank.plans.text_sql import WORD_TERMS

_IDF = "ln((1 + (SELECT count(*) FROM means)) / (1 + count(*))) + 1"


def _build_query_ctes(queries: str) -> str:
    return f"""
    asked AS (SELECT row_id, offering_id, text FROM {queries} SEMI JOIN means USING (offering_id)),
    asked_terms AS (
        SELECT row_id, term, count(*) AS tf
        FROM (SELECT row_id, unnest({WORD_TERMS}) AS term FROM asked) GROUP BY ALL)"""


def build_tfidf_ctes(queries: str = "eval_queries") -> str:
    """Build the CTEs from queries to ``ranked``. In each corpus the query's ``document`` is null."""
    return f"""{postings_cte(terms=WORD_TERMS)}, {_build_query_ctes(queries)},
    corpora AS (
        SELECT row_id, NULL::BIGINT AS document, term, tf FROM asked_terms
        UNION ALL
        SELECT row_id, postings.offering_id, term, tf
        FROM asked JOIN postings ON postings.offering_id != asked.offering_id),
    idfs AS (SELECT row_id, term, count(*) AS df, {_IDF} AS idf FROM corpora GROUP BY row_id, term),
    vectors AS (
        SELECT *, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY row_id, document))
                      AS weight
        FROM corpora JOIN idfs USING (row_id, term)),
    scores AS (
        SELECT row_id, d.document AS candidate_id, count(*) AS n_shared,
               sum(q.weight * d.weight) AS score
        FROM vectors q JOIN vectors d USING (row_id, term)
        WHERE q.document IS NULL AND d.document IS NOT NULL GROUP BY ALL),
    {build_ranked_cte("scores")}"""


SHARED_VECTOR_CTES = f"""{PROFILE_CTES}, {postings_cte(terms=WORD_TERMS)},
idfs AS (SELECT term, {_IDF} AS idf FROM postings GROUP BY term),
vectors AS (
    SELECT offering_id, term, tf, idf,
           tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY offering_id)) AS weight
    FROM postings JOIN idfs USING (term))"""

_TFIDF = f"WITH {PROFILE_CTES}, {build_tfidf_ctes()}"

TFIDF_WEIGHTS = f"WITH {SHARED_VECTOR_CTES} FROM vectors"

PLACE_KEYWORDS = f"""
WITH {SHARED_VECTOR_CTES}
SELECT offering_id,
       row_number() OVER (PARTITION BY offering_id ORDER BY round(weight, 9) DESC, term)::INT
           AS term_rank,
       term, weight
FROM vectors QUALIFY term_rank <= 10"""

TFIDF_QUERY_WEIGHTS = f"""{_TFIDF}
SELECT row_id, term, tf, df, weight FROM vectors WHERE document IS NULL"""

COSINE_SCORES = f"{_TFIDF} FROM scores"

TFIDF_RECOMMENDATIONS = f"""{_TFIDF}
SELECT row_id, offering_id, match_id, score, mse FROM ranked WHERE match_rank = 1"""

TFIDF_TOP_PLACES = f"""{_TFIDF}
SELECT row_id, match_rank, match_id, score, mse FROM ranked WHERE match_rank <= 10"""

TFIDF_REFITTED_FOR_ALL_REVIEWS = f"""WITH {PROFILE_CTES}, {build_tfidf_ctes(ALL_REVIEWS)}
SELECT row_id AS review_id, offering_id, match_id, score, mse FROM ranked WHERE match_rank = 1"""

TFIDF_FOR_ALL_REVIEWS = f"""
WITH {SHARED_VECTOR_CTES}, {_build_query_ctes(ALL_REVIEWS)},
asked_vectors AS (
    SELECT row_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY row_id)) AS weight
    FROM asked_terms JOIN idfs USING (term)),
scores AS (
    SELECT row_id, offering_id AS candidate_id, sum(q.weight * d.weight) AS score
    FROM asked_vectors q JOIN vectors d USING (term) GROUP BY ALL),
{build_ranked_cte("scores")}
SELECT row_id AS review_id, offering_id, match_id, score, mse FROM ranked WHERE match_rank = 1"""
