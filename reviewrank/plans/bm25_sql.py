"""DuckDB SQL for the jobs in ``bm25``.

The queries recompute all statistics for each excluded place, so they are independent of the
leave-one-out formulas in the Spark implementation.
"""

from reviewrank.plans.profiles_sql import PROFILE_CTES, build_ranked_cte
from reviewrank.plans.text_sql import (
    TOKEN_CTES,
    WHITESPACE_TERMS,
    build_clean_text_query,
)

ALL_REVIEWS = "(SELECT review_id AS row_id, offering_id, text FROM placed)"


def postings_cte(documents: str = "profiles", terms: str = WHITESPACE_TERMS) -> str:
    """Build the ``postings`` CTE of term frequencies from ``(offering_id, text)`` rows."""
    return f"""
    postings AS (
        SELECT offering_id, term, count(*) AS tf
        FROM (SELECT offering_id, unnest({terms}) AS term FROM {documents}) GROUP BY ALL)"""


def bm25_ctes(
    queries: str = "eval_queries",
    documents: str = "profiles",
    k1: float = 1.5,
    b: float = 0.75,
) -> str:
    """Build the CTEs that score documents against queries with BM25, ending in ``ranked``."""
    return f"""{postings_cte(documents)},
    lengths AS (
        SELECT offering_id, coalesce(sum(tf), 0)::BIGINT AS dl
        FROM means LEFT JOIN postings USING (offering_id) GROUP BY offering_id),
    asked AS (SELECT row_id, offering_id, text FROM {queries} SEMI JOIN means USING (offering_id)),
    asked_terms AS (
        SELECT row_id, offering_id AS excluded_id, term, count(*) AS query_tf
        FROM (SELECT *, unnest({WHITESPACE_TERMS}) AS term FROM asked) GROUP BY ALL),
    left_out AS (SELECT DISTINCT offering_id AS excluded_id FROM asked),
    rest AS (
        SELECT excluded_id, count(dl) AS n_others, avg(dl) AS avgdl
        FROM left_out LEFT JOIN lengths ON offering_id != excluded_id GROUP BY excluded_id),
    raw AS (
        SELECT excluded_id, term, count(*) AS df,
               ln(any_value(n_others) - count(*) + 0.5) - ln(count(*) + 0.5) AS raw_idf
        FROM rest JOIN postings ON offering_id != excluded_id GROUP BY excluded_id, term),
    rest_terms AS (
        SELECT excluded_id, count(*) AS n_terms, avg(raw_idf) AS mean_raw_idf
        FROM raw GROUP BY excluded_id),
    weights AS (
        SELECT *, if(raw_idf < 0, 0.25 * mean_raw_idf, raw_idf) AS idf
        FROM asked_terms JOIN raw USING (excluded_id, term)
        JOIN rest_terms USING (excluded_id) JOIN rest USING (excluded_id)),
    contributions AS (
        SELECT row_id, offering_id AS candidate_id, term, query_tf, tf, idf,
               query_tf * idf * tf * ({k1} + 1) / (tf + {k1} * (1 - {b} + {b} * dl / avgdl))
                   AS contribution
        FROM weights JOIN postings USING (term) JOIN lengths USING (offering_id)
        WHERE offering_id != excluded_id),
    scores AS (
        SELECT row_id, candidate_id, count(*) AS n_shared, sum(contribution) AS score
        FROM contributions GROUP BY ALL),
    {build_ranked_cte("scores")}"""


_BM25_WITH_CLAUSE = f"WITH {PROFILE_CTES}, {bm25_ctes()}"

BM25_INDEX = f"""{_BM25_WITH_CLAUSE}
SELECT offering_id, term, tf, dl FROM postings JOIN lengths USING (offering_id)"""

CORPUS_TERM_STATS = f"""{_BM25_WITH_CLAUSE}
SELECT term, count(*) AS df, sum(tf)::BIGINT AS n_uses,
       (SELECT count(*) FROM lengths) AS n_places, (SELECT avg(dl) FROM lengths) AS avgdl
FROM postings GROUP BY term"""

LEAVE_ONE_OUT_STATS = f"""
WITH {PROFILE_CTES}, {bm25_ctes(ALL_REVIEWS)}
SELECT offering_id, dl, n_others, avgdl, coalesce(n_terms, 0) AS n_terms, mean_raw_idf
FROM rest LEFT JOIN rest_terms USING (excluded_id) JOIN lengths ON offering_id = excluded_id"""

BM25_IDF = f"{_BM25_WITH_CLAUSE} SELECT DISTINCT excluded_id, term, df, raw_idf, idf FROM weights"

BM25_SCORES = f"{_BM25_WITH_CLAUSE} FROM scores"

BM25_RECOMMENDATIONS = f"""{_BM25_WITH_CLAUSE}
SELECT row_id, offering_id, match_id, score, mse FROM ranked WHERE match_rank = 1"""

BM25_TOP_PLACES = f"""{_BM25_WITH_CLAUSE}
SELECT row_id, match_rank, match_id, score, mse FROM ranked WHERE match_rank <= 10"""

BM25_MATCH_EXPLANATIONS = f"""{_BM25_WITH_CLAUSE}
SELECT ranked.row_id, term, match_id, query_tf, tf AS match_tf, idf, contribution
FROM ranked JOIN contributions ON contributions.row_id = ranked.row_id AND candidate_id = match_id
WHERE match_rank = 1"""

BM25_FOR_ALL_REVIEWS = f"""
WITH {PROFILE_CTES}, {bm25_ctes(ALL_REVIEWS)}
SELECT row_id AS review_id, offering_id, match_id, score, mse FROM ranked WHERE match_rank = 1"""

_PARAM_GRID = [(k1, b) for k1 in (0.9, 1.5, 2.1) for b in (0.4, 0.75, 1.0)]

BM25_PARAMETER_SWEEP = f"""
WITH {PROFILE_CTES},
usual AS (WITH {bm25_ctes()} SELECT row_id, match_id AS usual_id FROM ranked WHERE match_rank = 1)
""" + " UNION ALL ".join(
    f"""(WITH {bm25_ctes(k1=k1, b=b)}
    SELECT {k1}::DOUBLE AS k1, {b}::DOUBLE AS b, count(mse) AS n, avg(mse) AS mean_mse,
           count(*) FILTER (match_id != usual_id) AS n_changed
    FROM ranked JOIN usual USING (row_id) WHERE match_rank = 1)"""
    for k1, b in _PARAM_GRID
)


def _cleaning_stages_sql(table: str, key: str) -> str:
    return f"""
    WITH texts AS (SELECT {key} AS id, text FROM {table}), {TOKEN_CTES},
    joined AS (SELECT id, string_agg(word, ' ' ORDER BY place) AS kept FROM content GROUP BY id)
    SELECT {key} AS row_id, offering_id, text AS raw, array_to_string(words, ' ') AS words,
           joined.kept AS content_words, clean_text AS lemmas
    FROM {table} JOIN ({build_clean_text_query(table, key)}) USING ({key})
    JOIN tokenized ON id = {key} LEFT JOIN joined USING (id)"""


def _stage_summary_sql(stage: str) -> str:
    select_clause = f"SELECT row_id, offering_id, {stage} AS text"
    return f"""(
    WITH {bm25_ctes(f"({select_clause} FROM query_stages)", f"({select_clause} FROM review_stages)")}
    SELECT '{stage}' AS stage, (SELECT count(DISTINCT term) FROM postings) AS n_terms,
           count(mse) AS n, avg(mse) AS mean_mse
    FROM ranked WHERE match_rank = 1)"""


CLEANING_ABLATION = f"""
WITH {PROFILE_CTES},
review_stages AS ({_cleaning_stages_sql("placed", "review_id")}),
query_stages AS ({_cleaning_stages_sql("eval_queries", "row_id")})
{" UNION ALL ".join(map(_stage_summary_sql, ("raw", "words", "content_words", "lemmas")))}"""

QUERY_TERM_COVERAGE = f"""
WITH {PROFILE_CTES}, {postings_cte()},
uses AS (
    SELECT review_id, offering_id, is_raw, unnest({WHITESPACE_TERMS}) AS term
    FROM (SELECT review_id, offering_id, true AS is_raw, text FROM clean
          UNION ALL SELECT review_id, offering_id, false, clean_text FROM clean)),
checked AS (
    SELECT review_id, is_raw, coalesce(df, 0) > (tf IS NOT NULL)::INT AS can_match
    FROM uses LEFT JOIN postings USING (offering_id, term)
    LEFT JOIN (SELECT term, count(*) AS df FROM postings GROUP BY term) USING (term))
SELECT review_id, count(*) FILTER (is_raw) AS n_raw,
       count(*) FILTER (is_raw AND can_match) AS n_raw_matched,
       count(*) FILTER (NOT is_raw) AS n_clean,
       count(*) FILTER (NOT is_raw AND can_match) AS n_clean_matched
FROM placed LEFT JOIN checked USING (review_id) GROUP BY review_id"""
