"""DuckDB SQL for the jobs in ``evaluation``."""

from reviewrank.plans.bm25_sql import BM25_RECOMMENDATIONS, bm25_ctes
from reviewrank.plans.profiles_sql import MEANS_CTES, PROFILE_CTES, RATING_MSE_EXPR
from reviewrank.plans.reviews_sql import ASPECT_LIST, VALID_REVIEW_SAMPLE
from reviewrank.plans.tfidf_sql import TFIDF_RECOMMENDATIONS, build_tfidf_ctes

STORED_CTE = """
stored AS (
    SELECT row_id, offering_id, if(isnan(bm25_mse), NULL, bm25_mse) AS bm25_mse,
           if(isnan(em1_mse), NULL, em1_mse) AS em1_mse
    FROM prior_results)"""

_ORDER_BY_LATEST = "ORDER BY finished_at DESC, update_id DESC"

MODEL_COMPARISON = f"""
WITH {PROFILE_CTES},
drawn AS ({VALID_REVIEW_SAMPLE}),
by_bm25 AS (WITH {bm25_ctes("drawn")} FROM ranked WHERE match_rank = 1),
by_tfidf AS (WITH {build_tfidf_ctes("drawn")} FROM ranked WHERE match_rank = 1)
SELECT row_id, row_number() OVER (ORDER BY row_id) AS query_index, by_bm25.offering_id,
       by_bm25.mse AS bm25_mse, by_tfidf.mse AS em1_mse,
       round(avg(by_bm25.mse) OVER (), 4) AS bm25_mean,
       round(avg(by_tfidf.mse) OVER (), 4) AS em1_mean
FROM by_bm25 JOIN by_tfidf USING (row_id)"""

RESULTS_AFTER_BM25 = f"""
WITH {STORED_CTE}, answers AS ({BM25_RECOMMENDATIONS})
SELECT row_id, coalesce(stored.offering_id, answers.offering_id) AS offering_id,
       coalesce(bm25_mse, mse) AS bm25_mse, em1_mse
FROM stored FULL JOIN answers USING (row_id)"""

RESULTS_AFTER_TFIDF = f"""
WITH {STORED_CTE}, answers AS ({TFIDF_RECOMMENDATIONS})
SELECT row_id, coalesce(stored.offering_id, answers.offering_id) AS offering_id,
       bm25_mse, coalesce(em1_mse, mse) AS em1_mse
FROM stored FULL JOIN answers USING (row_id)"""

RESULTS_AFTER_BOTH = f"""
WITH stored AS ({RESULTS_AFTER_BM25}), answers AS ({TFIDF_RECOMMENDATIONS})
SELECT row_id, stored.offering_id, bm25_mse, coalesce(em1_mse, mse) AS em1_mse
FROM stored LEFT JOIN answers USING (row_id)"""

PENDING_QUERIES = f"WITH {STORED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model_name, q.row_id, q.offering_id, stored.row_id IS NOT NULL AS has_row
    FROM eval_queries q LEFT JOIN stored ON stored.row_id = q.row_id WHERE {model}_mse IS NULL"""
    for model in ("bm25", "em1")
)

UPSERTED_RESULTS = f"""
WITH {STORED_CTE},
measured AS (
    SELECT row_id, first(offering_id {_ORDER_BY_LATEST}) AS place,
           first(mse {_ORDER_BY_LATEST}) FILTER (model_name = 'bm25') AS bm25,
           first(mse {_ORDER_BY_LATEST}) FILTER (model_name = 'em1') AS em1
    FROM metric_updates WHERE model_name IN ('bm25', 'em1') AND NOT isnan(mse) GROUP BY row_id)
SELECT row_id, coalesce(offering_id, place) AS offering_id, coalesce(bm25, bm25_mse) AS bm25_mse,
       coalesce(em1, em1_mse) AS em1_mse
FROM stored FULL JOIN measured USING (row_id)"""

RECENTLY_MEASURED_RESULTS = f"""
WITH dated AS (
    SELECT *, finished_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS is_recent
    FROM metric_updates WHERE model_name IN ('bm25', 'em1') AND NOT isnan(mse)),
added AS (
    SELECT row_id, first(offering_id ORDER BY is_recent, finished_at DESC, update_id DESC) AS place
    FROM dated GROUP BY row_id HAVING bool_or(is_recent))
SELECT row_id, coalesce(prior.offering_id, place) AS offering_id, merged.bm25_mse, merged.em1_mse
FROM ({UPSERTED_RESULTS}) merged JOIN added USING (row_id)
LEFT JOIN prior_results prior USING (row_id)"""

APPENDED_RESULTS = f"""
WITH {STORED_CTE}
FROM stored
UNION ALL
SELECT row_id, offering_id, mse, NULL
FROM metric_updates ANTI JOIN stored USING (row_id)
WHERE model_name = 'bm25' AND NOT isnan(mse)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY finished_at, update_id) = 1"""

WIDENED_RESULTS = f"""
WITH {STORED_CTE},
measured AS (
    SELECT row_id, offering_id AS place, mse FROM metric_updates
    WHERE model_name = 'em2' AND NOT isnan(mse)
    QUALIFY row_number() OVER (PARTITION BY row_id {_ORDER_BY_LATEST}) = 1)
SELECT row_id, coalesce(offering_id, place) AS offering_id, bm25_mse, em1_mse, mse AS em2_mse
FROM stored FULL JOIN measured USING (row_id)"""

QUERY_RATINGS = f"""
WITH {MEANS_CTES}
SELECT row_id, offering_id, text, {ASPECT_LIST} FROM eval_queries JOIN means USING (offering_id)"""

CANDIDATE_RATING_ERRORS = f"""
WITH {MEANS_CTES}
SELECT row_id, other.offering_id AS candidate_id, {RATING_MSE_EXPR} AS mse
FROM eval_queries JOIN means own USING (offering_id)
JOIN means other ON other.offering_id != own.offering_id"""
