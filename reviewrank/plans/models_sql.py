"""DuckDB SQL for the jobs in ``models``."""

from reviewrank.plans.bm25_sql import bm25_ctes
from reviewrank.plans.places_sql import RATING_BASELINES
from reviewrank.plans.profiles_sql import PROFILE_CTES
from reviewrank.plans.text_sql import WHITESPACE_TERMS, build_clean_text_query
from reviewrank.plans.tfidf_sql import build_tfidf_ctes
from reviewrank.schemas import ASPECTS


def _model_rankings_sql(queries: str) -> str:
    return f"""
    (WITH {bm25_ctes(queries)} SELECT 'bm25' AS model_name, * FROM ranked)
    UNION ALL
    (WITH {build_tfidf_ctes(queries)} SELECT 'em1', * FROM ranked)"""


_RANKINGS_WITH_CLAUSE = f"""
WITH {PROFILE_CTES},
models(model_name) AS (VALUES ('bm25'), ('em1')),
rankings AS ({_model_rankings_sql("eval_queries")}),
both_ranks AS (
    SELECT row_id, match_id, a.mse, a.match_rank AS bm25, b.match_rank AS em1
    FROM rankings a JOIN rankings b USING (row_id, match_id)
    WHERE a.model_name = 'bm25' AND b.model_name = 'em1')"""

RECOMMENDATIONS_BY_MODEL = f"""{_RANKINGS_WITH_CLAUSE}
SELECT model_name, row_id, offering_id, match_id, score, mse FROM rankings WHERE match_rank = 1"""

SCORE_ERROR_CORRELATIONS = f"""{_RANKINGS_WITH_CLAUSE},
positions AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, row_id ORDER BY match_rank) AS by_score,
           row_number() OVER (PARTITION BY model_name, row_id ORDER BY mse) AS by_error
    FROM rankings WHERE mse IS NOT NULL),
mean_ranks AS (
    SELECT model_name, row_id,
           avg(by_score) OVER (PARTITION BY model_name, row_id, round(score, 9)) AS x,
           avg(by_error) OVER (PARTITION BY model_name, row_id, round(mse, 9)) AS y
    FROM positions)
SELECT model_name, row_id, count(x) AS n_candidates, nullif(corr(x, y), 'nan') AS correlation
FROM rankings LEFT JOIN mean_ranks USING (model_name, row_id) WHERE match_rank = 1 GROUP BY ALL"""

CLEAN_QUERY_RECOMMENDATIONS = f"""{_RANKINGS_WITH_CLAUSE},
clean_queries AS (
    SELECT row_id, offering_id, clean_text AS text
    FROM eval_queries JOIN ({build_clean_text_query("eval_queries", "row_id")}) USING (row_id)),
clean_rankings AS ({_model_rankings_sql("clean_queries")})
SELECT model_name, row_id, c.match_id, c.score, c.mse, c.match_id != r.match_id AS changed
FROM clean_rankings c JOIN rankings r USING (model_name, row_id, match_rank) WHERE match_rank = 1"""

FUSED_RECOMMENDATIONS = f"""{_RANKINGS_WITH_CLAUSE}
SELECT row_id, match_id, bm25::BIGINT AS bm25_rank, em1::BIGINT AS em1_rank,
       1 / (60 + bm25) + 1 / (60 + em1) AS score, mse
FROM both_ranks
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(score, 12) DESC, match_id) = 1"""

ASPECT_ERRORS = f"""{_RANKINGS_WITH_CLAUSE},
gaps AS (
    SELECT model_name, unnest({list(ASPECTS)}) AS aspect,
           unnest([{", ".join(f"other.{a} - own.{a}" for a in ASPECTS)}]) AS gap
    FROM rankings JOIN means own USING (offering_id)
    JOIN means other ON other.offering_id = match_id
    WHERE match_rank = 1 AND mse IS NOT NULL)
SELECT model_name, aspect, count(gap) AS n, avg(gap * gap) AS aspect_mse,
       avg(abs(gap)) AS aspect_mae
FROM (SELECT model_name, unnest({list(ASPECTS)}) AS aspect FROM models)
LEFT JOIN gaps USING (model_name, aspect) GROUP BY model_name, aspect"""

RANKING_QUALITY = f"""{_RANKINGS_WITH_CLAUSE},
depths AS (SELECT model_name, unnest(range(1, 11))::INT AS k FROM models),
per_query AS (
    SELECT model_name, k, row_id, avg(mse) AS mean, min(mse) AS best
    FROM depths JOIN rankings USING (model_name)
    WHERE match_rank <= k AND mse IS NOT NULL GROUP BY ALL)
SELECT model_name, k, count(row_id) AS n_queries, avg(mean) AS mean_mse, avg(best) AS best_mse
FROM depths LEFT JOIN per_query USING (model_name, k) GROUP BY model_name, k"""

MODEL_AGREEMENT = f"""{_RANKINGS_WITH_CLAUSE}
SELECT row_id, max(match_id) FILTER (bm25 = 1) AS bm25_match_id,
       max(match_id) FILTER (em1 = 1) AS em1_match_id,
       count(*) FILTER (bm25 <= 10 AND em1 <= 10) AS n_common,
       max(bm25) FILTER (em1 = 1 AND bm25 <= 10) AS em1_match_bm25_rank,
       max(em1) FILTER (bm25 = 1 AND em1 <= 10) AS bm25_match_em1_rank
FROM both_ranks GROUP BY row_id"""

RECOMMENDATION_EXPOSURE = f"""{_RANKINGS_WITH_CLAUSE},
places AS (
    SELECT offering_id, n_reviews, len({WHITESPACE_TERMS}) AS dl
    FROM means JOIN profiles USING (offering_id))
SELECT offering_id, n_reviews, dl,
       count(*) FILTER (bm25 <= 10) AS bm25_listed, count(*) FILTER (bm25 = 1) AS bm25_first,
       count(*) FILTER (em1 <= 10) AS em1_listed, count(*) FILTER (em1 = 1) AS em1_first
FROM places LEFT JOIN both_ranks ON match_id = offering_id GROUP BY offering_id, n_reviews, dl"""

MODEL_LIFT = f"""{_RANKINGS_WITH_CLAUSE},
answers AS (
    FROM rankings JOIN ({RATING_BASELINES}) USING (offering_id)
    WHERE match_rank = 1 AND mse IS NOT NULL),
averages AS (
    SELECT model_name, count(mse) AS n, avg(mse) AS mean_mse, avg(random_mse) AS random_mse,
           avg(best_mse) AS best_mse
    FROM models LEFT JOIN answers USING (model_name) GROUP BY model_name)
SELECT *, CASE WHEN random_mse - best_mse > 1e-9
               THEN (random_mse - mean_mse) / (random_mse - best_mse) END AS lift
FROM averages"""
