"""DuckDB SQL for the jobs in ``reports``."""

from reviewrank.plans.evaluation_sql import STORED_CTE
from reviewrank.plans.profiles_sql import MEANS_CTES
from reviewrank.schemas import MODELS


def _union_across_models(template: str) -> str:
    return f"WITH {STORED_CTE}" + " UNION ALL ".join(
        f"({template.format(m=m)})" for m in MODELS
    )


ERRORS_BY_QUERY_INDEX = f"""
WITH {STORED_CTE}
SELECT row_id, row_number() OVER (ORDER BY row_id) AS query_index, bm25_mse, em1_mse,
       round(avg(bm25_mse) OVER (), 4) AS bm25_mean, round(avg(em1_mse) OVER (), 4) AS em1_mean
FROM stored"""

MEAN_ERRORS = _union_across_models("""
SELECT '{m}' AS model_name, count({m}_mse) AS n, count(*) - count({m}_mse) AS n_missing,
       avg({m}_mse) AS mean_mse
FROM stored""")

ERROR_DISTRIBUTION = _union_across_models("""
SELECT '{m}' AS model_name, count({m}_mse) AS n, min({m}_mse) AS min_mse,
       median({m}_mse) AS median_mse, max({m}_mse) AS max_mse, stddev_samp({m}_mse) AS stddev_mse
FROM stored""")

PAIRED_MODEL_TEST = f"""
WITH {STORED_CTE}
SELECT count(gap) AS n_pairs, count(*) FILTER (gap < 0) AS bm25_wins,
       count(*) FILTER (gap > 0) AS em1_wins, count(*) FILTER (gap = 0) AS n_ties,
       avg(gap) AS mean_diff, stddev_samp(gap) / sqrt(count(gap)) AS std_error,
       mean_diff / nullif(std_error, 0) AS t_stat
FROM (SELECT bm25_mse - em1_mse AS gap FROM stored)"""

WORST_QUERY_INFLUENCE = _union_across_models("""
SELECT '{m}' AS model_name, (row_number() OVER rest)::INT AS worst_rank, row_id, {m}_mse AS mse,
       avg(bm25_mse) OVER rest AS bm25_mean_after, avg(em1_mse) OVER rest AS em1_mean_after
FROM stored WHERE bm25_mse IS NOT NULL AND em1_mse IS NOT NULL
WINDOW rest AS (ORDER BY {m}_mse DESC, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY worst_rank <= 10""")

ERRORS_BY_PLACE = f"""
WITH {MEANS_CTES}, {STORED_CTE}
SELECT offering_id, count(*) AS n_queries, avg(bm25_mse) AS bm25_mean, avg(em1_mse) AS em1_mean,
       coalesce(any_value(n_reviews), 0) AS n_reviews, any_value(overall) AS overall
FROM stored LEFT JOIN means USING (offering_id) GROUP BY offering_id"""
