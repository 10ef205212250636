"""DuckDB SQL for the jobs in ``places``."""

from reviewrank.plans.profiles_sql import MEANS_CTES, RATING_MSE_EXPR
from reviewrank.plans.tfidf_sql import SHARED_VECTOR_CTES

_NEIGHBOR_CTES = f"""{SHARED_VECTOR_CTES},
cosines AS (
    SELECT a.offering_id, b.offering_id AS match_id, sum(a.weight * b.weight) AS score
    FROM vectors a JOIN vectors b USING (term) WHERE a.offering_id != b.offering_id GROUP BY ALL),
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY offering_id ORDER BY round(score, 9) DESC, match_id)
                  AS match_rank
    FROM cosines QUALIFY match_rank <= 5)"""

SIMILAR_PLACES = f"""
WITH {_NEIGHBOR_CTES}
SELECT own.offering_id, match_rank::INT AS match_rank, match_id, score, {RATING_MSE_EXPR} AS mse
FROM neighbors JOIN means own USING (offering_id)
JOIN means other ON other.offering_id = match_id"""

SIMILAR_PLACE_GROUPS = f"""
WITH RECURSIVE
nearest AS (WITH {_NEIGHBOR_CTES} SELECT offering_id, match_id FROM neighbors WHERE match_rank = 1),
places AS (WITH {MEANS_CTES} SELECT offering_id FROM means),
links(here, there) AS (FROM nearest UNION SELECT match_id, offering_id FROM nearest),
reach(offering_id, here) AS (
    SELECT offering_id, offering_id FROM places
    UNION
    SELECT offering_id, there FROM reach JOIN links USING (here))
SELECT offering_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY offering_id"""

RATING_BASELINES = f"""
WITH {MEANS_CTES},
errors AS (
    SELECT own.offering_id, other.offering_id AS other_id, {RATING_MSE_EXPR} AS mse
    FROM means own JOIN means other ON other.offering_id != own.offering_id)
SELECT offering_id, avg(mse) AS random_mse,
       first(other_id ORDER BY round(mse, 9), other_id) AS best_id,
       first(mse ORDER BY round(mse, 9), other_id) AS best_mse
FROM errors WHERE mse IS NOT NULL GROUP BY offering_id"""
