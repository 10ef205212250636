"""DuckDB SQL for the jobs in ``profiles``. Names ending in ``_CTES`` are WITH clause fragments."""

from reviewrank.operators.profiles import IDS_PER_PART, CHUNK_CHARS
from reviewrank.plans.reviews_sql import ASPECT_LIST, VALID_REVIEW_CTES
from reviewrank.plans.text_sql import WHITESPACE_TERMS, build_clean_text_query
from reviewrank.schemas import ASPECTS

# Rating MSE between two rows of ``means``, aliased as ``own`` and ``other``.
RATING_MSE_EXPR = (
    f"({' + '.join(f'pow(own.{a} - other.{a}, 2)' for a in ASPECTS)}) / {len(ASPECTS)}"
)

MEANS_CTES = f"""{VALID_REVIEW_CTES},
means AS (
    SELECT offering_id, count(*) AS n_reviews, {", ".join(f"avg({a}) AS {a}" for a in ASPECTS)}
    FROM placed GROUP BY offering_id)"""

PROFILE_CTES = f"""{MEANS_CTES},
clean AS (FROM placed JOIN ({build_clean_text_query("placed", "review_id")}) USING (review_id)),
profiles AS (
    SELECT offering_id,
           coalesce(string_agg(nullif(clean_text, ''), ' ' ORDER BY review_id), '') AS text
    FROM clean GROUP BY offering_id)"""

ASPECT_MEANS = f"WITH {MEANS_CTES} FROM means"

RAW_PROFILES = f"""
WITH {MEANS_CTES}
FROM means JOIN (
    SELECT offering_id, coalesce(string_agg(text, ' ' ORDER BY review_id), '') AS text
    FROM placed GROUP BY offering_id) USING (offering_id)"""

CLEANED_PROFILES = f"""
WITH {PROFILE_CTES}
SELECT offering_id, {ASPECT_LIST}, text FROM means JOIN profiles USING (offering_id)"""

PROFILE_PARTS = f"""
WITH {PROFILE_CTES}
SELECT offering_id, review_id >> {IDS_PER_PART.bit_length() - 1} AS part, count(*) AS n_reviews,
       string_agg(nullif(clean_text, ''), ' ' ORDER BY review_id) AS text
FROM clean GROUP BY ALL"""

PROFILE_PIECES = f"""
WITH RECURSIVE pieces(offering_id, part, piece, text, rest) AS (
    SELECT offering_id, part, -1, '', text || ' ' FROM ({PROFILE_PARTS})
    UNION ALL
    SELECT offering_id, part, piece + 1, rest[:size], rest[size + 1:]
    FROM (SELECT *, {CHUNK_CHARS} + length(split_part(rest[{CHUNK_CHARS + 1}:], ' ', 1)) AS size
          FROM pieces WHERE rest != '' OR piece < 0))
SELECT offering_id, part, piece, {ASPECT_LIST}, text
FROM pieces JOIN ({ASPECT_MEANS}) USING (offering_id) WHERE piece >= 0"""

PROFILES_AFTER_EXPIRY = f"""
WITH {PROFILE_CTES},
dated AS (
    SELECT * REPLACE (clean_text AS text),
           coalesce(posted_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00', true) AS stays
    FROM clean),
postings AS (
    SELECT offering_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT offering_id, unnest({WHITESPACE_TERMS}) AS term FROM dated WHERE stays)
    GROUP BY offering_id, term),
sizes AS (
    SELECT offering_id, sum(tf)::BIGINT AS n_uses, count(*) AS n, count(*) FILTER (df = 1) AS n_own
    FROM postings GROUP BY ALL)
SELECT offering_id, count(*) FILTER (NOT stays) AS n_expired, count(*) FILTER (stays) AS n_reviews,
       coalesce(n_uses, 0) AS dl, coalesce(n, 0) AS n_terms, coalesce(n_own, 0) AS n_own_terms,
       {", ".join(f"avg({a}) FILTER (stays) AS {a}" for a in ASPECTS)}
FROM dated LEFT JOIN sizes USING (offering_id) GROUP BY ALL"""

REFRESHED_PROFILES = f"""
WITH {PROFILE_CTES},
arrivals AS (
    SELECT offering_id, count(*) FILTER (posted_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00') AS n_new
    FROM placed GROUP BY offering_id)
SELECT offering_id,
       CASE WHEN n_new = 0 THEN 'unchanged' WHEN n_new = n_reviews THEN 'new'
            ELSE 'updated' END AS status,
       n_new, {ASPECT_LIST}, text
FROM means JOIN profiles USING (offering_id) JOIN arrivals USING (offering_id)"""


def build_ranked_cte(scores: str) -> str:
    """Build the ``ranked`` CTE, which ranks all other places for each query in ``asked``.

    Candidates missing from ``scores`` default to a score of 0.
    """
    return f"""
    ranked AS (
        SELECT asked.row_id, asked.offering_id, other.offering_id AS match_id,
               coalesce(listed.score, 0) AS score, {RATING_MSE_EXPR} AS mse,
               row_number() OVER (
                   PARTITION BY asked.row_id
                   ORDER BY round(coalesce(listed.score, 0), 9) DESC, other.offering_id
               )::INT AS match_rank
        FROM asked
        JOIN means own ON own.offering_id = asked.offering_id
        JOIN means other ON other.offering_id != asked.offering_id
        LEFT JOIN {scores} listed
            ON listed.row_id = asked.row_id AND listed.candidate_id = other.offering_id)"""
