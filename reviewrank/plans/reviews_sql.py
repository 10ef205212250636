"""DuckDB SQL for the jobs in ``reviews``. Names ending in ``_CTES`` are parts of WITH clauses."""

from reviewrank.schemas import ASPECTS

ASPECT_LIST = ", ".join(ASPECTS)

_WHITESPACE = r"[ \t\r\n]*"
_KEY = r"""'[^'\\\p{Cc}]*'|"[^"\\\p{Cc}]*["]"""
_VALUE = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|None|null"
_PAIR = f"({_KEY}){_WHITESPACE}:{_WHITESPACE}({_VALUE}){_WHITESPACE}"
_DICT_LITERAL = rf"{_WHITESPACE}\{{{_WHITESPACE}(?:{_PAIR}(?:,{_WHITESPACE}{_PAIR})*)?\}}{_WHITESPACE}"

VALID_REVIEW_CTES = f"""
literals AS (
    SELECT *, coalesce(regexp_full_match(ratings, $re${_DICT_LITERAL}$re$), false) AS is_literal,
           [k[2:-2] FOR k IN regexp_extract_all(ratings, $re${_PAIR}$re$, 1)] AS keys,
           [TRY_CAST(v AS DOUBLE) FOR v IN regexp_extract_all(ratings, $re${_PAIR}$re$, 2)] AS stars
    FROM reviews),
judged AS (
    SELECT *, CASE WHEN NOT is_literal OR len(list_distinct(keys)) < len(keys) THEN 'malformed'
                   WHEN NOT list_has_all(keys, {list(ASPECTS)}) THEN 'missing_aspect'
                   WHEN len(keys) > {len(ASPECTS)} THEN 'extra_aspect'
                   ELSE 'kept' END AS verdict,
           {", ".join(f"stars[list_position(keys, '{a}')] AS {a}" for a in ASPECTS)}
    FROM literals),
kept AS (
    SELECT *, row_number() OVER (ORDER BY review_id) - 1 AS row_id
    FROM judged WHERE verdict = 'kept'),
placed AS (FROM kept WHERE offering_id IS NOT NULL)"""

VALID_REVIEW_SAMPLE = """
SELECT review_id, row_id, offering_id, text
FROM kept ORDER BY md5('42:' || review_id), review_id LIMIT 100"""

PARSED_RATINGS = f"""
WITH {VALID_REVIEW_CTES}
SELECT review_id, unnest(keys) AS aspect, unnest(stars) AS stars
FROM judged WHERE verdict != 'malformed'"""

PREPARED_REVIEWS = f"""
WITH {VALID_REVIEW_CTES}
SELECT review_id, row_id, offering_id, {ASPECT_LIST}, title, text FROM kept"""

SAMPLED_QUERIES = f"WITH {VALID_REVIEW_CTES} {VALID_REVIEW_SAMPLE}"

RATING_KEY_COUNTS = f"""
WITH {VALID_REVIEW_CTES}
SELECT verdict != 'malformed' AS well_formed,
       coalesce(array_to_string(list_sort(if(verdict = 'malformed', [], keys)), '|'), '')
           AS key_set,
       count(*) AS n_reviews, count(DISTINCT offering_id) AS n_places
FROM judged GROUP BY 1, 2"""

FILTER_LOSS_BY_PLACE = f"""
WITH {VALID_REVIEW_CTES}
SELECT offering_id,
       count(*) FILTER (verdict = 'kept') AS n_kept,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict LIKE '%aspect') AS n_other_keys,
       avg(overall) FILTER (verdict = 'kept') AS overall_kept,
       avg(overall) FILTER (verdict != 'malformed') AS overall_all
FROM judged WHERE offering_id IS NOT NULL GROUP BY offering_id"""
