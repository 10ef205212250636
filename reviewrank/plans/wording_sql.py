"""DuckDB SQL for the jobs in ``wording``. Names ending in ``_CTES`` are parts of WITH clauses."""

from reviewrank.plans.reviews_sql import ASPECT_LIST, VALID_REVIEW_CTES
from reviewrank.plans.text_sql import (
    LEMMA_CTES,
    SPACE,
    TOKEN_CTES,
    WHITESPACE_TERMS,
    build_clean_text_query,
)
from reviewrank.schemas import ASPECTS

_REVIEW_TEXTS_CTE = "texts AS (SELECT review_id AS id, text FROM reviews)"

ABBREVIATION_CTES = rf"""
spaced AS (
    SELECT review_id, unnest(found) AS spaced, generate_subscripts(found, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(text, '[^{SPACE}]+[{SPACE}]*') AS found
          FROM reviews)),
pieces AS (
    SELECT *, regexp_extract(spaced, '[^{SPACE}]+') AS piece,
           trim(piece, '"''“”‘’«»()[]') AS bare, lower(bare) AS core,
           regexp_extract(bare, '^(\p{{L}}+|.?)') AS opening,
           regexp_extract(core, '^(\p{{L}}+(?:\.\p{{L}}+)*)\.?$', 1) AS word
    FROM spaced),
in_context AS (
    SELECT *, lead(opening) OVER review AS follower, lag(core[-1], 1, '!') OVER review AS mark
    FROM pieces WINDOW review AS (PARTITION BY review_id ORDER BY place)),
followers AS (
    SELECT opening AS follower, count_if(mark IN ('!', '?')) AS n_opening,
           count(*) - n_opening AS n_inside
    FROM in_context WHERE mark != '.' GROUP BY opening),
leanings AS (
    SELECT follower,
           n_inside * sum(n_opening) OVER () > n_opening * sum(n_inside) OVER () AS goes_on
    FROM followers),
counts AS (
    SELECT word, count(*) AS n_uses, count(*) FILTER (core[-1] = '.') AS n_dotted,
           count(*) FILTER (core[-1] = '.' AND goes_on) AS n_continued
    FROM in_context LEFT JOIN leanings USING (follower) WHERE word != '' GROUP BY word),
rates AS (
    SELECT least((sum(n_dotted) + 1) / (sum(n_uses) + 2), 0.5) AS p,
           least((sum(n_continued) + 1) / (sum(n_dotted) + 2), 0.5) AS q
    FROM counts),
abbreviations AS (
    SELECT word, n_uses, n_dotted,
           least(n_dotted * ln(0.95 / p) + (n_uses - n_dotted) * ln(0.05 / (1 - p)),
                 n_continued * ln(0.7 / q) + (n_dotted - n_continued) * ln(0.3 / (1 - q)))
           > ln(200) AS is_abbreviation
    FROM counts, rates WHERE n_dotted > 0)"""

LEARNED_ABBREVIATIONS = f"WITH {ABBREVIATION_CTES} FROM abbreviations"

REVIEW_SENTENCES = f"""
WITH {ABBREVIATION_CTES},
numbered AS (
    SELECT *, 1 + count(*) FILTER (core[-1] IN ('.', '!', '?') AND NOT is_short) OVER (
               PARTITION BY review_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sentence_no
    FROM (SELECT *, core IN (SELECT word || '.' FROM abbreviations WHERE is_abbreviation) is_short
          FROM pieces)),
texts AS (
    SELECT {{'review_id': review_id, 'sentence_no': sentence_no::INT}} AS id,
           string_agg(spaced, '' ORDER BY place).regexp_replace('[{SPACE}]+$', '') AS sentence,
           string_agg(piece, ' ' ORDER BY place) FILTER (NOT is_short) AS text
    FROM numbered GROUP BY review_id, sentence_no),
{TOKEN_CTES}
SELECT unnest(id), sentence, words FROM texts JOIN tokenized USING (id)"""

CORRECTED_REVIEWS = f"""
WITH {_REVIEW_TEXTS_CTE}, {LEMMA_CTES},
uses AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tokenized),
counts AS (SELECT word, count(*) AS n_uses FROM uses GROUP BY word),
pairs AS (
    SELECT slip.word AS a, counts.word AS b, counts.n_uses, unnest(range(1, length(a) + 2)) AS i
    FROM (FROM lemmas ANTI JOIN noun_lexicon noun ON noun.word = lemma) slip
    JOIN counts ON counts.n_uses >= 100 * slip.n_uses
    WHERE length(slip.word) >= 3 AND abs(length(slip.word) - length(counts.word)) <= 1),
corrections AS (
    SELECT a AS word, first(b ORDER BY n_uses DESC, b) AS correction
    FROM pairs
    WHERE left(a, i - 1) = left(b, i - 1)
      AND (a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:]
           OR a[i + 1] || a[i] || a[i + 2:] = b[i:])
    GROUP BY a)
SELECT id AS review_id,
       coalesce(string_agg(coalesce(correction, word), ' ' ORDER BY place), '') AS corrected_text,
       count(correction) AS n_corrected
FROM texts LEFT JOIN uses USING (id) LEFT JOIN corrections USING (word) GROUP BY id"""

PLURAL_EVIDENCE = f"""
WITH {_REVIEW_TEXTS_CTE}, {LEMMA_CTES},
ranked AS (SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY place) AS n FROM content),
near AS (
    SELECT a.word, b.word AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.word) AS p
    FROM (SELECT *, n + unnest([-2, -1, 1, 2]) AS other FROM ranked) a
    JOIN ranked b ON b.id = a.id AND b.n = a.other GROUP BY a.word, b.word),
shares AS (SELECT word AS neighbour, n_uses / sum(n_uses) OVER () AS usual FROM vocabulary),
pairs AS (
    SELECT f.word AS form, l.word AS lemma, f.n_uses AS form_uses, l.n_uses AS lemma_uses
    FROM vocabulary f JOIN endings ON ends_with(f.word, plural)
    JOIN vocabulary l ON l.word = left(f.word, length(f.word) - length(plural)) || singular
    WHERE least(f.n_uses, l.n_uses) >= 20 AND l.word IN (SELECT word FROM near))
SELECT form, lemma, form_uses, lemma_uses,
       sum(f.p * coalesce(l.p, 0) / (usual + 0.001)) / sum(f.p * usual / (usual + 0.001)) AS lift,
       round(lift, 9) >= 1 AS is_plural
FROM pairs JOIN near f ON f.word = form JOIN shares USING (neighbour)
LEFT JOIN near l ON l.word = lemma AND l.neighbour = f.neighbour
GROUP BY form, lemma, form_uses, lemma_uses"""

ASPECT_OPINION_TERMS = f"""
WITH {VALID_REVIEW_CTES},
used AS (SELECT *, {" + ".join(ASPECTS)} AS total FROM kept WHERE total IS NOT NULL),
held AS (
    SELECT DISTINCT review_id, unnest({WHITESPACE_TERMS}) AS term, 1 AS present
    FROM (SELECT review_id, clean_text AS text FROM ({build_clean_text_query("used", "review_id")}))),
sides AS (
    SELECT review_id, aspect, rating, rating - (total - rating) / 6 AS above
    FROM (UNPIVOT (SELECT review_id, total, {ASPECT_LIST} FROM used)
          ON {ASPECT_LIST} INTO NAME aspect VALUE rating))
SELECT aspect, term, count(present) AS n_reviews,
       nullif(corr(coalesce(present, 0), rating), 'nan') AS correlation,
       nullif(corr(coalesce(present, 0), above), 'nan') AS specific_correlation
FROM sides CROSS JOIN (SELECT DISTINCT term FROM held) LEFT JOIN held USING (review_id, term)
GROUP BY aspect, term"""
