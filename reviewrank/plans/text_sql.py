"""DuckDB SQL for the jobs in ``text``. Names ending in ``_CTES`` are parts of WITH clauses."""

SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"

# Expressions over a column named text.
WHITESPACE_TERMS = f"regexp_extract_all(coalesce(text, ''), '[^{SPACE}]+')"
WORD_TERMS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')"

TOKEN_CTES = rf"""
unpunctuated AS (
    SELECT id, lower(text)
        .regexp_replace('\.{{2,}}|--|[;@#$%&?!*()\[\]{{}}<>"`«»“”‘’„]', ' ', 'g')
        .regexp_replace('[:,]([^0-9]|$)', ' \1', 'g')
        .regexp_replace($re$\.'*([{SPACE}]|$)$re$, ' ', 'g')
        .regexp_replace($re$(n't|'s|'m|'d|'ll|'re|'ve|')([{SPACE}]|$)$re$, ' ', 'g') AS text
    FROM texts),
tokenized AS (
    SELECT id, {WHITESPACE_TERMS} AS tokens,
           [t FOR t IN tokens IF regexp_full_match(t, '\p{{L}}+')] AS words
    FROM unpunctuated),
content AS (
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tokenized)
    ANTI JOIN stop_words USING (word))"""

LEMMA_CTES = f"""{TOKEN_CTES},
vocabulary AS (SELECT word, count(*) AS n_uses FROM content GROUP BY word),
irregular AS (SELECT form AS word, lemma FROM noun_exceptions WHERE lemma IS NOT NULL),
endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT word, word AS lemma FROM vocabulary
    UNION ALL
    FROM irregular
    UNION ALL
    SELECT word, left(word, length(word) - length(plural)) || singular
    FROM vocabulary ANTI JOIN irregular USING (word) JOIN endings ON ends_with(word, plural)),
shortest AS (
    SELECT word, first(lemma ORDER BY length(lemma), lemma != word, lemma) AS lemma
    FROM candidates WHERE lemma != '' AND lemma IN (FROM noun_lexicon) GROUP BY word),
lemmas AS (
    SELECT word, coalesce(lemma, word) AS lemma, n_uses
    FROM vocabulary LEFT JOIN shortest USING (word))"""


def build_clean_text_query(table: str, key: str) -> str:
    """Build a query for ``(key, clean_text, n_words)`` from a table with a text column."""
    return f"""
    WITH texts AS (SELECT {key} AS id, text FROM {table}), {LEMMA_CTES}
    SELECT id AS {key}, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS clean_text,
           count(lemma) AS n_words
    FROM texts LEFT JOIN (FROM content JOIN lemmas USING (word)) USING (id) GROUP BY id"""


TOKENIZED_REVIEWS = f"""
WITH texts AS (SELECT review_id AS id, text FROM reviews), {TOKEN_CTES}
SELECT id AS review_id, tokens, words, coalesce(listed, []) AS content_words
FROM tokenized
LEFT JOIN (SELECT id, list(word ORDER BY place) AS listed FROM content GROUP BY id) USING (id)"""

LEMMATIZED_VOCABULARY = f"""
WITH texts AS (SELECT review_id AS id, text FROM reviews), {LEMMA_CTES}
FROM lemmas"""

CLEANED_REVIEWS = build_clean_text_query("reviews", "review_id")
