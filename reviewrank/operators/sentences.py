"""Learn abbreviations from a corpus and use them to split texts into sentences.

An abbreviation nearly always ends in a period, but so does a word that only appears at the end of
a sentence. The next word distinguishes the two. Sentence starters are learned from unambiguous
positions: one always begins a text or follows ``!`` or ``?``, and none follows an unpunctuated word.
An abbreviation is mostly followed by words that are more likely mid-sentence. Both properties are
tested with likelihood ratios against the corpus baseline rates (after Kiss and Strunk, 2006).
"""

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import (
    split_terms_with_whitespace,
    whitespace_terms,
    words,
)
from reviewrank.operators.joins import lookup_join
from reviewrank.sources.scratch import stage, stage_and_aggregate

# The quotes and brackets that may surround a word and its period.
ENCLOSING_CHARS = "\"'“”‘’«»()[]"

MAX_INLINED_ABBREVIATIONS = 5000

# Letters, optionally separated by single periods, with an optional trailing period.
_WORD_PATTERN = r"\A(\p{L}++(?:\.\p{L}++)*+)\.?\z"

# Expected share of an abbreviation's uses that have a period, and of those that are mid-sentence.
DOTTED_SHARE, CONTINUED_SHARE = 0.95, 0.7

# Both shares must exceed this likelihood ratio against the corpus baseline for a word to qualify.
MIN_LIKELIHOOD_RATIO = 200


def find_abbreviations(texts: DataFrame) -> DataFrame:
    """Return ``(word, n_uses, n_dotted, is_abbreviation)`` for words seen with a trailing period."""
    counts, totals = stage_and_aggregate(
        _extract_observations(texts).groupBy("word", "marked", "follower").count(),
        "coalesce(sum(if(word IS NULL AND marked, count, 0)), 0) AS n_opening",
        "coalesce(sum(if(word IS NULL AND NOT marked, count, 0)), 0) AS n_inside",
    )
    continuation_score = (
        f"sum(count * if(marked, -{totals.n_inside}D, {totals.n_opening}D))"
    )
    next_words = counts.filter("word IS NULL").groupBy("follower")
    next_words = stage(
        next_words.agg(
            F.expr(f"{continuation_score} > 0 AS goes_on"), F.expr("sum(count) AS n")
        )
    )
    word_counts = counts.filter("word IS NOT NULL")
    dotted = lookup_join(
        word_counts.filter("marked"),
        next_words,
        "follower",
        "left",
        bound=next_words,
        load="n",
    )
    candidates, baseline_rates = stage_and_aggregate(
        dotted.unionByName(word_counts.filter("NOT marked"), allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.expr("sum(count) AS n_uses"),
            F.expr("sum(if(marked, count, 0)) AS n_dotted"),
            F.expr("sum(if(goes_on, count, 0)) AS n_continued"),
        ),
        "least((sum(n_dotted) + 1) / (sum(n_uses) + 2), 0.5D) AS dotted",
        "least((sum(n_continued) + 1) / (sum(n_dotted) + 2), 0.5D) AS continued",
    )
    min_log_ratio = F.least(
        _log_likelihood_ratio(
            "n_dotted", "n_uses", DOTTED_SHARE, baseline_rates.dotted
        ),
        _log_likelihood_ratio(
            "n_continued", "n_dotted", CONTINUED_SHARE, baseline_rates.continued
        ),
    )
    is_abbreviation = (min_log_ratio > log(MIN_LIKELIHOOD_RATIO)).alias(
        "is_abbreviation"
    )
    return candidates.filter("n_dotted > 0").select(
        "word", "n_uses", "n_dotted", is_abbreviation
    )


def split_sentences(texts: DataFrame, abbreviations: DataFrame, key: str) -> DataFrame:
    """Split texts into ``(key, sentence_no, sentence, words)`` rows, using ``abbreviations.word``.

    A sentence ends at the end of the text, or at ``.``, ``!`` or ``?`` before whitespace (ignoring
    closing quotes and brackets). Abbreviations are not sentence boundaries and are excluded from
    ``words``. Each text is split within its own row; null and blank texts produce no sentences.
    """
    texts, is_abbreviation = _with_abbreviations(
        texts.select(key, "text"), abbreviations, key
    )
    normalized_tokens = F.transform(whitespace_terms("text"), _normalize_token)
    end_flags = F.transform(
        normalized_tokens,
        lambda token: F.when(~is_abbreviation(token), _ends_with(token, ".!?")),
    )
    # ``ends`` flags tokens that end a sentence, and is null for abbreviations.
    tokens = F.arrays_zip(
        split_terms_with_whitespace("text").alias("text"), end_flags.alias("ends")
    )
    tokenized = texts.select(key, tokens.alias("pieces"))

    end_indices = "array_compact(transform(pieces, (p, i) -> if(p.ends OR i = size(pieces) - 1, i, NULL)))"
    start_index = "if(n = 0, 0, ends[n - 1] + 1)"
    sentence_slices = f"transform(ends, (last, n) -> slice(pieces, {start_index} + 1, last - {start_index} + 1))"
    raw_sentence = F.array_join("run.text", "")
    without_abbreviations = F.expr(
        "array_join(filter(run, p -> p.ends IS NOT NULL).text, '')"
    )
    last_token = F.element_at("run.text", -1)
    n_trailing_spaces = F.length(last_token) - F.length(whitespace_terms(last_token)[0])
    return (
        tokenized.withColumn("ends", F.expr(end_indices))
        .selectExpr(key, f"posexplode({sentence_slices}) AS (n, run)")
        .select(
            key,
            F.expr("n + 1 AS sentence_no"),
            F.left(raw_sentence, F.length(raw_sentence) - n_trailing_spaces).alias(
                "sentence"
            ),
            words(without_abbreviations).alias("words"),
        )
    )


def _extract_observations(texts: DataFrame) -> DataFrame:
    """Return one row per word occurrence, plus a null-``word`` row per unambiguous token boundary.

    ``marked`` is true if the word has a trailing period, or if the boundary separates sentences.
    """

    def extract_features(piece: Column) -> Column:
        return F.struct(
            F.nullif(
                F.regexp_extract(F.lower(piece), _WORD_PATTERN, 1), F.lit("")
            ).alias("word"),
            piece.endswith(".").alias("is_dotted"),
            _ends_with(piece, "!?").alias("surely_ends"),
        )

    # Prepend "!" so that the first word of each text counts as a sentence starter.
    stripped_tokens = F.transform(
        whitespace_terms(F.concat(F.lit("! "), "text")), _strip_enclosing_chars
    )
    bigrams = texts.select(stripped_tokens.alias("bare")).selectExpr(
        "inline(transform(bare, (piece, i) -> (piece, get(bare, i + 1)))) AS (piece, next)"
    )
    next_word = F.regexp_extract("next", r"\A(\p{L}++|.?)", 1).alias("follower")
    word_struct = (
        "(word, is_dotted AS marked, if(is_dotted, follower, NULL) AS follower)"
    )
    boundary_struct = "(string(NULL) AS word, surely_ends AS marked, if(is_dotted, NULL, follower) AS follower)"
    return (
        bigrams.select(extract_features(F.col("piece")).alias("piece"), next_word)
        .select("piece.*", "follower")
        .selectExpr(
            f"inline(array(if(word IS NULL, NULL, {word_struct}), {boundary_struct}))"
        )
        .filter("word IS NOT NULL OR follower IS NOT NULL")
    )


def _with_abbreviations(
    texts: DataFrame, abbreviations: DataFrame, key: str
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Return the texts and a predicate matching normalized abbreviations, including the period.

    Short lists are inlined into the query plan. Otherwise, each text is joined to those it contains.
    """
    dotted = abbreviations.selectExpr("word || '.' AS core")
    collected = [row.core for row in dotted.take(MAX_INLINED_ABBREVIATIONS + 1)]
    if len(collected) <= MAX_INLINED_ABBREVIATIONS:
        return texts, lambda token: token.isin(collected)
    distinct_tokens = F.array_distinct(
        F.transform(whitespace_terms("text"), _normalize_token)
    )
    candidates = texts.select(key, F.explode(distinct_tokens).alias("core")).filter(
        "endswith(core, '.')"
    )
    matches_by_text = lookup_join(
        candidates, dotted, "core", "semi", bound=abbreviations
    ).groupBy(key)
    matches_by_text = matches_by_text.agg(F.collect_set("core").alias("own"))
    return texts.join(matches_by_text, key, "left"), lambda token: F.array_contains(
        "own", token
    ).eqNullSafe(True)


def _log_likelihood_ratio(
    successes: str, trials: str, share: float, baseline_share: float
) -> Column:
    """Return the binomial log-likelihood ratio of ``share`` against ``baseline_share``."""
    failures = F.col(trials) - F.col(successes)
    return F.col(successes) * log(share / baseline_share) + failures * log(
        (1 - share) / (1 - baseline_share)
    )


def _strip_enclosing_chars(piece: Column) -> Column:
    return F.btrim(piece, F.lit(ENCLOSING_CHARS))


def _normalize_token(piece: Column) -> Column:
    return F.lower(_strip_enclosing_chars(piece))


def _ends_with(piece: Column, marks: str) -> Column:
    return F.right(piece, F.lit(1)).isin(*marks)
