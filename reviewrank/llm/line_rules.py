"""Line-level cleaning: remove lines that fail a rule, then flag documents that lost too much."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.words import WORD_PATTERN, in_repeated_ngram, map_texts, split_words
from reviewrank.operators.joins import repartition_if_small

# Predicate on a trimmed, lowercased line with at least one word. True means the line fails.
LineRule = Callable[[Column], Column]

# Link and button labels, removed when they make up an entire line.
NAVIGATION_LABELS = (
    *(
        "about us",
        "back to top",
        "contact",
        "contact us",
        "home",
        "log in",
        "login",
        "menu",
    ),
    *("next", "next page", "previous", "previous page", "read more", "search", "share"),
    *("sign in", "sign up", "skip to content", "skip to main content"),
)

# Legal and technical phrases that mark lines of up to _NOTICE_CHARS characters as boilerplate.
BOILERPLATE_PHRASES = (
    *(
        "©",
        "all rights reserved",
        "alle rechte vorbehalten",
        "cookie policy",
        "enable javascript",
    ),
    *("licensed under", "lorem ipsum", "privacy policy", "released under the"),
    *(
        "subscribe to our",
        "terms of service",
        "terms of use",
        "todos los derechos reservados",
    ),
    *("tous droits réservés", "use cookies", "uses cookies"),
)
_NOTICE_CHARS = 200

# Prose is expected to have at least this many characters per symbol and per menu separator.
_CHARS_PER_SYMBOL, _CHARS_PER_SEPARATOR = 10, 25

# Unpunctuated lines outside this length range are fragments (shorter) or word lists (longer).
_FRAGMENT_CHARS, _WORD_LIST_CHARS = 20, 600

_IS_SYMBOL_BYTE = np.array([byte in b"#*$%&|<>" for byte in range(256)])
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


def fails_navigation(line: Column) -> Column:
    """Flag menus, breadcrumbs and standalone link labels."""
    n_separators = F.regexp_count(line, F.lit(r"[|•·›]| [>»/] "))
    is_menu = (n_separators >= 2) & (
        n_separators * _CHARS_PER_SEPARATOR > F.length(line)
    )
    return is_menu | F.btrim(line, F.lit(" .…:<>«»[]")).isin(*NAVIGATION_LABELS)


def fails_boilerplate(line: Column) -> Column:
    """Flag short boilerplate lines, such as copyright and cookie notices."""
    has_phrase = reduce(or_, map(line.contains, BOILERPLATE_PHRASES))
    return (F.length(line) <= _NOTICE_CHARS) & has_phrase


def fails_punctuation(line: Column) -> Column:
    """Flag excessive symbols or repeated punctuation, and unpunctuated fragments or word lists."""
    n_symbols = F.regexp_count(
        line, F.lit(r"[#*$%&|<>{}~^]|[!?](?:(?=[!?])|(?<=[!?]{2}))")
    )
    is_length_outlier = ~F.length(line).between(_FRAGMENT_CHARS, _WORD_LIST_CHARS)
    is_unpunctuated = is_length_outlier & ~line.rlike("[.,;:!?…。，、！？؟،।]")
    return is_unpunctuated | (n_symbols * _CHARS_PER_SYMBOL > F.length(line))


LINE_RULES = {
    "navigation": fails_navigation,
    "boilerplate": fails_boilerplate,
    "punctuation": fails_punctuation,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_ratio: float = 0.4,
    min_words: int = 50,
    max_repetition_ratio: float = 0.5,
) -> DataFrame:
    """Return each row's pre-cleaning metrics, ``kept`` flag and cleaned ``text``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    - ``base_failed``: under ``min_words``, or repeated words above ``max_repetition_ratio``.
    - ``n_<rule>_lines``: removed lines, each counted under the first rule that it fails.
    - ``lost_share``: the fraction of characters removed, measured on trimmed lines.
    - ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_removed_ratio``.

    Retained lines are unchanged, and blank lines are preserved. Null text is treated as empty: all
    its counts are 0 and ``kept`` is false. Rows are evaluated independently, regardless of id.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    texts = repartition_if_small(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text"), "doc_id"
    )
    counts = map_texts(
        _count_words,
        F.col("text"),
        ", ".join(f"{field} bigint" for field in _COUNT_FIELDS),
    )
    split_docs = texts.select(
        "doc_id", counts.alias("counts"), F.split("text", "\n").alias("lines")
    )
    evaluated_docs = split_docs.withColumn(
        "judged", _apply_line_rules(F.col("lines"), rules)
    )

    def count_failed_lines(name: str) -> Column:
        return F.size(F.filter("judged", lambda line: line.fault == name)).alias(
            f"n_{name}_lines"
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0).cast("bigint"), lambda acc, line: acc + line.size
        )

    nonblank_lines = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
    removed_lines = F.filter("judged", lambda line: line.fault.isNotNull())
    retained_lines = F.filter("judged", lambda line: line.fault.isNull())
    removed_ratio = F.coalesce(
        F.try_divide(count_chars(removed_lines), count_chars(F.col("judged"))),
        F.lit(0.0),
    )
    metrics = evaluated_docs.select(
        "doc_id",
        "counts.*",
        (F.size(nonblank_lines) - F.size(F.array_distinct(nonblank_lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        removed_ratio.alias("lost_share"),
        *map(count_failed_lines, rules),
        F.array_join(retained_lines["text"], "\n").alias("text"),
    )
    base_failed = (
        f"(n_words < {min_words} OR n_repeat_words > {max_repetition_ratio} * n_words)"
    )
    return metrics.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{base_failed} AS base_failed",
        f"NOT {base_failed} AND lost_share <= {max_removed_ratio} AS kept",
        "lost_share",
        *(f"n_{name}_lines" for name in rules),
        "text",
    )


def _apply_line_rules(lines: Column, rules: Mapping[str, LineRule]) -> Column:
    """Map each line to ``(text, size, fault)``, where ``fault`` names the first failed rule."""

    def evaluate_line(line: Column, normalized: Column) -> Column:
        failed_rule = F.when(normalized == "", F.lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(normalized), name)
        return F.struct(
            line.alias("text"),
            F.length(normalized).alias("size"),
            failed_rule.alias("fault"),
        )

    normalized_lines = F.transform(
        lines, lambda line: F.lower(F.btrim(line, F.lit(" \t\v\f\r")))
    )
    return F.zip_with(lines, normalized_lines, evaluate_line)


def _count_words(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    doc_indices = words.owners()

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, word_values, len(texts)).astype(np.int64)

    n_spaces = pc.binary_length(texts).to_numpy() - sum_by_document(
        words.ends - words.starts
    )
    symbol_word_indices = np.searchsorted(
        words.ends, np.flatnonzero(_IS_SYMBOL_BYTE.take(words.data)), "right"
    )
    counts = (
        np.diff(words.bounds),
        pc.utf8_length(texts).to_numpy() - n_spaces,
        np.bincount(doc_indices[symbol_word_indices], minlength=len(texts)),
        sum_by_document(in_repeated_ngram(words.hashes(), doc_indices, 3)),
    )
    return pa.StructArray.from_arrays(counts, _COUNT_FIELDS)
