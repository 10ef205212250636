"""Tests for quality metrics against a pure-Python reference, and for line filters by example."""

import re
from collections import Counter

from reviewrank.llm import jobs
from reviewrank.llm.line_rules import (
    BOILERPLATE_PHRASES,
    NAVIGATION_LABELS,
    clean_lines,
)
from reviewrank.llm.words import WORD_PATTERN
from tests.llm.texts import make_documents_df, random_words, with_conflicting_columns
from tests.support import as_rows, assert_same_rows, read_rows, sample_data_dir


def base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (doc_id, *counts, len(words) < 50 or 2 * n_repeated_words > len(words))


def line_fails(line: str) -> bool:
    n_separators = sum(map(line.count, "|•·›")) + len(re.findall(" [>»/] ", line))
    n_symbols = sum(map(line.count, "#*$%&|<>{}~^")) + len(
        "".join(re.findall("[!?]{2,}", line))
    )
    return (
        n_separators >= 2
        and 25 * n_separators > len(line)
        or line.strip(" .…:<>«»[]") in NAVIGATION_LABELS
        or len(line) <= 200
        and any(phrase in line for phrase in BOILERPLATE_PHRASES)
        or not 20 <= len(line) <= 600
        and set(line).isdisjoint(".,;:!?…。，、！？؟،।")
        or 10 * n_symbols > len(line)
    )


def expected_filter_result(doc_id: int | None, text: str | None) -> tuple:
    counts = base_counts(doc_id, text)
    lines = [line.strip(" \t\v\f\r").lower() for line in (text or "").split("\n")]
    n_removed_chars = sum(len(line) for line in lines if line_fails(line))
    return (*counts, not counts[-1] and 5 * n_removed_chars <= 2 * sum(map(len, lines)))


def test_generated_documents_have_exact_counts_and_filter_results_match_labels(spark):
    data_dir = sample_data_dir("sf0.01")
    rows = as_rows(jobs.line_quality(spark, data_dir))
    expected = [
        expected_filter_result(*row[:2]) for row in read_rows(data_dir, "documents")
    ]
    assert_same_rows([row[:8] for row in rows], expected)
    labels = {row[0]: row[1] for row in read_rows(data_dir, "labels")}
    label_matches = [
        row[7] == (labels[row[0]] and not row[6]) for row in rows if row[0] in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_edge_case_rows_have_exact_counts(spark):
    texts = [
        None,
        "",
        " \n \n",
        "é😀\xa0x <b>\né😀\xa0x <b>\né😀\xa0x <b>\r",
        "a a a a",
        "a b c",
    ]
    texts += [
        " ".join(random_words(200_000, 1, 40)),
        " ".join(random_words(30, 2) + random_words(15, 3) * 2),
    ]
    rows = [*enumerate(texts), (5, "a b c"), (None, "|")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = [row[:8] for row in as_rows(clean_lines(docs_df))]
    assert_same_rows(actual, [expected_filter_result(*row) for row in rows])
    assert as_rows(clean_lines(docs_df.limit(0))) == []


def test_removes_failing_lines_and_rejects_document_only_above_removal_threshold(spark):
    body = " ".join(random_words(80, 1)) + ".\n\nA heading without any full stop"
    # Synthetic page boilerplate and spam.
    boilerplate = "Home | News | Shop\nRead more…\n© 2020, all rights reserved.\nWIN!!! $$$ NOW!!!\nok"
    spam = "\n".join(f"### {word} ***" for word in random_words(60, 2))
    docs_df = make_documents_df(
        spark, {1: f"{boilerplate}\n{body}", 2: f"{body}\n{spam}"}
    )
    violation_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    )
    cleaned_df = clean_lines(docs_df).select(
        "doc_id", "base_failed", "kept", *violation_cols, "text"
    )
    assert_same_rows(
        cleaned_df, [(1, False, True, 2, 1, 2, body), (2, False, False, 0, 0, 60, body)]
    )


def test_keeps_document_exactly_at_removal_threshold(spark):
    body = " ".join(random_words(80, 1))[:598] + "s."
    docs_df = make_documents_df(
        spark, {size: f"{body}\n{'#' * size}" for size in (400, 401)}
    )
    assert_same_rows(
        clean_lines(docs_df).select("doc_id", "kept"), [(400, True), (401, False)]
    )
