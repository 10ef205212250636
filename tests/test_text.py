"""Test tokenization, text cleaning and term counts. The malformed texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from reviewrank.functions import text
from reviewrank.operators import cleaning
from reviewrank.operators.cleaning import Cleaner
from reviewrank.plans.inputs import Inputs
from reviewrank.plans.text import (
    approx_frequent_terms,
    approx_vocabulary_sizes,
    derive_word_lists,
)
from tests import naive
from tests.support import as_rows, make_df, read_rows, sample_data_dir


def texts(spark, values):
    return make_df(spark, list(enumerate(values)), "id bigint, text string")


def apply_tokenizer(spark, tokenizer, values) -> list[list[str]]:
    return [
        terms
        for _, terms in sorted(
            as_rows(texts(spark, values).select("id", tokenizer("text")))
        )
    ]


def test_words_drop_punctuation_clitics_and_mixed_tokens(spark):
    cases = {
        "We didn't like the hotel's check-in.": "we did like the hotel",
        "2nd floor, $100/night...Great café!": "floor great café",
        "clean.Staff and/or pool": "pool",
        "I can't, won't": "i ca wo",
        "Mr. Lee's rooms": "mr lee rooms",
        "a\u00a0b\u3000c\x1fd\u200be": "a b c",
        None: "",
    }
    assert [
        " ".join(words) for words in apply_tokenizer(spark, text.words, cases)
    ] == list(cases.values())


def test_whitespace_and_word_tokenizers_differ_on_case_and_punctuation(spark):
    sentence = ["I didn't\u00a0like Check-in_2."]
    assert apply_tokenizer(spark, text.whitespace_terms, sentence) == [
        ["I", "didn't", "like", "Check-in_2."]
    ]
    assert apply_tokenizer(spark, text.word_terms, sentence) == [
        ["didn", "like", "check", "in_2"]
    ]


def test_single_pass_word_regex_matches_reference_tokenizer(spark):
    fragments = ["a", "n't", "'s", "'", ".", "-", ",", "1", " ", "!"]
    short_texts = [
        "".join(sequence)
        for size in range(6)
        for sequence in product(fragments, repeat=size)
    ]
    rng = random.Random(1)
    fragments += [
        "É",
        "宿",
        "𠀋",
        "'ll",
        ":",
        "\n",
        "\u00a0",
        "’",
        "n",
        "t",
        "/",
        "\u0301",
    ]
    long_texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    values = short_texts + long_texts

    expected = [naive.tokenize(value) for value in values]
    assert apply_tokenizer(spark, text.tokens, values) == expected
    assert apply_tokenizer(spark, text.words, values) == [
        list(filter(str.isalpha, t)) for t in expected
    ]


@pytest.mark.parametrize("limit", [0, 1000])
def test_lemmatization_rules(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "MAX_INLINED_REPLACEMENTS", limit)
    nouns = "room bus wolf box waltz beach dish woman city glass glas can ox axe axis ab ba as a"
    irregular = [("oxen", "ox"), ("axes", "axis"), ("axes", "axe"), ("cities", "town")]
    irregular += [
        ("rooms", None),
        ("xy", "ba"),
        ("xy", "ab"),
        ("ba", "ab"),
        ("boxs", ""),
    ]
    cleaner = Cleaner.from_word_lists(
        make_df(spark, [("can",), ("as",), ("Room",), (None,)], "word string"),
        make_df(spark, [(noun,) for noun in [*nouns.split(), "", None]], "word string"),
        make_df(spark, irregular, "form string, lemma string"),
    )
    cases = {
        "buses wolves boxes waltzes beaches dishes women": "bus wolf box waltz beach dish woman",
        "stayed s": "stayed s",
        # The shortest candidate is selected and is not lemmatized again.
        "glass glasses": "glas glass",
        # Irregular lemmas override the suffix rules even if not in the lexicon; nulls are ignored.
        "oxen axes cities boxs rooms": "ox axe cities boxs room",
        # Break ties by preferring the original word, then by code-point order.
        "ba xy": "ba ab",
        # Stop words are removed before lemmatization.
        "cans can as": "can",
        "can": "",
        None: "",
    }
    cleaned = sorted(cleaner.clean_text(texts(spark, cases)).collect())
    assert [row.text for row in cleaned] == list(cases.values())


@pytest.mark.parametrize("limit", [0, 100])
def test_removes_stop_words_whether_inlined_or_joined(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "MAX_INLINED_STOP_WORDS", limit)
    stop_words_df = make_df(
        spark, [("the",), ("the",), ("Pool",), (None,)], "word string"
    )
    df = texts(spark, ["The pool, the pool bar", "the", None])
    df = df.select("id", text.words("text").alias("words"))
    filtered_df = cleaning.remove_stop_words(df, stop_words_df, "id").select(
        "id", "content_words"
    )
    assert sorted(as_rows(filtered_df)) == [
        (0, ["pool", "pool", "bar"]),
        (1, []),
        (2, []),
    ]


def test_derive_word_lists_can_be_rerun_after_failure(spark, worked_example, tmp_path):
    with pytest.raises(AnalysisException):
        derive_word_lists(spark, f"{tmp_path}/no such folder", str(tmp_path))
    for _ in range(2):
        lexicon_df = derive_word_lists(spark, worked_example, str(tmp_path), min_uses=3)
    nouns = sorted(row.word for row in lexicon_df.collect())
    assert nouns == ["beach", "clean", "near", "noisy", "room", "street"]
    cleaner = Inputs(spark, str(tmp_path)).cleaner()
    sentence_df = texts(spark, ["We couldn’t say the streets would have pools"])
    assert cleaner.clean_text(sentence_df).first().text == "say street would pools"


def test_vocabulary_sizes_are_within_five_percent(spark):
    data_dir = sample_data_dir("sf0.01")
    counts = defaultdict(Counter)
    for _, place, _, _, body, _ in read_rows(data_dir, "reviews"):
        counts[place].update(naive.word_terms(body))
    counts.pop(None, None)
    n_corpus_terms = len(set().union(*counts.values()))

    rows = approx_vocabulary_sizes(spark, data_dir).collect()
    assert dict(row[:2] for row in rows) == {
        place: c.total() for place, c in counts.items()
    }
    for row in rows:
        n_terms = len(counts[row.offering_id])
        assert abs(row.n_terms - n_terms) <= 0.05 * n_terms
        assert abs(row.corpus_terms - n_corpus_terms) <= 0.05 * n_corpus_terms


def test_finds_frequent_terms_when_sketch_exceeds_capacity(spark):
    data_dir = sample_data_dir("sf0.01")
    min_support = 0.01
    counts = Counter(
        t for row in read_rows(data_dir, "reviews") for t in naive.word_terms(row[4])
    )
    stop_words = {word for (word,) in read_rows(data_dir, "stop_words")}
    threshold = min_support * counts.total()

    rows = approx_frequent_terms(spark, data_dir, min_support).collect()
    assert {term for term, n in counts.items() if n >= threshold} <= {
        row.term for row in rows
    }
    assert len(rows) == len({row.term for row in rows})
    for row in rows:
        assert counts[row.term] >= threshold / 2
        assert abs(row.n_uses - counts[row.term]) <= threshold / 4
        assert row.is_stop_word == (row.term in stop_words)


def test_sketches_are_empty_for_empty_input(spark, no_rows):
    assert approx_frequent_terms(spark, no_rows).collect() == []
    assert approx_vocabulary_sizes(spark, no_rows).collect() == []
