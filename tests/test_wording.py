"""Test abbreviation detection, sentence splitting, spelling correction, plurals and opinion terms.

The edge-case reviews are synthetic.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewrank.operators import sentences
from reviewrank.operators.spelling import find_corrections
from reviewrank.plans import wording
from reviewrank.plans.inputs import Inputs
from reviewrank.plans.text import derive_word_lists
from reviewrank.schemas import ASPECTS
from reviewrank.sources.store import Store
from tests.support import (
    LARGE_DATA_LIMITS,
    assert_same_rows,
    make_df,
    read_rows,
    make_review,
    sample_data_dir,
    stars,
    write_tables,
)

TEXT_SCHEMA = "id bigint, text string"


def read_sample_texts() -> list[str]:
    return [row[4] or "" for row in read_rows(sample_data_dir("sf0.01"), "reviews")]


def test_detects_injected_and_renamed_abbreviations_with_few_false_positives(spark):
    texts = [re.sub(r"(?i)\bmr\.", "Qzx.", text) for text in read_sample_texts()[:3000]]
    names = ["Abara", "Okoro", "Lindqvist", "Tanaka"]
    texts += [f"We met Dr. {name} twice. Thanks to {name} too." for name in names * 3]
    texts += [
        f"It is approx. {n} steps, or {n} yards. Superb. The end." for n in range(2, 12)
    ]
    rows = sentences.find_abbreviations(
        make_df(spark, list(enumerate(texts)), TEXT_SCHEMA)
    ).collect()
    abbreviation_counts = {
        row.word: row.n_dotted for row in rows if row.is_abbreviation
    }
    assert (abbreviation_counts.pop("dr"), abbreviation_counts.pop("approx")) == (
        12,
        10,
    )
    assert abbreviation_counts.pop("qzx") > 200 and abbreviation_counts.pop("p.m") > 200
    assert sum(abbreviation_counts.values()) <= 0.002 * sum(
        row.n_dotted for row in rows
    )


@pytest.mark.parametrize("inlined", [5000, 0])
def test_splits_sentences_at_punctuation_but_not_abbreviations(
    spark, monkeypatch, inlined
):
    monkeypatch.setattr(sentences, "MAX_INLINED_ABBREVIATIONS", inlined)
    texts = [
        ' (MR.) Lee came\nat 3 p.m.  Why? "Fine." ) ok Mr. ',
        None,
        " \t",
        "Mr.. a.b!",
    ]
    abbreviations_df = make_df(spark, [("mr",), ("p.m",)], "word string")
    sentences_df = sentences.split_sentences(
        make_df(spark, list(enumerate(texts)), TEXT_SCHEMA), abbreviations_df, "id"
    )
    expected = [
        (0, 1, "(MR.) Lee came\nat 3 p.m.  Why?", ["lee", "came", "at", "why"]),
        (0, 2, '"Fine."', ["fine"]),
        (0, 3, ") ok Mr.", ["ok"]),
        (3, 1, "Mr..", ["mr"]),
        (3, 2, "a.b!", []),
    ]
    assert_same_rows(sentences_df, expected)


def test_corrections_match_brute_force_edit_search(spark):
    rng, letters = random.Random(3), "abé𝐱"
    words = ("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(1500))
    counts = {word: rng.choice([1, 1, 2, 3, 100, 200, 200, 20_000]) for word in words}
    expected = []
    for word, n in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            a + char + b[skip:]
            for a, b in splits
            for char in ("", *letters)
            for skip in (0, 1)
        }
        edits |= {a + b[1::-1] + b[2:] for a, b in splits}
        if candidates := sorted(
            (-counts[edit], edit) for edit in edits if counts.get(edit, 0) >= 100 * n
        ):
            expected.append((word, candidates[0][1], n, -candidates[0][0]))
    vocabulary_df = make_df(spark, list(counts.items()), "word string, n_uses bigint")
    assert_same_rows(find_corrections(vocabulary_df, vocabulary_df), expected)


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_LIMITS])
def test_corrects_typos_once_and_preserves_protected_words(
    spark, tmp_path, set_limits, limits
):
    set_limits(**limits)
    texts = [
        "room " * 20_000,
        "roam " * 200 + "then " * 100,
        "Rom, ROM! raam the broom ro",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        reviews=[make_review(i, None, text, None) for i, text in enumerate(texts)],
        stop_words=[("the",)],
        noun_lexicon=[("broom",)],
    )
    corrected_df = wording.correct_review_spelling(spark, data_dir, data_dir).filter(
        "review_id > 1"
    )
    assert_same_rows(corrected_df, [(2, "room room roam the broom ro", 3), (3, "", 0)])
    corrections_df = (
        Store(spark, f"{data_dir}/spelling")
        .read("corrections")
        .select("word", "correction")
    )
    assert_same_rows(
        corrections_df, [("rom", "room"), ("raam", "roam"), ("roam", "room")]
    )


def test_derived_word_lists_lemmatize_only_true_plurals(spark, tmp_path):
    nouns = ["wing", "carpet", "owner", "lift", "paint", "mattress"]
    texts = read_sample_texts() + [
        f"A brand new {noun} opened recently." for noun in nouns * 5
    ]
    reviews = [make_review(i, 1, text) for i, text in enumerate(texts)]
    assert Counter(re.findall(r"\w+", " ".join(texts)))["news"] > 20
    derive_word_lists(
        spark, write_tables(tmp_path / "in", reviews=reviews), str(tmp_path)
    )
    sentence_df = make_df(
        spark, [(0, "The news of the new rooms and hotels")], TEXT_SCHEMA
    )
    cleaned_df = Inputs(spark, str(tmp_path)).cleaner().clean_text(sentence_df)
    assert cleaned_df.first().text == "news new room hotel"


def test_opinion_correlations_match_numpy(spark, tmp_path):
    ratings = np.random.default_rng(1).integers(1, 6, (60, 7)).astype(float)
    ratings[:, 4] = 3
    term_masks = {
        "rude": ratings[:, 0] < 3,
        "great": ratings.sum(1) > 22,
        "hotel": np.full(60, True),
    }
    texts = (
        " ".join(2 * [term for term in term_masks if term_masks[term][i]])
        for i in range(60)
    )
    reviews = [
        make_review(i, None, text, stars(*ratings[i].tolist()))
        for i, text in enumerate(texts)
    ]
    reviews += [make_review(99, 1, "unused rude", stars(None))]

    def pearson(x: np.ndarray, y: np.ndarray) -> float | None:
        return float(np.corrcoef(x, y)[0, 1]) if x.std() and y.std() else None

    residuals = ratings - (ratings.sum(1, keepdims=True) - ratings) / 6
    expected = [
        (
            aspect,
            term,
            int(mask.sum()),
            pearson(mask, ratings[:, i]),
            pearson(mask, residuals[:, i]),
        )
        for i, aspect in enumerate(ASPECTS)
        for term, mask in term_masks.items()
    ]
    correlations_df = wording.aspect_opinion_terms(
        spark, write_tables(tmp_path, reviews=reviews)
    )
    assert_same_rows(correlations_df, expected)
