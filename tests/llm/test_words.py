"""Test batch tokenization against a regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewrank.llm.words import WORD_PATTERN, slice_by_cost, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é😀\xa0 \n\t\v", max_size=40), min_size=1, max_size=6
    )
)
def test_hashes_match_if_and_only_if_words_match(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    all_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_slice_by_cost_covers_input_and_splits_after_oversized_element():
    slices = list(slice_by_cost(np.array([3, 3, 3, 100, 1, 1]), 6))
    assert slices == [slice(0, 2), slice(2, 4), slice(4, 6)]
    assert list(slice_by_cost(np.zeros(0, int), 6)) == []
