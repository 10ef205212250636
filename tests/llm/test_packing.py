"""Tests that packing preserves all tokens, needs little padding and matches a greedy BM25 search."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewrank.llm import jobs, token_ids
from reviewrank.llm.packing import explode_pieces, pack_documents
from reviewrank.llm.token_ids import default_tokenizer, encoder
from tests.llm.texts import make_documents_df, random_words, with_conflicting_columns
from tests.support import assert_same_rows, read_rows, sample_data_dir

TOKENIZER = Tokenizer.from_file(default_tokenizer())
TOKENIZER_JSON = Path(default_tokenizer()).read_text("utf-8")

EDGE_CASE_FRAGMENTS = [
    *"ab1'., \n\t\r\x1c\x85\xa0\u2003\u3000éà語🙂\0",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_topic_texts(n_topics: int, docs_per_topic: int) -> dict[int, str]:
    """Generate texts of common and topic-specific words, where the topic is `doc_id % n_topics`."""
    rng, texts = random.Random(5), {}
    for i in range(n_topics * docs_per_topic):
        topic_words = [
            f"t{i % n_topics}{word}"
            for word in random_words(rng.randint(8, 20), i, vocabulary=10)
        ]
        texts[i] = " ".join(
            topic_words + random_words(rng.randint(2, 12), -i, vocabulary=25)
        )
    return texts


def window_sizes(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_cached_word_encoding_matches_tokenizer(texts):
    actual = encoder(TOKENIZER_JSON)(pa.array(["skipped", *texts], pa.string())[1:])
    assert actual.to_pylist() == [encode_text(text)[:-1] for text in texts]


def test_encoder_handles_cache_overflow_and_other_tokenizers(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 3)
    texts = ["One, two; THREE four five", "", "five four six"]
    for filename in ("word_bpe_49k.json", token_ids.DEFAULT_TOKENIZER):
        tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        expected = Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
        for _ in range(2):
            assert encoder(tokenizer_json)(pa.array(texts)).to_pylist() == [
                e.ids for e in expected
            ]


def test_fills_each_window_with_top_scoring_unpacked_neighbours_of_seed(spark):
    texts = make_topic_texts(40, 3) | {500: "", 501: "Nothing shared!"}
    term_counts = {
        i: Counter(re.findall(r"\w+", text.lower())) for i, text in texts.items()
    }
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    avgdl = sum(terms.total() for terms in term_counts.values()) / len(texts)

    def bm25(seed_id: int, doc_id: int) -> float:
        tf = term_counts[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * term_counts[doc_id].total() / avgdl)
        idf = {
            t: math.log(1 + (len(texts) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in term_counts[seed_id]
        }
        return sum(idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in idf)

    remaining_ids = set(texts)
    for sequence in sorted(
        pack_documents(make_documents_df(spark, texts), window=200).collect()
    ):
        seed, *neighbours = sequence.pieces
        assert seed.score is None and (
            seed.start > 0 or seed.doc_id == min(remaining_ids)
        )
        remaining_ids.discard(seed.doc_id)
        for piece in neighbours:
            best_score = max(bm25(seed.doc_id, doc_id) for doc_id in remaining_ids)
            assert piece.score == pytest.approx(
                bm25(seed.doc_id, piece.doc_id), abs=0.01
            )
            assert piece.score == pytest.approx(best_score, abs=0.02)
            remaining_ids.remove(piece.doc_id)
    assert not remaining_ids


def test_packs_similar_texts_together_with_many_shards_regardless_of_partitioning(
    spark,
):
    docs_df = make_documents_df(spark, make_topic_texts(60, 12))
    packed_dfs = [
        pack_documents(docs_df.repartition(n), None, 256, 0, 128 << 10) for n in (1, 5)
    ]
    sequences = packed_dfs[0].collect()
    assert_same_rows(packed_dfs[1].collect(), sequences)
    pairs = [(row.pieces[0], piece) for row in sequences for piece in row.pieces[1:]]
    assert len({row.sequence_id >> 36 for row in sequences}) > 8
    assert sum(a.doc_id % 60 == b.doc_id % 60 for a, b in pairs) > 0.6 * len(pairs)


def test_preserves_all_tokens_for_edge_case_rows_and_skewed_keys(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "été <|endoftext|> 🙂")]
    rows += [(4, "long, " * 40_000), (5, "the same id"), *[(5, "the same row")] * 50]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 shard", "2 anchor"
    )
    sequences_df = pack_documents(docs_df, window=64, shard_bytes=16 << 10)
    pieces = sorted(
        explode_pieces(sequences_df).collect(), key=lambda p: (p.sequence_id, p.offset)
    )
    assert max(window_sizes(pieces)) == 64
    reassembled = []
    for piece in pieces:
        reassembled.append(
            (piece.doc_id, (reassembled.pop()[1] if piece.start else b"") + piece.ids)
        )
    assert Counter(reassembled) == Counter(
        (doc_id, serialize_token_ids(encode_text(text))) for doc_id, text in rows
    )


def test_breaks_ties_by_lowest_id_and_returns_no_sequences_for_empty_input(spark):
    (sequence,) = pack_documents(
        make_documents_df(spark, dict.fromkeys([7, 3, 9, 5], "tie"))
    ).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [3, 5, 7, 9]
    assert pack_documents(make_documents_df(spark, [])).count() == 0


def test_generated_documents_are_covered_exactly_with_little_padding(spark):
    data_dir = sample_data_dir("sf0.001")
    tokens_by_doc = {
        doc_id: encode_text(text)
        for doc_id, text, *_ in read_rows(data_dir, "documents")
    }
    pieces = sorted(jobs.packed_pieces(spark, data_dir).collect())
    packed_counts = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            serialize_token_ids(tokens[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sizes = window_sizes(pieces)
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)
