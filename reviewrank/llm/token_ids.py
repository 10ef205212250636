"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries. Such tokenizers therefore run only on words
that are not in the worker's cache, which produces the same ids several times faster.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reviewrank.llm.words import NON_SPACE, iter_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Maximum number of words cached per worker, and number of words per tokenizer call.
_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 64

# Matches words that the pre-tokenizer regex would not split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_IS_ASCII_ALNUM = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids from a tokenizer's JSON definition.

    No special tokens are added, and truncation and padding are disabled. A null text is encoded as
    an empty list.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_per_word_encoding(json.loads(definition)):
        return _CachedWordEncoder(tokenizer)
    return partial(_encode_full_texts, tokenizer)


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    unsupported = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, model_options),
    )
    covers_all_bytes = sum(len(token) == 1 for token in model["vocab"]) >= 256
    return splits_words and covers_all_bytes and not any(unsupported)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = [pa.array([], _TOKEN_IDS_TYPE)]
    for chunk in iter_text_batches(texts):
        batch_texts = texts[chunk].fill_null("").to_pylist()
        encodings = tokenizer.encode_batch_fast(batch_texts, add_special_tokens=False)
        parts.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(parts)


class _CachedWordEncoder:
    """Per-word encoder that caches the first words it sees, covering nearly all frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

        # Plain words can skip regex splitting if delimited by a byte that is in no BPE merge.
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        pre_tokenize = self.merger.pre_tokenizer.pre_tokenize_str
        merged_chars = set("".join(token for token in vocabulary if len(token) > 1))
        delimiters = (
            byte
            for byte in map(chr, range(32))
            if pre_tokenize(byte)[0][0] not in merged_chars
        )
        always_merges = not getattr(tokenizer.model, "ignore_merges", True)
        self.divider = next(delimiters, None) if always_merges else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        # An added token, such as an end-of-text marker, may span several words.
        has_added_token = np.zeros(len(texts), bool)
        for token in self.added:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if not has_added_token.any():
            return self._by_words(texts)
        return _encode_conditionally(
            texts,
            has_added_token,
            partial(_encode_full_texts, self.tokenizer),
            self._by_words,
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_at_word_boundaries(texts)
        n_cached = len(self.words)
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self._encode_new(dict_array.dictionary[n_cached:])]
        )
        self.words, self.ids = (
            dict_array.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        ids_per_word = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if self.divider is None:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return _encode_conditionally(
            words, is_plain, self._merge_each, self._encode_each
        )

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of plain words as one string, with a delimiter after every word."""
        encode = self.merger.encode_batch_fast
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids_per_batch = (
            encode([self.divider.join([*batch, ""])])[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.uint32)
        ends = np.flatnonzero(ids == encode([self.divider])[0].ids[0])
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, and recover word boundaries from the tokens' byte lengths."""
        encode = partial(self.tokenizer.encode_batch_fast, is_pretokenized=True)
        batches = batched(words.to_pylist(), _WORDS_PER_CALL)
        ids_per_batch = (
            encode([batch], add_special_tokens=False)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.uint32)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends, "right")
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


def _encode_conditionally(
    texts: pa.Array, test: np.ndarray, if_true: Callable, if_false: Callable
) -> pa.ListArray:
    """Encode each text with the encoder selected by the ``test`` mask, preserving input order."""
    encoded = pa.concat_arrays(
        [if_false(texts.filter(~test)), if_true(texts.filter(test))]
    )
    return encoded.take(np.argsort(np.argsort(test, kind="stable")))


def _classify_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` without widening every byte to a 64-bit index."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries; return the pieces and each text's offset in them.

    A boundary falls between an ASCII alphanumeric and a following non-alphanumeric ASCII character,
    or before ASCII whitespace that follows a visible character.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_alnum = _classify_bytes(data, _IS_ASCII_ALNUM)
    is_visible = data > 0x20
    # All non-ASCII whitespace starts with byte C2, or has three bytes and starts with E1 to E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_visible[:-1] & ~_classify_bytes(data[1:], NON_SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)
