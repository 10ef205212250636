"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

A text's logit is a bias, plus the weight of each distinct term, plus the inner product of the
factor vectors of every pair of its terms. These pairwise interactions capture what a linear model
cannot: two words that are harmless separately but abusive together, or vice versa.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from reviewrank.llm.training import Examples, sample_examples
from reviewrank.llm.words import (
    ALPHANUMERIC,
    enumerate_runs,
    map_texts,
    split_words,
    iter_text_batches,
)

# Terms are words and their prefixes of these lengths, which act as stems for inflected forms.
_STEM_LENGTHS = range(3, 8)
_UTF8_WIDTH = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right") + 1

# Minimum document frequency for a term to get parameters (count) and to be common (fraction).
_LEAST_EXAMPLES, _COMMON_SHARE = 2, 0.005

# A term is underfit if the errors on its examples reach both this mean and this total.
_UNEXPLAINED_MEAN, _UNEXPLAINED_TOTAL = 0.25, 2.5

# Multiplier on the L2 penalty and Adam epsilon for the factors of rare, underfit terms.
_RARE_TERM_L2_PENALTY = 0.01

# A term's association with the labels counts only beyond this many standard errors.
_NOISE_FACTOR = 2.5

# _LEAST_SLOPE is Adam's epsilon. Updates scale with gradients below it, so rare terms learn slowly.
_BATCH_ROWS = 128
_STEP_SIZE = 0.1
_LEAST_SLOPE = 1e-2
_WEIGHT_PENALTY, _FACTOR_PENALTY = 1e-4, 1e-3


class ToxicityModel(NamedTuple):
    """A factorization machine. Row i of ``weights`` and ``factors`` belongs to ``terms[i]``."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic.

        Null or blank texts are scored on the bias alone, which gives 0.5 if there were no training
        examples. Identical texts get identical scores, and there is no length limit.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(self))
        return map_texts(
            lambda texts: ToxicityModel(*broadcast_model.value).predict(texts),
            text,
            "double",
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts."""
        logits, _ = self.forward(_Bags.of(*hash_terms(texts), len(texts), self.terms))
        return pa.array(_sigmoid(logits))

    def forward(self, bags: "_Bags") -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's logit and sum of factor vectors, in time linear in its term count."""
        factors = self.factors[bags.terms]
        factor_sums = np.zeros((len(bags.damping), factors.shape[1]))
        for dimension, values in enumerate(factors.T):
            factor_sums[:, dimension] = bags.total(values)
        interactions = (
            np.vecdot(factor_sums, factor_sums)
            - bags.total(np.einsum("ij,ij->i", factors, factors))
        ) / 2
        return (
            self.bias
            + bags.total(self.weights[bags.terms])
            + bags.damping * interactions,
            factor_sums,
        )


class _Bags(NamedTuple):
    """Sparse bag-of-words features as (text index, model row) pairs, sorted by text."""

    owners: np.ndarray
    terms: np.ndarray
    # Most term pairs in a long text co-occur by chance, so its interactions are down-weighted.
    damping: np.ndarray

    @classmethod
    def of(
        cls,
        text_indices: np.ndarray,
        terms: np.ndarray,
        n_texts: int,
        vocabulary: np.ndarray,
    ) -> "_Bags":
        rows = np.searchsorted(vocabulary, terms).astype(np.int32)
        in_vocabulary = np.append(vocabulary, -1)[rows] == terms
        term_counts = np.bincount(text_indices, minlength=n_texts)
        return cls(
            text_indices[in_vocabulary],
            rows[in_vocabulary],
            1 / np.sqrt(np.maximum(term_counts, 1)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.damping))

    def take(self, text_indices: np.ndarray) -> "_Bags":
        starts, stops = np.searchsorted(self.owners, [text_indices, text_indices + 1])
        new_indices, offsets = enumerate_runs(stops - starts)
        return _Bags(
            new_indices,
            self.terms[starts[new_indices] + offsets],
            self.damping[text_indices],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    n_steps: int = 400,
    max_rows: int = 8192,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on labelled documents. With ``rank`` 0 it reduces to logistic regression.

    ``max_rows`` and ``max_bytes`` limit the sample (see ``sample_examples``) and therefore the
    model size, since the vocabulary comes only from the sample. Other columns are ignored.
    """
    return train(sample_examples(docs, labels, max_rows, max_bytes), rank, n_steps)


def train(examples: Examples, rank: int, n_steps: int) -> ToxicityModel:
    """Fit on common and discriminative terms, then refit with rare terms that have high residuals.

    Learning factors for every rare term at once would mostly overfit the examples.
    """
    texts, labels = examples
    if not len(labels):
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), np.zeros((0, rank)), 0.0
        )
    batches = [
        (chunk.start, *hash_terms(texts[chunk])) for chunk in iter_text_batches(texts)
    ]
    text_indices = np.concatenate([start + indices for start, indices, _ in batches])
    hashes = np.concatenate([terms for _, _, terms in batches])
    terms, doc_freqs, scales = _compute_term_scales(
        hashes, labels[text_indices] == 1, labels
    )

    def fit(
        term_mask: np.ndarray, reg_multipliers: np.ndarray
    ) -> tuple[ToxicityModel, _Bags]:
        bags = _Bags.of(text_indices, hashes, len(labels), terms[term_mask])
        term_arrays = terms[term_mask], scales[term_mask], reg_multipliers[term_mask]
        return _fit_with_adam(*term_arrays, bags, labels, rank, n_steps), bags

    is_common = doc_freqs >= _COMMON_SHARE * len(labels)
    model, bags = fit(is_common | (scales > 0), np.ones(len(terms)))
    errors = np.abs(_sigmoid(_predict_logits(model, bags)) - labels)
    error_indices = np.flatnonzero((errors >= _UNEXPLAINED_MEAN)[text_indices])
    error_bags = _Bags.of(
        text_indices[error_indices], hashes[error_indices], len(labels), terms
    )
    error_sums = np.bincount(error_bags.terms, errors[error_bags.owners], len(terms))
    is_underfit = error_sums >= np.maximum(
        _UNEXPLAINED_MEAN * doc_freqs, _UNEXPLAINED_TOTAL
    )
    if not rank or not (is_added := is_underfit & ~is_common).any():
        return model
    return fit(
        is_common | (scales > 0) | is_added,
        np.where(is_added, _RARE_TERM_L2_PENALTY, 1),
    )[0]


def _predict_logits(model: ToxicityModel, bags: _Bags) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(bags.damping)), len(bags.damping) // _BATCH_ROWS + 1
    )
    return np.concatenate([model.forward(bags.take(rows))[0] for rows in batches])


def _fit_with_adam(
    terms: np.ndarray,
    scales: np.ndarray,
    reg_multipliers: np.ndarray,
    bags: _Bags,
    labels: np.ndarray,
    rank: int,
    n_steps: int,
) -> ToxicityModel:
    """Minimize the L2-regularized log loss with Adam on seeded mini-batches."""
    rng = np.random.default_rng(0)
    # One row per term holds its weight and factors; the last row holds the bias.
    params = rng.normal(0, 0.01, (len(terms) + 1, 1 + rank))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    reg_scale = np.ones_like(params)
    reg_scale[:-1, 1:] = reg_multipliers[:, None]

    def build_model() -> ToxicityModel:
        return ToxicityModel(
            terms, scales * params[:-1, 0], params[:-1, 1:], float(params[-1, 0])
        )

    for step in range(1, n_steps + 1):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = bags.take(rows)
        logits, factor_sums = build_model().forward(batch)
        errors = (_sigmoid(logits) - labels[rows]) / _BATCH_ROWS
        damped_errors = errors * batch.damping

        def sum_by_term(text_values: np.ndarray) -> np.ndarray:
            return np.bincount(batch.terms, text_values[batch.owners], len(terms))

        gradient = reg_scale * params * [_WEIGHT_PENALTY, *[_FACTOR_PENALTY] * rank]
        gradient[-1] = errors.sum()
        gradient[:-1, 0] += scales * sum_by_term(errors)
        gradient[:-1, 1:] -= sum_by_term(damped_errors)[:, None] * params[:-1, 1:]
        for dimension in range(rank):
            gradient[:-1, 1 + dimension] += sum_by_term(
                damped_errors * factor_sums[:, dimension]
            )
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.01, 1 / step)
        denominator = np.sqrt(second_moment) + reg_scale * _LEAST_SLOPE
        params -= _STEP_SIZE * (1 - step / n_steps) * first_moment / denominator
    return build_model()


def _compute_term_scales(
    hashes: np.ndarray, is_toxic: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the terms that recur in the examples, their document frequencies and weight scales.

    The scale is the term's log-count ratio between the classes, shrunk to discount noise (based on
    Wang and Manning, 2012), so thousands of neutral words in a long text add nothing to its logit.
    """
    terms, doc_freqs = np.unique(hashes, return_counts=True)
    toxic_hashes = np.sort(hashes[is_toxic])
    n_toxic = np.searchsorted(toxic_hashes, terms, "right") - np.searchsorted(
        toxic_hashes, terms
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    log_ratio = np.log(
        (n_toxic / prior + 1) / ((doc_freqs - n_toxic) / (1 - prior) + 1)
    )
    z_score = (n_toxic - prior * doc_freqs) / np.sqrt(prior * (1 - prior) * doc_freqs)
    scales = np.abs(log_ratio) * np.maximum(
        1 - _NOISE_FACTOR / np.maximum(np.abs(z_score), _NOISE_FACTOR), 0
    )
    return [
        column[doc_freqs >= _LEAST_EXAMPLES] for column in (terms, doc_freqs, scales)
    ]


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and 32-bit hashes of each text's distinct terms, sorted by text.

    The second occurrence of a word or stem is a separate term, flagged by the lowest bit.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = split_words(normalized, ALPHANUMERIC)
    text_bits = words.owners().astype(np.uint64) << 32
    stem_ends = words.starts
    pair_arrays = [text_bits | words.hashes() >> 32]
    for n_chars in range(1, _STEM_LENGTHS.stop):
        stem_ends = stem_ends + _UTF8_WIDTH[words.data[stem_ends]]
        longer_indices = np.flatnonzero(stem_ends < words.ends)
        words = words._replace(
            starts=words.starts[longer_indices], ends=words.ends[longer_indices]
        )
        text_bits = text_bits[longer_indices]
        stem_ends = stem_ends[longer_indices]
        if n_chars in _STEM_LENGTHS:
            pair_arrays.append(
                text_bits | ~words._replace(ends=stem_ends).hashes() >> 32
            )
    pairs = np.sort(np.concatenate(pair_arrays).view(np.int64) & ~1)
    is_first = np.diff(pairs, prepend=-1) > 0
    is_second = np.append(False, is_first)[:-1] & ~is_first
    distinct_pairs = (pairs + is_second)[is_first | is_second]
    return (distinct_pairs >> 32).astype(np.int32), distinct_pairs.astype(np.uint32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
