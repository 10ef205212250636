"""Brute-force Python reference implementations that refit the model for every query."""

from collections import Counter
from math import log, sqrt
from statistics import fmean

import numpy as np
import regex

_SPACE = r"\s\x1c-\x1f"


def tokenize(text: str) -> list[str]:
    text = regex.sub(r"""\.{2,}|--|[;@#$%&?!*()\[\]{}<>"`«»“”‘’„]""", " ", text.lower())
    text = regex.sub(r"[:,]([^0-9]|\Z)", r" \1", text)
    text = regex.sub(rf"\.'*([{_SPACE}]|\Z)", " ", text)
    text = regex.sub(rf"(n't|'s|'m|'d|'ll|'re|'ve|')([{_SPACE}]|\Z)", " ", text)
    return text.split()


def word_terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


def bm25_scores(
    documents: dict[int, str], own: int, query: str, k1: float = 1.5, b: float = 0.75
) -> dict[int, float]:
    term_counts = {
        place_id: Counter(text.split())
        for place_id, text in documents.items()
        if place_id != own
    }
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    raw_idf = {
        term: log(len(term_counts) - n + 0.5) - log(n + 0.5)
        for term, n in doc_freq.items()
    }
    idf_floor = 0.25 * fmean(raw_idf.values() or [0])
    avgdl = fmean([counts.total() for counts in term_counts.values()] or [0])

    def score_term(term: str, counts: Counter) -> float:
        idf = idf_floor if raw_idf[term] < 0 else raw_idf[term]
        tf, dl = counts[term], counts.total()
        return idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

    return {
        place_id: sum(
            (score_term(term, counts) for term in query.split() if term in counts), 0.0
        )
        for place_id, counts in term_counts.items()
    }


def tfidf_scores(documents: dict[int, str], own: int, query: str) -> dict[int, float]:
    vectors = unit_vectors({**documents, own: query})
    query_vector = vectors.pop(own)
    return {place_id: dot(query_vector, vector) for place_id, vector in vectors.items()}


def unit_vectors(documents: dict[int, str]) -> dict[int, dict[str, float]]:
    term_counts = {
        place_id: Counter(word_terms(text)) for place_id, text in documents.items()
    }
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    vectors = {}
    for place_id, counts in term_counts.items():
        weights = {
            t: tf * (log((1 + len(documents)) / (1 + doc_freq[t])) + 1)
            for t, tf in counts.items()
        }
        norm = sqrt(dot(weights, weights))
        vectors[place_id] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def dot(left: dict[str, float], right: dict[str, float]) -> float:
    return sum((weight * right.get(term, 0.0) for term, weight in left.items()), 0.0)


def rank_places(scores: dict[int, float]) -> list[int]:
    return sorted(scores, key=lambda place_id: (-round(scores[place_id], 9), place_id))


def top_matches(
    score_fn, documents: dict[int, str], queries: list[tuple], k: int
) -> list[tuple]:
    """Return each query's top-k matches as ``(row_id, offering_id, match_id, score, match_rank)``."""
    rows = []
    for row_id, offering_id, text in queries:
        scores = (
            score_fn(documents, offering_id, text or "")
            if offering_id in documents
            else {}
        )
        top_k = enumerate(rank_places(scores)[:k], start=1)
        rows += [
            (row_id, offering_id, match_id, scores[match_id], rank)
            for rank, match_id in top_k
        ]
    return rows


def as_matrix(entries: list[tuple]) -> tuple[list, list, np.ndarray]:
    """Convert ``(row, column, value)`` entries to sorted row keys, sorted column keys and a dense matrix."""
    rows, columns = (sorted({entry[axis] for entry in entries}) for axis in (0, 1))
    row_index, column_index = (
        {key: i for i, key in enumerate(keys)} for keys in (rows, columns)
    )
    matrix = np.zeros((len(rows), len(columns)))
    for row, column, value in entries:
        matrix[row_index[row], column_index[column]] = value
    return rows, columns, matrix


def normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)
