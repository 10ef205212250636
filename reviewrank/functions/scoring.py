"""BM25 and TF-IDF formulas, and helpers for comparing scores.

Most functions take and return SQL expression strings, so they compose inside ``selectExpr``.
"""

from reviewrank.schemas import ASPECTS

# Scores equal to this many decimals count as tied, so summation order cannot affect the ranking.
SCORE_DECIMALS = 9
SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


def score_sort_key(score: str, decimals: int = SCORE_DECIMALS) -> str:
    """Return a sort key equivalent to the rounded score, without the cost of decimal arithmetic."""
    return f"rint(({score}) * 1e{decimals})"


def okapi_idf(doc_freq: str, n_documents: int) -> str:
    """Return the raw BM25 IDF, which is negative for terms in more than half of the documents.

    An out-of-range ``doc_freq`` yields 0, so that such terms contribute nothing to sums.
    """
    raw_idf = f"ln({n_documents} - ({doc_freq}) + 0.5D) - ln({doc_freq} + 0.5D)"
    return f"if({doc_freq} >= 1 AND {doc_freq} <= {n_documents}, {raw_idf}, 0D)"


def smooth_idf(doc_freq: str, n_documents: int) -> str:
    """Return the smoothed IDF used by TF-IDF, which is at least 1."""
    return f"(ln({n_documents + 1}D / ({doc_freq} + 1)) + 1)"


def saturated_tf(tf, dl, avgdl, k1: float, b: float):
    """Apply BM25 saturation to ``tf`` for document length ``dl``, on columns or NumPy arrays."""
    return tf * (k1 + 1) / (tf + (dl * (k1 * b) / avgdl + k1 * (1 - b)))


def format_per_aspect(template: str) -> list[str]:
    """Format the template once per aspect, substituting the aspect name for ``{0}``."""
    return [template.format(aspect) for aspect in ASPECTS]


def all_finite() -> str:
    """Check that no aspect is infinite or NaN, as a mean over a rating like ``1e999`` would be."""
    return "(" + " AND ".join(format_per_aspect("abs({0}) < double('inf')")) + ")"


def rating_mse(left: str, right: str) -> str:
    """Return the MSE between two ``format_per_aspect`` templates; null if any rating is null."""
    return f"(({' + '.join(format_per_aspect(f'pow({left} - {right}, 2)'))}) / {len(ASPECTS)})"
