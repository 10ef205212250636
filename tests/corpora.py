"""Small test datasets. All reviews are synthetic, and some are deliberately malformed."""

import random
from math import nan

from tests.support import make_review, stars, utc

_RATINGS_WITHOUT_SLEEP = stars(3).replace(" 'sleep_quality': 3,", "")
_RATINGS_WITH_EXTRA_KEY = stars(3).replace("}", ", 'front_desk': 3}")

_WORKED_REVIEWS = [
    make_review(
        0, 10, "The rooms were clean and the pool was warm.", stars(5, 5, 5, 4, 5, 5, 4)
    ),
    make_review(1, 20, "Noisy street.", _RATINGS_WITHOUT_SLEEP),
    make_review(2, 10, "quiet room near the beach beach", stars(3, 5, 4, 4, 5, 3, 4)),
    make_review(
        3, 20, "Dirty room, noisy street. We didn't sleep!", stars(2, 1, 2, 3, 4, 1, 2)
    ),
    make_review(4, 30, "Clean rooms near the beach", stars(4, 4, 4, 4, 5, 4, 4)),
    make_review(5, 40, "clean room near the beaches", stars(3)),
    make_review(6, 50, "Great pool.", _RATINGS_WITH_EXTRA_KEY),
    make_review(
        7,
        50,
        "noisy street and a dirty room with slow check-in",
        stars(1, 2, 1, 2, 3, 1, 1),
    ),
    make_review(8, 60, "NOISY STREET SPA", stars(5, 4, 5, 3, 2, 5, 5)),
    make_review(9, 70, "It was so so.", stars(3, 4, 3, 3, 2, 4, 3)),
]
_WORKED_VALID_REVIEWS = [row for row in _WORKED_REVIEWS if row[0] not in (1, 6)]

# Small enough to verify by hand. Every valid review is also used as a query.
WORKED_EXAMPLE = {
    "reviews": _WORKED_REVIEWS,
    "eval_queries": [
        (row_id, row[1], row[4]) for row_id, row in enumerate(_WORKED_VALID_REVIEWS)
    ],
    "stop_words": [(word,) for word in "a and did it so the was we were with".split()],
    "noun_lexicon": [("room",), ("beach",)],
}

# Expected cleaned profile text for each place in the worked example.
WORKED_TEXTS = {
    10: "room clean pool warm quiet room near beach beach",
    20: "dirty room noisy street sleep",
    30: "clean room near beach",
    40: "clean room near beach",
    50: "noisy street dirty room slow",
    60: "noisy street spa",
    70: "",
}

_MAX_BIGINT = 2**63 - 1
_OUT_OF_RANGE_RATINGS = stars(4.5, 0, -1, 10, 3, 3, 3)
_RATINGS_WITHOUT_ROOMS = stars(4, 4, 4, 4, 4, 4, None)

# Covers nulls, duplicates, extreme IDs and places with missing or empty data.
EDGE_CASE_TABLES = {
    "reviews": [
        make_review(
            -9,
            -4,
            "The POOLS, the beaches... and geese!",
            stars(5),
            utc(2023, 11, 30, 23, 59),
        ),
        make_review(
            _MAX_BIGINT,
            -4,
            "pool\u00a0pool\r\nspa b",
            _OUT_OF_RANGE_RATINGS,
            utc(2023, 12, 1),
        ),
        make_review(2, -4, None, stars(None)),
        make_review(3, 7, "quiet room; passersby", stars(2), utc(2023, 12, 24)),
        make_review(4, 7, "", stars(1), utc(2023, 12, 31, 23)),
        make_review(
            5, _MAX_BIGINT, "quiet room; passersby", stars(1.5), utc(2019, 1, 1)
        ),
        make_review(6, 8, None, stars(1.5)),
        make_review(7, 9, "the and THE", stars(1.5)),
        make_review(
            10,
            11,
            "Café 宿 leaves pool thrills towels",
            _RATINGS_WITHOUT_ROOMS,
            utc(2020, 2, 29),
        ),
        make_review(
            15,
            11,
            "Café 宿 leaves pool thrills towels",
            _RATINGS_WITHOUT_ROOMS,
            utc(2020, 2, 29),
        ),
        make_review(
            9000,
            12,
            " room  pool's cans news ",
            stars(2, 3, 4, 5, 1, 2, 3),
            utc(2021, 5, 5),
        ),
        make_review(20, 12, "beach b 2nd check-in", stars(3), utc(2023, 12, 2)),
        make_review(21, None, "pool without a place", stars(3)),
        make_review(22, 13, "rejected", _RATINGS_WITHOUT_SLEEP),
        make_review(23, 13, "rejected", _RATINGS_WITH_EXTRA_KEY),
        make_review(24, 7, "rejected", "{'overall': 1, 'overall': 2}"),
        make_review(25, None, "NA", None),
        make_review(26, 12, 'back\\slash "quoted"\\', "{}"),
    ],
    "eval_queries": [
        (-1, -4, "quiet room room pool"),
        (2, 7, "quiet room passer-by"),
        (3, 8, "POOL Beach"),
        (4, 9, None),
        (5, 11, "b spa café"),
        (6, 12, "thrill leaf 宿 The geese"),
        (7, None, "pool"),
        (8, 13, "pool"),
        (9, 404, "pool"),
        (_MAX_BIGINT, -4, " "),
    ],
    "prior_results": [
        (-1, -4, 0.0, nan),
        (2, 99, None, 0.25),
        (3, 8, nan, nan),
        (7, 5, 0.5, 0.5),
        (50, 7, 2.0, 1.0),
        (51, 7, 2.0, 3.0),
        (52, 13, 0.125, None),
    ],
    "metric_updates": [
        (1, 2, 7, "bm25", 1.0, utc(2024, 3, 1, 23, 30)),
        (1, 2, 7, "bm25", 1.0, utc(2024, 3, 1, 23, 30)),
        (2, 2, 8, "bm25", 2.0, utc(2024, 3, 1, 23, 30)),
        (3, 50, 7, "em1", nan, utc(2024, 3, 2)),
        (4, 60, 1, "bm25", 4.0, utc(2024, 3, 3)),
        (5, 60, 2, "bm25", 5.0, utc(2024, 3, 2)),
        (6, 60, 3, "em1", 6.0, utc(2024, 3, 4)),
        (7, 60, 4, "em2", 7.0, utc(2024, 3, 5)),
        (8, 61, 5, "BM25", 8.0, utc(2024, 3, 5)),
        (9, 62, 6, "bm25", None, utc(2024, 3, 5)),
        (10, 51, 6, "em2", 0.0, utc(2024, 3, 5)),
    ],
    "stop_words": [
        (word,) for word in ("the", "the", "and", "can", "Pool", "room ", "", None)
    ],
    "noun_lexicon": [
        (word,)
        for word in (
            *"pool pool beach goose leaf leave passer-by towel can new news Spa".split(),
            *("thrill ", "", None),
        )
    ],
    "noun_exceptions": [
        ("geese", "goose"),
        ("geese", "goose"),
        ("leaves", "leave"),
        ("leaves", "leaf"),
        ("passersby", "passer-by"),
        ("thrills", "thrill "),
        ("news", "news"),
        ("towels", None),
        (None, "pool"),
    ],
}


def random_texts(seed: int, n_texts: int, n_words: int, longest: int) -> list[str]:
    """Generate random texts with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(n_words)]
    weights = [1 / (rank + 1) for rank in range(n_words)]
    lengths = (rng.randint(0, rng.randint(0, longest)) for _ in range(n_texts))
    return [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]
