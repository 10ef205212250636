"""Parse ratings literals such as ``{'service': 4.0, 'rooms': None}`` without evaluating them."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewrank.schemas import ASPECTS

STATUS_KEPT = "kept"
STATUS_MALFORMED = "malformed"
STATUS_MISSING_ASPECT = "missing_aspect"
STATUS_EXTRA_ASPECT = "extra_aspect"

# Quantifiers are possessive, so a string of any length is validated in one pass without recursion.
_WHITESPACE = r"[ \t\r\n]*+"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
_KEY = r"""(?:'[^'\\\p{Cc}]*+'|"[^"\\\p{Cc}]*+")"""
_VALUE = r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|None|null)"
_PAIR = f"{_KEY}{_COLON}{_VALUE}{_WHITESPACE}"
_DICT_LITERAL = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_PAIR}(?:,{_WHITESPACE}{_PAIR})*+)?\}}{_WHITESPACE}\z"

# One pair in a string that matches _DICT_LITERAL: group 2 is the key and group 3 the value.
_KEY_AND_VALUE = rf"""(['"])((?<=')[^']*+|[^"]*+)\1{_COLON}({_VALUE})"""


def parse_aspect_ratings(ratings: Column) -> Column:
    """Parse a flat dict literal into an aspect-to-rating map, or return null if it is malformed.

    Keys must be quoted and distinct; values must be JSON numbers, ``None`` or ``null``.
    """
    keys = F.regexp_extract_all(ratings, F.lit(_KEY_AND_VALUE), 2)
    values = F.regexp_extract_all(ratings, F.lit(_KEY_AND_VALUE), 3)
    well_formed = ratings.rlike(_DICT_LITERAL) & (F.array_distinct(keys) == keys)
    return F.when(
        well_formed, F.map_from_arrays(keys, values.try_cast("array<double>"))
    )


def validation_status(
    aspect_ratings: Column, aspects: Sequence[str] = ASPECTS
) -> Column:
    """Return the rejection reason for a ``parse_aspect_ratings`` result, or ``kept`` if valid."""
    missing_aspects = F.array_except(F.lit(list(aspects)), F.map_keys(aspect_ratings))
    return (
        F.when(aspect_ratings.isNull(), STATUS_MALFORMED)
        .when(F.size(missing_aspects) > 0, STATUS_MISSING_ASPECT)
        .when(F.size(aspect_ratings) > len(aspects), STATUS_EXTRA_ASPECT)
        .otherwise(STATUS_KEPT)
    )


def has_exact_aspects(ratings: Column, aspects: Sequence[str] = ASPECTS) -> Column:
    """Check whether the validation status is ``kept``, in one pass and without building a map.

    Each aspect captures an empty group when its key matches. The trailing backreferences match
    only if every group was captured. With as many pairs as aspects, each appeared exactly once.
    """
    key = "|".join(f"""(?:'{name}'|"{name}")()""" for name in map(re.escape, aspects))
    pair = rf"{_WHITESPACE}(?:{key}){_COLON}{_VALUE}{_WHITESPACE}(?:,(?!\}})|(?=\}}))"
    backrefs = "".join(rf"\{group}" for group in range(1, len(aspects) + 1))
    return ratings.rlike(
        rf"\A{_WHITESPACE}\{{(?:{pair}){{{len(aspects)}}}\}}{_WHITESPACE}\z{backrefs}"
    )


def extract_aspect_rating(ratings: Column | str, aspect: str) -> Column:
    """Extract one rating from a literal that passes ``has_exact_aspects``; null for ``None``."""
    name = re.escape(aspect)
    # Starting with the name lets the matcher skip ahead to it; the opening quote is checked after.
    pattern = rf"""{name}(?<=['"]{name})['"]{_COLON}({_VALUE})"""
    return F.regexp_extract(ratings, pattern, 1).try_cast("double")
