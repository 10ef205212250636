"""Split text into tokens, words and search terms. Null text is always treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a text column to an array of its terms, preserving order and duplicates.
Tokenizer = Callable[[Column | str], Column]

# Bodies of two regex character classes: Unicode whitespace plus the four ASCII separators, and
# the punctuation that always ends a token.
_SPACE = r" \p{IsWhite_Space}\x1c-\x1f"
_PUNCTUATION = r""";@#$%&?!*()\[\]{}<>"`«»“”‘’„"""

_CLITIC = "(?:n't|'s|'m|'d|'ll|'re|'ve|')"

# Treebank-style replacements, applied in this order: punctuation; commas and colons outside
# numbers; periods that end a sentence; clitics and closing apostrophes.
_TOKEN_RULES = (
    (rf"\.{{2,}}|--|[{_PUNCTUATION}]", " "),
    (r"[:,]([^0-9]|\z)", " $1"),
    (rf"\.'*([{_SPACE}]|\z)", " "),
    (rf"{_CLITIC}([{_SPACE}]|\z)", " "),
)

# Boundaries a run of letters needs for the rules above to make it a separate token. They consume
# dashes, commas and colons in pairs from the left, so the number of them before a word matters.
_DELIMITER = rf"[{_SPACE}{_PUNCTUATION}]|\.\."
_BEFORE_WORD = rf"(?:{_DELIMITER}|\A|(?<!-)(?:--)++|(?<![:,])[:,](?:[:,]{{2}})*+)"
_AFTER_WORD = rf"(?= |{_CLITIC}?(?:\.'*+)?(?:{_DELIMITER}|\z|--|[:,](?![0-9])))"


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(fill_missing_text(text), F.lit(pattern), group)


def fill_missing_text(text: Column | str, fill_value: str = "") -> Column:
    """Replace null text with ``fill_value``."""
    return F.coalesce(text, F.lit(fill_value))


def whitespace_terms(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation. Used for BM25."""
    return _extract_matches(text, rf"[^{_SPACE}]+")


def split_terms_with_whitespace(text: Column | str) -> Column:
    """Split text like ``whitespace_terms``, but keep each term's trailing whitespace."""
    return _extract_matches(text, rf"[^{_SPACE}]++[{_SPACE}]*+")


def chunk_text(text: Column | str, n_chars: int = 65_536) -> Column:
    """Split text into chunks, each ending at the first whitespace after ``n_chars`` characters."""
    return _extract_matches(text, rf"(?s).{{1,{n_chars}}}+[^{_SPACE}]*+")


def word_terms(text: Column | str) -> Column:
    """Extract lowercased runs of two or more letters, numbers or underscores. Used for TF-IDF."""
    return _extract_matches(F.lower(text), r"[\p{L}\p{N}_]{2,}")


def tokens(text: Column | str) -> Column:
    """Lowercase and tokenize text, removing punctuation and clitics such as ``n't``."""
    text = F.lower(text)
    for pattern, replacement in _TOKEN_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return whitespace_terms(text)


def keep_alphabetic(all_tokens: Column | str) -> Column:
    """Keep only alphabetic tokens; ``check-in`` and ``2nd`` are dropped entirely."""
    return F.filter(all_tokens, lambda token: token.rlike(r"\A\p{L}+\z"))


def words(text: Column | str) -> Column:
    """Compute exactly ``keep_alphabetic(tokens(text))``, in one pass instead of six."""
    return _extract_matches(F.lower(text), rf"{_BEFORE_WORD}(\p{{L}}+){_AFTER_WORD}", 1)
