"""Column expressions that generate a surrogate for a PII entity and format it to match each mention."""

from collections.abc import Sequence
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewrank.llm.pii_patterns import GIVEN_NAMES

_NUMBER_KINDS = ("card", "iban", "phone", "ssn")
_NAME_KINDS = ("family", "female", "male", "unknown")

# Number of attempts that sample from GIVEN_NAMES, and that preserve a value's exact length. Later
# attempts use a growing value space, so surrogates stay unique even if a corpus exhausts a format.
_LISTED_ATTEMPTS, _EXACT_ATTEMPTS = 2, 8

# Per script: consonants, vowels, and suffixes (female given, male given, female family, male family).
_SYLLABLES = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", ("на", "слав", "нова", "нов")),
    "Greek": ("βγδκλμνπρστ", "αειο", ("νία", "νός", "πούλου", "πουλος")),
    "Latin": ("bdfgklmnprstv", "aeiou", ("na", "ro", "ton", "ton")),
}

# Maps each character class to the inclusive range that its replacements are sampled from.
_ALPHABETS = {
    r"\d": "09",
    r"[\p{Lu}&&\p{IsCyrillic}]": "АЯ",
    r"[\p{Lu}&&\p{IsGreek}]": "ΑΡ",
    r"\p{Lu}": "AZ",
    r"\p{IsCyrillic}": "ая",
    r"\p{IsGreek}": "αρ",
    r"\p{IsArabic}": "بغ",
    r"\p{IsHebrew}": "את",
    r"\p{IsDevanagari}": "कह",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHangul}": "가깋",
    r"\p{IsHan}": "一仿",
    r"\p{L}": "az",
}
_HEXADECIMAL = {r"\d": "09", "[a-f]": "af", "[A-F]": "AF"}
_ACCOUNT_CHARACTERS = {r"\d": "09", "[A-Z]": "AZ"}


def canonicalize(kind: Column, label: Column, surface: Column) -> Column:
    """Normalize a mention to the canonical value shared by all surface forms of its entity."""
    number = F.regexp_replace(surface, r"\P{Alnum}", "")
    return (
        F.when(kind == "iban", F.concat(label, number))
        .when(kind.isin(*_NUMBER_KINDS), number)
        .when(kind == "secret", surface)
        .otherwise(F.lower(surface))
    )


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a canonical surrogate from ``seed``, preserving kind, gender, script and format."""
    n_extra_chars = max(attempt - _EXACT_ATTEMPTS + 1, 0)
    template = F.concat(F.lit("0" * n_extra_chars), value)
    stem, tld = (F.regexp_extract(template, r"(.*)(\..*)", group) for group in (1, 2))
    account = _randomize_from_alphabets(
        _ACCOUNT_CHARACTERS, F.substr(template, F.lit(5)), seed
    )
    return (
        F.when(kind.isin(*_NAME_KINDS), _generate_name(kind, value, seed, attempt))
        .when(kind == "email", F.concat(_randomize_chars(stem, seed), tld))
        .when(kind == "ipv4", _generate_ipv4(value, seed, n_extra_chars))
        .when(
            kind == "card",
            _build_card_number(
                F.left(value, F.lit(1)), _random_digits(template, seed, skip=2)
            ),
        )
        .when(kind == "iban", _build_iban(F.left(value, F.lit(2)), account))
        .when(
            kind.isin(*_NUMBER_KINDS),
            F.concat(
                _random_choice("2345678", seed, 0), _random_digits(template, seed, 1)
            ),
        )
        .otherwise(_randomize_chars(template, seed))
    )


def format_surrogate(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators and casing to a canonical surrogate."""
    characters = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(surface, r"\p{Alnum}"),
        F.split(F.regexp_replace(surrogate, "^[A-Z]+", ""), ""),
        lambda separator, character: F.concat_ws("", separator, character),
    )
    with_casing = F.zip_with(
        F.split(surface, ""),
        characters,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin(*_NUMBER_KINDS), F.array_join(with_separators, ""))
        .when(
            kind.isin(*_NAME_KINDS) & (surface == F.upper(surface)), F.upper(surrogate)
        )
        .when(kind.isin(*_NAME_KINDS), F.initcap(surrogate))
        .when(kind == "secret", surrogate)
        .otherwise(F.array_join(with_casing, ""))
    )


def _random_int(n: Column | int, seed: Column, position: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n)).cast("int")


def _random_choice(
    choices: Sequence[str], seed: Column, position: Column | int
) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _random_int(len(choices), seed, position)
    ]


def _random_digits(template: Column, seed: Column, skip: int) -> Column:
    """Generate a string of ``length(template) - skip`` random digits."""
    positions = F.sequence(F.lit(skip + 1), F.length(template))
    return F.array_join(
        F.transform(positions, lambda position: _random_choice(digits, seed, position)),
        "",
    )


def _randomize_chars(template: Column, seed: Column) -> Column:
    """Randomize letters and digits, preserving script and case. Hex strings remain valid hex."""
    is_hexadecimal = template.rlike(r"^[\p{XDigit}:-]+$")
    hex_branch = F.when(
        is_hexadecimal, _randomize_from_alphabets(_HEXADECIMAL, template, seed)
    )
    return hex_branch.otherwise(_randomize_from_alphabets(_ALPHABETS, template, seed))


def _randomize_from_alphabets(
    alphabets: dict[str, str], template: Column, seed: Column
) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        branches = (
            F.when(
                char.rlike(pattern),
                _random_choice(_char_range(*bounds), seed, position),
            )
            for pattern, bounds in alphabets.items()
        )
        return F.coalesce(*branches, char)

    return F.array_join(F.transform(F.split(template, ""), replace_char), "")


def _char_range(first: str, last: str) -> list[str]:
    return [chr(code) for code in range(ord(first), ord(last) + 1)]


def _generate_ipv4(value: Column, seed: Column, n_extra_chars: int) -> Column:
    """Generate a valid IPv4 address, preserving each octet's length if ``n_extra_chars`` is 0."""

    def generate_octet(original: Column, position: Column) -> Column:
        if n_extra_chars:
            return _random_int(256, seed, position).cast("string")
        min_value, n_values = (
            F.lit(table)[F.length(original) - 1]
            for table in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _random_int(n_values, seed, position)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _build_card_number(network: Column, account: Column) -> Column:
    """Build a card number ending in a valid Luhn check digit."""
    payload = F.concat(network, account)

    def to_luhn_value(digit: Column, position: Column) -> Column:
        return F.when(
            position % 2 == 0, F.translate(digit, digits, "0246813579")
        ).otherwise(digit)

    luhn_values = F.transform(F.split(F.reverse(payload), ""), to_luhn_value).cast(
        "array<int>"
    )
    total = F.aggregate(luhn_values, F.lit(0), lambda acc, value: acc + value)
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with two check digits computed by ISO 7064 mod 97-10."""
    characters = F.split(F.concat(account, country, F.lit("00")), "")
    values = F.transform(characters, lambda character: F.conv(character, 36, 10))
    decimal_digits = F.split(F.array_join(values, ""), "").cast("array<int>")
    remainder = F.aggregate(
        decimal_digits, F.lit(0), lambda acc, digit: (10 * acc + digit) % 97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_name(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """Generate a name from random syllables and a gendered suffix.

    Early attempts sample given names from ``GIVEN_NAMES`` instead.
    """
    is_female = (kind == "female") | (
        (kind != "male") & value.rlike("(?:[aаяαηάή]|ου)$")
    )
    suffix_index = 2 * (kind == "family").cast("int") + (~is_female).cast("int")
    name_by_script = {}
    for script, (consonants, vowels, suffixes) in _SYLLABLES.items():
        syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
        stem = (
            _random_choice(syllables, seed, position)
            for position in range(2 + attempt // 2)
        )
        name = F.concat(*stem, F.lit(list(suffixes))[suffix_index])
        if attempt < _LISTED_ATTEMPTS:
            female, male = (
                _random_choice(GIVEN_NAMES[script, gender], seed, 0)
                for gender in ("female", "male")
            )
            name = F.lower(
                F.when(kind == "family", name).when(is_female, female).otherwise(male)
            )
        name_by_script[script] = name
    script_branches = (
        F.when(value.rlike(rf"\p{{Is{key}}}"), name)
        for key, name in name_by_script.items()
    )
    return F.coalesce(*script_branches, name_by_script["Latin"])
