"""Regex patterns and word lists for detecting PII candidates and extracting their context features."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding names that are also common words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily
        Emma Fatima Greta Hannah Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lisa Lucía
        Margaret Maria Marie Mary María Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Luis
        Lukas Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas
        William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics, grouped by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    "unknown": "Dr Prof".split(),
}

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    *(
        "ich heiße",
        "je m'appelle",
        "je m’appelle",
        "me llamo",
        "mein name ist",
        "mi nombre es",
    ),
    *("my name is", "меня зовут"),
)

# Cues that typically appear directly before (left) or after (right) a person's name.
LEFT_CONTEXT_CUES = (
    *(
        "according to",
        "asked",
        "dear",
        "dijo",
        "interviewed",
        "married",
        "met",
        "replied",
        "sagte",
    ),
    *("said", "says", "thanked", "told", "traf", "written by", "wrote"),
)
RIGHT_CONTEXT_CUES = (
    *(
        "a dit",
        "asked",
        "died",
        "dijo",
        "married",
        "meets",
        "met",
        "replied",
        "sagte",
        "said",
    ),
    *(
        "says",
        "schrieb",
        "thanked",
        "told",
        "traf",
        "was born",
        "wrote",
        "сказал",
        "сказала",
    ),
)

# Particles occur within a name, conjunctions between names, and articles before non-person names.
PARTICLES = (
    "al bin da de del della den der di dos du ibn la le ten ter van von zu".split()
)
CONJUNCTIONS = "& and et und y и και".split()
ARTICLES = "a an das der die el la le les the this".split()

# Months and weekdays are capitalized even when they are not person names.
CALENDAR_WORDS = """
    january february march april may june july august september october november december
    monday tuesday wednesday thursday friday saturday sunday
""".split()

# Countries whose bank account numbers may contain letters.
_ALPHANUMERIC_IBAN_COUNTRIES = "BG|CH|CY|FR|GB|GI|GR|IE|IT|LI|LU|LV|MC|NL|RO|SM"

# Uncased scripts may have no space before PII, so word boundaries only consider cased letters.
_LETTER = r"\p{IsLC}"
_UNCASED = r"[\p{Lo}\p{Lm}\p{M}]"

_DOMAIN = r"@(?:[\p{L}\d-]{1,63}+\.){1,8}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_YEARS = r"(?:(?:19|20)\d\d[ -]){3}"
_SHORT_CARD = r"3\d{3}[ -]?\d{6}[ -]?\d{5}"
_SECRET_NAME = (
    "(?i:api[_-]?key|access[_-]?key|passwd|password|pwd|secret|secret[_-]?key|token)"
)
# Text after a colon is more likely prose than a secret, unless it is quoted or contains a digit.
_ASSIGNMENT = r"""["']? ?(?:= ?["']?|: ?(?:["']|(?=[^\s"',;&<>]{0,99}\d)))"""
_SECRET_VALUE = r"""(?=[^\s"',;&<>]*?\p{Alnum})[^\s"',;&<>]{5,}[^\s"',;&<>.)]"""
_KEY_BODY = r"[\p{Alnum}+/=\s]{32,}[\p{Alnum}+/=](?=\s*-----END|$)"
_AFTER_TRUNK_CODE = r"[1-9](?:(?:[ .]\d\d){4}|\d{1,3}[ /]\d{3,4} ?\d{4})(?![ .]\d)"

# Each entry is (PII kind, regex for the label to preserve, regex for the value to replace).
FORMATS = (
    (
        "email",
        "",
        rf"[\d{_LETTER}][\w.%+\-{_LETTER}]{{0,63}}+{_DOMAIN}{_LETTER}{{2,24}}",
    ),
    (
        "email",
        "",
        rf"(?<!\p{{L}}){_UNCASED}{{1,64}}+{_DOMAIN}(?:{_LETTER}{{2,24}}|\p{{L}}{{2}})",
    ),
    ("secret", _SECRET_NAME + _ASSIGNMENT, _SECRET_VALUE),
    (
        "secret",
        "AKIA|ASIA|AIza|gh[pousr]_|[sr]k_live_|sk-|xox[abp]-",
        r"\p{Alnum}[\w-]{15,}+",
    ),
    ("secret", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    ("secret", "PRIVATE KEY-----", _KEY_BODY),
    (
        "iban",
        _ALPHANUMERIC_IBAN_COUNTRIES,
        r"\d{2}(?: ?[A-Z\d]{4}){3,6}(?: ?[A-Z\d]{1,3})?(?<=\d)",
    ),
    ("iban", "[A-Z]{2}", r"\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?"),
    ("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    (
        "ipv6",
        r"[23fF]\p{XDigit}{3}",
        f"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    ),
    (
        "card",
        "",
        rf"(?<!\d\.)(?!{_YEARS})(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|{_SHORT_CARD})",
    ),
    ("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    ("phone", r"(?:\+1[ .-]?|1[.-])?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    ("phone", r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)", r"(?:\)?[ .-]?\(?\d){7,12}"),
    ("phone", "", r"(?<!\d[ .,])[2-9]\d\d [2-9]\d\d[ -]\d{4}(?![ .,]\d)"),
    ("phone", r"0(?<!\d[ .,:]0)", _AFTER_TRUNK_CODE),
)


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


# Mentions start at a word boundary. Plain lowercase words are rejected before any format is tried.
_START = rf"(?<![a-z])(?![a-z]++(?:[ ,][^=:]|\.\s)|\s)(?<![\d{_LETTER}])"
_END = rf"(?![\d{_LETTER}])"
_FORMAT_ALTERNATIVES = "|".join(f"(?:{label}){value}" for _, label, value in FORMATS)
_FORMATTED = rf"(?!\p{{Lu}}?+\p{{Ll}}++[ ,][^=:])(?:{_FORMAT_ALTERNATIVES})"

_TITLE = rf"{_any_of(chain(*TITLES.values()))}\.? "
# The second half of a hyphenated name must not be the label of a secret, as in ``Auth-Token: ...``.
_NAME = r"""\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{IsLC}*+(?:-\p{Lu}\p{Ll}++(?![\w-]*+["']? ?[=:]))?"""
_WITHIN_NAME = rf" (?:\p{{Lu}}\. ?){{0,3}}(?:{_any_of(PARTICLES)} ){{0,2}}"
_INTRODUCTION = f"(?iu:{_any_of(INTRODUCTIONS)}) "
_PERSON_CANDIDATE = (
    rf"(?=\p{{Lu}})(?:{_NAME}{_WITHIN_NAME}{_NAME}|{_TITLE}\p{{Lu}}"
    rf"|(?<=\p{{Ll}} )(?<={_INTRODUCTION}))"
)

# Matches every replacement candidate: formatted PII, and any capitalized word other than a title.
CANDIDATE = rf"{_START}(?:{_FORMATTED}|(?=\p{{Lu}})(?!{_TITLE})(?:{_NAME}|\p{{Lu}}{{2,}}+)){_END}"

# Number of characters on each side of a word to search for name cues.
CONTEXT_CHARS = 32


def may_have_mentions(text: Column) -> Column:
    """Check for formatted PII, a title, an introduction or two consecutive capitalized words."""
    return text.rlike(f"{_START}(?:(?:{_FORMATTED}){_END}|{_PERSON_CANDIDATE})")


def parse_formatted_value(candidate: Column) -> Column:
    """Parse a candidate into ``(kind, label, surface)``, or return null for a plain word.

    ``surface`` is the part to replace.
    """
    branches = []
    for kind, label_pattern, value_pattern in FORMATS:
        pattern = f"^({label_pattern})({value_pattern})$"
        label, surface = (
            F.regexp_extract(candidate, pattern, group) for group in (1, 2)
        )
        fields = (
            F.lit(kind).alias("kind"),
            label.alias("label"),
            surface.alias("surface"),
        )
        branches.append(F.when(candidate.rlike(pattern), F.struct(*fields)))
    return F.when(~candidate.rlike(r"^\p{Lu}\p{Ll}+\z"), F.coalesce(*branches))


def may_form_one_name(left: Column, separator: Column, right: Column) -> Column:
    """Check whether two candidates with ``separator`` between them could belong to the same name."""
    are_name_words = left.rlike(rf"^{_NAME}\z") & right.rlike(rf"^{_NAME}\z")
    return F.coalesce(
        separator.rlike(rf"^{_WITHIN_NAME}\z") & are_name_words, F.lit(False)
    )


def extract_context_features(
    left_context: Column, gap_before: Column, gap_after: Column
) -> dict[str, Column]:
    """Extract features from a word's left context and the text between it and adjacent candidates."""

    def preceded_by(pattern: str) -> Column:
        return left_context.rlike(rf"(?<!{_LETTER}){pattern}\z")

    title_patterns = {
        gender: rf"{_any_of(titles)}\.? (?:{_TITLE})*"
        for gender, titles in TITLES.items()
    }
    has_right_cue = gap_after.rlike(rf"^ {_any_of(RIGHT_CONTEXT_CUES)}(?!\p{{L}})")
    return {
        "title": F.coalesce(
            *(
                F.when(preceded_by(pattern), gender)
                for gender, pattern in title_patterns.items()
            )
        ),
        "is_introduced": preceded_by(_INTRODUCTION),
        "acts": has_right_cue | preceded_by(f"(?i){_any_of(LEFT_CONTEXT_CUES)} "),
        "has_article": preceded_by(f"(?i){_any_of(ARTICLES)} "),
        "continues_list": gap_before.rlike(rf"^(?:,|,? {_any_of(CONJUNCTIONS)}) \z"),
        "opens_sentence": gap_before.rlike(r"(?:^|[.!?\n]\P{L}*)\z"),
    }
