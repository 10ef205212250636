"""Detect person names among capitalized words using corpus-wide statistics.

1. A word is a *common word* (``is_ordinary``) if it is mostly lowercase mid-sentence, and a *given
   name* if it is in ``GIVEN_NAMES`` or regularly appears between a title and another name.
2. Adjacent words are grouped into a full name, unless a common word separates them.
3. A full name is classified as a *person* if enough of its mentions have a cue: a title, an
   introduction, a given name, or a verb such as "said". Names that share their first or last word
   with such names also qualify.
4. Each person has one gender across all documents. A standalone word resolves to the closest
   preceding person with that name in its document, falling back to the next one.

Only built-in DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join
from reviewrank.llm.pii_patterns import (
    ARTICLES,
    CALENDAR_WORDS,
    GIVEN_NAMES,
    LEFT_CONTEXT_CUES,
)
from reviewrank.operators.joins import is_broadcastable
from reviewrank.sources.scratch import stage

# Fraction of mentions that must have a cue. Using a ratio keeps noise from accumulating as evidence.
EVIDENCE_RATIO = 0.05

_MID_SENTENCE_WORD = r" (?<=[\p{L},] )(\p{L}++)(?![\w.-]*+@)"
_DOC_WINDOW = "OVER (PARTITION BY doc ORDER BY place)"
_GENDER_VOTES_SQL = (
    "count_if(title = 'female' AND {0}) - count_if(title = 'male' AND {0}) AS votes"
)
_MAJORITY_GENDER_SQL = (
    "CASE WHEN votes > 0 THEN 'female' WHEN votes < 0 THEN 'male' END"
)


def find_names(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc, place, surface, kind)`` for each word that is part of a person's name.

    ``words`` holds the capitalized words in ``texts``, with the ``extract_context_features`` columns
    and the ``joins_previous`` and ``joins_next`` flags. ``kind`` is ``family`` or a given name's gender.
    """
    words = words.withColumn("word", F.lower("surface"))
    name_parts = stage(
        _with_full_names(
            broadcast_or_salted_join(words, _build_lexicon(words, texts), "word", "doc")
        )
    )
    classified = broadcast_or_salted_join(
        name_parts.filter("n_parts > 1"),
        _classify_full_names(name_parts),
        "name",
        "doc",
        "left",
    )
    classified = classified.unionByName(
        name_parts.filter("n_parts = 1"), allowMissingColumns=True
    )

    direct_kind_sql = """CASE
        WHEN NOT (is_certain OR coalesce(is_person, false)) THEN NULL
        WHEN is_last AND (n_parts > 1 OR title IS NOT NULL OR NOT is_given) THEN 'family'
        ELSE coalesce(nullif(title, 'unknown'), person_gender, gender, 'unknown') END"""
    word_window = "OVER (PARTITION BY doc, word ORDER BY place {})"
    nearest_kinds = (
        f"last(kind, true) {word_window.format(order)}" for order in ("ASC", "DESC")
    )
    resolved_kind = F.expr(f"if(may_refer, coalesce({', '.join(nearest_kinds)}), kind)")
    resolved = classified.withColumn("kind", F.expr(direct_kind_sql)).withColumn(
        "kind", resolved_kind
    )
    return resolved.filter("kind IS NOT NULL").select("doc", "place", "surface", "kind")


def _build_lexicon(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Build and stage ``(word, n_rows, is_ordinary, is_given, gender)`` for candidate name words."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count_if(joins_next) AS n_leading",
        "count_if(joins_next AND (title IS NOT NULL OR is_introduced)) AS n_given",
        _GENDER_VOTES_SQL.format("joins_next"),
        "any(joins_previous OR joins_next OR title IS NOT NULL OR is_introduced) AS may_be_name",
    )
    candidates = stage(
        words.groupBy("word").agg(*map(F.expr, agg_exprs)).filter("may_be_name")
    )
    occurrences = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(_MID_SENTENCE_WORD))).alias("w")
    )
    occurrences = occurrences.select("w", F.lower("w").alias("word"))
    if is_broadcastable(candidates):
        occurrences = occurrences.join(
            F.broadcast(candidates.select("word")), "word", "semi"
        )
    case_stats = occurrences.groupBy("word").agg(
        F.expr("2 * count_if(w = word) > count(*) AS is_lower")
    )

    word = F.col("word")
    gender_branches = (
        F.when(word.isin([*map(str.lower, names)]), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    )
    listed_gender = F.coalesce(*gender_branches)
    is_ordinary = word.isin(*ARTICLES, *CALENDAR_WORDS, *LEFT_CONTEXT_CUES) | F.expr(
        "is_lower IS TRUE"
    )
    is_inferred_given = F.expr(f"n_given > {EVIDENCE_RATIO} * n_leading")
    return stage(
        candidates.join(case_stats, "word", "left").select(
            *("word", "n_rows", is_ordinary.alias("is_ordinary")),
            (listed_gender.isNotNull() | is_inferred_given).alias("is_given"),
            F.coalesce(listed_gender, F.expr(_MAJORITY_GENDER_SQL)).alias("gender"),
        ),
        replaces=candidates,
    )


def _with_full_names(words: DataFrame) -> DataFrame:
    """Add the full ``name`` that each word belongs to, and the context features of that mention."""

    def lag_sql(sql: str) -> str:
        return f"lag({sql}) {_DOC_WINDOW}"

    # After a title or a given name, even a common word is part of the name, as in "Mrs. Kim Park".
    follows_name_cue = lag_sql("is_given OR is_introduced OR title IS NOT NULL")
    can_extend_name = (
        f"NOT (is_ordinary OR {lag_sql('is_ordinary')} OR is_given AND joins_next)"
    )
    continues_name = F.expr(
        f"joins_previous AND ({follows_name_cue} OR {can_extend_name})"
    )
    continues_list = f"continues_list AND place - 1 <=> {lag_sql('place')}"
    deduplicated = words.repartition("doc").dropDuplicates(["doc", "place"])
    grouped = deduplicated.withColumn("continues", continues_name).selectExpr(
        "*",
        f"count_if(NOT continues) {_DOC_WINDOW} AS mention",
        f"count_if(NOT (continues OR {continues_list})) {_DOC_WINDOW} AS list",
    )
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    mention_window = (
        f"OVER (PARTITION BY doc, mention ORDER BY place {unbounded_frame})"
    )
    is_certain = "title IS NOT NULL OR is_introduced OR is_given AND joins_next"
    list_has_cue = "any(acts) OVER (PARTITION BY doc, list)"
    is_ambiguous = F.expr("is_ordinary AND opens_sentence") | F.col("word").isin(
        CALENDAR_WORDS
    )
    return grouped.withColumn("may_refer", F.col("acts") | ~is_ambiguous).selectExpr(
        *("doc", "place", "surface", "word", "is_given", "may_refer"),
        f"struct(first(word) {mention_window} AS first, last(word) {mention_window} AS last) AS name",
        f"count(*) {mention_window} AS n_parts",
        f"place = last(place) {mention_window} AS is_last",
        f"first(title) {mention_window} AS title",
        f"first(gender) {mention_window} AS gender",
        f"first({is_certain}) {mention_window} AS is_certain",
        f"first(has_article) {mention_window} AS has_article",
        f"{list_has_cue} AS acts",
    )


def _classify_full_names(name_parts: DataFrame) -> DataFrame:
    """Classify multi-word names and stage the result as ``(name, n_rows, is_person, person_gender)``."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count_if(is_certain OR acts AND NOT has_article) AS n_shown",
        "2 * count_if(has_article) > count(*) AS is_thing",
        _GENDER_VOTES_SQL.format("is_last"),
    )
    name_stats = classified = stage(
        name_parts.filter("n_parts > 1").groupBy("name").agg(*map(F.expr, agg_exprs))
    )
    has_evidence = f"n_shown > {EVIDENCE_RATIO} * n_rows"
    for part in ("first", "last"):
        word_has_evidence = F.expr(
            f"avg(int({has_evidence})) > {EVIDENCE_RATIO} AS by_{part}"
        )
        word_stats = name_stats.groupBy(F.col(f"name.{part}").alias("word"))
        word_stats = stage(
            word_stats.agg(word_has_evidence, F.expr("count(*) AS n_rows"))
        )
        keyed = classified.selectExpr(
            "name", f"name.{part} AS word", "struct(*) AS known"
        )
        classified = broadcast_or_salted_join(keyed, word_stats, "word", "name").select(
            "known.*", f"by_{part}"
        )
    is_person = f"NOT is_thing AND ({has_evidence} OR by_first OR by_last) AS is_person"
    return stage(
        classified.selectExpr(
            "name", "n_rows", is_person, f"{_MAJORITY_GENDER_SQL} AS person_gender"
        )
    )
