"""Distinguish true plurals from false suffix matches using word co-occurrence.

``rooms`` appears in the same contexts as ``room``, but ``news`` does not share those of ``new``. A
pair's *lift* measures how much more often the plural's context words occur near the singular than
near any word. Unlike cosine similarity, it is about 1 for unrelated words regardless of frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.operators.cleaning import generate_noun_forms
from reviewrank.operators.joins import lookup_join
from reviewrank.sources.scratch import stage, stage_and_aggregate

# Context window size, in content words on each side of an occurrence.
WINDOW = 2

# Smoothing term that caps the weight of rare context words, so chance co-occurrences can't dominate.
RARE_FRACTION = 0.001

# If either word occurs less often than this, context is unreliable and only the suffix rule applies.
MIN_OCCURRENCES = 20


def score_plural_candidates(documents: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Score candidate plurals by their lift, computed from ``content_words`` arrays.

    Returns ``(form, lemma, form_uses, lemma_uses, lift, is_plural)`` for each pair of words related
    by a regular suffix, where both occur at least ``MIN_OCCURRENCES`` times.
    """
    words = documents.select(F.explode_outer("content_words").alias("word")).dropna()
    vocabulary, totals = stage_and_aggregate(
        words.groupBy("word").agg(F.count("*").alias("n_uses")),
        "coalesce(sum(n_uses), 1) AS n",
    )
    frequent_words = vocabulary.filter(f"n_uses >= {MIN_OCCURRENCES}")
    pairs = stage(
        generate_noun_forms(frequent_words.selectExpr("word AS lemma"))
        .filter("kind = 'regular'")
        .selectExpr("word AS form", "lemma")
        .join(frequent_words.toDF("form", "form_uses"), "form")
        .join(frequent_words.toDF("lemma", "lemma_uses"), "lemma")
    )
    candidate_words = pairs.selectExpr(
        "stack(2, form, form_uses, lemma, lemma_uses) AS (word, n_uses)"
    )
    cooccurrences = stage(
        _count_neighbours(documents, stage(candidate_words.distinct()))
    )

    frequencies = vocabulary.selectExpr(
        "word AS neighbour", "n_uses", f"n_uses / {totals.n}L AS share"
    )
    form_contexts = cooccurrences.toDF("form", "neighbour", "near_form")
    form_contexts = lookup_join(
        form_contexts, pairs, "form", bound=pairs, load="form_uses"
    )
    form_contexts = lookup_join(
        form_contexts, frequencies, "neighbour", bound=frequencies, load="n_uses"
    )
    weight = f"near_form / (share + {RARE_FRACTION}D)"
    lemma_contexts = cooccurrences.toDF("lemma", "neighbour", "near_lemma")
    return (
        form_contexts.join(lemma_contexts, ["lemma", "neighbour"], "left")
        .groupBy("form", "lemma", "form_uses", "lemma_uses")
        .agg(
            F.expr(
                f"sum({weight} * coalesce(near_lemma, 0)) / sum({weight} * share) AS lift"
            )
        )
        .join(
            lemma_contexts.groupBy("lemma").agg(F.sum("near_lemma").alias("n")), "lemma"
        )
        .selectExpr("form", "lemma", "form_uses", "lemma_uses", "lift / n AS lift")
        .withColumn("is_plural", F.round("lift", 9) >= min_lift)
    )


def build_noun_exceptions(scored_pairs: DataFrame) -> DataFrame:
    """Build a ``noun_exceptions`` table that prevents forms from mapping to rejected lemmas.

    Suffix rules skip listed forms, so each form is mapped to itself and to its accepted lemmas.
    """
    allowed_lemmas = F.expr(
        "array(form) || collect_list(if(is_plural, lemma, NULL)) AS lemmas"
    )
    forms = scored_pairs.groupBy("form").agg(
        allowed_lemmas, F.every("is_plural").alias("is_regular")
    )
    return forms.filter("NOT is_regular").selectExpr("form", "explode(lemmas) AS lemma")


def _count_neighbours(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``(word, neighbour, count)`` for the words in a staged ``(word, n_uses)`` table."""
    offsets = (offset for offset in range(-WINDOW, WINDOW + 1) if offset)
    context_sql = ", ".join(f"get(content_words, i + {offset})" for offset in offsets)
    occurrences = documents.selectExpr(
        f"inline(transform(content_words, (word, i) -> (word, array({context_sql})))) AS (word, around)"
    )
    occurrences = lookup_join(
        occurrences, wanted.select("word"), "word", "semi", bound=wanted, load="n_uses"
    )
    cooccurrences = occurrences.select(
        "word", F.explode("around").alias("neighbour")
    ).dropna()
    return cooccurrences.groupBy("word", "neighbour").count()
