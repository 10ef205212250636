"""Correct typos using word frequencies from the corpus itself.

Words one edit apart are matched by an equi-join on *variants*, where ``?`` is a one-letter wildcard.
Only the most frequent word per variant can be chosen, so the vocabulary side has one row per join
key and the join never enumerates all pairs of similar words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import words
from reviewrank.operators.joins import is_broadcastable, lookup_join
from reviewrank.sources.scratch import stage, stage_and_aggregate

# Filtering out this many frequent, correctly spelled words leaves very few tokens to shuffle.
_FREQUENT_WORDS = 100_000
_LONGEST_FREQUENT_WORD = 40

# Edits of ``word`` at position i, as (replacement SQL, number of letters replaced).
_REPLACED = ("'?'", 1)
_INSERTED = ("'?'", 0)
_DELETED = ("''", 1)
_TRANSPOSITION_EDIT = ("reverse(substr(word, i, 2))", 2)


def find_corrections(
    candidate_typos: DataFrame, vocabulary: DataFrame, ratio: int = 100
) -> DataFrame:
    """Return ``(word, correction, n_uses, correction_uses)`` from two ``(word, n_uses)`` tables.

    The correction is the most frequent vocabulary word that is at least ``ratio`` times as common and
    one insertion, deletion, substitution or transposition away. Ties are broken by code point order.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or a word would correct itself")
    best_choice = F.expr("min(choice) AS choice")
    variants_sql = _build_variants_sql(
        _REPLACED, _INSERTED, _DELETED, _TRANSPOSITION_EDIT
    )
    targets = vocabulary.filter(f"n_uses >= {ratio}").selectExpr(
        f"explode({variants_sql}) AS variant",
        "(-n_uses AS minus_uses, word AS correction) AS choice",
    )
    targets, variant_stats = stage_and_aggregate(
        targets.groupBy("variant").agg(best_choice),
        "coalesce(max(length(variant)), 0) AS longest",
    )
    variants = candidate_typos.filter(
        f"length(word) <= {variant_stats.longest}"
    ).selectExpr(
        "word",
        "n_uses",
        f"explode(array(word) || {_build_variants_sql(_REPLACED)}) AS variant",
    )
    return (
        lookup_join(variants, targets, "variant", bound=targets)
        .filter(f"-choice.minus_uses >= {ratio} * n_uses")
        .groupBy("word", "n_uses")
        .agg(best_choice)
        .selectExpr(
            "word",
            "choice.correction",
            "n_uses",
            "-choice.minus_uses AS correction_uses",
        )
    )


def apply_corrections(
    texts: DataFrame, corrections: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    """Apply stored corrections to each text's words and return ``(key, corrected_text, n_corrected)``.

    Only typos are regrouped by ``key``, which must be unique; other words stay in their source row.
    """
    tokens = texts.select(key, F.posexplode(words("text")).alias("at", "word"))
    if not is_broadcastable(corrections):
        short_words = vocabulary.filter(f"length(word) <= {_LONGEST_FREQUENT_WORD}")
        frequent_words = short_words.join(corrections, "word", "anti").orderBy(
            F.desc("n_uses"), "word"
        )
        tokens = tokens.join(
            F.broadcast(frequent_words.limit(_FREQUENT_WORDS)), "word", "anti"
        )
    typos_by_text = lookup_join(
        tokens, corrections, "word", bound=corrections, load="n_uses"
    ).groupBy(key)
    edits = stage(
        typos_by_text.agg(
            F.expr("map_from_entries(collect_list((at, correction))) AS edits")
        )
    )
    corrected_words = F.transform(
        words("text"), lambda word, pos: F.coalesce(F.col("edits")[pos], word)
    )
    return lookup_join(
        texts.select(key, "text"), edits, key, "left", bound=edits
    ).select(
        key,
        F.array_join(corrected_words, " ").alias("corrected_text"),
        F.expr("bigint(coalesce(array_size(map_keys(edits)), 0)) AS n_corrected"),
    )


def _build_variants_sql(*edits: tuple[str, int]) -> str:
    """Build SQL for the array of ``word`` variants, applying each edit at every position."""

    def build_edit_sql(replacement: str, n_replaced: int) -> str:
        variant = (
            f"left(word, i - 1) || {replacement} || substr(word, i + {n_replaced})"
        )
        last_pos = f"greatest(length(word) + 1 - {n_replaced}, 1)"
        return f"transform(sequence(1, {last_pos}), i -> {variant})"

    return f"concat({', '.join(build_edit_sql(*edit) for edit in edits)})"
