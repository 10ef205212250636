"""Normalize text for search: tokenize, remove stop words and lemmatize nouns."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.text import fill_missing_text, words
from reviewrank.operators.joins import is_broadcastable, lookup_join

# Regular English noun suffixes, as (plural, singular).
NOUN_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# The default stop word list is Spark's English list, minus these modal verbs and plus the
# fragments produced by tokenizing contractions.
MODAL_VERBS = ("could", "ought", "would")
CONTRACTION_STUBS = (
    "d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan "
    "shouldn wasn weren won wouldn"
).split()

# Lists up to these sizes are inlined in the query plan as literals.
MAX_INLINED_STOP_WORDS = 5000
MAX_INLINED_REPLACEMENTS = 200_000

# Spark map lookups are linear scans, so inlined tables are hashed into buckets of about this size.
_ENTRIES_PER_MAP = 4


@dataclass(frozen=True)
class Cleaner:
    """Cleans text with a single lookup in ``replacements(word, lemma)``.

    The lookup table contains every word that cleaning changes, with stop words mapped to the empty
    string. It is derived only from ``word_lists``, with at most three rows per input row, so it
    does not grow with the corpus and needs no prior pass to build a vocabulary.
    """

    replacements: DataFrame
    word_lists: DataFrame

    @classmethod
    def from_stop_words(cls, stop_words: DataFrame) -> "Cleaner":
        """Build a cleaner that removes ``stop_words(word)`` and leaves other words unchanged."""
        return cls(stop_words.selectExpr("word", "'' AS lemma").distinct(), stop_words)

    @classmethod
    def from_word_lists(
        cls, stop_words: DataFrame, lexicon: DataFrame, exceptions: DataFrame
    ) -> "Cleaner":
        """Build from ``stop_words(word)``, ``lexicon(word)`` and ``exceptions(form, lemma)``.

        A word's candidate lemmas are the word itself plus its listed irregular lemmas or, if it has
        none, its regular singular forms. The shortest candidate in the lexicon is selected,
        preferring the word itself on ties.
        """
        word_lists = stop_words.union(lexicon).union(exceptions.select("form"))
        nouns = lexicon.filter("word != ''").selectExpr(
            "word AS lemma", "true AS is_noun"
        )
        irregular_forms = lookup_join(
            exceptions.dropna(), nouns, "lemma", "left", bound=lexicon
        )
        candidates = (
            generate_noun_forms(nouns)
            .union(
                irregular_forms.selectExpr(
                    "form", "if(is_noun, lemma, NULL)", "'irregular'"
                )
            )
            .union(stop_words.selectExpr("word", "''", "'stop word'"))
        )
        if is_broadcastable(word_lists):
            candidates = candidates.coalesce(1)

        shortest = "min_by(lemma, if(lemma IS NULL, NULL, (length(lemma), lemma != word, lemma)))"
        lemma = f"if(any(kind = 'irregular'), {shortest} FILTER (WHERE kind != 'regular'), {shortest})"
        word_lemmas = candidates.groupBy("word").agg(F.expr(f"{lemma} AS lemma"))
        return cls(word_lemmas.filter("lemma != word"), word_lists)

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Add a ``lemma`` column and drop rows whose ``word`` is a stop word."""
        return self._replace(df).filter("lemma != ''")

    def lemmas(self, texts: DataFrame) -> DataFrame:
        """Explode ``text`` into one row per cleaned word, stored in ``text``, without a shuffle."""
        tokens = texts.withColumn("word", F.explode(words("text"))).drop("text")
        return self.lemmatize(tokens).drop("word").withColumnRenamed("lemma", "text")

    def clean(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``lemmas``, an array of its cleaned words in their original order.

        Small word lists are inlined and applied within each row. Larger ones require a join, after
        which words are regrouped by the other columns, so those must uniquely identify the row.
        """
        if self._inlined is not None:
            replaced = F.transform(words(fill_missing_text("text")), self._inlined)
            return texts.withColumn("lemmas", F.array_remove(replaced, "")).drop("text")
        key_columns = [column for column in texts.columns if column != "text"]
        tokens = texts.select(
            *key_columns, F.posexplode_outer(words("text")).alias("at", "word")
        )
        ordered_lemmas = "sort_array(collect_list(if(lemma != '', (at, lemma), NULL))).lemma AS lemmas"
        # Always keep each text's first row so that texts with no remaining words are not dropped.
        filtered_tokens = self._replace(tokens).filter(
            "lemma != '' OR coalesce(at, 0) = 0"
        )
        return filtered_tokens.groupBy(*key_columns).agg(F.expr(ordered_lemmas))

    def clean_text(self, texts: DataFrame) -> DataFrame:
        """Apply ``clean`` and join the lemmas with spaces to form the new ``text``."""
        return (
            self.clean(texts)
            .withColumn("text", F.array_join("lemmas", " "))
            .drop("lemmas")
        )

    @cached_property
    def _inlined(self) -> Callable[[Column], Column] | None:
        """An inlined word-to-lemma lookup function, or None if the table is too large to inline."""
        hashed = self.replacements.dropna().select("word", "lemma", F.hash("word"))
        rows = hashed.take(MAX_INLINED_REPLACEMENTS + 1)
        if len(rows) > MAX_INLINED_REPLACEMENTS:
            return None
        buckets = [{} for _ in range(len(rows) // _ENTRIES_PER_MAP + 1)]
        for word, lemma, word_hash in rows:
            buckets[word_hash % len(buckets)][word] = lemma
        lookup = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
        return lambda word: F.coalesce(
            lookup[F.pmod(F.hash(word), len(buckets))][word], word
        )

    def _replace(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, self.replacements, "word", "left", bound=self.word_lists
        )
        return joined.withColumn("lemma", F.expr("coalesce(lemma, word)"))


def generate_noun_forms(nouns: DataFrame) -> DataFrame:
    """Return ``(word, lemma, kind)`` for each noun's base form and suffix-based plural forms."""
    suffix_pairs = ", ".join(
        f"'{plural}', '{singular}'" for plural, singular in NOUN_ENDINGS
    )
    return (
        nouns.selectExpr(
            "lemma", f"explode(map('', '', {suffix_pairs})) AS (plural, singular)"
        )
        .filter("endswith(lemma, singular)")
        .selectExpr(
            "left(lemma, length(lemma) - length(singular)) || plural AS word",
            "lemma",
            "if(plural = '', 'own', 'regular') AS kind",
        )
    )


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return the default English stop words as a ``stop_words(word)`` table."""
    word_set = {*StopWordsRemover.loadDefaultStopWords("english"), *CONTRACTION_STUBS}
    word_column = F.explode(F.lit(sorted(word_set.difference(MODAL_VERBS))))
    return spark.range(1, numPartitions=1).select(word_column.alias("word"))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, key: str) -> DataFrame:
    """Add ``content_words``: the ``words`` array minus stop words, keeping order and duplicates.

    A small stop word list is inlined in the query plan to avoid a shuffle. A larger one requires a
    join, after which words are regrouped by ``key``, which must be unique.
    """
    stop_list = [
        row.word for row in stop_words.dropna().take(MAX_INLINED_STOP_WORDS + 1)
    ]
    if len(stop_list) <= MAX_INLINED_STOP_WORDS:
        return df.withColumn(
            "content_words", F.filter("words", lambda word: ~word.isin(stop_list))
        )
    texts = df.select(key, F.array_join("words", " ").alias("text"))
    cleaned = Cleaner.from_stop_words(stop_words).clean(texts)
    return df.join(cleaned.withColumnRenamed("lemmas", "content_words"), key)
