"""Learn abbreviations, spelling corrections, plurals and opinion terms from the review corpus."""

from pyspark.sql import DataFrame, SparkSession

from reviewrank.operators import sentences, spelling
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.opinions import find_opinion_terms
from reviewrank.operators.plurals import score_plural_candidates
from reviewrank.operators.reviews import get_valid_reviews
from reviewrank.plans.inputs import Inputs
from reviewrank.schemas import ASPECTS
from reviewrank.sources.scratch import resolve_output_dir, stage
from reviewrank.sources.store import Store


def learn_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the reviews alone which words take a period without ending a sentence."""
    return sentences.find_abbreviations(Inputs(spark, data_dir).reviews())


def split_review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into tokenized sentences, without splitting at learned abbreviations."""
    abbreviations = learn_abbreviations(spark, data_dir).filter("is_abbreviation")
    return sentences.split_sentences(
        Inputs(spark, data_dir).reviews(), abbreviations, "review_id"
    )


def correct_review_spelling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, ratio: int = 100
) -> DataFrame:
    """Correct each word at edit distance 1 from a far more frequent one, so it matches in search.

    Stop words, known nouns and words shorter than three letters are unchanged. The corrections are
    stored as ``spelling`` under ``output_dir``. Returns each review's corrected text and the number
    of words replaced.
    """
    inputs = Inputs(spark, data_dir)
    vocabulary = stage(inputs.vocabulary())
    nouns = inputs.table("noun_lexicon").toDF("lemma")
    content_words = inputs.cleaner().lemmatize(vocabulary.filter("length(word) >= 3"))
    candidates = lookup_join(content_words, nouns, "lemma", "anti", bound=nouns)
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/spelling")
    store.replace(
        {"corrections": spelling.find_corrections(candidates, vocabulary, ratio)}
    )
    corrections = store.read("corrections")
    return spelling.apply_corrections(
        inputs.reviews(), corrections, vocabulary, "review_id"
    )


def plural_evidence(
    spark: SparkSession, data_dir: str, min_lift: float = 1.0
) -> DataFrame:
    """Score each candidate plural-singular pair by context similarity."""
    inputs = Inputs(spark, data_dir)
    return score_plural_candidates(
        inputs.content_words(inputs.table("stop_words")), min_lift
    )


def aspect_opinion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each aspect's positive and negative terms, controlling for general sentiment."""
    inputs = Inputs(spark, data_dir)
    return find_opinion_terms(
        get_valid_reviews(inputs.reviews()).dropna(subset=ASPECTS), inputs.cleaner()
    )
