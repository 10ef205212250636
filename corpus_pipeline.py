"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labelled documents and the
benchmark, and processes the full output of the previous stage. All stages but the last return the
same columns as ``docs``.

Every stage reads texts without truncation, passes through extra columns regardless of name, and
returns no rows for empty input. Duplicate rows are treated identically until the second stage
deduplicates them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.llm import (
    decontamination,
    jaccard_join,
    jobs,
    mixing,
    neighbour_quality,
    pii,
)
from reviewrank.llm.corpus import read
from reviewrank.sources.scratch import release_staged, stage_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those a nearest-neighbour classifier scores as low quality."""
    labels = jobs.get_training_labels(read(spark, sf_dir, "labels"), "quality")
    model = neighbour_quality.fit_quality(read(spark, sf_dir, "documents"), labels)
    return docs.filter(model.score(F.col("text")) >= jobs.GOOD_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Null text is treated as empty, and blank text is grouped only with its exact duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts never match."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping every row. Null and blank texts are unchanged."""
    return pii.replace_pii(docs, jobs.get_surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by ``epoch``, to match the source weights.

    Null and blank texts contribute no words and are dropped.
    """
    return mixing.mix_sources(docs, mixing.cycled_weights(jobs.SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        result = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        release_staged(docs)
        docs = result
    return docs
