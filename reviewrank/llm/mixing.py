"""Mix sources to target weights using capped water-filling and seeded resampling."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.corpus import broadcast_or_salted_join, pack_row
from reviewrank.llm.words import WORD_PATTERN
from reviewrank.operators.joins import lookup_join, repartition_if_small
from reviewrank.session import get_shuffle_partitions
from reviewrank.sources.scratch import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

# Random draws lie in [0, _DRAW_RANGE). Sizes are aggregated by range bucket to avoid sorting an
# entire source in one task.
_DRAW_RANGE = 1 << 62
_RANGES_PER_PARTITION = 4


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name. The ``None`` key matches rows with a null source."""
    map_args = [
        item
        for name in weights
        if name is not None
        for item in (name, float(weights[name]))
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*map(F.lit, map_args)).cast("map<string,double>")
        null_weight = F.when(F.isnull("source"), float(weights.get(None, default)))
        weight = F.coalesce(
            F.try_element_at(weight_map, "source"), null_weight, F.lit(float(default))
        )
        return sources.withColumn("weight", weight)

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = sources.orderBy(F.asc_nulls_last("source"))
        partitioned = stage(sorted_sources.withColumn("part", F.spark_partition_id()))
        sizes = dict(partitioned.groupBy("part").count().collect())
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
        )
        local_index = F.expr(
            "row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
        )
        weight_index = (F.get(F.lit(list(offsets)), "part") + local_index) % len(
            weights
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]), weight_index.cast("int")
        )
        return partitioned.withColumn("weight", weight).drop("part")

    return assign_weights


def plan_mix(
    docs: DataFrame, weight_fn: SourceWeightFn, max_epochs: float = 3.0, seed: int = 42
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for every input row.

    Sizes are in words. The total corpus size is allocated to sources by weight, with each
    ``target`` capped at ``max_epochs`` times its source's size. Any excess is redistributed by
    weight until no cap is exceeded. A zero-weight source gets nothing, even if all others are
    capped.

    Every document is sampled once per full epoch of its source. For the fractional epoch, whole
    documents are sampled once more in a seeded random order, which brings the source's ``taken``
    words within half a document of its target. The result does not depend on partitioning.

    Null is treated as a regular source. Null or blank text has size 0 and no copies. Duplicate rows
    are counted separately but sampled together. Texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    doc_sizes = _stage_document_sizes(docs, seed)
    quotas = _compute_quotas(doc_sizes, weight_fn, max_epochs)
    plan = broadcast_or_salted_join(doc_sizes, quotas, "key", "draw").withColumn(
        "copies", _copy_count("size > 0")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame, weight_fn: SourceWeightFn, max_epochs: float = 3.0, seed: int = 42
) -> DataFrame:
    """Build the corpus described by ``plan_mix``, with one row per copy, numbered by ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    quotas = _compute_quotas(_stage_document_sizes(docs, seed), weight_fn, max_epochs)
    has_words = F.col("text").rlike(WORD_PATTERN).alias("has_words")
    docs_with_quotas = broadcast_or_salted_join(
        docs.select(pack_row(), has_words, *_sampling_keys(seed)), quotas, "key", "draw"
    )
    copies = F.array_repeat(F.lit(0), _copy_count("has_words").cast("int"))
    exploded = docs_with_quotas.select("row", F.posexplode(copies))
    row_with_epoch = F.col("row").withField("epoch", F.col("pos"))
    return exploded.select(row_with_epoch.alias("row")).select("row.*")


def _sampling_keys(seed: int) -> list[Column]:
    """Return a null-safe join key for the source and a seeded pseudorandom sort key."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)
    return [F.struct("source").alias("key"), draw.alias("draw")]


def _copy_count(has_words_expr: str) -> Column:
    return F.expr(f"if({has_words_expr}, whole_epochs + int(draw < cutoff), 0)")


def _stage_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    texts = repartition_if_small(docs.select("doc_id", "source", "text"), "doc_id")
    return stage(
        texts.select(
            "doc_id", "source", word_count.alias("size"), *_sampling_keys(seed)
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, weight_fn: SourceWeightFn, max_epochs: float
) -> DataFrame:
    """Compute each source's target, full epochs and cutoff below which a row gets an extra copy."""
    if max_epochs <= 0:
        raise ValueError("max_epochs must be positive")
    totals = doc_sizes.groupBy("key", "source").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS n_rows")
    )
    sources = stage(
        weight_fn(totals).withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    targets = (
        sources.withColumn(
            "target", F.least("cap", F.col("weight") * _solve_words_per_weight(sources))
        )
        .withColumn(
            "whole_epochs",
            F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
        )
        .withColumn("fraction", F.expr("target - whole_epochs * source_size"))
    )
    quotas = targets.join(
        _compute_sampling_cutoffs(doc_sizes, targets.select("key", "fraction")),
        "key",
        "left",
    )
    output_columns = ("key", "n_rows", "source_size", "target", "whole_epochs")
    return stage(quotas.selectExpr(*output_columns, "coalesce(cutoff, 0) AS cutoff"))


def _solve_words_per_weight(sources: DataFrame) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the corpus size."""
    estimate = 0.0
    while True:
        is_capped = f"weight * {estimate!r}D >= cap"
        remaining_words = f"sum(source_size) - sum(if({is_capped}, cap, 0))"
        uncapped_weight = f"sum(if({is_capped}, 0, weight))"
        (next_estimate,) = sources.selectExpr(
            f"try_divide({remaining_words}, {uncapped_weight})"
        ).first()
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _compute_sampling_cutoffs(doc_sizes: DataFrame, fractions: DataFrame) -> DataFrame:
    """Find the draw cutoff per source that samples closest to ``fraction`` words.

    Only the bucket in which the cumulative word count reaches that amount needs to be sorted.
    """
    bucket_width = _DRAW_RANGE // (
        _RANGES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    )
    bucketed = doc_sizes.selectExpr(
        "key", "draw", "size", f"draw - draw % {bucket_width} AS lowest"
    )
    cutoff_buckets = stage(
        bucketed.groupBy("key", "lowest")
        .agg(F.expr("sum(size) AS words"))
        .withColumn(
            "before",
            F.expr("sum(words) OVER (PARTITION BY key ORDER BY lowest) - words"),
        )
        .join(fractions, "key")
        .filter("before < fraction AND fraction <= before + words")
        .selectExpr("key", "lowest", "fraction - before AS missing")
    )
    midpoint = F.expr("sum(words) OVER (PARTITION BY key ORDER BY draw) - words / 2")
    return (
        lookup_join(bucketed, cutoff_buckets, ["key", "lowest"], bound=cutoff_buckets)
        .groupBy("key", "lowest", "missing", "draw")
        .agg(F.expr("sum(size) AS words"))
        .withColumn("midpoint", midpoint)
        .groupBy("key")
        .agg(F.expr("max(if(midpoint <= missing, draw + 1, lowest)) AS cutoff"))
    )
