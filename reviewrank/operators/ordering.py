"""Row numbers, ranks, running totals and top-k selection without single-partition sorts."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.functions.scoring import SCORE_DECIMALS, score_sort_key
from reviewrank.operators.joins import lookup_join
from reviewrank.session import get_limit, get_shuffle_partitions
from reviewrank.sources.scratch import stage

# Low bits of ``monotonically_increasing_id`` that hold the row index; the rest is the partition id.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    per: Sequence[str],
    k: int,
    score_col: str,
    tie_break_col: str,
    rank_col: str = "rank",
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, with a 1-based rank in ``rank_col``.

    Ties are broken by ascending ``tie_break_col``. Spark applies the limit before and after the
    shuffle, so each task shuffles only ``k`` rows of a large group.
    """
    order_by = f"{score_sort_key(score_col, decimals)} DESC, {tie_break_col}"
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(per)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def with_average_ranks(
    df: DataFrame, per: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's ascending rank within its group, assigning tied rows their average rank.

    Values are bucketed into ranges about 3% wide, which are ranked independently in one shuffle.
    A range with a single distinct value needs no ordering, so it is salted to avoid skew.
    """
    keys = [*per, "range"]
    row_hash = F.xxhash64(*df.columns)
    bucketed = df.withColumn("level", F.expr(score_sort_key(value_col)))
    bucketed = bucketed.withColumn(
        "range", F.expr("rint(32 * sign(level) * ln(1 + abs(level)))")
    )
    aggregates = F.expr("count(*) AS n_in_range"), F.expr(
        "min(level) = max(level) AS is_tied"
    )
    range_window = Window.partitionBy(*per).orderBy("range")
    offset = F.sum("n_in_range").over(range_window) - F.col("n_in_range")
    ranges = stage(
        bucketed.groupBy(*keys).agg(*aggregates).withColumn("before", offset)
    )

    rows_per_salt = get_limit(df.sparkSession, "rowsPerSalt")
    salt = F.pmod(
        row_hash, F.expr(f"if(is_tied, ceil(n_in_range / {rows_per_salt}), 1)")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)}, share ORDER BY level)"
    min_plus_max_rank = (
        f"if(is_tied, 1 + n_in_range, rank() {over_clause} + count(*) {over_clause})"
    )
    return (
        lookup_join(bucketed, ranges, keys, bound=ranges, load="n_in_range")
        .withColumn("share", salt)
        .select(
            *df.columns, F.expr(f"before + {min_plus_max_rank} / 2").alias(output_col)
        )
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    counts: Mapping[str, Column],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add an exclusive running total for each named count, ordered by ``key``.

    The key must be numeric, unique and non-null, and ``df`` must be deterministic. Quantiles split
    the keys into one balanced range per shuffle partition. Each range is summed in its own task
    and offset by the total of the preceding ranges. Planning the ranges takes two passes, which
    scan ``outline`` if given: a cheaper-to-read copy of the key and counted columns.
    """
    outline = df if outline is None else outline
    n_ranges = max(2, get_shuffle_partitions(df.sparkSession))
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(set(outline.approxQuantile(key, probabilities, 0.1 / n_ranges)))
    key_range = get_range_index(F.col(key), boundaries)
    bucketed, outline = (
        table.withColumn("key_range", key_range) for table in (df, outline)
    )
    offsets = _compute_range_offsets(outline, len(boundaries) + 1, counts)
    running_window = (
        Window.partitionBy("key_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.get(offsets[name], "key_range")
        + F.sum(count).over(running_window)
        - count
        for name, count in counts.items()
    }
    return bucketed.withColumns(totals).drop("key_range")


def with_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers, in ascending order of a unique key."""
    return with_running_totals(df, key, {output_col: F.lit(1)})


def with_row_numbers_ordered_by(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Stage ``df`` and add consecutive 0-based row numbers by ascending ``order_by``, nulls first.

    Tied rows are numbered in arbitrary order and are spread across partitions like any others.
    """
    staged = stage(df.withColumn(output_col, F.monotonically_increasing_id()))
    sorted_df = staged.orderBy(*order_by, output_col).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = stage(sorted_df, replaces=staged)
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)).cast("array<bigint>"), partition_id)
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_BITS)
    )


def get_row_numbers_for_keys(df: DataFrame, key: str, wanted: Sequence[int]) -> Column:
    """Build an expression that maps a few ``wanted`` keys to their ``with_row_numbers`` values.

    Requires one counting pass and does not sort ``df``.
    """
    boundaries = sorted(wanted)
    key_range = get_range_index(F.col(key), boundaries)
    bucketed = df.select(key_range.alias("key_range"))
    return F.get(
        _compute_range_offsets(bucketed, len(boundaries) + 1, {"n": F.lit(1)})["n"],
        key_range,
    )


def get_range_index(key: Column, boundaries: Sequence[float]) -> Column:
    """Count the ascending ``boundaries`` that are at most ``key``, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.lit(list(boundaries))
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _compute_range_offsets(
    bucketed: DataFrame, n_ranges: int, counts: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an array of range start offsets for each count. Collects one row per range."""
    sums = [F.sum(count).alias(name) for name, count in counts.items()]
    range_totals = {
        row.key_range: row for row in bucketed.groupBy("key_range").agg(*sums).collect()
    }
    offsets = {}
    for name in counts:
        sizes = (
            range_totals[i][name] if i in range_totals else 0 for i in range(n_ranges)
        )
        offsets[name] = F.lit(list(accumulate(sizes, initial=0))).cast("array<bigint>")
    return offsets
