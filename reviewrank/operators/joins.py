"""Join and partitioning helpers that choose a strategy based on measured table sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.session import get_parallelism, get_limit, get_shuffle_partitions
from reviewrank.sources.scratch import stage

# Any key ranked below this cutoff accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# More salts than this per shuffle partition would not reduce skew any further.
_SALTS_PER_PARTITION = 4

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20

# Bytes per Bloom filter slot (an index and a 64-bit mask), and the number of bits each key sets.
_SLOT_BYTES, _BITS_PER_KEY = 16, 3


def hash_bucket(key: str, n_buckets: int | Column) -> Column:
    """Hash a key's values uniformly and deterministically into numbered buckets."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def stored_bytes(table: DataFrame) -> int:
    """Return the total file size of a stored or staged table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored or staged table is within the broadcast limit."""
    return stored_bytes(table) <= get_limit(table.sparkSession, "broadcastBytes")


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that is too small to use all cores. Larger tables are not shuffled."""
    return table if _has_full_parallelism(table) else partition_by(table, *keys)


def partition_by(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition for expensive per-row work, using all cores even if the table is small."""
    if _has_full_parallelism(table):
        return table.repartition(*keys)
    return table.repartition(get_parallelism(table.sparkSession), *keys)


def coalesce_small_partitions(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Coalesce rows read from a bucketed table to reduce Python worker startup overhead."""
    partitions_by_size = stored_bytes(table) // (2 * _MIN_SPLIT_BYTES)
    return rows.coalesce(
        max(partitions_by_size, 2 * get_parallelism(rows.sparkSession))
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    bound: DataFrame,
    load: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table (inner, left, semi or anti), avoiding hot-key skew.

    ``bound`` is a stored or staged table with a row for every row of ``table``. If it is within
    the broadcast limit, ``table`` is broadcast. Otherwise both sides are shuffled, and ``load``, a
    column of ``bound`` with the expected row count per key, determines which keys to salt. Any
    remaining skew is left to adaptive query execution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(bound):
        return rows.join(F.broadcast(table), keys, how)
    if load is None:
        return rows.join(table, keys, how)
    return salted_join(
        rows, table, keys, how, bound.selectExpr(*keys, f"{load} AS count")
    )


def partial_broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    bound: DataFrame,
    load: str,
) -> DataFrame:
    """Run an inner or left ``lookup_join`` on a heavily skewed key, such as a word.

    If the table is too large to broadcast in full, the keys with the highest ``load`` are still
    broadcast, so only rows with other keys are shuffled. ``table`` must also have the ``load``
    column, and ``rows`` must be cheap to read twice.
    """
    fraction = get_limit(rows.sparkSession, "broadcastBytes") / max(
        stored_bytes(bound), 1
    )
    if not 0 < fraction < 1:
        return lookup_join(rows, table, key, how, bound=bound, load=load)
    # The hot keys are broadcast twice, so use only half of the limit.
    [threshold] = bound.agg(F.percentile_approx(load, 1 - fraction / 2)).first()
    hot_keys = F.broadcast(table.filter(F.col(load) > threshold))
    cold_rows = lookup_join(
        rows.join(hot_keys, key, "anti"), table, key, how, bound=bound, load=load
    )
    return rows.join(hot_keys, key).unionByName(cold_rows)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    bound: DataFrame,
    unique: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` where hot keys are unknown or the table has many rows per key.

    If the table is too large to broadcast, ``rows`` is staged and each key is salted according to
    its output row count. Set ``unique`` to skip counting a table whose keys are unique.
    """
    if is_broadcastable(bound):
        return lookup_join(rows, table, on, how, bound=bound)
    rows, keys = stage(rows), list(on)
    key_counts = rows.groupBy(*keys).count()
    if not unique:
        table_counts = table.groupBy(*keys).agg(F.expr("count(*) AS n_partners"))
        output_count = F.expr("count * coalesce(n_partners, 1)")
        key_counts = key_counts.join(table_counts, keys, "left").withColumn(
            "count", output_count
        )
    return salted_join(rows, table, keys, how, key_counts)


def filter_by_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to a stored or staged table, which may contain duplicate keys."""
    keys = table.select(key)
    return rows.join(
        F.broadcast(keys) if is_broadcastable(table) else keys.distinct(), key, "semi"
    )


def filter_by_bloom(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``table``, plus some false positives, without shuffling them.

    Only a Bloom filter of the keys is broadcast, so the table can be any size. The key must have
    the same type on both sides.
    """
    slot = hash_bucket(
        key, max(get_limit(rows.sparkSession, "broadcastBytes") // _SLOT_BYTES, 1)
    )
    key_mask = " | ".join(
        f"shiftleft(1L, hash({key}, {n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bloom_filter = table.groupBy(slot.alias("slot")).agg(
        F.expr(f"bit_or({key_mask}) AS slot_bits")
    )
    probed = rows.withColumn("slot", slot).join(F.broadcast(bloom_filter), "slot")
    return probed.filter(f"({key_mask}) & ~slot_bits = 0").select(rows.columns)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
    rows_per_salt: int | None = None,
    salt_columns: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Join with hot keys salted in ``rows`` and replicated across all their salts in ``table``.

    ``key_counts`` has one row per key, with its expected row ``count``. A row's salt is a hash of
    its ``salt_columns`` (all columns by default). If set, ``n_tasks`` fixes the number of join
    tasks regardless of data size.
    """
    spark = rows.sparkSession
    rows_per_salt = rows_per_salt or get_limit(spark, "rowsPerSalt")
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    hot_keys = F.broadcast(
        key_counts.filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(ceil(count / {rows_per_salt}), {max_salts}) AS n_salts"
        )
    )
    row_salt = F.pmod(
        F.xxhash64(*(salt_columns or rows.columns)), F.expr("coalesce(n_salts, 1)")
    )
    all_salts = F.expr("explode(sequence(0, coalesce(n_salts, 1) - 1))")
    salted = (
        rows.join(hot_keys, keys, "left").withColumn("salt", row_salt).drop("n_salts")
    )
    replicated = (
        table.join(hot_keys, keys, "left").withColumn("salt", all_salts).drop("n_salts")
    )
    if n_tasks:
        salted, replicated = (
            t.repartition(n_tasks, *keys, "salt") for t in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _has_full_parallelism(table: DataFrame) -> bool:
    return stored_bytes(table) >= get_parallelism(table.sparkSession) * _MIN_SPLIT_BYTES
