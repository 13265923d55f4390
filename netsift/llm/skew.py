"""Joins and running totals that stay balanced under key skew. Uses built-in expressions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.runtime import get_shuffle_partitions

_SALT = "_salt"
_FAN_OUT = "_fan_out"
_SLICE = "_slice"
_CARRY = "_carry"

# Splits are hash-partitioned across tasks, so each task needs several to keep task sizes even.
_SPLITS_PER_TASK = 2
_SAMPLES_PER_SPLIT = 32


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per ``key``, spreading hot keys over many tasks.

    The rows of a hot key are salted by ``spread_by``, and its lookup row is replicated once per salt. ``df`` is also
    counted and sampled, so it should be cheap to read again. The sample affects load balancing, never the result.
    """
    salt_counts = F.broadcast(_estimate_salt_counts(df, key, spread_by))
    n_salts = F.coalesce(_FAN_OUT, F.lit(1))
    salt_hash = F.xxhash64(spread_by)
    # Null keys never match, so they can go to any partition.
    salted = df.join(salt_counts, key, "left").withColumn(
        _SALT, F.nvl2(F.col(key), F.pmod(salt_hash, n_salts), salt_hash)
    )
    replicated = lookup_df.join(salt_counts, key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source file's size and could broadcast either side.
    return (
        salted.drop(_FAN_OUT)
        .join(replicated.drop(_FAN_OUT).hint("merge"), [key, _SALT], how)
        .drop(_SALT)
    )


def _estimate_salt_counts(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Estimate the salt count of each key that exceeds one split. The result has at most one row per split."""
    n_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    stride = max(1, -(-df.count() // (n_splits * _SAMPLES_PER_SPLIT)))
    sample = df.where(F.pmod(F.xxhash64(key, spread_by), F.lit(stride)) == 0)
    salt_counts = sample.groupBy(key).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SPLIT).alias(_FAN_OUT)
    )
    return salt_counts.where(F.col(_FAN_OUT) > 1).withColumn(
        _FAN_OUT, F.least(_FAN_OUT, F.lit(n_splits))
    )


def with_cumulative_offsets(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    id_cols: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each group, in a seeded order.

    Rows are ordered by a hash of ``id_cols``, so the result does not depend on their physical layout. The hash's
    leading bits split each group into slices; a task sums within slices and adds the preceding slices' totals.
    """
    n_bits = (_SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *id_cols)
    sliced = df.withColumn(
        _SLICE,
        F.struct(
            F.col(group_col).alias("group"),
            F.shiftright(sort_hash, 64 - n_bits).alias("no"),
        ),
    )

    def exclusive_prefix_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    slice_totals = sliced.groupBy(_SLICE).agg(F.sum(amount).alias("total"))
    group_window = Window.partitionBy(f"{_SLICE}.group").orderBy(f"{_SLICE}.no")
    slice_offsets = slice_totals.select(
        _SLICE, exclusive_prefix_sum(F.col("total"), group_window).alias(_CARRY)
    )
    slice_window = Window.partitionBy(_SLICE).orderBy(sort_hash, *id_cols)
    joined = sliced.join(slice_offsets.hint("shuffle_hash"), _SLICE)
    return joined.withColumn(
        output_col, F.col(_CARRY) + exclusive_prefix_sum(amount, slice_window)
    ).drop(_SLICE, _CARRY)
