"""Distributed row numbers and running totals that avoid moving a whole table or group into one task.

Rows are range-partitioned by sort key into slices. Each slice is processed independently and then offset by
the totals of the preceding slices. This handles skew: a group that holds most of the rows simply spans more
slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.numbers import constant_array
from netsift.runtime import materialize, get_shuffle_partitions

_SLICE, _GROUP = "_slice", "_group"

# Slices are hash-partitioned across tasks, so several per partition are needed to keep task sizes balanced.
_RANGES_PER_PARTITION = 8
_MIN_SLICES, _MAX_SLICES = 256, 100_000
_SAMPLES_PER_RANGE = 20


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number when sorted by the unique key ``order_by``.

    Range bounds come from a sample, so the sorted partitions are materialized before anything relies on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        sorted_df.withColumns(
            {
                _SLICE: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sliced.groupBy(_SLICE).agg(F.count("*"), F.min(output_col))
    stats_by_id = {
        partition_id: (size, first_id)
        for partition_id, size, first_id in partition_stats.collect()
    }
    sizes, first_ids = zip(
        *[
            stats_by_id.get(partition_id, (0, 0))
            for partition_id in range(max(stats_by_id, default=0) + 1)
        ]
    )
    offsets = [
        start - first_id
        for start, first_id in zip(accumulate(sizes, initial=0), first_ids)
    ]
    return sliced.withColumn(
        output_col, F.col(output_col) + F.get(constant_array(offsets, "bigint"), _SLICE)
    ).drop(_SLICE)


def _sample_range_bounds(df: DataFrame, key: str) -> list[float]:
    """Sample quantiles of the key across all groups, keeping each slice, and so each group within it, small.

    The bounds only affect load balancing. Any bounds give the same results.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_slices = min(max(_MIN_SLICES, _RANGES_PER_PARTITION * n_partitions), _MAX_SLICES)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_slices / max(df.count(), 1))
    keys = np.sort(
        df.select(F.col(key).cast("double"))
        .sample(fraction, seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    return sorted(
        {-math.inf, 0.0, *keys[:: max(1, len(keys) // n_slices)].tolist(), math.inf}
    )


@dataclass(frozen=True)
class SortedGroups:
    """Materialized rows bucketed into slices by ``key``, which must be numeric, finite and unique per ``group``."""

    rows: DataFrame
    group: tuple[str, ...]
    key: str
    descending: bool

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], key: str, descending: bool = False
    ) -> "SortedGroups":
        df = materialize(df)
        sliced = Bucketizer(
            splits=_sample_range_bounds(df, key), inputCol=key, outputCol=_SLICE
        ).transform(df)
        # These keys are never null, even for a group with nulls, so a join and a window can share one shuffle.
        partition_keys = {
            _SLICE: F.coalesce(F.col(_SLICE).cast("int"), F.lit(0)),
            _GROUP: F.struct(*group or [F.lit(0)]),
        }
        return cls(sliced.withColumns(partition_keys), tuple(group), key, descending)

    def with_rows(self, df: DataFrame) -> "SortedGroups":
        """Return a copy over ``df``, a row-wise filter or projection of ``rows``, reusing the existing slices."""
        return replace(self, rows=df)

    def running_totals(self, *value_cols: str) -> DataFrame:
        """For each non-null value column ``x``, add three columns computed within the row's group.

        ``x_through`` is the cumulative sum including the current row, ``x_total`` is the group total, and ``x_next``
        is the next row's value, null for the last row. Spark prunes any that are unused.
        """
        slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(
            self._in_order(self.key)
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {}
        for x in value_cols:
            totals[f"{x}_through"] = F.sum(x).over(running_window) + F.col(
                f"{x}_through"
            )
            totals[f"{x}_next"] = F.coalesce(F.lead(x).over(slice_window), f"{x}_next")
        return self.rows.join(
            self._carries(value_cols).hint("shuffle_hash"), [_SLICE, _GROUP]
        ).withColumns(totals)

    def _in_order(self, column: str) -> Column:
        return F.desc(column) if self.descending else F.asc(column)

    def _carries(self, value_cols: Sequence[str]) -> DataFrame:
        """Per group and slice, compute the sum of earlier slices, the group total and the next slice's first value."""
        first_by = F.max_by if self.descending else F.min_by
        slice_totals = self.rows.groupBy(_SLICE, _GROUP).agg(
            *[F.sum(x).alias(x) for x in value_cols],
            *[first_by(x, self.key).alias(f"{x}_first") for x in value_cols],
        )
        group_window = Window.partitionBy(_GROUP).orderBy(self._in_order(_SLICE))
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return slice_totals.select(
            _SLICE,
            _GROUP,
            *[
                (F.sum(x).over(group_window) - F.col(x)).alias(f"{x}_through")
                for x in value_cols
            ],
            *[F.sum(x).over(unbounded_window).alias(f"{x}_total") for x in value_cols],
            *[
                F.lead(f"{x}_first").over(group_window).alias(f"{x}_next")
                for x in value_cols
            ],
        )
