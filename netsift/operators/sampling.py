"""Deterministic uniform sampling that depends only on row keys and a seed, not on partitioning or row order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.runtime import materialize

SEED = 42
PLOT_SAMPLE_SIZE = 5_000
TUNING_SAMPLE_SIZE = 15_000


def uniform_draw(key: Column | str, seed: int = SEED) -> Column:
    """Hash the key and seed to a deterministic value in [0, 1), uniformly distributed over keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def sample_exact_size(
    rows: DataFrame, size: int, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Add a ``draw`` column and return the ``size`` rows with the lowest values, or all rows if there are fewer.

    Pre-filtering on a cutoff leaves slightly more than ``size`` candidates. Without it, every partition would
    send its own top ``size`` rows to the single task that applies the global limit.
    """
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    with_draw = rows.withColumn("draw", uniform_draw(key, seed))
    cutoff = (size + 6 * math.sqrt(size) + 30) / max(rows.count(), 1)
    while True:
        candidates = materialize(with_draw.where(F.col("draw") < cutoff))
        if cutoff >= 1 or candidates.count() >= size:
            return downsample(candidates, size, key)
        cutoff *= 2


def downsample(sample: DataFrame, size: int, key: str = "conn_id") -> DataFrame:
    """Reduce a :func:`sample_exact_size` result to the smaller sample for the same seed, without another scan."""
    return sample.orderBy("draw", key).limit(size)
