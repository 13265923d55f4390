"""Tests for the partitioning of training rows."""

import pytest

from netsift.models.training_set import in_fitting_order


@pytest.mark.parametrize(
    ("n_rows", "n_partitions"),
    [(100, 2), (160_000, 8), (1_600_000, 24), (96_000_000, 384)],
)
def test_partition_size_grows_before_partition_count(spark, n_rows, n_partitions):
    assert (
        in_fitting_order(spark.range(10), "id", n_rows).rdd.getNumPartitions()
        == n_partitions
    )
