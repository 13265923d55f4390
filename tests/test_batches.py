"""Tests that coalescing Arrow batches preserves all rows and their order."""

import pyarrow as pa

from netsift.operators.batches import coalesce_batches


def test_small_batches_are_coalesced_in_order():
    batches = [
        pa.record_batch({"no": range(start, start + 10)}) for start in range(0, 70, 10)
    ]
    coalesced = list(coalesce_batches(iter(batches), 3 * batches[0].nbytes))
    assert list(map(len, coalesced)) == [30, 30, 10]
    assert pa.Table.from_batches(coalesced)["no"].to_pylist() == list(range(70))
