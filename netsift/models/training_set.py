"""Training data, encoded once and partitioned for fast, reproducible model fitting."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.models.bins import Binning, ValueCounts
from netsift.models.compact import FeatureLayout
from netsift.models.preprocessor import Preprocessor
from netsift.models.value_blocks import value_blocks
from netsift.operators.batches import map_vectors
from netsift.operators.moments import scaler_statistics
from netsift.runtime import (
    materialize,
    delete_materialized,
    repartition_small_input,
    materialize_to_parquet,
)
from netsift.schema import CLASSES

ROWS_PER_PARTITION = 20_000

# A fit makes hundreds of passes, and every task in each pass reports to the driver. To limit that overhead, beyond
# this many partitions we increase the partition size before adding more partitions.
_SMALL_PARTITIONS = 24
_ROWS_PER_LARGE_PARTITION = 250_000


def to_ml_vectors(encoded: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Replace the compact row ``x`` with the sparse vector column ``features``."""
    vectors = map_vectors(
        encoded, {"x": layout.sparse_vectors}, VectorUDT()
    ).withColumnRenamed("x", "features")
    return vectors.withMetadata("features", {"ml_attr": {"num_attrs": layout.width}})


def in_fitting_order(
    rows: DataFrame, key: str, n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Repartition and sort deterministically by key and row count, since seeded fits depend on partitioning and order."""
    max_partitions = max(
        _SMALL_PARTITIONS, math.ceil(n_rows / _ROWS_PER_LARGE_PARTITION)
    )
    return rows.repartition(
        min(max_partitions, max(2, math.ceil(n_rows / rows_per_partition))), key
    ).sortWithinPartitions(key)


def _encode(
    usable_df: DataFrame, preprocessor: Preprocessor | None, keep: Sequence[str]
) -> tuple[DataFrame, Preprocessor, int]:
    """Return the compact rows, the preprocessor (fitted here if none is given) and the row count."""
    if preprocessor:
        n_rows = usable_df.count()
    else:
        statistics = scaler_statistics(usable_df).collect()
        n_rows = statistics[0].n
        preprocessor = Preprocessor.from_statistics(statistics)
    if n_rows == 0:
        raise ValueError("there are no usable training rows")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    label = F.col("y").cast("double").alias("label", metadata=label_metadata)
    return (
        preprocessor.compact(usable_df, ["conn_id", label, *keep]),
        preprocessor,
        n_rows,
    )


class _SharedCache:
    """Thread-safe cache for values shared by concurrent fits on the same rows."""

    def __init__(self):
        self.values, self._lock = {}, threading.RLock()

    def get(self, key, compute: Callable):
        with self._lock:
            if key not in self.values:
                self.values[key] = compute()
            return self.values[key]


def _get_cached_blocks(shared: _SharedCache, rows: DataFrame) -> DataFrame:
    return shared.get("blocks", lambda: materialize_to_parquet(value_blocks(rows)))


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized training rows shared by all fits: ``conn_id``, ``label``, compact row ``x`` and a unique ``row_no``.

    Features are left unscaled, because centring would turn about twenty non-zero entries into more than a
    hundred. Each classifier still produces the fit it would on standardized vectors. When used as a context
    manager, the set deletes its checkpoint on exit; fitted models do not depend on it.
    """

    encoded: DataFrame
    preprocessor: Preprocessor
    n_rows: int
    condition: Column | str = "true"
    _shared: _SharedCache = field(default_factory=_SharedCache)
    _of_subset: _SharedCache | None = None

    @classmethod
    def of(
        cls,
        usable_df: DataFrame,
        preprocessor: Preprocessor | None = None,
        keep: Sequence[str] = (),
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> "TrainingSet":
        """Encode and materialize rows with ``preprocessor``, fitting one on the same rows by default.

        Every partition sends a full set of statistics per pass, so increase ``rows_per_partition`` when there are many
        more partitions than cores.
        """
        encoded, preprocessor, n_rows = _encode(usable_df, preprocessor, keep)
        sorted_df = in_fitting_order(encoded, "conn_id", n_rows, rows_per_partition)
        return cls(
            materialize(
                sorted_df.withColumn("row_no", F.monotonically_increasing_id())
            ),
            preprocessor,
            n_rows,
        )

    @classmethod
    def unordered(cls, usable_df: DataFrame) -> "TrainingSet":
        """Encode rows without ordering them, for fits that read them once and do no sampling, such as a single tree.

        This skips the shuffle by key, the sort and the checkpoint, so do not use the result as a context manager.
        """
        encoded, preprocessor, n_rows = _encode(usable_df, None, ())
        return cls(
            repartition_small_input(encoded).withColumn(
                "row_no", F.monotonically_increasing_id()
            ),
            preprocessor,
            n_rows,
        )

    def where(self, condition: Column, n_rows: int | None = None) -> "TrainingSet":
        """Filter the encoded rows by a condition on ``conn_id`` and the passthrough columns. No data is copied."""
        n_rows = n_rows or self.encoded.where(condition).count()
        if n_rows == 0:
            raise ValueError("there are no usable training rows")
        return replace(
            self, condition=condition, n_rows=n_rows, _of_subset=_SharedCache()
        )

    def only(self, source_columns: Sequence[str]) -> "TrainingSet":
        """Select a subset of the features, as in :meth:`Preprocessor.only`. No data is copied.

        Only trailing numeric features can be dropped, so that every one-hot feature keeps its index.
        """
        reduced = self.preprocessor.only(source_columns)
        layout = self.preprocessor.layout
        dropped_features = self.preprocessor.features[len(reduced.features) :]
        if any(
            feature.source in source_columns or feature.category is not None
            for feature in dropped_features
        ):
            raise ValueError(
                "only the last numeric features can be left out of encoded rows"
            )
        numeric_values = F.slice("x", 1, reduced.layout.n_numbers)
        x = F.concat(
            numeric_values,
            F.slice("x", layout.n_numbers + 1, len(reduced.text_columns)),
        )
        encoded = self.encoded.withColumn("x", x)
        subset_cache = self._of_subset and _SharedCache()
        return replace(
            self,
            encoded=encoded,
            preprocessor=reduced,
            _shared=_SharedCache(),
            _of_subset=subset_cache,
        )

    def offer_blocks(self, blocks: DataFrame) -> None:
        """Cache precomputed :func:`value_blocks` for exactly these rows, unless blocks are already cached."""
        (self._of_subset or self._shared).get("blocks", lambda: blocks)

    @property
    def spark(self) -> SparkSession:
        return self.encoded.sparkSession

    @property
    def rows(self) -> DataFrame:
        return self.encoded.where(self.condition)

    @property
    def vectors(self) -> DataFrame:
        return to_ml_vectors(self.rows, self.preprocessor.layout)

    @property
    def blocks(self) -> DataFrame:
        """The materialized :func:`value_blocks` of the rows."""
        return _get_cached_blocks(self._of_subset or self._shared, self.rows)

    def binning(self, max_bins: int) -> Binning:
        """Return the bins of each numeric feature. Like the preprocessor, they are based on the unfiltered rows."""
        blocks = _get_cached_blocks(self._shared, self.encoded)
        counts = self._shared.get(
            "counts", lambda: ValueCounts.of(blocks, self.preprocessor.layout.n_numbers)
        )
        return Binning(self.preprocessor.layout, counts.thresholds(max_bins))

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        delete_materialized(self.encoded)
