"""A detector combines a preprocessor and a forest to classify raw connection records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from netsift.functions.classes import class_name, argmax_with_tolerance
from netsift.models.forest import (
    Subforest,
    Forest,
    TreeBlock,
    mean_over_trees,
    predict_subforest_probabilities,
)
from netsift.models.preprocessor import Preprocessor
from netsift.operators.batches import map_vectors, to_vectors
from netsift.runtime import (
    collect_bounded,
    create_local_df,
    run_concurrently,
    repartition_small_input,
)
from netsift.schema import CLASSES
from netsift.sources.outputs import OutputFolder, TableFolder

# Averaging over trees introduces floating-point error, so probabilities within this tolerance count as tied.
TIE_TOLERANCE = 1e-9

# Tasks reread a large forest for every batch, so they buffer this many bytes of feature vectors first.
_BYTES_PER_FOREST_READ = 48 * 2**20

FEATURES_TABLE = "saved_features"
FOREST_TABLE = "saved_forest"
CLASSES_TABLE = "saved_classes"


def build_preprocessor_tables(
    spark: SparkSession, preprocessor: Preprocessor
) -> dict[str, DataFrame]:
    """Build the tables that persist a preprocessor: ordered features with their statistics, and the class list."""
    classes = create_local_df(spark, enumerate(CLASSES), "y int, attack_class string")
    return {
        FEATURES_TABLE: preprocessor.to_table(spark).coalesce(1),
        CLASSES_TABLE: classes.coalesce(1),
    }


def _resolve_table_folder(spark: SparkSession, path: str) -> TableFolder:
    folder = TableFolder(spark, path)
    return folder if folder.has(FEATURES_TABLE) else OutputFolder(spark, path).current()


def load_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    """Load a preprocessor from a job's output folder, or from a folder that holds its tables directly."""
    folder = _resolve_table_folder(spark, path)
    if folder.has(CLASSES_TABLE):
        saved_classes = sorted(
            map(
                tuple,
                collect_bounded(
                    folder.read(CLASSES_TABLE), len(CLASSES), "saved classes"
                ),
            )
        )
        if saved_classes != list(enumerate(CLASSES)):
            raise ValueError(
                f"{path} was saved for other classes than {', '.join(CLASSES)}"
            )
    return Preprocessor.from_table(folder.read(FEATURES_TABLE))


@dataclass(frozen=True)
class Detector:
    """Classifies valid records in batch or streaming DataFrames without a shuffle."""

    preprocessor: Preprocessor
    forest: Forest

    def __post_init__(self):
        if self.forest.n_features > len(self.preprocessor.features):
            raise ValueError(
                "the forest splits on a feature that the preprocessor does not make"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector from a job's output folder, or from a folder that holds its tables directly."""
        folder = _resolve_table_folder(spark, path)
        loaders = [
            lambda: load_preprocessor(spark, folder.path),
            lambda: Forest.from_table(folder.read(FOREST_TABLE)),
        ]
        return cls(*run_concurrently(spark, loaders))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the tables that persist the detector, keyed by table name."""
        return {
            **build_preprocessor_tables(spark, self.preprocessor),
            FOREST_TABLE: self.forest.trees,
        }

    def vectors(self, records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the forest's input, ``features``, partitioned so expensive work uses every core."""
        self.preprocessor.check_input(records)
        return repartition_small_input(records).select(
            *keep_cols, self.preprocessor.vector().alias("features")
        )

    def score(self, records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``probability``, an array in class order."""
        return score_with_detectors({"probability": self}, records, keep_cols)

    def score_cuts(
        self,
        subforests: Sequence[Subforest],
        records: DataFrame,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`score`, but for several subforests in one pass. The ``cut`` column holds the subforest index."""
        blocks = self.forest.blocks
        batch_bytes = 0 if self.forest.is_small else _BYTES_PER_FOREST_READ
        scorers = {
            "features": lambda matrix: to_vectors(
                predict_subforest_probabilities(
                    blocks, subforests, np.asfortranarray(matrix)
                )
            )
        }
        scored = map_vectors(
            self.vectors(records, keep_cols),
            scorers,
            ArrayType(DoubleType()),
            batch_bytes,
        )
        probabilities = F.array(
            *[
                F.slice("features", 1 + index * len(CLASSES), len(CLASSES))
                for index in range(len(subforests))
            ]
        )
        return scored.select(
            *keep_cols, F.posexplode(probabilities).alias("cut", "probability")
        )

    def classify(self, records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`score`, but also add the class index ``prediction``, ``predicted_class`` and ``confidence``."""
        predictions = self.score(records, keep_cols).withColumn(
            "prediction", argmax_with_tolerance(TIE_TOLERANCE)
        )
        return predictions.withColumns(
            {
                "predicted_class": class_name("prediction"),
                "confidence": F.get("probability", "prediction"),
            }
        )


def score_with_detectors(
    detectors: Mapping[str, Detector], records: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score records in one pass, returning ``keep_cols`` and a probability array column named after each detector.

    Detectors with equal preprocessors share one feature vector per record.
    """

    def make_scorer(names: Sequence[str]) -> Callable[[np.ndarray], pa.Array]:
        forests = [detectors[name].forest.blocks for name in names]

        def score(matrix: np.ndarray) -> pa.Array:
            matrix = np.asfortranarray(matrix)
            return to_vectors(
                np.hstack(
                    [
                        mean_over_trees(blocks, TreeBlock.probabilities, matrix)
                        for blocks in forests
                    ]
                )
            )

        return score

    names_by_preprocessor: dict[Preprocessor, list[str]] = {}
    for name, detector in detectors.items():
        detector.preprocessor.check_input(records)
        names_by_preprocessor.setdefault(detector.preprocessor, []).append(name)
    scorers = {names[0]: make_scorer(names) for names in names_by_preprocessor.values()}
    vector_cols = [
        preprocessor.vector().alias(names[0])
        for preprocessor, names in names_by_preprocessor.items()
    ]
    batch_bytes = (
        0
        if all(detector.forest.is_small for detector in detectors.values())
        else _BYTES_PER_FOREST_READ
    )
    scored = map_vectors(
        repartition_small_input(records).select(*keep_cols, *vector_cols),
        scorers,
        ArrayType(DoubleType()),
        batch_bytes,
    )
    return scored.withColumns(
        {
            name: F.slice(names[0], 1 + index * len(CLASSES), len(CLASSES))
            for names in names_by_preprocessor.values()
            for index, name in enumerate(names)
        }
    )
