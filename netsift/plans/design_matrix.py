"""Fit and save the preprocessor, and publish both splits as standardized vectors."""

from pyspark.sql import DataFrame

from netsift.functions.classes import DEFAULT_TAXONOMY, Taxonomy
from netsift.models.detector import load_preprocessor, build_preprocessor_tables
from netsift.models.preprocessor import Preprocessor
from netsift.operators.labelling import union_splits, filter_usable_rows
from netsift.operators.quality import filter_rejected_rows
from netsift.runtime import repartition_small_input
from netsift.sources.outputs import OutputFolder


def publish_design_matrix(
    train: DataFrame,
    test: DataFrame,
    output_dir: str,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Publish the preprocessor, ``quarantine``, and ``vectors`` partitioned by split. Return the vectors.

    The vectors are built with the reloaded preprocessor, which guarantees the same encoding at scoring time.
    """
    spark = train.sparkSession
    splits = union_splits(train, test)
    preprocessor = Preprocessor.fit(filter_usable_rows(train, taxonomy))
    with OutputFolder(spark, output_dir).publish() as version:
        version.write_all(
            {
                **build_preprocessor_tables(spark, preprocessor),
                "quarantine": filter_rejected_rows(splits, taxonomy),
            }
        )
        features = load_preprocessor(spark, version.path).vector().alias("features")
        vectors = repartition_small_input(filter_usable_rows(splits, taxonomy)).select(
            "split", "conn_id", "y", features
        )
        return version.write("vectors", vectors, "split")
