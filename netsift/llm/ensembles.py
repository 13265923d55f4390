"""Export the trees of a fitted MLlib ensemble as nested tuples, so inference can run in the task that reads the text."""

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from netsift.runtime import materialize, new_scratch_path

# A leaf value, or (feature index, threshold, left subtree for values <= threshold, right subtree for larger values).
Tree = float | tuple

_ROWS_PER_TASK = 50_000


def prepare_training_data(df: DataFrame, features: Column, label: Column) -> DataFrame:
    """Convert a numeric feature array and a boolean label to MLlib input, repartitioned by row count and materialized."""
    examples = df.select(features.alias("x"), label.cast("double").alias("label"))
    partitioned = examples.repartition(
        1 + examples.count() // _ROWS_PER_TASK
    ).sortWithinPartitions("x", "label")
    binary_label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col("label").alias("label", metadata=binary_label_metadata)
    return materialize(
        partitioned.select(array_to_vector(F.col("x")).alias("features"), label)
    )


def extract_nested_trees(
    spark: SparkSession, model: Model, leaf_value: Callable[[Row], float]
) -> list[Tree]:
    """Save the model and read its trees back as nested tuples. Tree count and depth bound the collected data."""
    model_path = new_scratch_path(spark, "ensemble")
    model.write().save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return float(leaf_value(node))
        split = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        return (
            *split,
            build_subtree(tree_id, node.leftChild),
            build_subtree(tree_id, node.rightChild),
        )

    return [build_subtree(tree_id, 0) for tree_id in range(len(model.treeWeights))]
