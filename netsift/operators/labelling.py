"""Map connection labels to traffic classes, and report on rows with unmapped labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.classes import (
    DEFAULT_TAXONOMY,
    Taxonomy,
    class_name,
    label_to_class_code,
)
from netsift.functions.features import has_valid_features
from netsift.functions.numbers import constant_array
from netsift.runtime import create_local_df, union_all
from netsift.schema import CLASSES, SPLITS, UNMAPPED


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test splits, adding a leading ``split`` column."""
    return union_all(
        df.select(F.lit(name).alias("split"), "*")
        for name, df in zip(SPLITS, (train, test))
    )


def with_classes(
    connections: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add the class code ``y`` and the ``attack_class`` of each label; unknown labels get null and ``Other``."""
    encoded = connections.withColumn("y", label_to_class_code(F.col("label"), taxonomy))
    return encoded.withColumn(
        "attack_class", F.coalesce(class_name("y"), F.lit(UNMAPPED))
    )


def filter_mapped_rows(
    connections: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Keep the rows whose label is in the taxonomy, and add their class columns."""
    return with_classes(
        connections.where(F.col("label").isin(list(taxonomy))), taxonomy
    )


def filter_usable_rows(
    connections: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Keep the rows usable for training and evaluation: those with a mapped label and valid numeric features."""
    return filter_mapped_rows(
        connections.where(has_valid_features(connections)), taxonomy
    )


def one_vs_rest(mapped_df: DataFrame) -> DataFrame:
    """Explode to one row per connection and class, with ``is_positive`` set to 1 for the true class."""
    classes = F.posexplode(constant_array(CLASSES, "string")).alias(
        "class_code", "attack_class"
    )
    is_positive = (F.col("y") == F.col("class_code")).cast("int").alias("is_positive")
    return mapped_df.select("conn_id", "y", classes).select(
        "conn_id", "attack_class", "class_code", is_positive
    )


def label_inventory(
    splits: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """List every label in the data or the taxonomy, with its class and its row count per split."""
    taxonomy_labels = create_local_df(
        splits.sparkSession, [(label,) for label in taxonomy], "label string"
    )
    counts = (
        union_all([splits.select("label", "split"), taxonomy_labels])
        .groupBy("label")
        .agg(
            *[F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS]
        )
    )
    test_only = ((F.col("n_train") == 0) & (F.col("n_test") > 0)).alias("test_only")
    return with_classes(counts, taxonomy).select(
        "label", "attack_class", "n_train", "n_test", test_only
    )


def table_shape(
    connections: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return one row with the raw, mapped and usable row counts, and the column count excluding ``conn_id``."""
    is_mapped = F.col("label").isin(list(taxonomy))
    return connections.agg(
        F.count("*").alias("n_raw"),
        F.count_if(is_mapped).alias("n_rows"),
        F.count_if(is_mapped & has_valid_features(connections)).alias("n_usable"),
        F.lit(len(set(connections.columns) - {"conn_id"})).alias("n_cols"),
    )
