"""Feature preparation queries: feature engineering, scaling, sampling, cross-validation folds and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.features import ENGINEERED_FEATURES
from netsift.models.preprocessor import Preprocessor
from netsift.models.projection import Projection, project_vectors
from netsift.operators import encoding, folds, labelling, moments, sampling
from netsift.plans.design_matrix import publish_design_matrix
from netsift.plans.scoring import standardize_records
from netsift.runtime import materialize, new_scratch_path, union_all
from netsift.schema import FEATURES
from netsift.sources.tables import EMBEDDING_DIM, Tables


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 41 raw features of each labelled connection, excluding label and difficulty to avoid target leakage."""
    tables = Tables(spark, data_dir)
    return labelling.filter_mapped_rows(tables.splits, tables.taxonomy).select(
        "split", "conn_id", *FEATURES
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six ratio, sum and log features for each labelled connection."""
    tables = Tables(spark, data_dir)
    engineered_df = encoding.with_engineered_features(
        labelling.filter_mapped_rows(tables.splits, tables.taxonomy)
    )
    return engineered_df.select("split", "conn_id", *ENGINEERED_FEATURES)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category vocabulary on the training split and list the model features in feature vector order."""
    return encoding.build_feature_catalog(Tables(spark, data_dir).usable_train)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode protocol, service and flag in both splits using the training vocabulary."""
    tables = Tables(spark, data_dir)
    catalog = encoding.build_feature_catalog(tables.usable_train)
    encoded_df = encoding.one_hot(
        labelling.filter_usable_rows(tables.splits, tables.taxonomy), catalog
    )
    return encoded_df.select("split", "conn_id", "indicators", "active_columns")


def category_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories are dropped or zero-filled when aligning the test split to the training vocabulary."""
    tables = Tables(spark, data_dir)
    return encoding.category_alignment(
        labelling.filter_usable_rows(tables.splits, tables.taxonomy)
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean and scale of every model feature."""
    return moments.scaler_statistics(Tables(spark, data_dir).usable_train)


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's distribution shift from training to test, in standardized units."""
    tables = Tables(spark, data_dir)
    return moments.feature_shift(tables.usable_train, tables.usable_test)


def build_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessor, and write both splits as standardized vectors with class codes."""
    tables = Tables(spark, data_dir)
    return publish_design_matrix(
        tables.train, tables.test, new_scratch_path(spark, "design"), tables.taxonomy
    )


def standardize_new_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform live records into the standardized feature vectors that the saved forest expects."""
    return standardize_records(
        data_dir, Tables(spark, data_dir).live, new_scratch_path(spark, "vectors")
    )


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw uniform training samples of exactly 5,000 rows for plots and 15,000 for tuning."""
    sizes = sampling.PLOT_SAMPLE_SIZE, sampling.TUNING_SAMPLE_SIZE
    largest_sample = sampling.sample_exact_size(
        Tables(spark, data_dir).mapped_train.select("conn_id", "attack_class"),
        max(sizes),
    )
    return union_all(
        sampling.downsample(largest_sample, size).select(
            F.lit(size).alias("sample_size"), "conn_id", "attack_class"
        )
        for size in sizes
    )


def _assign_training_folds(tables: Tables) -> DataFrame:
    return folds.stratified_folds(
        materialize(tables.usable_train.select("conn_id", "attack_class", "y"))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the usable training rows to three stratified, unshuffled folds."""
    return _assign_training_folds(Tables(spark, data_dir)).drop("y")


def learning_curve_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the learning curve's nested training subsets, to identify those missing a rare class."""
    return folds.learning_curve_subsets(_assign_training_folds(Tables(spark, data_dir)))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all usable training rows onto their first two principal components."""
    train_df = Tables(spark, data_dir).usable_train
    preprocessor = Preprocessor.fit(train_df)
    return Projection.fit(train_df, preprocessor).transform(
        train_df, preprocessor, ["conn_id", "attack_class"]
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of the first two principal components."""
    train_df = Tables(spark, data_dir).usable_train
    preprocessor = Preprocessor.fit(train_df)
    return Projection.fit(train_df, preprocessor).components(spark, preprocessor.names)


def vector_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the embedding vectors and project them onto two principal components."""
    return project_vectors(
        Tables(spark, data_dir).finite_embeddings,
        "embedding",
        EMBEDDING_DIM,
        ["vec_id"],
    )
