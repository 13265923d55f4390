"""Profiling queries for the labelled traffic."""

from pyspark.sql import DataFrame, SparkSession

from netsift.operators import labelling, moments, profiling, quantiles
from netsift.operators.correlation import pairwise_correlations
from netsift.plans.profile_report import publish_profile
from netsift.runtime import new_scratch_path, repartition_small_input
from netsift.schema import NUMERIC_FEATURES
from netsift.sources.tables import Tables

_QUANTILE_COLUMNS = "attack_class", "feature", "n_values AS n", "quantile AS q95"


def traffic_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the class, protocol, flag and histogram tables, and return all their counts."""
    tables = Tables(spark, data_dir)
    return publish_profile(
        tables.mapped_train, tables.mapped_test, new_scratch_path(spark, "profile")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each split."""
    tables = Tables(spark, data_dir)
    return profiling.class_distribution(
        labelling.filter_mapped_rows(tables.splits, tables.taxonomy)
    )


def protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank protocols by connection count in the training split."""
    return profiling.ranked_values(
        Tables(spark, data_dir).mapped_train, "protocol_type"
    )


def top_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent connection flags in the training split."""
    return profiling.top_values(
        Tables(spark, data_dir).mapped_train, "flag", profiling.TOP_FLAGS
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and engineered feature means of each training class."""
    return profiling.class_profile(Tables(spark, data_dir).mapped_train)


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, attack share and 95th percentile byte counts per service."""
    return profiling.service_profile(Tables(spark, data_dir).mapped_train)


def class_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid values of eight features in the three largest classes, for distribution charts."""
    return quantiles.class_values(Tables(spark, data_dir).mapped_train)


def class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th percentile of eight features in the three largest classes."""
    values_df = quantiles.class_values(Tables(spark, data_dir).mapped_train)
    return quantiles.exact_quantiles(values_df, quantiles.CLASS_FEATURE).selectExpr(
        *_QUANTILE_COLUMNS
    )


def class_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of every numeric feature in every class, in one pass."""
    train_df = repartition_small_input(Tables(spark, data_dir).mapped_train)
    return quantiles.approximate_quantiles(
        train_df, ["attack_class"], NUMERIC_FEATURES
    ).selectExpr(*_QUANTILE_COLUMNS)


def clip_to_class_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled feature value, both raw and clipped to its class's 95th percentile."""
    clipped_df = quantiles.clip_to_class_quantile(
        quantiles.class_values(Tables(spark, data_dir).mapped_train)
    )
    return clipped_df.select("conn_id", "feature", "attack_class", "value", "clipped")


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 25-bin density histograms of the profiled features per class, with their tails clipped."""
    return quantiles.class_histograms(
        quantiles.class_values(Tables(spark, data_dir).mapped_train)
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between 18 unscaled training features."""
    return pairwise_correlations(Tables(spark, data_dir).mapped_train)


def feature_class_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each model feature and each one-vs-rest class indicator."""
    return moments.class_correlations(Tables(spark, data_dir).usable_train)
