"""Data quality checks that identify invalid rows and the columns that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from netsift.functions.classes import DEFAULT_TAXONOMY, Taxonomy
from netsift.functions.features import has_valid_features, invalid_features, value_sql
from netsift.functions.numbers import constant_array
from netsift.schema import NUMERIC_FEATURES


def filter_rejected_rows(
    connections: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return unusable labelled rows with all their columns, adding ``label_ok`` and ``bad_columns`` as reasons."""
    label_ok = F.col("label").isin(list(taxonomy)).eqNullSafe(True)
    rejected = connections.where(~(label_ok & has_valid_features(connections)))
    return rejected.withColumns(
        {"label_ok": label_ok, "bad_columns": invalid_features()}
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that can be scored, regardless of their label or categorical features."""
    return records.where(has_valid_features(records))


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated records that cannot be scored, keeping all columns and adding ``bad_columns``."""
    return (
        records.where(~has_valid_features(records))
        .distinct()
        .withColumn("bad_columns", invalid_features())
    )


def column_quality(df: DataFrame) -> DataFrame:
    """Profile each numeric feature's invalid value counts and finite range. Empty input gives an empty report."""
    # Adjacent integers above 2**53 can be equal as doubles, so integer columns are also compared without casting.
    is_integral = {
        field.name: isinstance(field.dataType, IntegralType) for field in df.schema
    }
    integers_sql = ", ".join(
        f"`{name}`" if is_integral[name] else "0L" for name in NUMERIC_FEATURES
    )
    doubles_sql = ", ".join(map(value_sql, NUMERIC_FEATURES))
    unpivoted = df.selectExpr(
        f"array({integers_sql}) AS wholes",
        f"posexplode(array({doubles_sql})) AS (slot, x)",
    )
    int_value = F.get("wholes", "slot")
    is_finite = F.abs("x") < float("inf")
    finite_value = F.when(is_finite, F.col("x"))
    report = unpivoted.groupBy("slot").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("x")).alias("n_null"),
        F.count_if(~is_finite).alias("n_not_finite"),
        F.count_if(finite_value < 0).alias("n_negative"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            (F.min(finite_value) == F.max(finite_value))
            & (F.min(int_value) == F.max(int_value))
        )
        .eqNullSafe(True)
        .alias("is_constant"),
    )
    feature = F.get(constant_array(NUMERIC_FEATURES, "string"), "slot").alias("feature")
    return report.select(feature, *report.columns[1:])
