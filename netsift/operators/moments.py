"""Means and variances of all model features, used for scaling, correlation screening and drift detection.

A single scan computes the numeric moments and the category counts. An indicator's moments are derived from
its count, so rows are never one-hot encoded and the vocabulary can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from netsift.functions.classes import class_name
from netsift.functions.features import is_engineered, value_sql
from netsift.functions.numbers import constant_array, snap_to_zero
from netsift.operators.encoding import (
    NUMERIC_SLOTS,
    SLOTS,
    CATEGORICAL_SLOTS,
    feature_name,
    is_indicator,
)
from netsift.runtime import create_local_df, materialize, union_all
from netsift.schema import CLASSES

RANGE_TOLERANCE = 1e-9

# Squares of values above 1e154 overflow. On overflow, moments use only values above _HUGE, divided by _HUGE_UNIT.
_HUGE, _HUGE_UNIT = 1e100, 2.0**600


def _unpivot_slots(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot valid rows to one row per slot. Numeric slots get an empty category, as null keys slow aggregation."""
    values_sql = ", ".join(
        "1d" if slot in CATEGORICAL_SLOTS else value_sql(name)
        for slot, name in enumerate(SLOTS)
    )
    category_sql = " ".join(
        f"WHEN {slot} THEN {SLOTS[slot]}" for slot in CATEGORICAL_SLOTS
    )
    return (
        df.selectExpr("*", f"posexplode(array({values_sql})) AS (slot, value)")
        .selectExpr(
            *id_columns,
            "slot",
            f"CASE slot {category_sql} ELSE '' END AS category",
            "value",
        )
        .where(F.col("category").isNotNull())
    )


def _moment_aggregates() -> list[Column]:
    scaled_huge = F.when(F.col("value") > _HUGE, F.col("value") * (1 / _HUGE_UNIT))
    return [
        F.count("*").alias("n_present"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(scaled_huge).alias("huge_sum"),
        F.sum(scaled_huge * scaled_huge).alias("huge_squares"),
    ]


def slot_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute numeric feature moments and category counts over valid rows. Supports streaming."""
    return (
        _unpivot_slots(df, by)
        .groupBy(*by, "slot", "category")
        .agg(*_moment_aggregates())
    )


def _overflow_fallback_sql(default_sql: str, fallback_sql: str) -> str:
    """Build the final ``CASE`` branches that handle overflow. They catch NaN too, as Spark orders it above infinity."""
    return f"WHEN {default_sql} >= double('inf') THEN {fallback_sql} * {_HUGE_UNIT}D ELSE {default_sql} END"


def _include_implicit_zeros(moments: DataFrame, n_rows: Column) -> DataFrame:
    """Recompute moments over all ``n_rows`` rows, treating an indicator as 0 wherever its category is absent."""
    with_counts = moments.withColumns(
        {"n": n_rows.cast("bigint"), "n_present": F.coalesce("n_present", F.lit(0))}
    )
    frequency_sql = "try_divide(n_present, n)"
    sql_by_statistic = {
        "mean": (
            frequency_sql,
            "CASE WHEN low = high THEN low "
            + _overflow_fallback_sql("mean", "huge_sum / n"),
        ),
        "deviation": (
            f"sqrt({frequency_sql} * try_divide(n - n_present, n))",
            "CASE WHEN low = high THEN 0 "
            + _overflow_fallback_sql(
                "sqrt(variance)", "sqrt(abs(huge_squares / n - pow(huge_sum / n, 2)))"
            ),
        ),
        "low": (f"floor({frequency_sql})", "low"),
        "high": (f"ceil({frequency_sql})", "high"),
    }
    is_categorical = is_indicator()
    return with_counts.withColumns(
        {
            name: F.when(is_categorical, F.expr(indicator_sql)).otherwise(
                F.expr(numeric_sql)
            )
            for name, (indicator_sql, numeric_sql) in sql_by_statistic.items()
        }
    )


def _row_counts_by_group(moments: DataFrame, *by: str) -> list[Row]:
    """Collect the row counts of a small number of groups from slot 0, where every row has a value."""
    return moments.where(F.col("slot") == 0).select(*by, "n_present").collect()


def _row_count(moments: DataFrame) -> int:
    return sum(n for (n,) in _row_counts_by_group(moments))


def _default_moments(moments: DataFrame) -> DataFrame:
    """Add placeholder rows to empty moments, since numeric features are model features even for empty input."""
    placeholders = [(slot, "") for slot in NUMERIC_SLOTS]
    return union_all(
        [
            moments,
            create_local_df(
                moments.sparkSession, placeholders, "slot int, category string"
            ),
        ]
    )


def _whole_table_moments(moments: DataFrame) -> DataFrame:
    n_rows = _row_count(moments)
    return _include_implicit_zeros(
        moments if n_rows else _default_moments(moments), F.lit(n_rows)
    )


def scaler_table(moments: DataFrame) -> DataFrame:
    """Derive ``n``, ``mean`` and ``scale`` for each model ``feature`` from ungrouped :func:`slot_moments`.

    The scale is the population standard deviation, or exactly 1 for a constant feature.
    """
    return _whole_table_moments(materialize(moments)).select(
        feature_name(), "n", "mean", _scale_factor().alias("scale")
    )


def _scale_factor() -> Column:
    return F.when(F.col("deviation") > 0, F.col("deviation")).otherwise(1.0)


def scaler_statistics(train: DataFrame) -> DataFrame:
    """Compute the :func:`scaler_table` for usable training rows."""
    return scaler_table(slot_moments(train))


def class_correlations(train: DataFrame) -> DataFrame:
    """Compute each model feature's Pearson correlation with each one-vs-rest label; null if either is constant."""
    moments = materialize(slot_moments(train, ["y"]))
    class_sizes = dict(_row_counts_by_group(moments, "y"))
    n_in_class = F.get(
        constant_array((class_sizes.get(y, 0) for y in range(len(CLASSES))), "bigint"),
        "y",
    )
    features = (
        (moments if class_sizes else _default_moments(moments))
        .select("slot", "category")
        .distinct()
    )
    feature_class_pairs = features.withColumn(
        "y", F.explode(constant_array(range(len(CLASSES)), "int"))
    )
    by_class = _include_implicit_zeros(
        feature_class_pairs.join(moments, ["slot", "category", "y"], "left"), n_in_class
    )

    feature_window = Window.partitionBy("slot", "category")
    prior = F.try_divide("n", F.lit(sum(class_sizes.values())))
    # Normalize by the largest value so that squaring cannot overflow.
    normalizer = F.greatest(F.max("high").over(feature_window), F.lit(1.0))
    mean_diff = F.col("mean") - F.sum(prior * F.col("mean")).over(feature_window)
    by_class = by_class.withColumns(
        {"gap": mean_diff / normalizer, "deviation": F.col("deviation") / normalizer}
    )
    variance = F.sum(prior * (F.col("deviation") ** 2 + F.col("gap") ** 2)).over(
        feature_window
    )
    both_vary = (
        (F.min("low").over(feature_window) < F.max("high").over(feature_window))
        & (prior > 0)
        & (prior < 1)
    )
    corr = F.when(
        both_vary, F.col("gap") * F.sqrt(F.try_divide(prior, (1 - prior) * variance))
    )
    correlations = by_class.select(
        feature_name(), class_name("y").alias("attack_class"), corr.alias("corr")
    )
    return correlations.withColumns(
        {"corr": snap_to_zero(F.col("corr")), "is_engineered": is_engineered()}
    )


def _is_out_of_range(moments: DataFrame) -> Column:
    """Return true where a numeric ``value`` is outside the min/max range of its ``slot`` in ``moments``."""
    numeric_moments = moments.where(~is_indicator()).collect()
    ranges = {row.slot: (row.low, row.high) for row in numeric_moments}
    lows, highs = zip(*[ranges.get(slot, (None, None)) for slot in range(len(SLOTS))])
    low, high = (
        F.get(constant_array(bounds, "double"), "slot") for bounds in (lows, highs)
    )
    return (low - F.col("value") > RANGE_TOLERANCE) | (
        F.col("value") - high > RANGE_TOLERANCE
    )


def feature_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the standardized ``test`` mean, standard deviation and out-of-range count per ``train`` feature."""
    train_moments = materialize(slot_moments(train))
    n_outside = F.count(F.when(_is_out_of_range(train_moments), 1)).alias("n_outside")
    test_moments = materialize(
        _unpivot_slots(test)
        .groupBy("slot", "category")
        .agg(*_moment_aggregates(), n_outside)
    )
    train_stats = _whole_table_moments(train_moments).select(
        "slot",
        "category",
        F.col("mean").alias("centre"),
        _scale_factor().alias("scale"),
        F.col("low").alias("train_low"),
    )
    aligned = _include_implicit_zeros(
        train_stats.join(test_moments, ["slot", "category"], "left"),
        F.lit(_row_count(test_moments)),
    )
    # An indicator is out of range only when it is 0 in test and was always 1 in training.
    n_zeros = F.when(F.col("train_low") == 1, F.col("n") - F.col("n_present"))
    return aligned.select(
        feature_name(),
        snap_to_zero((F.col("mean") - F.col("centre")) / F.col("scale")).alias(
            "test_mean"
        ),
        (F.col("deviation") / F.col("scale")).alias("test_std"),
        F.coalesce(
            F.when(is_indicator(), n_zeros).otherwise(F.col("n_outside")), F.lit(0)
        ).alias("n_outside"),
    )
