"""Categorical vocabularies, one-hot encoding, model feature ordering and engineered features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.features import ENGINEERED_FEATURES, feature_value_or_null
from netsift.functions.numbers import constant_array
from netsift.operators.ordering import with_row_number
from netsift.runtime import broadcast_if_small, create_local_df, union_all
from netsift.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SPLITS

# Model features are ordered by slot (source column index), then by category for one-hot indicators.
SLOTS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *ENGINEERED_FEATURES)
CATEGORICAL_SLOTS = tuple(SLOTS.index(name) for name in CATEGORICAL_FEATURES)
NUMERIC_SLOTS = tuple(
    slot for slot in range(len(SLOTS)) if slot not in CATEGORICAL_SLOTS
)

MAX_BROADCAST_CATEGORIES = 500_000


def is_indicator() -> Column:
    """Return true where the ``slot`` column refers to a categorical feature."""
    return F.col("slot").isin(*CATEGORICAL_SLOTS)


def feature_name() -> Column:
    """Build the model feature name from the ``slot`` and ``category`` columns, such as ``service_http``."""
    base_name = F.get(constant_array(SLOTS, "string"), "slot")
    return (
        F.when(is_indicator(), F.concat(base_name, F.lit("_"), "category"))
        .otherwise(base_name)
        .alias("feature")
    )


def with_engineered_features(connections: DataFrame) -> DataFrame:
    """Append the six engineered features; each is null where one of its own inputs is invalid."""
    return connections.withColumns(
        {name: feature_value_or_null(name) for name in ENGINEERED_FEATURES}
    )


def unpivot_categories(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot the categorical features into ``id_columns``, ``column_name`` and ``category``, dropping nulls."""
    unpivoted = df.unpivot(
        list(id_columns), list(CATEGORICAL_FEATURES), "column_name", "category"
    )
    return unpivoted.where(F.col("category").isNotNull())


def build_feature_catalog(train: DataFrame) -> DataFrame:
    """List the model features of usable training rows in vector order, with each indicator's category and count."""
    slot = (
        F.array_position(constant_array(SLOTS, "string"), F.col("column_name")) - 1
    ).cast("int")
    indicators = (
        unpivot_categories(train)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    numeric_df = create_local_df(train.sparkSession, zip(NUMERIC_SLOTS), "slot int")
    ordered = with_row_number(
        union_all([indicators.withColumn("slot", slot), numeric_df]),
        ["slot", "category"],
        "position",
    )
    kind = (
        F.when(is_indicator(), "indicator")
        .when(F.col("slot") < CATEGORICAL_SLOTS[0], "numeric")
        .otherwise("engineered")
    )
    position = F.col("position").cast("int").alias("feature_pos")
    return ordered.select(
        position, feature_name(), kind.alias("kind"), "category", "n_rows"
    )


def with_category_position(
    df: DataFrame, column: str, vocabulary: DataFrame
) -> DataFrame:
    """Add ``{column}_pos``: the ``position`` of the row's ``category`` in ``vocabulary``, or null if not found."""
    lookup = vocabulary.select(
        F.col("category").alias(column), F.col("position").alias(f"{column}_pos")
    )
    return df.drop(f"{column}_pos").join(
        broadcast_if_small(lookup, MAX_BROADCAST_CATEGORIES), column, "left"
    )


def one_hot(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-hot encode the categorical features using a catalog from :func:`build_feature_catalog`.

    Adds the 0/1 array ``indicators`` and ``active_columns``, the names of the indicators set to 1.
    """
    position = (F.col("feature_pos") - len(NUMERIC_FEATURES)).alias("position")
    vocabulary = catalog.where(F.col("kind") == "indicator").select(
        "feature", "category", position
    )
    indexed = df
    segments = []
    active_names = []
    last_pos = F.lit(-1)
    for column in CATEGORICAL_FEATURES:
        indexed = with_category_position(
            indexed, column, vocabulary.where(F.col("feature").startswith(f"{column}_"))
        )
        pos = F.col(f"{column}_pos")
        segments.append(
            F.coalesce(
                F.array_append(F.array_repeat(F.lit(0), pos - last_pos - 1), 1),
                F.array(),
            )
        )
        active_names.append(
            F.when(
                pos.isNotNull(), F.array(F.concat(F.lit(f"{column}_"), column))
            ).otherwise(F.array())
        )
        last_pos = F.coalesce(pos, last_pos)
    indicators = F.concat(
        *segments, F.array_repeat(F.lit(0), vocabulary.count() - last_pos - 1)
    ).alias("indicators")
    return indexed.select(
        *df.columns, indicators, F.concat(*active_names).alias("active_columns")
    )


def feature_count(train: DataFrame) -> DataFrame:
    """Return one row with ``n_features``, the number of features that :func:`build_feature_catalog` lists."""
    return (
        unpivot_categories(train)
        .distinct()
        .agg((F.count("*") + len(NUMERIC_SLOTS)).cast("int").alias("n_features"))
    )


def category_alignment(usable_splits: DataFrame) -> DataFrame:
    """Mark each category as ``shared``, ``zero_filled`` or ``dropped`` when test is aligned to training."""
    counts = (
        unpivot_categories(usable_splits, ["split"])
        .groupBy("column_name", "category")
        .agg(
            *[F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS]
        )
    )
    status = (
        F.when(F.col("n_train") == 0, "dropped")
        .when(F.col("n_test") == 0, "zero_filled")
        .otherwise("shared")
    )
    return counts.withColumn("status", status)
