"""The fitted preprocessor: vocabulary, feature order and scaling, applied as native column expressions."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from netsift.functions.features import ENGINEERED_FEATURES, FORMULAS, value_sql
from netsift.functions.numbers import constant_array
from netsift.models.compact import NO_INDICATOR, FeatureLayout
from netsift.operators.encoding import SLOTS, with_category_position
from netsift.operators.moments import scaler_statistics
from netsift.runtime import create_local_df
from netsift.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, require_columns

# Up to this many categories, a lookup in an array literal is cheaper than a join.
MAX_SEARCHED_CATEGORIES = 128


class ModelFeature(NamedTuple):
    """One element of the feature vector: a numeric feature, or the one-hot indicator for ``category``."""

    source: str
    category: str | None
    mean: float
    scale: float

    @classmethod
    def named(cls, name: str, mean: float, scale: float) -> "ModelFeature":
        if not (math.isfinite(mean) and math.isfinite(scale) and scale > 0):
            raise ValueError(
                f"feature {name!r} needs a finite mean and a finite, positive scale"
            )
        if name in NUMERIC_FEATURES or name in ENGINEERED_FEATURES:
            return cls(name, None, mean, scale)
        for column in CATEGORICAL_FEATURES:
            if name.startswith(f"{column}_"):
                return cls(column, name.removeprefix(f"{column}_"), mean, scale)
        raise ValueError(f"feature {name!r} cannot be made from a connection record")

    @property
    def name(self) -> str:
        return (
            self.source if self.category is None else f"{self.source}_{self.category}"
        )


def _numeric_feature_array(features: Sequence[ModelFeature]) -> Column:
    values = ", ".join(
        f"({value_sql(feature.source)} - {feature.mean!r}D) / {feature.scale!r}D"
        for feature in features
    )
    return F.expr(f"array({values})")


def _category_index(vocabulary: Sequence[str], column: str) -> Column:
    """Return the 1-based vocabulary index of a categorical column's value, or 0 if it is null or unseen."""
    return F.coalesce(
        F.array_position(constant_array(vocabulary, "string"), F.col(column)).cast(
            "int"
        ),
        F.lit(0),
    )


def _one_hot_indicators(column: str, features: Sequence[ModelFeature]) -> Column:
    """One-hot encode and standardize a categorical column. Expression size is independent of vocabulary size."""
    scaled_zeros = constant_array(
        ((0 - feature.mean) / feature.scale for feature in features), "double"
    )
    scaled_ones = constant_array(
        ((1 - feature.mean) / feature.scale for feature in features), "double"
    )
    index = _category_index([feature.category for feature in features], column)
    encoded = F.concat(
        F.slice(scaled_zeros, 1, index - 1),
        F.slice(scaled_ones, index, 1),
        F.slice(scaled_zeros, index + 1, len(features)),
    )
    return F.when(index > 0, encoded).otherwise(scaled_zeros)


@dataclass(frozen=True)
class Preprocessor:
    """Converts valid connection records to feature vectors. Null and unseen categories set no indicator."""

    features: tuple[ModelFeature, ...]

    @classmethod
    def of(cls, features: Iterable[ModelFeature]) -> "Preprocessor":
        """Build a preprocessor with features in canonical order: numeric, indicators by code point, engineered."""
        return cls(
            tuple(
                sorted(
                    features,
                    key=lambda feature: (SLOTS.index(feature.source), feature.category),
                )
            )
        )

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preprocessor":
        """Learn the vocabulary, means and population standard deviations from usable training rows in one scan."""
        return cls.from_statistics(scaler_statistics(train_df).collect())

    @classmethod
    def from_statistics(cls, statistics: Iterable[Row]) -> "Preprocessor":
        """Build a preprocessor from rows of ``feature``, ``mean`` and ``scale``, given in any order."""
        return cls.of(
            ModelFeature.named(row.feature, row.mean or 0.0, row.scale)
            for row in statistics
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Preprocessor":
        """Restore a preprocessor from its ``feature``, ``feature_pos``, ``mean`` and ``scale`` rows."""
        rows = sorted(df.collect(), key=lambda row: row.feature_pos)
        if not rows or [row.feature_pos for row in rows] != list(range(len(rows))):
            raise ValueError(
                "saved feature positions must run from 0 without gaps or repeats"
            )
        return cls(
            tuple(ModelFeature.named(row.feature, row.mean, row.scale) for row in rows)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (feature.name, position, feature.mean, feature.scale)
            for position, feature in enumerate(self.features)
        ]
        return create_local_df(
            spark, rows, "feature string, feature_pos bigint, mean double, scale double"
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def statistics(self) -> np.ndarray:
        """An array of shape ``(2, n_features)`` holding the feature means and scales."""
        return np.array([(feature.mean, feature.scale) for feature in self.features]).T

    @property
    def text_columns(self) -> list[str]:
        """The categorical columns that have one-hot indicators."""
        return list(
            dict.fromkeys(
                feature.source
                for feature in self.features
                if feature.category is not None
            )
        )

    @property
    def layout(self) -> FeatureLayout:
        """The mapping from features to positions in the arrays produced by :meth:`compact`."""
        numeric_sources = [
            feature.source for feature in self.features if feature.category is None
        ]
        index_by_source = {
            source: index
            for index, source in enumerate([*numeric_sources, *self.text_columns])
        }
        return FeatureLayout(
            np.array([index_by_source[feature.source] for feature in self.features]),
            len(numeric_sources),
        )

    def only(self, sources: Sequence[str]) -> "Preprocessor":
        """Return a copy restricted to the given raw or engineered features."""
        return Preprocessor(
            tuple(feature for feature in self.features if feature.source in sources)
        )

    def unscaled(self) -> "Preprocessor":
        """Return a copy with standardization disabled."""
        return Preprocessor(
            tuple(feature._replace(mean=0.0, scale=1.0) for feature in self.features)
        )

    def check_input(self, df: DataFrame) -> None:
        """Raise an error if ``df`` is missing any column required to compute the features."""
        inputs = (
            (
                FORMULAS[feature.source].inputs
                if feature.source in FORMULAS
                else [feature.source]
            )
            for feature in self.features
        )
        require_columns(df, dict.fromkeys(name for names in inputs for name in names))

    def vector(self) -> Column:
        """Return the standardized features of a valid record as an array of doubles."""
        groups = groupby(
            self.features,
            key=lambda feature: None if feature.category is None else feature.source,
        )
        arrays = [
            (
                _one_hot_indicators(column, list(group))
                if column
                else _numeric_feature_array(list(group))
            )
            for column, group in groups
        ]
        # Whole-stage codegen would put this expression in a method too large for the JVM to compile. The no-op filter
        # prevents that: Spark excludes operators containing a lambda and splits their code into small methods instead.
        return F.concat(
            *arrays,
            F.filter(
                F.array().cast(ArrayType(DoubleType(), False)), lambda value: value > 0
            ),
        )

    def compact(self, df: DataFrame, keep_cols: Sequence[Column | str]) -> DataFrame:
        """Return ``keep_cols`` and the compact feature array ``x`` of valid records; see :mod:`netsift.models.compact`."""
        for column in self.text_columns:
            position_by_category = {
                feature.category: index
                for index, feature in enumerate(self.features)
                if feature.source == column
            }
            if len(position_by_category) <= MAX_SEARCHED_CATEGORIES:
                position = F.get(
                    constant_array(position_by_category.values(), "int"),
                    _category_index(list(position_by_category), column) - 1,
                )
                df = df.withColumn(f"{column}_pos", position)
            else:
                lookup_df = create_local_df(
                    df.sparkSession,
                    position_by_category.items(),
                    "category string, position int",
                )
                df = with_category_position(df, column, lookup_df)
        numeric_exprs = [
            value_sql(feature.source)
            for feature in self.features
            if feature.category is None
        ]
        category_exprs = [
            f"coalesce({column}_pos, {NO_INDICATOR})" for column in self.text_columns
        ]
        return df.select(
            *keep_cols,
            F.expr(f"array({', '.join(numeric_exprs + category_exprs)})")
            .cast("array<double>")
            .alias("x"),
        )
