"""Validation of numeric features, and the six engineered features derived from them.

Expressions over dozens of columns are built as SQL strings, which takes one JVM call instead of hundreds.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from netsift.schema import NUMERIC_FEATURES, require_columns


class Formula(NamedTuple):
    """A SQL template and the raw features substituted into it."""

    template: str
    inputs: tuple[str, ...]


_SMOOTHED_RATIO = "try_divide({} + 1, {} + 1)"

# Engineered features, in model input order.
FORMULAS = {
    "bytes_ratio": Formula(_SMOOTHED_RATIO, ("src_bytes", "dst_bytes")),
    "error_rate_combined": Formula("({} + {})", ("serror_rate", "rerror_rate")),
    "srv_ratio": Formula(_SMOOTHED_RATIO, ("count", "srv_count")),
    "host_srv_ratio": Formula(
        _SMOOTHED_RATIO, ("dst_host_count", "dst_host_srv_count")
    ),
    "log_src_bytes": Formula("log1p({})", ("src_bytes",)),
    "log_dst_bytes": Formula("log1p({})", ("dst_bytes",)),
}
ENGINEERED_FEATURES = tuple(FORMULAS)


def _build_validity_sql(names: Iterable[str]) -> str:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return " AND ".join(f"`{name}` >= 0 AND `{name}` < double('inf')" for name in names)


def is_valid(*names: str) -> Column:
    """Check that all named columns are non-null, finite and non-negative. The result is never null."""
    return F.expr(f"({_build_validity_sql(names)}) <=> true")


def has_valid_features(df: DataFrame) -> Column:
    """Check that all 38 numeric features are valid, so the row is usable as model input. The result is never null."""
    require_columns(df, NUMERIC_FEATURES)
    *other_features, last_feature = NUMERIC_FEATURES
    checks = [
        (
            f"`{name}` >= 0"
            if isinstance(df.schema[name].dataType, IntegralType)
            else _build_validity_sql([name])
        )
        for name in other_features
    ]
    # The lambda excludes this operator from whole-stage codegen. Compiled separately, the check yields small methods
    # that run faster than one fused with the scan, and the next operator stays small enough for whole-stage codegen.
    checks.append(f"forall(array(`{last_feature}`), x -> {_build_validity_sql(['x'])})")
    return F.expr(f"({' AND '.join(checks)}) <=> true")


def invalid_features() -> Column:
    """Return the names of a row's invalid numeric features, in source file column order."""
    invalid_names_sql = ", ".join(
        f"IF({_build_validity_sql([name])}, NULL, '{name}')"
        for name in NUMERIC_FEATURES
    )
    return F.expr(f"array_compact(array({invalid_names_sql}))")


def value_sql(name: str) -> str:
    """Build SQL that computes a numeric or engineered feature as a double. Assumes the row is valid."""
    if name not in FORMULAS:
        return f"double(`{name}`)"
    template, inputs = FORMULAS[name]
    return template.format(*map(value_sql, inputs))


def feature_value_or_null(name: str) -> Column:
    """Return a numeric or engineered feature as a double, or null if any of its inputs is invalid."""
    inputs = FORMULAS[name].inputs if name in FORMULAS else (name,)
    return F.expr(f"IF({_build_validity_sql(inputs)}, {value_sql(name)}, NULL)")


def is_engineered(feature_col: str = "feature") -> Column:
    """Check whether the column value is the name of an engineered feature."""
    return F.col(feature_col).isin(*ENGINEERED_FEATURES)
