"""Numeric and array expression helpers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-12


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0 to suppress floating-point noise."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def is_finite_vector(array_col: str, length: int) -> Column:
    """Check that the array has exactly ``length`` elements, all non-null and finite. The result is never null."""
    all_finite_sql = " AND ".join(
        f"abs(get(`{array_col}`, {index})) < double('inf')" for index in range(length)
    )
    return F.expr(f"(size(`{array_col}`) = {length} AND {all_finite_sql}) <=> true")
