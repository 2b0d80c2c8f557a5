"""Null handling and rounding helpers for inventory calculations."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point error.
EPSILON = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN last and propagates it through sums."""
    return F.when(~F.isnan(value), value)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if none of the named columns is null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, added from left to right."""
    return reduce(operator.add, columns)


def round_up(value: Column) -> Column:
    """Return the ceiling of the value as a double."""
    return F.ceil(value).cast("double")


def round_quantity(quantity: Column) -> Column:
    """Round to six decimals, so floating-point error cannot push a quantity past a whole unit."""
    return F.round(quantity, 6)


def excess(value: Column, threshold: Column | float = 0.0) -> Column:
    """Return `value - threshold`, floored at 0. Unlike `greatest`, this propagates nulls."""
    difference = value - threshold
    return F.when(difference <= 0, 0.0).otherwise(difference)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with exactly 0."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
