"""Predicates and casts for the feed's floating-point amounts. Spark orders NaN above every number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = 2.0**63


def is_finite(amount: Column) -> Column:
    """Return whether the amount is neither NaN nor infinite."""
    return F.abs(amount) < math.inf


def is_positive(amount: Column) -> Column:
    """Return whether the amount is greater than zero, including infinity but excluding NaN."""
    return (amount > 0) & ~F.isnan(amount)


def is_positive_finite(amount: Column) -> Column:
    """Return whether the amount is positive and finite, and so has a finite logarithm."""
    return (amount > 0) & (amount < math.inf)


def to_cents(amount: Column) -> Column:
    """Cast to `decimal(18,2)`, rounding half away from zero; return null for non-finite values or on overflow."""
    return amount.try_cast("decimal(18,2)")


def to_whole(amount: Column) -> Column:
    """Cast to `bigint`; return null if the amount has a fractional part or is out of range."""
    in_range = (amount >= -_BIGINT_LIMIT) & (amount < _BIGINT_LIMIT)
    return F.when(in_range & (F.rint(amount) == amount), amount.try_cast("bigint"))
