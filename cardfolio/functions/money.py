"""Exact money arithmetic: sums stay decimal and are rounded to cents once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_money(amount: Column | str) -> Column:
    """Round an amount to cents, half away from zero."""
    return _to_column(amount).cast(MONEY)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Nulls and empty sums count as 0."""
    filtered_amount = amount if where is None else when(where, _to_column(amount))
    return round_money(zero_if_null(F.sum(filtered_amount)))


def exact_percent(amount: Column | str, percent: Column | Decimal | int) -> Column:
    """Return the given percentage of an amount, unrounded, for use inside a sum."""
    return _to_column(amount) * lit(percent) * lit(Decimal("0.01"))


def percent_of(amount: Column | str, percent: Column | Decimal | int) -> Column:
    """Return the given percentage of an amount, rounded to cents."""
    return round_money(exact_percent(round_money(amount), percent))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is null or 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
