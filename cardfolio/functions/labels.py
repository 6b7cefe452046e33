"""Demographic and geographic labels shared by reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, substring, trim, when

UNKNOWN = "unknown"

# Age bands: label, minimum age, maximum age.
AGE_BANDS = (
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-59", 45, 59),
    ("60-120", 60, 120),
)

# Point-of-sale regions: label, first zip code, last zip code.
ZIP_REGIONS = (
    ("NY", "10001", "10483"),
    ("NC", "27001", "27800"),
    ("TX", "75001", "75999"),
    ("MA", "01001", "02200"),
    ("AZ", "85001", "85500"),
)


def _range_label(value: Column, ranges: Sequence[tuple], default: str) -> Column:
    return coalesce(
        *(when(value.between(low, high), label) for label, low, high in ranges),
        lit(default),
    )


def age_band(age: Column) -> Column:
    """Map an age to its band. Null and out-of-range ages map to ``UNKNOWN``."""
    return _range_label(age, AGE_BANDS, UNKNOWN)


def normalize_label(value: Column) -> Column:
    """Trim and lowercase free text, returning null if the result is empty."""
    return nullif(lower(trim(value)), lit(""))


def five_digit_zip(zipcode: Column) -> Column:
    """Extract the first five digits of a ZIP or ZIP+4 code, returning null for any other format."""
    trimmed = trim(zipcode)
    return when(trimmed.rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"), substring(trimmed, 1, 5))


def zip_region(zip5: Column) -> Column:
    """Map a five-digit zip code to its region."""
    return when(zip5.isNull(), UNKNOWN).otherwise(
        _range_label(zip5, ZIP_REGIONS, "elsewhere")
    )
