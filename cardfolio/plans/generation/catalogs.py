"""Reference data and configuration for generating a synthetic portfolio."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardfolio.functions.hashing import DEFAULT_SEED
from cardfolio.model import MERCHANTS, PRODUCTS
from cardfolio.sources.tables import literal_rows

# Card products: code, name, credit limit, APR (%) and cashback (%).
_PRODUCTS = (
    (101, "Everyday", "5000.00", "19.99", "3.00"),
    (102, "Preferred", "10000.00", "24.99", "6.00"),
    (103, "Premier", "25000.00", "0.00", "8.00"),
    (104, "Select", "15000.00", "0.00", "4.00"),
)

# Merchant category codes: code, description and offer category.
_MERCHANTS = (
    ("9135", "Groceries", "shopping"),
    ("9136", "Department stores", "shopping"),
    ("9137", "Charities", "other"),
    ("9138", "Religious food stores", "other"),
    ("9139", "Clothing", "shopping"),
    ("9140", "Wholesale", "shopping"),
    ("9141", "Rewards and refunds", "other"),
    ("9142", "Hardware", "shopping"),
    ("9143", "Contracting", "other"),
    ("9144", "Restaurants", "other"),
    ("9145", "Rail", "travel"),
    ("9146", "Parking", "travel"),
    ("9147", "Bars and cafes", "other"),
    ("9148", "Airlines", "travel"),
    ("9149", "Movies", "other"),
    ("9150", "Medical services", "other"),
)
MERCHANT_CODES = tuple(code for code, _, _ in _MERCHANTS)


@dataclass(frozen=True)
class GenerationConfig:
    """Settings for synthetic data generation, other than the dataset size.

    Attributes:
        seed: Seed for deterministic generation.
        today: Reference date that ages, account start dates and transaction timestamps are relative to.
        first_day: Earliest business date.
        fewest: Minimum number of transactions per account in the per-account batch.
        most: Maximum number of transactions per account in the per-account batch.
        stride: Step in the account index between consecutive transactions in the fixed-volume batch.
    """

    seed: int = DEFAULT_SEED
    today: date = date(2026, 1, 25)
    first_day: date = date(2024, 12, 1)
    fewest: int = 5
    most: int = 15
    stride: int = 17


DEFAULT_GENERATION_CONFIG = GenerationConfig()


def standard_products(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, PRODUCTS.schema, _PRODUCTS)


def standard_merchants(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, MERCHANTS.schema, _MERCHANTS)
