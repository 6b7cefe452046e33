"""Households: customers linked, directly or transitively, by a shared phone number or email address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    regexp_replace,
)

from cardfolio.functions.labels import normalize_label
from cardfolio.model import CUSTOMERS
from cardfolio.operators.components import connected_components
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, read_table


def contact_links(customers: DataFrame) -> DataFrame:
    """Build edges from each customer to the lowest customer id with the same contact (n - 1 edges for n customers)."""
    phone = nullif(regexp_replace("customer_contact_no", "[^0-9]", ""), lit(""))
    contact_values = array(phone, normalize_label(col("customer_email")))
    contacts = customers.select(
        "customer_id", posexplode(contact_values).alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    edges = lookup_join(
        contacts,
        materialize(shared_contacts),
        ["kind", "contact"],
        "inner",
        spread_by="customer_id",
    )
    return edges.filter("customer_id != first_id").select("customer_id", "first_id")


def linked_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to a household, so offers can be targeted or suppressed per household.

    Phone numbers match on digits only; emails match ignoring case and surrounding spaces. Each
    household is identified by its lowest customer id. Unlinked customers form single-member households.
    """
    customers = read_table(spark, source, CUSTOMERS)
    members = connected_components(contact_links(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return customers.join(
        lookup_join(members, groups, "component", spread_by="customer_id"),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
