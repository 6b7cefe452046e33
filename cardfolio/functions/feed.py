"""Rules for the card processor's messages, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct


def message_order() -> Column:
    """Return the sort key for a transaction's messages. The highest is the latest; null event times sort first."""
    return struct("trx_timestamp", "feed_seq")


def is_late() -> Column:
    """Check whether a message arrived more than 24 hours after its event time; false if the event time is null."""
    return expr("coalesce(received_at > trx_timestamp + INTERVAL 24 HOURS, false)")
