"""Dial receipts: the voice provider's response to each dial request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def receipt_entries(receipts: DataFrame) -> DataFrame:
    """One row per receipt entry, keeping requests that carry no entries.

    ``entry_pos`` is the zero-based position in ``entries``. A request whose
    ``entries`` is null (client error) or empty (provider error) gives one
    row with null ``entry_pos``, ``phoneNumber`` and ``status``. This is a
    narrow transformation: no shuffle.
    """
    return receipts.select(
        "batch_id", "date", "slot", "sent_at", "errorMessage", "client_error",
        F.posexplode_outer("entries").alias("entry_pos", "entry"),
    ).select(
        "batch_id", "date", "slot", "sent_at", "errorMessage", "client_error",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("entry.phoneNumber").alias("phoneNumber"),
        F.col("entry.status").alias("status"),
    )
