"""A table of the trial that can be published."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.functions.text import site_prefix

SMALLEST_GROUP = 5
_COUNTS = ["n_own", "n_own_completed", "n_shared", "n_shared_completed"]


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as lower-case hex, computed by Spark's own functions."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _with_group_size(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with ``n``, the number of rows that share its keys; nulls count as equal."""
    sizes = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("n"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(sizes, same).drop(*[f"_{k}" for k in keys])


def trial_release(exposure: DataFrame, households: DataFrame, secret: bytes | None = None) -> DataFrame:
    """``trial_exposure``'s rows without anything that identifies a person.

    A site shared by fewer than five patients of the same arm and status is hidden; patients who are still fewer than five
    of a kind are left out. People and households get ids that only the holder of ``secret`` can work out again. Without
    one, each call draws its own and forgets it. Rows are ordered by these ids, as the order in which Spark leaves
    rows depends on the patients' real ids. The secret is part of Spark's plan: keep the job's event log private.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    if len(secret) < 16:
        raise ValueError("a secret of fewer than 16 bytes can be guessed")
    kind = ["arm", "status", "site"]
    rows = exposure.select("pid", "arm", "status", site_prefix("site").alias("site"), *_COUNTS)
    rows = _with_group_size(rows, kind).withColumn("site", F.when(F.col("n") >= SMALLEST_GROUP, F.col("site"))).drop("n")
    rows = _with_group_size(rows, kind).where(F.col("n") >= SMALLEST_GROUP)
    return rows.join(households.select("pid", "cluster_id"), "pid").select(
        keyed_hash(F.concat(F.lit("person "), "pid"), secret).alias("person"),
        keyed_hash(F.concat(F.lit("household "), "cluster_id"), secret).alias("household"),
        "arm", "site", "status", *_COUNTS,
    ).orderBy("person")
