"""Deterministic row identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uuid(*parts: Column | str) -> Column:
    """A lower-case 8-4-4-4-12 id derived from the MD5 of the given columns.

    The id is a pure function of the row, so a recomputed task (after a lost
    executor, say) gives every row the same id again; ``uuid()`` would not.
    Version and variant bits follow name-based UUIDs.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000")) for p in parts]
    h = F.md5(F.concat_ws("\u0001", *cols))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % F.lit(4) + F.lit(8)))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
