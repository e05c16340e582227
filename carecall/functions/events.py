"""Expressions that classify and parse the voice provider's callback fields.

The provider posts form fields as text. A callback is a connect event when
``isActive`` is a numeric string equal to 1 (so '1', ' 1' and '1.0' count,
'true' does not); any other POST is a call-end event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG
from carecall.schema import DURATION

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A numeric string as loosely compared with 1: a decimal with an optional exponent.
NUMERIC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(text: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def is_post(method: Column | str = "method") -> Column:
    return _c(method).eqNullSafe(F.lit("POST"))


def is_connect(is_active: Column | str = "isActive") -> Column:
    """True when isActive, trimmed, is a numeric string equal to 1; never null."""
    s = strip_ws(is_active)
    return F.coalesce(F.when(s.rlike(NUMERIC_RE), s.cast("double") == F.lit(1.0)), F.lit(False))


def callback_kind(method: Column | str = "method", is_active: Column | str = "isActive") -> Column:
    """'ignored' for anything but POST, else 'connect' or 'end'."""
    return (
        F.when(~is_post(method), F.lit("ignored"))
        .when(is_connect(is_active), F.lit("connect"))
        .otherwise(F.lit("end"))
    )


def parse_duration(text: Column | str = "durationInSeconds") -> Column:
    """The duration text as decimal(18,3) seconds, or null when it is not a decimal number."""
    s = strip_ws(text)
    return F.when(s.rlike(DECIMAL_RE), s.try_cast(DURATION))


def duration_ok(text: Column | str = "durationInSeconds") -> Column:
    """False only when the duration is present but not a decimal number (for example '')."""
    c = _c(text)
    return c.isNull() | strip_ws(c).rlike(DECIMAL_RE)


def call_answered(status: Column | str = "callSessionState") -> Column:
    """A call counts as answered unless its final state is exactly 'NotAnswered' (null is answered)."""
    return ~_c(status).eqNullSafe(F.lit(DEFAULT_CONFIG.not_answered_status))


def is_exactly(col: Column | str, value: str) -> Column:
    """Null-safe exact text comparison that is never null."""
    return _c(col).eqNullSafe(F.lit(value))
