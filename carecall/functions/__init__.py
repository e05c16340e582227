"""Built-in Spark column expressions for the outreach rules (no Python UDFs)."""

from carecall.functions.events import (
    call_answered,
    callback_kind,
    duration_ok,
    is_connect,
    is_exactly,
    is_post,
    parse_duration,
    strip_ws,
)
from carecall.functions.ids import hashed_uuid
from carecall.functions.text import char_positions, normalize_phone, site_prefix
from carecall.functions.time import (
    business_date,
    flip_instant,
    hour_start_utc,
    program_week_of_date,
    program_week_of_instant,
)

__all__ = [
    "business_date", "call_answered", "callback_kind", "char_positions",
    "duration_ok", "flip_instant", "hashed_uuid", "hour_start_utc", "is_connect", "is_exactly",
    "is_post", "normalize_phone", "parse_duration", "program_week_of_date",
    "program_week_of_instant", "site_prefix", "strip_ws",
]
