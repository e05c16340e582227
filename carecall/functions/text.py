"""Column expressions over text: site codes, phones and character positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig


def site_prefix(site: Column | str) -> Column:
    """Text before the first '-', or all of it; null stays null."""
    return F.split_part(F.col(site) if isinstance(site, str) else site, F.lit("-"), F.lit(1))


def normalize_phone(phone: Column | str, prefix: str = DEFAULT_CONFIG.dial_prefix) -> Column:
    """Dialling form of a phone typed at the clinic.

    All leading '0' characters are removed and the country prefix is put in
    front; nothing else changes, so '+234803' becomes '+234+234803' and an
    empty string becomes the bare prefix.
    """
    c = F.col(phone) if isinstance(phone, str) else phone
    return F.concat(F.lit(prefix), F.regexp_replace(c, r"^0+", ""))


def repair_phone(phone: Column | str, config: OutreachConfig = DEFAULT_CONFIG) -> Column:
    """The valid number that a phone as typed most likely means, or null.

    White space, punctuation, leading zeros and a country code typed with the number do not matter.
    """
    c = F.col(phone) if isinstance(phone, str) else phone
    country = config.dial_prefix.lstrip("+")
    digits = F.regexp_replace(F.regexp_replace(c, "[^0-9]", ""), "^0+", "")
    has_country = (F.length(digits) > config.phone_digits) & digits.startswith(country)
    digits = F.when(has_country, F.regexp_replace(digits, f"^{country}0*", "")).otherwise(digits)
    return F.when(F.length(digits) == config.phone_digits, F.concat(F.lit(config.dial_prefix), digits))


def char_positions(text: Column | str, ch: str) -> Column:
    """Zero-based character (code point) positions of ``ch`` in ``text``, ascending.

    No match or an empty string gives an empty array; null gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    chars = F.regexp_extract_all(c, F.lit(r"(?s)."), F.lit(0))
    hits = F.transform(chars, lambda x, i: F.when(x == F.lit(ch), i))
    return F.filter(hits, lambda p: p.isNotNull())
