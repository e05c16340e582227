"""Programme constants in one frozen object.

The defaults are the values the outreach programme runs with: the dialling
prefix, the business time zone, the visit-day offsets of both cohorts, the
programme calendar and the allow-lists used to build a message name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class OutreachConfig:
    # Country dialling prefix put in front of a raw phone once its leading zeros are removed.
    dial_prefix: str = "+234"
    # Digits of a valid number after the prefix.
    phone_digits: int = 10
    # The programme's business day is local time at UTC+01:00.
    business_offset_seconds: int = 3600
    # Instant of the afternoon retry run, as an hour of the business date in UTC.
    flip_hour_utc: int = 13
    # Days from the run date to the visit date: a visit due tomorrow, or on tomorrow's weekday 1-3 weeks ago.
    reminder_offsets: tuple[int, ...] = (1, -6, -13, -20)
    # Days from the run date to a missed visit: yesterday, or yesterday's weekday 1-3 weeks ago.
    absentee_offsets: tuple[int, ...] = (-1, -8, -15, -22)
    # Programme calendar: week 1 starts 2023-05-28 23:59:59 at UTC+01:00; 59 weeks, 58 Mondays.
    week1_start_utc: dt.datetime = dt.datetime(2023, 5, 28, 22, 59, 59)
    first_monday: dt.date = dt.date(2023, 5, 29)
    n_weeks: int = 59
    n_mondays: int = 58
    # Message-name allow-lists (case-sensitive) and their defaults.
    owners: tuple[str, ...] = ("own", "other")
    default_owner: str = "other"
    languages: tuple[str, ...] = ("hausa", "fulfulde")
    default_language: str = "hausa"
    sites: tuple[str, ...] = ("kuri", "kurjale", "jalingo", "sangaru")
    fulfulde_default_site: str = "jalingo"
    default_site: str = "kuri"
    call_types: tuple[str, ...] = ("drop", "wk1", "wk2", "wk3", "wk4")
    default_call_type: str = "wk4"
    # Message played when the constructed one has no audio file.
    fallback_message: str = "other_hausa_kuri_wk1"
    # Folder of the audio messages, as it appears in the directory listing.
    audio_dir: str = "file:/srv/outreach/audio/"
    # Phones that link no household: the clinic placeholder and an empty number, both normalised.
    non_linking_phones: tuple[str, ...] = ("+2348000000000", "+234")
    # Statuses with meaning to the ledger.
    completed_status: str = "Completed"
    not_answered_status: str = "NotAnswered"

    def message_names(self) -> list[str]:
        """Every name the message rule can construct (owner_language_site_type)."""
        return [
            f"{o}_{lang}_{s}_{t}"
            for o in self.owners
            for lang in self.languages
            for s in self.sites
            for t in self.call_types
        ]

    def program_week_of(self, day: dt.date) -> int:
        """Programme week of a run date: 1 + whole weeks since the first Monday."""
        return 1 + (day - self.first_monday).days // 7


DEFAULT_CONFIG = OutreachConfig()

# Run date used when a job is not given one.
DEFAULT_AS_OF = dt.date(2024, 3, 18)


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date or an ISO string; None means DEFAULT_AS_OF."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
