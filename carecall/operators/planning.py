"""Planning the day's ledger rows from the cohorts, and reading a day back.

Two candidates with the same raw phone must not both be dialled: exactly one
of them becomes the actual call and the rest are logged only. The winner is
the smallest call type as text ('drop' before 'wk1' ... 'wk4'), then the
smallest pid. Phones are compared as typed, before normalisation, so '0803'
and '803' are two actual calls to the same number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig, as_date
from carecall.functions.ids import hashed_uuid
from carecall.functions.text import normalize_phone
from carecall.operators.cohorts import CANDIDATE_COLUMNS

PLAN_COLUMNS = [
    "uuid", "pid", "date", "call_type", "site", "language", "phone_type",
    "phone", "actual_call", "morning_answer", "curr_call",
]


def flag_one_per_phone(
    candidates: DataFrame, columns: list[str] = CANDIDATE_COLUMNS, per: tuple[str, ...] = ("phone",), order: tuple[str, ...] = ("call_type", "pid")
) -> DataFrame:
    """Add ``actual_call`` (exactly one true per raw phone) and ``copy_no`` to the candidates.

    Identical candidate rows are first counted rather than kept apart, the
    winner per phone is found with a ``min`` aggregate (partially aggregated
    on the map side, so a placeholder phone shared by a third of all
    patients never lands whole in one task), and the flag is joined back on
    (phone, call_type, pid), which spreads a hot phone over many partitions.
    Copies of identical rows are then restored with ``copy_no`` 0, 1, ...
    and only copy 0 of the winning row is the actual call. ``per`` names what
    one call is made for, ``order`` what ranks its candidates; a candidate
    with a null in either never wins.
    """
    # Not persisted: a later plan in the same session must see the tables as they are then.
    grouped = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))
    complete = F.lit(True)
    for c in (*per, *order):
        complete = complete & F.col(c).isNotNull()
    winners = (
        grouped.where(complete).groupBy(*per)
        .agg(F.min(F.struct(*order)).alias("w"))
        .select(*per, "w.*", F.lit(True).alias("is_winner"))
    )
    flagged = grouped.join(winners, [*per, *order], "left")
    return flagged.select(
        *columns,
        F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy_no"),
        F.coalesce(F.col("is_winner"), F.lit(False)).alias("winner"),
    ).select(
        *columns, "copy_no",
        (F.col("winner") & (F.col("copy_no") == 0)).alias("actual_call"),
    )


def ledger_day_scan(calls: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """pid and phone of every ledger row of one date (pruned to that date's partition)."""
    return calls.where(F.col("date") == F.lit(as_date(as_of))).select("pid", "phone")


def morning_plan(
    reminders: DataFrame,
    absentees: DataFrame | None,
    calls: DataFrame,
    as_of: dt.date | str | None = None,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The day's new ledger rows: both cohorts, one actual call per raw phone, phones normalised.

    ``reminders`` and ``absentees`` are the two cohorts, or ``reminders``
    alone holds both (as ``daily_candidates`` gives them) when
    ``absentees`` is None. Candidates whose pid already has a ledger row on
    ``as_of`` are removed after flagging, and flags are not recomputed. Each
    row gets an id hashed from its content, so the plan is the same on every
    recomputation.
    """
    day = as_date(as_of)
    candidates = reminders.select(*CANDIDATE_COLUMNS)
    if absentees is not None:
        candidates = candidates.unionByName(absentees.select(*CANDIDATE_COLUMNS))
    flagged = flag_one_per_phone(candidates)
    planned_today = ledger_day_scan(calls, day).select("pid")
    fresh = flagged.join(planned_today, "pid", "left_anti")
    return fresh.select(
        hashed_uuid(F.lit(day), *CANDIDATE_COLUMNS, "copy_no").alias("uuid"),
        "pid",
        F.lit(day).alias("date"),
        "call_type",
        "site",
        F.col("langpref").alias("language"),
        F.col("phoneowner").alias("phone_type"),
        normalize_phone("phone", config.dial_prefix).alias("phone"),
        "actual_call",
        F.lit(False).alias("morning_answer"),
        F.lit("morning").alias("curr_call"),
    )


def plan_dates(candidates: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """One plan for many run dates: one actual call per date and number dialled, incomplete rows set aside.

    ``candidates`` has the run date as ``as_of`` (see ``cohorts.candidates_by_date``). Phones are compared as they are
    dialled, so one typed with and without its leading zero is called once. A row without site, language or phone type is
    ``quarantined`` and never costs a number its call.
    """
    needed = ["site", "language", "phone_type"]
    rows = candidates.select(
        F.col("as_of").alias("date"), "pid", "call_type", "site", F.col("langpref").alias("language"), F.col("phoneowner").alias("phone_type"),
        normalize_phone("phone", config.dial_prefix).alias("phone"),
    )
    flagged = flag_one_per_phone(rows, rows.columns, ("date", "phone"), ("call_type", "pid", *needed))
    incomplete = F.col("site").isNull() | F.col("language").isNull() | F.col("phone_type").isNull()
    return flagged.drop("copy_no").withColumn("quarantined", incomplete)


def preview_rows(calls: DataFrame, as_of: dt.date | str | None = None, n: int = 5) -> DataFrame:
    """The n ledger rows of a date with the smallest uuid: a quick look at a run.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject), not a full sort.
    """
    return (
        calls.where(F.col("date") == F.lit(as_date(as_of)))
        .select("uuid", "pid", "phone", "call_type", "actual_call")
        .orderBy("uuid")
        .limit(n)
    )


# Result SQL (DuckDB) for the default run date.
LEDGER_DAY_SCAN_SQL = "SELECT pid, phone FROM calls WHERE date = DATE '2024-03-18'"

QUARTER_PLAN_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
rows AS (
  SELECT d.date, p.pid,
         CASE WHEN p.nvdate IN (d.date - 1, d.date - 8, d.date - 15, d.date - 22) THEN 'drop'
              ELSE CASE (1 + CAST(floor((d.date - DATE '2023-05-29') / 7) AS INTEGER)) - e.enr_week
                   WHEN 1 THEN 'wk1' WHEN 2 THEN 'wk2' WHEN 3 THEN 'wk3' ELSE 'wk4' END END AS call_type,
         split_part(p.site, '-', 1) AS site, p.langpref AS language, p.phoneowner AS phone_type, '+234' || ltrim(p.phone, '0') AS phone
  FROM days d JOIN patients p
    ON p.nvdate IN (d.date + 1, d.date - 6, d.date - 13, d.date - 20, d.date - 1, d.date - 8, d.date - 15, d.date - 22)
  LEFT JOIN enrolments e ON p.pid = e.pid
  WHERE p.status = 'active'
    AND (p.status_detail = 'otp' OR (p.status_detail = 'moving' AND p.movement_detail = 'to_otp'))
    AND p.b_phoneconsent AND p.phone IS NOT NULL AND p.pid IN (SELECT pid FROM assignments WHERE receivecalls)
),
q AS (SELECT *, p IS NULL AS quarantined FROM (SELECT *, site || language || phone_type AS p FROM rows))
SELECT date, pid, call_type, site, language, phone_type, phone,
       NOT quarantined AND row_number() OVER (PARTITION BY date, phone, quarantined ORDER BY call_type, pid, site, language, phone_type) = 1 AS actual_call,
       quarantined
FROM q
"""

PREVIEW_ROWS_SQL = """
SELECT uuid, pid, phone, call_type, actual_call FROM calls
WHERE date = DATE '2024-03-18' ORDER BY uuid LIMIT 5
"""
