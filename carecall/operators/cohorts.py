"""Who to call today: the reminder cohort and the absentee cohort.

A patient in care who consented to calls, gave a phone and was randomised to
receive calls is reminded the day before a visit falls due (and on that
weekday one, two and three weeks after it, for a visit still outstanding),
and is called about a visit missed yesterday (or missed one, two or three
weeks before that). Reminders carry the number of weeks since enrolment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig, as_date
from carecall.functions.text import site_prefix
from carecall.functions.time import program_week_of_date

CANDIDATE_COLUMNS = ["pid", "phone", "langpref", "site", "call_type", "phoneowner"]


def in_care() -> Column:
    """Active patients in outpatient care, or moving into it."""
    return (F.col("status") == "active") & (
        (F.col("status_detail") == "otp")
        | ((F.col("status_detail") == "moving") & (F.col("movement_detail") == "to_otp"))
    )


def contactable() -> Column:
    """Consented to calls and gave a phone (an empty phone passes)."""
    return F.col("b_phoneconsent") & F.col("phone").isNotNull()


def visit_dates(as_of: dt.date, offsets: tuple[int, ...]) -> list[dt.date]:
    return [as_of + dt.timedelta(days=o) for o in offsets]


def assigned_to_calls(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Patients with at least one assignment row (identical pid) that says receivecalls.

    A semi join, so repeated assignment rows never multiply patients.
    """
    yes = assignments.where(F.col("receivecalls")).select("pid")
    return patients.join(yes, "pid", "left_semi")


def week_bucket(current_week: Column, enr_week: Column) -> Column:
    """wk1-wk3 for one to three weeks since enrolment; anything else (null included) is wk4."""
    diff = current_week - enr_week
    return (
        F.when(diff == 1, F.lit("wk1"))
        .when(diff == 2, F.lit("wk2"))
        .when(diff == 3, F.lit("wk3"))
        .otherwise(F.lit("wk4"))
    )


def _eligible(patients: DataFrame, assignments: DataFrame, dates: list[dt.date]) -> DataFrame:
    # Literal dates let the visit filter reach the Parquet scan as pushed filters.
    p = patients.where(in_care() & contactable() & F.col("nvdate").isin(*dates))
    return assigned_to_calls(p, assignments)


def reminder_cohort(
    patients: DataFrame,
    enrolments: DataFrame,
    assignments: DataFrame,
    as_of: dt.date | str | None = None,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Patients to remind on ``as_of`` of a visit due tomorrow (or on tomorrow's weekday 1-3 weeks ago).

    One row per matching enrolment row (or one row when there is none).
    """
    day = as_date(as_of)
    current_week = F.lit(config.program_week_of(day))
    p = _eligible(patients, assignments, visit_dates(day, config.reminder_offsets))
    e = enrolments.select("pid", "enr_week")
    return p.join(e, "pid", "left").select(
        "pid", "phone", "langpref",
        site_prefix("site").alias("site"),
        week_bucket(current_week, F.col("enr_week")).alias("call_type"),
        "phoneowner",
    )


def absentee_cohort(
    patients: DataFrame,
    enrolments: DataFrame,
    assignments: DataFrame,
    as_of: dt.date | str | None = None,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Patients to call on ``as_of`` about a visit missed yesterday (or yesterday's weekday 1-3 weeks ago).

    The enrolment join uses no enrolment column but keeps its fan-out: a
    patient with two enrolment rows is listed twice.
    """
    day = as_date(as_of)
    p = _eligible(patients, assignments, visit_dates(day, config.absentee_offsets))
    e = enrolments.select("pid")
    return p.join(e, "pid", "left").select(
        "pid", "phone", "langpref",
        site_prefix("site").alias("site"),
        F.lit("drop").alias("call_type"),
        "phoneowner",
    )


def daily_candidates(
    patients: DataFrame,
    enrolments: DataFrame,
    assignments: DataFrame,
    as_of: dt.date | str | None = None,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Both cohorts of one run date in a single pass: reminders and absentees, union all.

    One scan filtered on all eight visit dates, one semi join and one
    enrolment join serve both cohorts (the dates never overlap, so each row
    belongs to exactly one); the rows equal ``reminder_cohort`` plus
    ``absentee_cohort``.
    """
    day = as_date(as_of)
    rem_dates = visit_dates(day, config.reminder_offsets)
    abs_dates = visit_dates(day, config.absentee_offsets)
    p = _eligible(patients, assignments, rem_dates + abs_dates)
    rows = p.join(enrolments.select("pid", "enr_week"), "pid", "left")
    call_type = F.when(F.col("nvdate").isin(*abs_dates), F.lit("drop")).otherwise(
        week_bucket(F.lit(config.program_week_of(day)), F.col("enr_week"))
    )
    return rows.select(
        "pid", "phone", "langpref", site_prefix("site").alias("site"), call_type.alias("call_type"), "phoneowner"
    )


def candidates_by_date(
    patients: DataFrame,
    enrolments: DataFrame,
    assignments: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The rows of both cohorts for every run date from ``first`` to ``last``, with the run date as ``as_of``.

    Instead of running the cohorts once per date, each eligible patient is
    expanded to the run dates that would select it (visit date minus each
    offset), so the whole quarter is one scan, one semi join and one
    enrolment join.
    """
    d0, d1 = as_date(first), as_date(last)
    runs = [(-o, "reminder") for o in config.reminder_offsets] + [(-o, "absentee") for o in config.absentee_offsets]
    p = assigned_to_calls(patients.where(in_care() & contactable() & F.col("nvdate").isNotNull()), assignments)
    rows = p.join(enrolments.select("pid", "enr_week"), "pid", "left")
    shift = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.lit(k).alias("kind")) for d, k in runs]))
    rows = rows.select("*", shift.alias("r")).withColumn("as_of", F.date_add("nvdate", F.col("r.d")))
    call_type = F.when(F.col("r.kind") == "absentee", F.lit("drop")).otherwise(
        week_bucket(program_week_of_date("as_of", config), F.col("enr_week"))
    )
    return rows.where(F.col("as_of").between(F.lit(d0), F.lit(d1))).select(
        "as_of", "pid", "phone", "langpref", site_prefix("site").alias("site"), call_type.alias("call_type"), "phoneowner"
    )


def cohort_sizes_by_date(
    patients: DataFrame,
    enrolments: DataFrame,
    assignments: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rows of both cohorts for every run date from ``first`` to ``last``, counted per call type."""
    rows = candidates_by_date(patients, enrolments, assignments, first, last, config)
    return rows.groupBy("as_of", "call_type").agg(F.count(F.lit(1)).alias("n_rows"))


# Result SQL (DuckDB) for the default run date 2024-03-18, programme week 43.
REMINDER_COHORT_SQL = """
SELECT p.pid, p.phone, p.langpref, split_part(p.site, '-', 1) AS site,
       CASE 43 - e.enr_week WHEN 1 THEN 'wk1' WHEN 2 THEN 'wk2' WHEN 3 THEN 'wk3' ELSE 'wk4' END AS call_type,
       p.phoneowner
FROM patients p LEFT JOIN enrolments e ON p.pid = e.pid
WHERE p.status = 'active'
  AND (p.status_detail = 'otp' OR (p.status_detail = 'moving' AND p.movement_detail = 'to_otp'))
  AND p.b_phoneconsent AND p.phone IS NOT NULL
  AND p.pid IN (SELECT pid FROM assignments WHERE receivecalls)
  AND p.nvdate IN (DATE '2024-03-18' + 1, DATE '2024-03-18' - 6, DATE '2024-03-18' - 13, DATE '2024-03-18' - 20)
"""

ABSENTEE_COHORT_SQL = """
SELECT p.pid, p.phone, p.langpref, split_part(p.site, '-', 1) AS site, 'drop' AS call_type, p.phoneowner
FROM patients p LEFT JOIN enrolments e ON p.pid = e.pid
WHERE p.status = 'active'
  AND (p.status_detail = 'otp' OR (p.status_detail = 'moving' AND p.movement_detail = 'to_otp'))
  AND p.b_phoneconsent AND p.phone IS NOT NULL
  AND p.pid IN (SELECT pid FROM assignments WHERE receivecalls)
  AND p.nvdate IN (DATE '2024-03-18' - 1, DATE '2024-03-18' - 8, DATE '2024-03-18' - 15, DATE '2024-03-18' - 22)
"""

COHORT_SIZES_BY_DATE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
elig AS (
  SELECT p.pid, p.nvdate FROM patients p
  WHERE p.status = 'active'
    AND (p.status_detail = 'otp' OR (p.status_detail = 'moving' AND p.movement_detail = 'to_otp'))
    AND p.b_phoneconsent AND p.phone IS NOT NULL AND p.nvdate IS NOT NULL
    AND p.pid IN (SELECT pid FROM assignments WHERE receivecalls)
),
rows AS (
  SELECT d.as_of,
         CASE WHEN el.nvdate IN (d.as_of - 1, d.as_of - 8, d.as_of - 15, d.as_of - 22) THEN 'drop'
              ELSE CASE (1 + CAST(floor((d.as_of - DATE '2023-05-29') / 7) AS INTEGER)) - e.enr_week
                   WHEN 1 THEN 'wk1' WHEN 2 THEN 'wk2' WHEN 3 THEN 'wk3' ELSE 'wk4' END END AS call_type
  FROM days d JOIN elig el
    ON el.nvdate IN (d.as_of + 1, d.as_of - 6, d.as_of - 13, d.as_of - 20, d.as_of - 1, d.as_of - 8, d.as_of - 15, d.as_of - 22)
  LEFT JOIN enrolments e ON el.pid = e.pid
)
SELECT as_of, call_type, count(*) AS n_rows FROM rows GROUP BY as_of, call_type
"""
