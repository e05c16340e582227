"""Calendar and lookup operators: programme weeks, as-of predecessors and character positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import is_connect, is_exactly, is_post
from carecall.functions.text import char_positions as _char_positions
from carecall.functions.time import epoch_micros, program_week_of_instant
from carecall.operators.callbacks import dedupe_events


def week_calendar(spark: SparkSession, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The programme's weeks as (week, week_start, week_end); a week owns (start, end]."""
    anchor = epoch_micros(config.week1_start_utc)
    week_us = 7 * 86_400 * 1_000_000
    return spark.range(1, config.n_weeks + 1).select(
        F.col("id").cast("int").alias("week"),
        F.timestamp_micros(F.lit(anchor) + (F.col("id") - 1) * F.lit(week_us)).alias("week_start"),
        F.timestamp_micros(F.lit(anchor) + F.col("id") * F.lit(week_us)).alias("week_end"),
    )


def monday_calendar(spark: SparkSession, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The Monday of each programme week 1..n_mondays."""
    return spark.range(1, config.n_mondays + 1).select(
        F.col("id").cast("int").alias("week"),
        F.date_add(F.lit(config.first_monday), ((F.col("id") - 1) * 7).cast("int")).alias("monday"),
    )


def interval_join(
    points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, cell_seconds: int = 86_400
) -> DataFrame:
    """Each point with every interval that holds it, ``start`` < ``at`` <= ``end``; points in no interval stay, with nulls.

    A join on a range alone compares everything with everything. Here time is cut into equal cells, an interval stands in
    each cell it touches, and the join is on equal cells, so a hot cell can be split like any other key. Choose cells about
    as long as the usual interval. Intervals may differ in length, leave gaps and overlap.
    """
    cell = lambda c: F.floor(F.unix_micros(c) / F.lit(cell_seconds * 1_000_000))
    placed = intervals.where(F.col(start) < F.col(end)).withColumn("_cell", F.explode(F.sequence(cell(start), cell(end))))
    inside = (F.col(start) < F.col(at)) & (F.col(at) <= F.col(end))
    return points.withColumn("_point", cell(at)).join(placed, (F.col("_point") == F.col("_cell")) & inside, "left").drop("_point", "_cell")


def assign_program_week(
    callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG, calendar: DataFrame | None = None
) -> DataFrame:
    """Each distinct event with the programme week its arrival instant falls in.

    The programme's own weeks are equal and contiguous, so the range join to the week
    calendar reduces to arithmetic on the instant: no join at all. A ``calendar`` as
    ``week_calendar`` gives it may hold weeks of any length, with gaps.
    """
    events = dedupe_events(callbacks.select("event_id", "received_at"))
    if calendar is None:
        return events.select("event_id", "received_at", program_week_of_instant("received_at", config).alias("week"))
    return interval_join(events, calendar, "received_at", "week_start", "week_end").select("event_id", "received_at", "week")


def strict_predecessor(callbacks: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """For each unanswered call end, the number's last completed call end strictly before it.

    A backward as-of join done skew-safely in two levels. Time is cut into
    buckets; within a (number, bucket) a window over probes and completions
    carries the latest completion forward (probes sort before completions
    at equal instants, so equal instants never count). Across buckets, a
    running maximum over per-(number, bucket) summaries, whose count is
    bounded by the time span rather than by the data, supplies the
    completion carried in from earlier buckets. Small buckets keep a hot
    number's share of one task small; the carry window then holds one row
    per active bucket of a number, bounded by the time span.
    """
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_minutes * 60 * 1_000_000)).cast("long")
    state = F.col("callSessionState")
    ends = dedupe_events(
        callbacks.where(
            is_post() & ~is_connect() & F.col("callerNumber").isNotNull()
            & (is_exactly("callSessionState", "NotAnswered") | is_exactly("callSessionState", "Completed"))
        ).select("event_id", "callerNumber", "received_at", "callSessionState")
    ).select(
        "event_id", "callerNumber", "received_at", bucket.alias("bucket"),
        F.when(state == "Completed", F.lit(1)).otherwise(F.lit(0)).alias("kind"),
    )
    w = (
        Window.partitionBy("callerNumber", "bucket")
        .orderBy("received_at", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    done_at = F.when(F.col("kind") == 1, F.col("received_at"))
    within = ends.select(
        "event_id", "callerNumber", "received_at", "bucket", "kind", F.max(done_at).over(w).alias("prev_in")
    ).where(F.col("kind") == 0)
    per_bucket = ends.groupBy("callerNumber", "bucket").agg(F.max(done_at).alias("bmax"))
    wb = Window.partitionBy("callerNumber").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("callerNumber", "bucket", F.max("bmax").over(wb).alias("carry"))
    j = within.join(carried, ["callerNumber", "bucket"], "left")
    return j.select(
        "event_id", "callerNumber", "received_at",
        F.coalesce(F.col("prev_in"), F.col("carry")).alias("prev_completed_at"),
    )


def char_positions(patients: DataFrame, ch: str = "-") -> DataFrame:
    """Zero-based positions of ``ch`` in each patient's site code."""
    return patients.select("pid", _char_positions("site", ch).alias("positions"))


# Result SQL (DuckDB).
ASSIGN_PROGRAM_WEEK_SQL = """
SELECT event_id, received_at,
       CASE WHEN w BETWEEN 1 AND 59 THEN w END AS week
FROM (SELECT DISTINCT event_id, received_at,
             CAST(ceil((epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2023-05-28 22:59:59+00')) / 604800000000.0) AS INTEGER) AS w
      FROM callbacks)
"""

STRICT_PREDECESSOR_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, callerNumber, received_at, callSessionState FROM callbacks
  WHERE method = 'POST' AND callerNumber IS NOT NULL
    AND NOT coalesce(CASE WHEN regexp_matches(regexp_replace(isActive, '^\\s+|\\s+$', '', 'g'),
                                              '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                          THEN TRY_CAST(regexp_replace(isActive, '^\\s+|\\s+$', '', 'g') AS DOUBLE) = 1 END, false)
)
SELECT p.event_id, p.callerNumber, p.received_at,
       (SELECT max(c.received_at) FROM e c WHERE c.callerNumber = p.callerNumber
          AND c.callSessionState = 'Completed' AND c.received_at < p.received_at) AS prev_completed_at
FROM e p WHERE p.callSessionState = 'NotAnswered'
"""

CHAR_POSITIONS_SQL = """
SELECT pid, CASE WHEN site IS NULL THEN NULL ELSE
         list_transform(list_filter(list_zip(string_split(site, ''), range(0, length(site))), lambda x: x[1] = '-'),
                        lambda x: CAST(x[2] AS INTEGER)) END AS positions
FROM patients
"""
