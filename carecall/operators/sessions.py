"""Sessionising each number's callbacks: runs of activity separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.functions.events import is_connect, is_post
from carecall.operators.callbacks import dedupe_events


def caller_sessions(callbacks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per number, sessions of callbacks separated by more than ``gap_minutes`` of quiet.

    Skew-safe: time is cut into buckets as wide as the gap. Two events in
    one bucket are always less than a gap apart, so every bucket lies inside
    one session, and a bucket starts a new session exactly when the previous
    bucket is empty or its last event is more than a gap before this
    bucket's first. Events are therefore reduced to per-(number, bucket)
    summaries with a partially aggregated group-by, and only those
    summaries, bounded by the time span and not by the event count, go
    through the per-number window that numbers the sessions. A number with
    a third of all events costs no single task more than its share.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = dedupe_events(
        callbacks.where(is_post() & F.col("callerNumber").isNotNull()).select(
            "event_id", "callerNumber", "received_at", is_connect().alias("conn")
        )
    )
    us = F.unix_micros("received_at")
    per_bucket = ev.groupBy("callerNumber", F.floor(us / F.lit(gap_us)).cast("long").alias("bucket")).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("conn")).alias("n_conn"),
    )
    w = Window.partitionBy("callerNumber").orderBy("bucket")
    prev_bucket = F.lag("bucket").over(w)
    prev_last = F.lag("last_at").over(w)
    starts = (
        prev_bucket.isNull()
        | (prev_bucket != F.col("bucket") - 1)
        | ((F.unix_micros("first_at") - F.unix_micros(prev_last)) > F.lit(gap_us))
    )
    numbered = per_bucket.withColumn("start", starts.cast("int")).withColumn(
        "session", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("callerNumber", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("n").cast("long").alias("n_events"),
        F.sum("n_conn").cast("long").alias("n_connect"),
    ).drop("session")


# Result SQL (DuckDB): a plain per-number window over the events.
CALLER_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, callerNumber, received_at,
         coalesce(CASE WHEN regexp_matches(regexp_replace(isActive, '^\\s+|\\s+$', '', 'g'),
                                           '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN TRY_CAST(regexp_replace(isActive, '^\\s+|\\s+$', '', 'g') AS DOUBLE) = 1 END, false) AS conn
  FROM callbacks WHERE method = 'POST' AND callerNumber IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY callerNumber ORDER BY received_at, event_id)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY callerNumber ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT callerNumber, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE conn) AS n_connect
FROM n GROUP BY callerNumber, sid
"""
