"""Stretches in which no dial request went through, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.functions.events import is_exactly, is_post
from carecall.operators.lookups import interval_join


def _requests(receipts: DataFrame) -> DataFrame:
    """Every request with ``after``, the last request before it that did not fail (null if there was none).

    The look back runs within each hour; what an hour takes over from earlier ones comes from one row for each hour.
    """
    hour = F.floor(F.unix_micros("sent_at") / F.lit(3_600_000_000))
    sent = receipts.select(
        "batch_id", "sent_at", F.coalesce("errorMessage", "client_error").alias("error"),
        (~is_exactly("errorMessage", "None")).alias("failed"), hour.alias("hour"),
    )
    good = F.when(~F.col("failed"), F.struct("sent_at", "batch_id"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("good").over(before(Window.orderBy("hour")))
    hours = sent.groupBy("hour").agg(F.max(good).alias("good")).select("hour", earlier.alias("carried"))
    in_hour = F.max(good).over(before(Window.partitionBy("hour").orderBy("sent_at", "batch_id")))
    return sent.withColumn("after", in_hour).join(hours, "hour").withColumn("after", F.coalesce("after", "carried")).drop("hour", "carried")


def dial_outages(receipts: DataFrame, callbacks: DataFrame) -> DataFrame:
    """One row per unbroken run of failed dial requests: its length, the calls in it, those lost, and callbacks meanwhile.

    A call, a number on a date, is lost if no later request of that date that went through dials the number. All requests
    of an outage follow the same good request, and so does the one that ends it; that request stands for the outage.
    """
    requests = _requests(receipts)
    failed = F.col("failed")
    outages = requests.groupBy("after").agg(
        F.min(F.when(failed, F.struct("sent_at", "batch_id", "error"))).alias("first"),
        F.max(F.when(~failed, F.col("sent_at"))).alias("ended_at"), F.count_if(failed).alias("n_requests"),
    ).where("n_requests > 0").select(
        "after", "first.batch_id", F.col("first.sent_at").alias("started_at"), "ended_at", "first.error", "n_requests"
    )

    dialled = receipts.select("batch_id", "sent_at", "date", "errorMessage", F.explode("numbers").alias("number")).where("number is not null")
    reached = dialled.where(is_exactly("errorMessage", "None")).groupBy("date", "number").agg(F.max(F.struct("sent_at", "batch_id")).alias("reached"))
    pairs = dialled.join(requests.where(failed).select("batch_id", "after"), "batch_id").select("after", "date", "number").distinct()
    lost = F.col("reached").isNull() | F.coalesce(F.col("reached") <= F.col("after"), F.lit(False))
    calls = pairs.join(reached, ["date", "number"], "left").groupBy(F.col("after").alias("calls_after")).agg(
        F.count("*").alias("n_calls"), F.count_if(lost).alias("n_lost")
    )

    # An outage holds its first instant but not its last; ``interval_join`` has it the other way round.
    just_before = lambda c: F.col(c) - F.expr("interval 1 microsecond")
    posts = callbacks.where(is_post()).select("event_id", "received_at")
    until = F.coalesce(just_before("ended_at"), posts.agg(F.max("received_at")).scalar())
    spans = outages.select("batch_id", just_before("started_at").alias("since"), until.alias("until"))
    events = interval_join(posts, spans, "received_at", "since", "until", cell_seconds=600).where("batch_id is not null")
    events = events.groupBy("batch_id").agg(F.count_distinct("event_id").alias("n_callbacks"))

    found = outages.join(calls, F.col("after").eqNullSafe(F.col("calls_after")), "left").join(events, "batch_id", "left")
    return found.fillna(0, ["n_calls", "n_lost", "n_callbacks"]).select(
        "batch_id", "started_at", "ended_at", "error", "n_requests", "n_calls", "n_lost", "n_callbacks"
    )


# Result SQL (DuckDB).
DIAL_OUTAGES_SQL = """
WITH r AS (
  SELECT *, errorMessage IS DISTINCT FROM 'None' AS failed, row_number() OVER (ORDER BY sent_at, batch_id) AS pos FROM dial_receipts
),
g AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (ORDER BY pos) AS run FROM r),
o AS (
  SELECT run, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_requests FROM g WHERE failed GROUP BY run
),
e AS (
  SELECT o.*, f.batch_id, f.sent_at AS started_at, coalesce(f.errorMessage, f.client_error) AS error, n.sent_at AS ended_at
  FROM o JOIN r f ON f.pos = o.first_pos LEFT JOIN r n ON n.pos = o.last_pos + 1
),
ok AS (SELECT date, number, max(pos) AS pos FROM (SELECT date, pos, unnest(numbers) AS number FROM r WHERE NOT failed) GROUP BY ALL),
p AS (SELECT DISTINCT run, date, number FROM (SELECT run, date, unnest(numbers) AS number FROM g WHERE failed) WHERE number IS NOT NULL),
c AS (
  SELECT run, count(*) AS n_calls, count(*) FILTER (WHERE ok.pos IS NULL OR ok.pos < e.first_pos) AS n_lost
  FROM p JOIN e USING (run) LEFT JOIN ok ON ok.date = p.date AND ok.number = p.number GROUP BY run
),
b AS (
  SELECT run, count(DISTINCT event_id) AS n_callbacks
  FROM e JOIN callbacks ON method = 'POST' AND received_at >= started_at AND (ended_at IS NULL OR received_at < ended_at) GROUP BY run
)
SELECT batch_id, started_at, ended_at, error, n_requests, coalesce(n_calls, 0), coalesce(n_lost, 0), coalesce(n_callbacks, 0)
FROM e LEFT JOIN c USING (run) LEFT JOIN b USING (run)
"""
