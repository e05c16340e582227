"""Following each planned dial attempt from the request to the end of the call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import is_exactly
from carecall.operators import callbacks as cb
from carecall.operators import dispatch


def call_journey(
    calls: DataFrame, receipts: DataFrame, callbacks: DataFrame, catalog: DataFrame, config: OutreachConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per attempt (every actual call, and again for its retry): how far it got, what was played, how it ended.

    ``result`` is the first that holds: delivered, cut_short (a message was chosen, but the call did not complete),
    rejected (the number had several calls that day), no_connect, not_queued, not_dialled. The attempts themselves and
    their dispatch, message, rejection and end are stacked and merged in one aggregation.
    """
    queue = dispatch.reconcile_dispatch(calls, receipts).select("uuid", "slot", F.lit(True).alias("sent"), "at_queued")
    audio = cb.record_audio(callbacks, calls, catalog, config).select(
        "uuid", "slot", F.struct("audio_file_name", "audio_file_existed").alias("message")
    )
    ends = cb.record_outcome(calls, callbacks, config).select("uuid", "slot", F.struct("endstatus").alias("ended"))
    planned = calls.where(F.col("actual_call"))
    clashes = cb.number_connects(callbacks, calls, config).where("n_actual > 1").select("date", "phone", "early", "late")
    rejected = clashes.join(planned.select("uuid", "date", "phone", "curr_call"), ["date", "phone"]).select(
        "uuid", cb.slot_events("curr_call").alias("s")
    ).select("uuid", "s.slot", F.lit(True).alias("turned_away"))
    retried = is_exactly("curr_call", "afternoon")
    attempts = planned.select(
        "uuid", "date", F.explode(F.when(retried, F.array(F.lit("morning"), F.lit("afternoon"))).otherwise(F.array(F.lit("morning")))).alias("slot")
    )
    steps = attempts
    for step in (queue, audio, ends, rejected):
        steps = steps.unionByName(step, allowMissingColumns=True)
    found = ("date", "sent", "at_queued", "message", "ended", "turned_away")
    rows = steps.groupBy("uuid", "slot").agg(*[F.max(c).alias(c) for c in found]).where(F.col("date").isNotNull())
    played = F.col("message").isNotNull()
    result = (
        F.when(played & is_exactly("ended.endstatus", config.completed_status), "delivered")
        .when(played, "cut_short")
        .when(F.col("turned_away"), "rejected")
        .when(F.col("ended").isNotNull() | F.col("at_queued"), "no_connect")
        .when(F.col("sent"), "not_queued")
        .otherwise("not_dialled")
    )
    name = F.when(F.col("message.audio_file_existed"), F.col("message.audio_file_name")).when(played, F.lit(config.fallback_message))
    return rows.select("uuid", "slot", "date", result.alias("result"), name.alias("played"), F.col("ended.endstatus").alias("endstatus"))


# Result SQL (DuckDB).
CALL_JOURNEY_SQL = f"""
WITH d AS ({dispatch.RECONCILE_DISPATCH_SQL}), a AS ({cb.RECORD_AUDIO_SQL}), o AS ({cb.RECORD_OUTCOME_SQL}),
x AS (
  SELECT c.uuid, CASE WHEN b.received_at >= CAST(c.date AS TIMESTAMP) + INTERVAL 13 HOUR AND c.curr_call = 'afternoon'
                      THEN 'afternoon' ELSE 'morning' END AS slot
  FROM callbacks b JOIN ({cb.CONNECT_DECISIONS_SQL}) m ON m.event_id = b.event_id AND m.reason = 'ambiguous'
  JOIN calls c ON c.actual_call AND c.date = m.business_date AND c.phone = m.callerNumber
),
t AS (
  SELECT uuid, date, 'morning' AS slot FROM calls WHERE actual_call
  UNION ALL SELECT uuid, date, 'afternoon' FROM calls WHERE actual_call AND curr_call = 'afternoon'
)
SELECT t.uuid, t.slot, t.date,
       CASE WHEN a.uuid IS NOT NULL THEN CASE WHEN o.endstatus = 'Completed' THEN 'delivered' ELSE 'cut_short' END
            WHEN (t.uuid, t.slot) IN (SELECT (uuid, slot) FROM x) THEN 'rejected'
            WHEN o.uuid IS NOT NULL OR d.at_queued THEN 'no_connect'
            WHEN d.uuid IS NOT NULL THEN 'not_queued' ELSE 'not_dialled' END AS result,
       CASE WHEN a.audio_file_existed THEN a.audio_file_name WHEN a.uuid IS NOT NULL THEN 'other_hausa_kuri_wk1' END AS played, o.endstatus
FROM t LEFT JOIN d ON d.uuid = t.uuid AND d.slot = t.slot LEFT JOIN a ON a.uuid = t.uuid AND a.slot = t.slot
LEFT JOIN o ON o.uuid = t.uuid AND o.slot = t.slot
"""
