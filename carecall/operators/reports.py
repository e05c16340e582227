"""Programme monitoring and data-quality reports over the ledger, the snapshot and the webhook log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import is_exactly, is_post
from carecall.functions.text import normalize_phone, site_prefix
from carecall.functions.time import business_date, program_week_of_date
from carecall.operators.callbacks import _BD_SQL, _IS_CONNECT_SQL, connect_events, dedupe_events
from carecall.operators.cohorts import in_care
from carecall.schema import SLOTS


def phone_collisions(calls: DataFrame) -> DataFrame:
    """Ledger days where one phone has more than one actual call (its callbacks are ambiguous)."""
    return (
        calls.where(F.col("actual_call"))
        .groupBy("date", "phone")
        .agg(F.count(F.lit(1)).alias("n_actual"), F.array_sort(F.collect_set("pid")).alias("pids"))
        .where(F.col("n_actual") > 1)
    )


def shared_phone_patients(patients: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalised phones held by two or more patients, with how many raw spellings lead to them.

    The pid list is part of the answer, so a phone's list is as long as the
    number of patients who share it.
    """
    p = patients.where(F.col("phone").isNotNull()).select(
        "pid", F.col("phone").alias("raw"), normalize_phone("phone", config.dial_prefix).alias("phone")
    )
    return (
        p.groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("n_patients"),
            F.count_distinct("raw").alias("n_raw_forms"),
            F.array_sort(F.collect_list("pid")).alias("pids"),
        )
        .where(F.col("n_patients") >= 2)
    )


def weekly_reach_report(calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (programme week, site, call type): planned, dialled, queued, answered and completed calls."""
    actual = F.col("actual_call")
    answered = F.coalesce(F.col("morning_answer"), F.lit(False)) | F.coalesce(F.col("afternoon_answer"), F.lit(False))
    completed = is_exactly("morning_endstatus", "Completed") | is_exactly("afternoon_endstatus", "Completed")
    return calls.groupBy(program_week_of_date("date", config).alias("week"), "site", "call_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(actual).cast("long").alias("n_actual"),
        F.count_if(actual & F.coalesce(F.col("morning_at_queued"), F.lit(False))).cast("long").alias("n_queued"),
        F.count_if(actual & answered).cast("long").alias("n_answered"),
        F.count_if(actual & completed).cast("long").alias("n_completed"),
    )


def retry_effectiveness(calls: DataFrame) -> DataFrame:
    """Per day: actual calls, morning completions, afternoon retries and how many retries completed."""
    retried = is_exactly("curr_call", "afternoon")
    out = calls.where(F.col("actual_call")).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_actual"),
        F.count_if(is_exactly("morning_endstatus", "Completed")).cast("long").alias("n_morning_completed"),
        F.count_if(retried).cast("long").alias("n_retried"),
        F.count_if(retried & is_exactly("afternoon_endstatus", "Completed")).cast("long").alias("n_retry_completed"),
    )
    return out.withColumn(
        "retry_success",
        F.when(F.col("n_retried") > 0, F.col("n_retry_completed").cast("double") / F.col("n_retried")),
    )


def hot_callers_topk(callbacks: DataFrame, k: int = 20) -> DataFrame:
    """The k numbers with the most distinct POSTed events; ties go to the smaller number.

    Counting is a partially aggregated group-by, and the top k is a
    ``TakeOrderedAndProject`` (a per-partition heap), not a global sort.
    """
    ev = dedupe_events(callbacks.where(is_post() & F.col("callerNumber").isNotNull()).select("event_id", "callerNumber"))
    top = (
        ev.groupBy("callerNumber").agg(F.count(F.lit(1)).alias("n_events"))
        .orderBy(F.col("n_events").desc(), F.col("callerNumber").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("n_events").desc(), F.col("callerNumber").asc()))
    return top.select(rank.cast("int").alias("rank"), "callerNumber", "n_events")


def enrolment_anomalies(patients: DataFrame, enrolments: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """pids whose enrolment is missing, repeated, null or outside weeks 1..n_weeks, or that name no patient."""
    e = enrolments.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("enr_week").isNull()).cast("long").alias("n_null_weeks"),
        F.min("enr_week").alias("min_week"),
        F.max("enr_week").alias("max_week"),
    )
    p = patients.select("pid").distinct().withColumn("in_patients", F.lit(True))
    j = p.join(e, "pid", "full")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_null = F.coalesce(F.col("n_null_weeks"), F.lit(0)).cast("long")
    in_p = F.coalesce(F.col("in_patients"), F.lit(False))
    out_of_range = (F.col("min_week") < 1) | (F.col("max_week") > config.n_weeks)
    return j.select(
        "pid", n_rows.alias("n_rows"), n_null.alias("n_null_weeks"), "min_week", "max_week", in_p.alias("in_patients")
    ).where((F.col("n_rows") != 1) | (F.col("n_null_weeks") > 0) | F.coalesce(out_of_range, F.lit(False)) | ~F.col("in_patients"))


def assignment_conflicts(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Trial-arm pids that repeat or name no patient, with how their rows vote."""
    a = assignments.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("receivecalls").eqNullSafe(True)).cast("long").alias("n_true"),
        F.count_if(F.col("receivecalls").eqNullSafe(False)).cast("long").alias("n_false"),
        F.count_if(F.col("receivecalls").isNull()).cast("long").alias("n_null"),
    )
    p = patients.select("pid").distinct().withColumn("in_patients", F.lit(True))
    j = a.join(p, "pid", "left").withColumn("in_patients", F.coalesce(F.col("in_patients"), F.lit(False)))
    return j.where((F.col("n_rows") > 1) | ~F.col("in_patients")).select(
        "pid", "n_rows", "n_true", "n_false", "n_null", "in_patients"
    )


def consent_coverage(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per site: patients in care, consented, reachable by phone, and assigned to receive calls."""
    yes = assignments.where(F.col("receivecalls")).select("pid").distinct().withColumn("assigned", F.lit(True))
    p = patients.where(in_care()).join(yes, "pid", "left")
    consented = F.coalesce(F.col("b_phoneconsent"), F.lit(False))
    contactable = consented & F.col("phone").isNotNull()
    assigned = contactable & F.coalesce(F.col("assigned"), F.lit(False))
    return p.groupBy(site_prefix("site").alias("site")).agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(consented).cast("long").alias("n_consented"),
        F.count_if(contactable).cast("long").alias("n_contactable"),
        F.count_if(assigned).cast("long").alias("n_assigned"),
    )


def missed_call_streaks(calls: DataFrame) -> DataFrame:
    """Per patient: dialled calls, completions, the longest run of non-completed calls, last completion.

    Runs are found with gaps-and-islands: a running count of completions
    numbers the runs, and each run's length is a group count. A patient's
    rows are bounded by the days in the ledger, so the per-pid window stays
    small.
    """
    done = is_exactly("morning_endstatus", "Completed") | is_exactly("afternoon_endstatus", "Completed")
    w = Window.partitionBy("pid").orderBy("date", "uuid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = calls.where(F.col("actual_call")).select("pid", "date", "uuid", done.alias("done"))
    rows = rows.withColumn("run", F.sum(F.col("done").cast("int")).over(w))
    runs = rows.groupBy("pid", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("done")).alias("n_missed"),
        F.count_if(F.col("done")).alias("n_done"),
        F.max(F.when(F.col("done"), F.col("date"))).alias("last_done"),
    )
    return runs.groupBy("pid").agg(
        F.sum("n").cast("long").alias("n_calls"),
        F.sum("n_done").cast("long").alias("n_completed"),
        F.max("n_missed").cast("int").alias("longest_missed_run"),
        F.max("last_done").alias("last_completed_date"),
    )


def queue_status_counts(calls: DataFrame) -> DataFrame:
    """Per (date, slot, queue status): how the ledger's dial attempts were received."""
    rows = calls.where(F.col("actual_call")).select(
        "date",
        F.explode(F.array(
            F.struct(F.lit("morning").alias("slot"), F.lit(True).alias("on"),
                     F.col("morning_at_queue_status").alias("status"), F.col("morning_at_queued").alias("queued")),
            F.struct(F.lit("afternoon").alias("slot"), is_exactly("curr_call", "afternoon").alias("on"),
                     F.col("afternoon_at_queue_status").alias("status"), F.col("afternoon_at_queued").alias("queued")),
        )).alias("s"),
    ).where(F.col("s.on")).select("date", "s.slot", "s.status", "s.queued")
    return rows.groupBy("date", "slot", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.col("queued"), F.lit(False))).cast("long").alias("n_queued"),
    )


def duration_quantiles(calls: DataFrame) -> DataFrame:
    """Per (site, slot): completed calls, and the median and 90th percentile of their talk time.

    Calls are first counted per distinct duration, so only those counts are
    shuffled by (site, slot), never the calls. A quantile q is the duration
    whose running count is closest to q x n, the shorter one in a tie.
    """
    slots = F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col(f"{s}_endstatus").alias("status"), F.col(f"{s}_duration").alias("seconds"))
        for s in SLOTS
    ])
    counts = (
        calls.select("site", F.explode(slots).alias("s")).select("site", "s.*")
        .where(is_exactly("status", "Completed") & F.col("seconds").isNotNull())
        .groupBy("site", "slot", "seconds").agg(F.count(F.lit(1)).alias("calls"))
    )
    group = Window.partitionBy("site", "slot")
    running = counts.select(
        "site", "slot", F.col("seconds").cast("double").alias("v"),
        F.sum("calls").over(group).alias("n"), F.sum("calls").over(group.orderBy("seconds")).alias("up_to"),
    )
    closest = lambda q: F.min_by("v", F.struct(F.abs(F.col("up_to") - F.col("n") * F.lit(q)), "v"))
    return running.groupBy("site", "slot").agg(F.max("n").alias("n"), closest(0.5).alias("p50"), closest(0.9).alias("p90"))


def distinct_callers_approx(callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """Per business date: an HyperLogLog++ estimate of distinct calling numbers, and exact distinct events."""
    ev = callbacks.where(is_post() & F.col("callerNumber").isNotNull()).select(
        "event_id", "callerNumber", business_date("received_at", config.business_offset_seconds).alias("business_date")
    )
    once = dedupe_events(ev)
    return once.groupBy("business_date").agg(
        F.approx_count_distinct("callerNumber", rsd).cast("double").alias("approx_callers"),
        F.count(F.lit(1)).alias("n_events"),
    )


def decision_summary_by_day(decisions: DataFrame) -> DataFrame:
    """Per business date: connect events decided, messages played as built, fallbacks, and rejects by reason.

    Shows how many connected caregivers heard the message meant for them,
    and where missing audio or ambiguous ledger rows cost a reminder.
    """
    play = F.col("action") == "play"
    return decisions.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(play & F.col("existed")).cast("long").alias("n_played"),
        F.count_if(play & ~F.col("existed")).cast("long").alias("n_fallback"),
        F.count_if(is_exactly("reason", "inbound")).cast("long").alias("n_inbound"),
        F.count_if(is_exactly("reason", "no_row")).cast("long").alias("n_no_row"),
        F.count_if(is_exactly("reason", "ambiguous")).cast("long").alias("n_ambiguous"),
    )


def unreached_patients(calls: DataFrame) -> DataFrame:
    """Patients dialled at least once whose calls were never answered, for follow-up by clinic staff.

    Per pid over the ledger's actual calls: calls made, the first and last
    call dates and the site; only pids with no answered slot are kept.
    """
    answered = F.coalesce(F.col("morning_answer"), F.lit(False)) | F.coalesce(F.col("afternoon_answer"), F.lit(False))
    per = calls.where(F.col("actual_call")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(answered).alias("n_answered"),
        F.min("date").alias("first_call_date"),
        F.max("date").alias("last_call_date"),
        F.max_by("site", F.struct("date", "uuid")).alias("site"),
    )
    return per.where(F.col("n_answered") == 0).select("pid", "site", "n_calls", "first_call_date", "last_call_date")


def message_play_report(calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per slot and constructed message name: how often it was chosen, played as built, replaced, and completed.

    Each actual call's slot that recorded a message counts once for that
    message: ``n_played`` where the audio existed, ``n_fallback`` where the
    fallback message was played instead, and ``n_completed`` where the slot
    ended ``Completed``, with ``completion_rate`` = n_completed / n_chosen.
    Messages with a low completion rate or many fallbacks point at audio to
    record or re-record. Both slots are read in one scan (an inline of two
    structs) and aggregated with partial aggregation on the map side, so the
    few dozen message names never concentrate the rows before the combine.
    """
    slots = F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("slot"),
            F.col(f"{s}_audio_file_name").alias("name"),
            F.col(f"{s}_audio_file_existed").alias("existed"),
            is_exactly(f"{s}_endstatus", config.completed_status).alias("completed"),
        )
        for s in ("morning", "afternoon")
    ]))
    per = (
        calls.where(F.col("actual_call"))
        .select(slots)
        .where(F.col("name").isNotNull())
        .groupBy("slot", "name")
        .agg(
            F.count(F.lit(1)).alias("n_chosen"),
            F.count_if(F.col("existed")).cast("long").alias("n_played"),
            F.count_if(~F.col("existed")).cast("long").alias("n_fallback"),
            F.count_if("completed").cast("long").alias("n_completed"),
        )
    )
    return per.select(
        "slot", "name", "n_chosen", "n_played", "n_fallback", "n_completed",
        (F.col("n_completed") / F.col("n_chosen")).alias("completion_rate"),
    )


def dispatch_latency(
    receipts: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG, bucket_minutes: int = 10
) -> DataFrame:
    """Per dial request and dialled number: how soon the provider connected the call, if it did.

    A connect callback from a number (outbound, POSTed) belongs to the latest
    request that dialled that number on the callback's business date and was
    sent at or before the callback arrived (ties on ``sent_at`` go to the
    larger ``batch_id``). Per request and number: ``n_connects`` owned, the
    first one's arrival and ``latency_seconds`` since ``sent_at``; numbers
    never connected keep nulls and a count of 0. Slow or missing connects
    show provider queueing and which requests to chase.

    Skew-safe as-of attribution: time is cut into buckets; inside a bucket a
    window finds the latest request at or before each connect, and the
    request carried in from earlier buckets comes from per-(date, number,
    bucket) summaries, bounded by the time span rather than by the events.
    A number holding a third of all callbacks therefore never lands whole in
    one task, and no connect is paired with more than its own request.
    """
    bucket_us = bucket_minutes * 60 * 1_000_000
    reqs = (
        receipts.select("batch_id", "date", "slot", "sent_at", F.explode("numbers").alias("number"))
        .where(F.col("number").isNotNull())
        .distinct()
    )
    conns = connect_events(callbacks, config).where(
        ~is_exactly("direction", "inbound") & F.col("callerNumber").isNotNull()
    )
    owner = F.struct(F.col("t").alias("sent_at"), F.col("batch_id").alias("batch_id"))
    both = reqs.select(
        "date", "number", F.col("sent_at").alias("t"), F.lit(0).alias("kind"), "batch_id"
    ).unionByName(conns.select(
        F.col("business_date").alias("date"), F.col("callerNumber").alias("number"), F.col("received_at").alias("t"),
        F.lit(1).alias("kind"), F.lit(None).cast("long").alias("batch_id"),
    )).withColumn("bucket", F.floor(F.unix_micros("t") / F.lit(bucket_us)).cast("long"))
    from_request = F.when(F.col("kind") == 0, owner)
    # Requests sort before connects at the same instant, so a connect at sent_at belongs to that request.
    w = (
        Window.partitionBy("date", "number", "bucket")
        .orderBy("t", "kind", "batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = both.select("date", "number", "bucket", "kind", "t", F.max(from_request).over(w).alias("in_bucket")).where(
        F.col("kind") == 1
    )
    per_bucket = both.groupBy("date", "number", "bucket").agg(F.max(from_request).alias("latest"))
    wb = Window.partitionBy("date", "number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("date", "number", "bucket", F.max("latest").over(wb).alias("carried"))
    owned = (
        inside.join(carried, ["date", "number", "bucket"], "left")
        .select("date", "number", "t", F.coalesce("in_bucket", "carried").alias("owner"))
        .where(F.col("owner").isNotNull())
        .groupBy("date", "number", F.col("owner.batch_id").alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("n_connects"), F.min("t").alias("first_connect_at"))
    )
    return reqs.join(owned, ["batch_id", "date", "number"], "left").select(
        "batch_id", "date", "slot", "number", "sent_at", "first_connect_at",
        ((F.unix_micros("first_connect_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)).alias("latency_seconds"),
        F.coalesce(F.col("n_connects"), F.lit(0)).cast("long").alias("n_connects"),
    )


# Result SQL (DuckDB).
PHONE_COLLISIONS_SQL = """
SELECT date, phone, count(*) AS n_actual, list_sort(list_distinct(list(pid))) AS pids
FROM calls WHERE actual_call GROUP BY date, phone HAVING count(*) > 1
"""

SHARED_PHONE_PATIENTS_SQL = """
SELECT '+234' || regexp_replace(phone, '^0+', '') AS phone, count(*) AS n_patients,
       count(DISTINCT phone) AS n_raw_forms, list_sort(list(pid)) AS pids
FROM patients WHERE phone IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

WEEKLY_REACH_REPORT_SQL = """
SELECT CAST(1 + floor((date - DATE '2023-05-29') / 7) AS INTEGER) AS week, site, call_type,
       count(*) AS n_rows,
       count(*) FILTER (WHERE actual_call) AS n_actual,
       count(*) FILTER (WHERE actual_call AND morning_at_queued) AS n_queued,
       count(*) FILTER (WHERE actual_call AND (coalesce(morning_answer, false) OR coalesce(afternoon_answer, false))) AS n_answered,
       count(*) FILTER (WHERE actual_call AND (morning_endstatus = 'Completed' OR afternoon_endstatus = 'Completed')) AS n_completed
FROM calls GROUP BY 1, 2, 3
"""

RETRY_EFFECTIVENESS_SQL = """
SELECT date, count(*) AS n_actual,
       count(*) FILTER (WHERE morning_endstatus = 'Completed') AS n_morning_completed,
       count(*) FILTER (WHERE curr_call = 'afternoon') AS n_retried,
       count(*) FILTER (WHERE curr_call = 'afternoon' AND afternoon_endstatus = 'Completed') AS n_retry_completed,
       CASE WHEN count(*) FILTER (WHERE curr_call = 'afternoon') > 0
            THEN CAST(count(*) FILTER (WHERE curr_call = 'afternoon' AND afternoon_endstatus = 'Completed') AS DOUBLE)
                 / count(*) FILTER (WHERE curr_call = 'afternoon') END AS retry_success
FROM calls WHERE actual_call GROUP BY date
"""

HOT_CALLERS_TOPK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, callerNumber) AS INTEGER) AS rank, callerNumber, n_events
FROM (SELECT callerNumber, count(DISTINCT event_id) AS n_events FROM callbacks
      WHERE method = 'POST' AND callerNumber IS NOT NULL GROUP BY callerNumber)
ORDER BY n_events DESC, callerNumber LIMIT 20
"""

ENROLMENT_ANOMALIES_SQL = """
WITH e AS (SELECT pid, count(*) AS n_rows, count(*) FILTER (WHERE enr_week IS NULL) AS n_null_weeks,
                  min(enr_week) AS min_week, max(enr_week) AS max_week FROM enrolments GROUP BY pid),
p AS (SELECT DISTINCT pid FROM patients),
j AS (SELECT coalesce(p.pid, e.pid) AS pid, coalesce(e.n_rows, 0) AS n_rows, coalesce(e.n_null_weeks, 0) AS n_null_weeks,
             e.min_week, e.max_week, p.pid IS NOT NULL AS in_patients
      FROM p FULL OUTER JOIN e ON p.pid = e.pid)
SELECT * FROM j
WHERE n_rows <> 1 OR n_null_weeks > 0 OR coalesce(min_week < 1 OR max_week > 59, false) OR NOT in_patients
"""

ASSIGNMENT_CONFLICTS_SQL = """
SELECT a.pid, count(*) AS n_rows, count(*) FILTER (WHERE receivecalls) AS n_true,
       count(*) FILTER (WHERE NOT receivecalls) AS n_false, count(*) FILTER (WHERE receivecalls IS NULL) AS n_null,
       bool_or(p.pid IS NOT NULL) AS in_patients
FROM assignments a LEFT JOIN (SELECT DISTINCT pid FROM patients) p ON p.pid = a.pid
GROUP BY a.pid HAVING count(*) > 1 OR NOT bool_or(p.pid IS NOT NULL)
"""

CONSENT_COVERAGE_SQL = """
SELECT split_part(site, '-', 1) AS site, count(*) AS n_patients,
       count(*) FILTER (WHERE b_phoneconsent) AS n_consented,
       count(*) FILTER (WHERE b_phoneconsent AND phone IS NOT NULL) AS n_contactable,
       count(*) FILTER (WHERE b_phoneconsent AND phone IS NOT NULL
                        AND pid IN (SELECT pid FROM assignments WHERE receivecalls)) AS n_assigned
FROM patients
WHERE status = 'active' AND (status_detail = 'otp' OR (status_detail = 'moving' AND movement_detail = 'to_otp'))
GROUP BY 1
"""

MISSED_CALL_STREAKS_SQL = """
WITH r AS (
  SELECT pid, date, uuid, (morning_endstatus = 'Completed' OR afternoon_endstatus = 'Completed') IS TRUE AS done
  FROM calls WHERE actual_call
),
g AS (SELECT *, sum(CAST(done AS INTEGER)) OVER (PARTITION BY pid ORDER BY date, uuid ROWS UNBOUNDED PRECEDING) AS grp FROM r),
runs AS (SELECT pid, grp, count(*) FILTER (WHERE NOT done) AS missed FROM g GROUP BY pid, grp)
SELECT r.pid, count(*) AS n_calls, count(*) FILTER (WHERE done) AS n_completed,
       CAST((SELECT max(missed) FROM runs WHERE runs.pid = r.pid) AS INTEGER) AS longest_missed_run,
       max(date) FILTER (WHERE done) AS last_completed_date
FROM r GROUP BY r.pid
"""

QUEUE_STATUS_COUNTS_SQL = """
SELECT date, slot, status, count(*) AS n_rows, count(*) FILTER (WHERE queued) AS n_queued FROM (
  SELECT date, 'morning' AS slot, morning_at_queue_status AS status, morning_at_queued AS queued FROM calls WHERE actual_call
  UNION ALL
  SELECT date, 'afternoon', afternoon_at_queue_status, afternoon_at_queued FROM calls
  WHERE actual_call AND curr_call = 'afternoon'
) GROUP BY date, slot, status
"""

UNREACHED_PATIENTS_SQL = """
SELECT pid, arg_max_null(site, (date, uuid)) AS site, count(*) AS n_calls,
       min(date) AS first_call_date, max(date) AS last_call_date
FROM calls WHERE actual_call
GROUP BY pid
HAVING count(*) FILTER (WHERE coalesce(morning_answer, false) OR coalesce(afternoon_answer, false)) = 0
"""

MESSAGE_PLAY_REPORT_SQL = """
WITH s AS (
  SELECT 'morning' AS slot, morning_audio_file_name AS name, morning_audio_file_existed AS existed,
         morning_endstatus = 'Completed' AS completed
  FROM calls WHERE actual_call
  UNION ALL
  SELECT 'afternoon', afternoon_audio_file_name, afternoon_audio_file_existed,
         afternoon_endstatus = 'Completed'
  FROM calls WHERE actual_call
)
SELECT slot, name, count(*) AS n_chosen,
       count(*) FILTER (WHERE existed) AS n_played,
       count(*) FILTER (WHERE NOT existed) AS n_fallback,
       count(*) FILTER (WHERE completed) AS n_completed,
       count(*) FILTER (WHERE completed) / count(*) AS completion_rate
FROM s WHERE name IS NOT NULL
GROUP BY slot, name
"""

DISPATCH_LATENCY_SQL = f"""
WITH r AS (
  SELECT DISTINCT batch_id, date, slot, sent_at, n AS number
  FROM (SELECT batch_id, date, slot, sent_at, unnest(numbers) AS n FROM dial_receipts)
  WHERE n IS NOT NULL
),
c AS (
  SELECT DISTINCT event_id, callerNumber, received_at, {_BD_SQL} AS business_date
  FROM callbacks
  WHERE method = 'POST' AND {_IS_CONNECT_SQL} AND direction IS DISTINCT FROM 'inbound' AND callerNumber IS NOT NULL
),
o AS (
  SELECT c.event_id, c.callerNumber, c.business_date, c.received_at,
         arg_max(r.batch_id, (r.sent_at, r.batch_id)) AS batch_id
  FROM c JOIN r ON r.date = c.business_date AND r.number = c.callerNumber AND r.sent_at <= c.received_at
  GROUP BY ALL
)
SELECT r.batch_id, r.date, r.slot, r.number, r.sent_at, min(o.received_at) AS first_connect_at,
       (epoch_us(min(o.received_at)) - epoch_us(r.sent_at)) / 1000000.0 AS latency_seconds,
       count(o.event_id) AS n_connects
FROM r LEFT JOIN o ON o.batch_id = r.batch_id AND o.callerNumber = r.number AND o.business_date = r.date
GROUP BY r.batch_id, r.date, r.slot, r.number, r.sent_at
"""
