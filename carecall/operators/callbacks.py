"""Folding the voice provider's callbacks into decisions and ledger outcomes.

A connect callback asks which message to play: the call is rejected when it
is inbound or when its number matches no actual call, or more than one, on
the business date; otherwise the message is built from the matched row. An
end callback records how the call ended on every actual row of that number
and date, in the slot the row is in when the event arrives: afternoon only
for events at or after the afternoon run on rows flipped to the afternoon.

The log may hold copies of an event (same event_id, identical rows) and
events logged out of order; the latest event by (received_at, event_id)
wins, which ``max_by`` picks in one partially aggregated pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig
from carecall.functions.events import (
    call_answered,
    callback_kind,
    duration_ok,
    is_connect,
    is_exactly,
    is_post,
    parse_duration,
)
from carecall.functions.messages import message_name
from carecall.functions.time import business_date, flip_instant
from carecall.sources.audio import known_messages

ROW_FIELDS = ["uuid", "phone_type", "language", "site", "call_type", "curr_call"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id. Copies are identical, so any copy may be kept."""
    return events.dropDuplicates(["event_id"])


def callback_ingest(callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The webhook log as a clean event table: each event once, classified, dated, duration parsed."""
    return dedupe_events(callbacks).select(
        "event_id",
        "received_at",
        business_date("received_at", config.business_offset_seconds).alias("business_date"),
        callback_kind().alias("kind"),
        "direction",
        "callerNumber",
        "callSessionState",
        parse_duration().alias("duration"),
        duration_ok().alias("duration_ok"),
        "sessionId",
    )


def actual_targets(calls: DataFrame) -> DataFrame:
    """Per (date, phone) of the ledger's actual calls: how many rows, and the one with the lowest uuid."""
    return (
        calls.where(F.col("actual_call"))
        .groupBy("date", "phone")
        .agg(
            F.count(F.lit(1)).alias("n_actual"),
            F.min_by(F.struct(*ROW_FIELDS), F.col("uuid")).alias("first"),
        )
    )


def day_and_number(day: str, number: str) -> F.Column:
    """One key for a date and a number, null if either is.

    A lookup grouped by date and number is dealt anew when it is joined on this key, straight from a shuffle. Only then
    can adaptive execution split a hot number's events over several tasks.
    """
    return F.concat(F.unix_date(day).cast("string"), F.lit(" "), F.col(number))


def connect_events(callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """POSTed connect events, one per event_id, with their business date."""
    return dedupe_events(callbacks.where(is_post() & is_connect())).select(
        "event_id", "received_at", "direction", "callerNumber", "sessionId",
        business_date("received_at", config.business_offset_seconds).alias("business_date"),
    )


def accepted_rows(callbacks: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every connect event with its action and reason and, as ``first``, the ledger row its number finds that day."""
    ev = connect_events(callbacks, config)
    tgt = actual_targets(calls).select(day_and_number("date", "phone").alias("day_number"), "n_actual", "first")
    j = ev.withColumn("day_number", day_and_number("business_date", "callerNumber")).join(tgt, "day_number", "left")
    n = F.coalesce(F.col("n_actual"), F.lit(0))
    reason = (
        F.when(is_exactly("direction", "inbound"), F.lit("inbound"))
        .when(n == 0, F.lit("no_row"))
        .when(n > 1, F.lit("ambiguous"))
    )
    return j.withColumn("reason", reason).withColumn("action", F.when(F.col("reason").isNull(), "play").otherwise("reject"))


def connect_matches(
    callbacks: DataFrame,
    calls: DataFrame,
    catalog: DataFrame,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every connect event with its decision and, when played, the ledger row it matched.

    The catalogue side is cut to the names the rule can build, a proven
    bound, and broadcast.
    """
    j = accepted_rows(callbacks, calls, config)
    play = F.col("action") == "play"
    name = message_name("first.phone_type", "first.language", "first.site", "first.call_type", config)
    j = j.withColumn("name", F.when(play, name))
    names = F.broadcast(known_messages(catalog, config).withColumn("listed", F.lit(True)))
    j = j.join(names, "name", "left")
    existed = F.when(play, F.coalesce(F.col("listed"), F.lit(False)))
    played = F.when(play, F.when(existed, F.col("name")).otherwise(F.lit(config.fallback_message)))
    return j.select(
        "event_id", "business_date", "received_at", "callerNumber",
        "action", "reason", "name", existed.alias("existed"), played.alias("played"),
        F.when(play, F.col("first.uuid")).alias("uuid"),
        F.when(play, F.col("first.curr_call")).alias("curr_call"),
    )


def connect_decisions(
    callbacks: DataFrame,
    calls: DataFrame,
    catalog: DataFrame,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reject or play, with the message, for every connect callback."""
    return connect_matches(callbacks, calls, catalog, config).select(
        "event_id", "business_date", "callerNumber", "action", "reason", "name", "existed", "played"
    )


def _slot(after_flip, curr_call) -> F.Column:
    return F.when(after_flip & is_exactly(curr_call, "afternoon"), F.lit("afternoon")).otherwise(F.lit("morning"))


def connect_slot(curr_call: F.Column, config: OutreachConfig = DEFAULT_CONFIG) -> F.Column:
    """The slot a connect event falls in, for a row with this ``curr_call``."""
    return _slot(F.col("received_at") >= flip_instant("business_date", config.flip_hour_utc), curr_call)


def latest_by_half(late: F.Column, *fields: str) -> list[F.Column]:
    """``early`` and ``late``: the latest event before the flip and after it; ``fields`` are kept of each. Copies change nothing."""
    event = F.struct("received_at", "event_id", *fields)
    return [F.max(F.when(~late, event)).alias("early"), F.max(F.when(late, event)).alias("late")]


def slot_events(curr_call: str) -> F.Column:
    """(slot, event) for each slot of a row that one of its number's ``latest_by_half`` falls in."""
    held = lambda slot, event: F.struct(F.lit(slot).alias("slot"), event.alias("event"))
    early, late = F.col("early"), F.col("late")
    both = F.array(held("morning", early), held("afternoon", late))
    slots = F.when(is_exactly(curr_call, "afternoon"), both).otherwise(F.array(held("morning", F.coalesce(late, early))))
    return F.explode(F.filter(slots, lambda s: s["event"].isNotNull()))


def number_connects(callbacks: DataFrame, calls: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (date, phone) of the actual calls that rang: ``latest_by_half`` of its connect events, and ``actual_targets``.

    Inbound events are left out, as they are always rejected. Events are reduced before they are dealt by number, so
    the log itself is never shuffled.
    """
    day = business_date("received_at", config.business_offset_seconds)
    rang = callbacks.where(is_post() & is_connect() & ~is_exactly("direction", "inbound") & F.col("callerNumber").isNotNull())
    latest = rang.groupBy(day.alias("date"), F.col("callerNumber").alias("phone")).agg(
        *latest_by_half(F.col("received_at") >= flip_instant(day, config.flip_hour_utc))
    )
    return latest.join(actual_targets(calls), ["date", "phone"])


def record_audio(
    callbacks: DataFrame,
    calls: DataFrame,
    catalog: DataFrame,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per (uuid, slot) the message the latest accepted connect event chose, and whether it existed.

    The constructed name is recorded even when the fallback was played.
    """
    accepted = number_connects(callbacks, calls, config).where("n_actual = 1")
    name = message_name("first.phone_type", "first.language", "first.site", "first.call_type", config)
    chosen = accepted.select("first.uuid", name.alias("name"), slot_events("first.curr_call").alias("s"))
    names = F.broadcast(known_messages(catalog, config).withColumn("listed", F.lit(True)))
    return chosen.join(names, "name", "left").select(
        "uuid", "s.slot", F.col("name").alias("audio_file_name"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("audio_file_existed"), "s.event.event_id",
    )


def end_events(callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """POSTed call-end events with business date, parsed duration and whether they are after the flip.

    Copies are kept: every consumer either picks a latest event with
    ``max_by`` (where a copy changes nothing) or deduplicates itself.
    """
    d = business_date("received_at", config.business_offset_seconds)
    return callbacks.where(is_post() & ~is_connect()).select(
        "event_id", "received_at", "callerNumber", "callSessionState", "durationInSeconds", "sessionId",
        d.alias("business_date"),
        (F.col("received_at") >= flip_instant(d, config.flip_hour_utc)).alias("after_flip"),
        parse_duration().alias("duration"),
        duration_ok().alias("duration_ok"),
    )


def outcome_values() -> F.Column:
    """What an end event writes into its slot, and its id."""
    return F.struct(
        call_answered("callSessionState").alias("answer"),
        F.col("callSessionState").alias("endstatus"),
        F.col("duration").alias("duration"),
        F.col("received_at").alias("endtime"),
        F.col("event_id").alias("event_id"),
    )


def record_outcome(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (uuid, slot) the latest applied end event: answer, end status, duration and end time.

    Skew-safe order of work: end events are first reduced to one winner before
    the flip and one after it per (date, number) (map-side partial aggregation,
    so a number with a third of all events costs no single task more than its
    share); only those few rows are joined to the ledger's (date, phone) keys to
    find their slots, and finally fanned out to every actual row of that number
    and date. All of it is dealt by date and number once.
    """
    ends = end_events(callbacks, config).where(F.col("duration_ok") & F.col("callerNumber").isNotNull())
    latest = ends.groupBy(F.col("business_date").alias("date"), F.col("callerNumber").alias("phone")).agg(
        *latest_by_half(F.col("after_flip"), "callSessionState", "duration")
    )
    rows = calls.where(F.col("actual_call")).select("uuid", "date", "phone")
    # The same per-(date, phone) aggregate as the connect lookup, so a plan using both reuses it.
    applied = latest.join(actual_targets(calls), ["date", "phone"]).select("date", "phone", slot_events("first.curr_call").alias("s"))
    events = applied.select("date", "phone", "s.slot", "s.event.*").select("date", "phone", "slot", outcome_values().alias("w"))
    return events.join(rows, ["date", "phone"]).select(
        "uuid", "slot", "w.answer", "w.endstatus", "w.duration", "w.endtime", "w.event_id"
    )


def outcome_history(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every result that a slot ever held, and for how long; the ones still valid are those of ``record_outcome``.

    A result holds until the next end event of its slot. That event is looked up within ten minutes of a number's events
    first, then among the first events of its later stretches, so a hot number is never sorted in one task.
    """
    ends = dedupe_events(end_events(callbacks, config).where(F.col("duration_ok") & F.col("callerNumber").isNotNull()))
    first_curr = actual_targets(calls).select(day_and_number("date", "phone").alias("day_number"), F.col("first.curr_call").alias("first_curr"))
    applied = ends.withColumn("day_number", day_and_number("business_date", "callerNumber")).join(first_curr, "day_number").select(
        "day_number", _slot(F.col("after_flip"), F.col("first_curr")).alias("slot"), "received_at", "event_id",
        F.floor(F.unix_micros("received_at") / F.lit(600_000_000)).alias("stretch"), outcome_values().alias("w"),
    )
    key = ["day_number", "slot"]
    following = F.lead("received_at").over(Window.partitionBy(*key, "stretch").orderBy("received_at", "event_id"))
    stretches = applied.groupBy(*key, "stretch").agg(F.min("received_at").alias("starts")).select(
        *key, "stretch", F.lead("starts").over(Window.partitionBy(*key).orderBy("stretch")).alias("next_starts")
    )
    periods = applied.withColumn("following", following).join(stretches, [*key, "stretch"])
    rows = calls.where(F.col("actual_call")).select("uuid", day_and_number("date", "phone").alias("day_number"))
    return periods.join(rows, "day_number").select(
        "uuid", "slot", "event_id", "w.answer", "w.endstatus", "w.duration",
        F.col("received_at").alias("valid_from"), F.coalesce("following", "next_starts").alias("valid_to"),
    )


def unapplied_outcomes(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """End events that change no ledger row, one per event_id, with the reason.

    'no_row': no actual call of the event's business date has its number. Otherwise 'bad_duration': its duration is
    present but not a decimal number.
    """
    keys = calls.where(F.col("actual_call")).select("date", "phone").distinct()
    keys = keys.select(day_and_number("date", "phone").alias("day_number"), F.lit(True).alias("found"))
    ends = dedupe_events(end_events(callbacks, config)).withColumn("day_number", day_and_number("business_date", "callerNumber"))
    ends = ends.join(keys, "day_number", "left")
    reason = F.when(F.col("found").isNull(), F.lit("no_row")).when(~F.col("duration_ok"), F.lit("bad_duration"))
    return ends.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "event_id", "business_date", "received_at", "callerNumber", "callSessionState", "durationInSeconds", "sessionId", "reason"
    )


def recovered_outcomes(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (uuid, slot) that no end event reached: the result of a call whose end matched no row, found by its session.

    An end event that came after midnight, or with no usable number, belongs to the row that the latest accepted connect
    event of its session matched, in the slot of that connect event. A slot that ``record_outcome`` fills is never
    given here. Only the sessions of lost events are looked up. One window runs over each session, which is a single
    phone call with a handful of events.
    """
    lost = unapplied_outcomes(calls, callbacks, config).where((F.col("reason") == "no_row") & duration_ok()).select(
        "sessionId", "received_at", "event_id", F.lit(1).alias("is_end"),
        F.col("callSessionState"), parse_duration().alias("duration"),
    ).where(F.col("sessionId").isNotNull())
    sessions = callbacks.join(lost.select("sessionId").distinct(), "sessionId", "left_semi")
    connects = accepted_rows(sessions, calls, config).where(F.col("action") == "play").select(
        "sessionId", "received_at", "event_id", F.lit(0).alias("is_end"),
        F.struct(F.col("first.uuid").alias("uuid"), connect_slot(F.col("first.curr_call"), config).alias("slot")).alias("target"),
    )
    so_far = Window.partitionBy("sessionId").orderBy("received_at", "is_end", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        lost.unionByName(connects, allowMissingColumns=True)
        .withColumn("target", F.last("target", ignorenulls=True).over(so_far))
        .where((F.col("is_end") == 1) & F.col("target").isNotNull())
    )
    latest = ends.groupBy("target").agg(F.max_by(outcome_values(), F.struct("received_at", "event_id")).alias("w"))
    return latest.select("target.*", "w.*").join(
        record_outcome(calls, callbacks, config).select("uuid", "slot"), ["uuid", "slot"], "left_anti"
    )


def unmatched_callbacks(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """POSTed events that reach no actual call on their business date.

    ``prev_day_match`` tells whether the number had an actual call the day
    before (an end event logged after local midnight, typically). Both
    lookups go through one join against a key table that holds each
    (date, phone) once as 'same day' and once, shifted a day, as 'previous
    day'. Its key lets a hot number's events be split (see ``day_and_number``).
    """
    ev = dedupe_events(callbacks.where(is_post())).select(
        "event_id", "received_at", "callerNumber",
        business_date("received_at", config.business_offset_seconds).alias("business_date"),
        is_connect().alias("is_connect"),
    )
    k = calls.where(F.col("actual_call")).select("date", "phone").distinct()
    keys = (
        k.select(F.col("date").alias("business_date"), F.col("phone").alias("callerNumber"),
                 F.lit(True).alias("same"), F.lit(False).alias("prev"))
        .unionByName(
            k.select(F.date_add("date", 1).alias("business_date"), F.col("phone").alias("callerNumber"),
                     F.lit(False).alias("same"), F.lit(True).alias("prev"))
        )
        .groupBy("business_date", "callerNumber")
        .agg(F.bool_or("same").alias("same"), F.bool_or("prev").alias("prev"))
    )
    keys = keys.select(day_and_number("business_date", "callerNumber").alias("day_number"), "same", "prev")
    j = ev.withColumn("day_number", day_and_number("business_date", "callerNumber")).join(keys, "day_number", "left")
    return j.where(~F.coalesce(F.col("same"), F.lit(False))).select(
        "event_id", "business_date", "received_at", "callerNumber", "is_connect",
        F.coalesce(F.col("prev"), F.lit(False)).alias("prev_day_match"),
    )


def returned_calls(calls: DataFrame, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Numbers that rang the programme, were turned away and were not reached since, with the patient last called there.

    An inbound call stays open until the number completes a call that is not inbound, strictly later. Only the latest
    such call of a number matters, so its events are never paired with each other.
    """
    number = F.col("callerNumber").isNotNull()
    rang = connect_events(callbacks, config).where(number & is_exactly("direction", "inbound"))
    reached = callbacks.where(
        is_post() & ~is_connect() & number & is_exactly("callSessionState", config.completed_status) & ~is_exactly("direction", "inbound")
    ).groupBy(F.col("callerNumber").alias("number")).agg(F.max("received_at").alias("reached_at"))
    still_open = rang.join(reached, F.col("callerNumber") == F.col("number"), "left").where("reached_at is null or received_at >= reached_at")
    numbers = still_open.groupBy("callerNumber").agg(
        F.count("*").alias("n_open"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    theirs = calls.join(numbers, F.col("phone") == F.col("callerNumber"))
    known = theirs.groupBy("callerNumber").agg(F.count_distinct("pid").alias("n_patients"))
    until = F.col("actual_call") & (F.col("date") <= business_date("last_at", config.business_offset_seconds))
    last = theirs.where(until).groupBy("callerNumber").agg(
        F.min_by(F.struct("uuid", "pid", F.col("date").alias("called_on"), "site", "language"), F.struct(-F.unix_date("date"), "uuid")).alias("call")
    )
    return numbers.join(known, "callerNumber", "left").join(last, "callerNumber", "left").fillna(0, ["n_patients"]).select(
        "callerNumber", "n_open", "first_at", "last_at", "n_patients", "call.*"
    )


def session_pairs(callbacks: DataFrame) -> DataFrame:
    """Per provider session: the number, connect and end counts, connect and end times, final state.

    The log is hash-partitioned once by sessionId; copies of an event are
    then merged and the session aggregated inside those partitions, with
    no second shuffle.
    """
    ev = callbacks.where(is_post()).select(
        "sessionId", "event_id", "received_at", "callerNumber", "callSessionState", is_connect().alias("conn")
    )
    once = (
        ev.repartition("sessionId")
        .groupBy("sessionId", "event_id")
        .agg(F.first("received_at").alias("received_at"), F.first("callerNumber").alias("callerNumber"),
             F.first("callSessionState").alias("state"), F.first("conn").alias("conn"))
    )
    order = F.struct("received_at", "event_id")
    return once.groupBy("sessionId").agg(
        F.min_by("callerNumber", order).alias("callerNumber"),
        F.count_if(F.col("conn")).cast("long").alias("n_connect"),
        F.count_if(~F.col("conn")).cast("long").alias("n_end"),
        F.min(F.when(F.col("conn"), F.col("received_at"))).alias("connected_at"),
        F.max(F.when(~F.col("conn"), F.col("received_at"))).alias("ended_at"),
        F.max_by(F.when(~F.col("conn"), F.col("state")), F.when(~F.col("conn"), order)).alias("final_state"),
    )


def audio_coverage(calls: DataFrame, catalog: DataFrame, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per message name the ledger's actual calls would build: how many calls need it, and whether it exists."""
    need = (
        calls.where(F.col("actual_call"))
        .select(message_name(config=config).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    names = F.broadcast(known_messages(catalog, config).withColumn("listed", F.lit(True)))
    return need.join(names, "name", "left").select(
        "name", "n_rows", F.coalesce(F.col("listed"), F.lit(False)).alias("existed")
    )


def outcome_counts_by_day(outcomes: DataFrame, calls: DataFrame) -> DataFrame:
    """Per (ledger date, slot, end status) how many outcomes, and how many answered."""
    j = outcomes.join(calls.select("uuid", "date"), "uuid")
    return j.groupBy("date", "slot", "endstatus").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("answer")).cast("long").alias("n_answered"),
    )


def outcome_mismatches(calls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Actual calls whose stored end status differs from the one the callbacks give, per slot."""
    rows = calls.where(F.col("actual_call")).select(
        "uuid", "date",
        F.explode(F.array(
            F.struct(F.lit("morning").alias("slot"), F.col("morning_endstatus").alias("stored")),
            F.struct(F.lit("afternoon").alias("slot"), F.col("afternoon_endstatus").alias("stored")),
        )).alias("s"),
    ).select("uuid", "date", "s.slot", "s.stored")
    derived = outcomes.select("uuid", "slot", F.col("endstatus").alias("derived"))
    j = rows.join(derived, ["uuid", "slot"], "left")
    return j.where(~F.col("stored").eqNullSafe(F.col("derived"))).select("uuid", "date", "slot", "stored", "derived")


# Result SQL (DuckDB, session time zone UTC). Shared fragments first.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_IS_CONNECT_SQL = (
    "coalesce(CASE WHEN regexp_matches(" + _TRIM.format(c="isActive") + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(" + _TRIM.format(c="isActive") + " AS DOUBLE) = 1 END, false)"
)
_DUR_OK_SQL = (
    "(durationInSeconds IS NULL OR regexp_matches(" + _TRIM.format(c="durationInSeconds")
    + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))"
)
_DURATION_SQL = (
    "CASE WHEN regexp_matches(" + _TRIM.format(c="durationInSeconds") + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN TRY_CAST(" + _TRIM.format(c="durationInSeconds") + " AS DECIMAL(18,3)) END"
)
_BD_SQL = "CAST(received_at + INTERVAL 1 HOUR AS DATE)"
_FLIP_SQL = "(CAST(" + _BD_SQL + " AS TIMESTAMP) + INTERVAL 13 HOUR)"
_CATALOG_SQL = """
SELECT DISTINCT substr(rest, 1, length(rest) - 4) AS name FROM (
  SELECT substr(path, 26) AS rest FROM audio_listing WHERE starts_with(path, 'file:/srv/outreach/audio/')
) WHERE suffix(rest, '.wav') AND strpos(rest, '/') = 0
"""
_NAME_SQL = """
SELECT *, owner || '_' || lang || '_' ||
       CASE WHEN site IN ('kuri', 'kurjale', 'jalingo', 'sangaru') THEN site
            WHEN lang = 'fulfulde' THEN 'jalingo' ELSE 'kuri' END || '_' ||
       CASE WHEN call_type IN ('drop', 'wk1', 'wk2', 'wk3', 'wk4') THEN call_type ELSE 'wk4' END AS name
FROM (SELECT *, CASE WHEN phone_type IN ('own', 'other') THEN phone_type ELSE 'other' END AS owner,
                CASE WHEN language IN ('hausa', 'fulfulde') THEN language ELSE 'hausa' END AS lang
      FROM {src})
"""

AUDIO_CATALOG_SOURCE_SQL = _CATALOG_SQL

CALLBACK_SOURCE_SQL = """
SELECT event_id, received_at, method, isActive, direction, callerNumber, callSessionState, durationInSeconds, sessionId
FROM callbacks
"""

CALLBACK_INGEST_SQL = f"""
SELECT DISTINCT event_id, received_at, {_BD_SQL} AS business_date,
       CASE WHEN method IS DISTINCT FROM 'POST' THEN 'ignored' WHEN {_IS_CONNECT_SQL} THEN 'connect' ELSE 'end' END AS kind,
       direction, callerNumber, callSessionState, {_DURATION_SQL} AS duration, {_DUR_OK_SQL} AS duration_ok, sessionId
FROM callbacks
"""

_CONNECT_MATCH_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, received_at, direction, callerNumber, {_BD_SQL} AS business_date
  FROM callbacks WHERE method = 'POST' AND {_IS_CONNECT_SQL}
),
tgt AS (
  SELECT date, phone, count(*) AS n,
         arg_min_null(uuid, uuid) AS uuid, arg_min_null(phone_type, uuid) AS phone_type,
         arg_min_null(language, uuid) AS language, arg_min_null(site, uuid) AS site,
         arg_min_null(call_type, uuid) AS call_type, arg_min_null(curr_call, uuid) AS curr_call
  FROM calls WHERE actual_call GROUP BY date, phone
),
j AS (
  SELECT ev.*, t.uuid, t.phone_type, t.language, t.site, t.call_type, t.curr_call,
         CASE WHEN direction = 'inbound' THEN 'inbound' WHEN coalesce(t.n, 0) = 0 THEN 'no_row'
              WHEN t.n > 1 THEN 'ambiguous' END AS reason
  FROM ev LEFT JOIN tgt t ON t.date = ev.business_date AND t.phone = ev.callerNumber
),
named AS ({_NAME_SQL.format(src="j")}),
cat AS ({_CATALOG_SQL}),
m AS (
  SELECT n.*, CASE WHEN n.reason IS NULL THEN 'play' ELSE 'reject' END AS action,
         CASE WHEN n.reason IS NULL THEN n.name END AS msg,
         CASE WHEN n.reason IS NULL THEN c.name IS NOT NULL END AS existed
  FROM named n LEFT JOIN cat c ON c.name = n.name
)
"""

CONNECT_DECISIONS_SQL = _CONNECT_MATCH_SQL + """
SELECT event_id, business_date, callerNumber, action, reason, msg AS name, existed,
       CASE WHEN action = 'play' THEN CASE WHEN existed THEN msg ELSE 'other_hausa_kuri_wk1' END END AS played
FROM m
"""

RECORD_AUDIO_SQL = _CONNECT_MATCH_SQL.replace(
    f"SELECT DISTINCT event_id, received_at, direction, callerNumber, {_BD_SQL} AS business_date",
    f"SELECT DISTINCT event_id, received_at, direction, callerNumber, {_BD_SQL} AS business_date, "
    f"received_at >= {_FLIP_SQL} AS after_flip",
) + """
, s AS (
  SELECT *, CASE WHEN after_flip AND curr_call = 'afternoon' THEN 'afternoon' ELSE 'morning' END AS slot
  FROM m WHERE action = 'play'
)
SELECT uuid, slot, msg AS audio_file_name, existed AS audio_file_existed, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid, slot ORDER BY received_at DESC, event_id DESC) AS rn FROM s
) WHERE rn = 1
"""

_SLOTTED_SQL = f"""
ends AS (
  SELECT event_id, received_at, callerNumber, callSessionState AS st, {_BD_SQL} AS d,
         received_at >= {_FLIP_SQL} AS after_flip, {_DURATION_SQL} AS duration
  FROM callbacks
  WHERE method = 'POST' AND NOT {_IS_CONNECT_SQL} AND {_DUR_OK_SQL} AND callerNumber IS NOT NULL
),
fc AS (SELECT date, phone, arg_min_null(curr_call, uuid) AS first_curr FROM calls WHERE actual_call GROUP BY date, phone),
slotted AS (
  SELECT e.*, CASE WHEN e.after_flip AND f.first_curr = 'afternoon' THEN 'afternoon' ELSE 'morning' END AS slot
  FROM ends e JOIN fc f ON f.date = e.d AND f.phone = e.callerNumber
)
"""

RECORD_OUTCOME_SQL = f"""
WITH {_SLOTTED_SQL},
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY d, callerNumber, slot ORDER BY received_at DESC, event_id DESC) AS rn
    FROM slotted
  ) WHERE rn = 1
)
SELECT c.uuid, w.slot, (w.st IS DISTINCT FROM 'NotAnswered') AS answer, w.st AS endstatus, w.duration,
       w.received_at AS endtime, w.event_id
FROM win w JOIN calls c ON c.actual_call AND c.date = w.d AND c.phone = w.callerNumber
"""

OUTCOME_HISTORY_SQL = f"""
WITH {_SLOTTED_SQL}
SELECT c.uuid, w.slot, w.event_id, (w.st IS DISTINCT FROM 'NotAnswered') AS answer, w.st AS endstatus, w.duration, w.received_at AS valid_from,
       lead(w.received_at) OVER (PARTITION BY c.uuid, w.slot ORDER BY w.received_at, w.event_id) AS valid_to
FROM (SELECT DISTINCT * FROM slotted) w JOIN calls c ON c.actual_call AND c.date = w.d AND c.phone = w.callerNumber
"""

UNAPPLIED_OUTCOMES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT event_id, {_BD_SQL} AS business_date, received_at, callerNumber, callSessionState, durationInSeconds, sessionId,
         CASE WHEN NOT EXISTS (SELECT 1 FROM calls c WHERE c.actual_call AND c.phone = callerNumber AND c.date = {_BD_SQL}) THEN 'no_row'
              WHEN NOT {_DUR_OK_SQL} THEN 'bad_duration' END AS reason
  FROM callbacks WHERE method = 'POST' AND NOT {_IS_CONNECT_SQL}
) WHERE reason IS NOT NULL
"""

RECOVERED_OUTCOMES_SQL = f"""
WITH lost AS (SELECT *, {_DURATION_SQL} AS duration FROM ({UNAPPLIED_OUTCOMES_SQL}) WHERE reason = 'no_row' AND {_DUR_OK_SQL}),
connects AS (
  SELECT DISTINCT b.event_id, b.received_at, b.sessionId, c.uuid,
         CASE WHEN b.received_at >= CAST(c.date AS TIMESTAMP) + INTERVAL 13 HOUR AND c.curr_call = 'afternoon' THEN 'afternoon' ELSE 'morning' END AS slot
  FROM callbacks b JOIN calls c ON c.actual_call AND c.phone = b.callerNumber AND c.date = CAST(b.received_at + INTERVAL 1 HOUR AS DATE)
  WHERE method = 'POST' AND {_IS_CONNECT_SQL} AND direction IS DISTINCT FROM 'inbound'
  QUALIFY count(DISTINCT c.uuid) OVER (PARTITION BY b.event_id) = 1
),
found AS (
  SELECT l.*, c.uuid, c.slot FROM lost l JOIN connects c ON c.sessionId = l.sessionId AND c.received_at <= l.received_at
  QUALIFY row_number() OVER (PARTITION BY l.event_id ORDER BY c.received_at DESC, c.event_id DESC) = 1
)
SELECT uuid, slot, callSessionState IS DISTINCT FROM 'NotAnswered' AS answer, callSessionState AS endstatus, duration,
       received_at AS endtime, event_id
FROM found WHERE (uuid, slot) NOT IN (SELECT (uuid, slot) FROM ({RECORD_OUTCOME_SQL}))
QUALIFY row_number() OVER (PARTITION BY uuid, slot ORDER BY received_at DESC, event_id DESC) = 1
"""

UNMATCHED_CALLBACKS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, received_at, callerNumber, {_BD_SQL} AS business_date, {_IS_CONNECT_SQL} AS is_connect
  FROM callbacks WHERE method = 'POST'
),
k AS (SELECT DISTINCT date, phone FROM calls WHERE actual_call)
SELECT event_id, business_date, received_at, callerNumber, is_connect,
       EXISTS (SELECT 1 FROM k WHERE k.date = ev.business_date - 1 AND k.phone = ev.callerNumber) AS prev_day_match
FROM ev
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.date = ev.business_date AND k.phone = ev.callerNumber)
"""

RETURNED_CALLS_SQL = f"""
WITH rang AS (
  SELECT DISTINCT event_id, callerNumber, received_at FROM callbacks b
  WHERE method = 'POST' AND {_IS_CONNECT_SQL} AND direction = 'inbound' AND callerNumber IS NOT NULL
),
done AS (
  SELECT callerNumber, received_at FROM callbacks
  WHERE method = 'POST' AND NOT {_IS_CONNECT_SQL} AND callSessionState = 'Completed' AND direction IS DISTINCT FROM 'inbound'
),
n AS (
  SELECT callerNumber, count(*) AS n_open, min(received_at) AS first_at, max(received_at) AS last_at FROM rang r
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.callerNumber = r.callerNumber AND d.received_at > r.received_at) GROUP BY callerNumber
),
l AS (
  SELECT n.callerNumber, c.uuid, c.pid, c.date AS called_on, c.site, c.language
  FROM n JOIN calls c ON c.phone = n.callerNumber AND c.actual_call AND c.date <= CAST(n.last_at + INTERVAL 1 HOUR AS DATE)
  QUALIFY row_number() OVER (PARTITION BY n.callerNumber ORDER BY c.date DESC, c.uuid) = 1
)
SELECT n.*, (SELECT count(DISTINCT pid) FROM calls c WHERE c.phone = n.callerNumber) AS n_patients, l.uuid, l.pid, l.called_on, l.site, l.language
FROM n LEFT JOIN l ON l.callerNumber = n.callerNumber
"""

SESSION_PAIRS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, sessionId, received_at, callerNumber, callSessionState, {_IS_CONNECT_SQL} AS conn
  FROM callbacks WHERE method = 'POST'
)
SELECT sessionId,
       arg_min_null(callerNumber, (received_at, event_id)) AS callerNumber,
       CAST(count(*) FILTER (WHERE conn) AS BIGINT) AS n_connect,
       CAST(count(*) FILTER (WHERE NOT conn) AS BIGINT) AS n_end,
       min(received_at) FILTER (WHERE conn) AS connected_at,
       max(received_at) FILTER (WHERE NOT conn) AS ended_at,
       arg_max_null(callSessionState, (received_at, event_id)) FILTER (WHERE NOT conn) AS final_state
FROM ev GROUP BY sessionId
"""

AUDIO_COVERAGE_SQL = f"""
WITH n AS ({_NAME_SQL.format(src="(SELECT * FROM calls WHERE actual_call)")}),
cat AS ({_CATALOG_SQL})
SELECT n.name, count(*) AS n_rows, bool_or(cat.name IS NOT NULL) AS existed
FROM n LEFT JOIN cat ON cat.name = n.name GROUP BY n.name
"""

OUTCOME_COUNTS_BY_DAY_SQL = f"""
WITH o AS ({RECORD_OUTCOME_SQL})
SELECT c.date, o.slot, o.endstatus, count(*) AS n_rows, CAST(count(*) FILTER (WHERE o.answer) AS BIGINT) AS n_answered
FROM o JOIN calls c ON c.uuid = o.uuid GROUP BY c.date, o.slot, o.endstatus
"""

OUTCOME_MISMATCHES_SQL = f"""
WITH o AS ({RECORD_OUTCOME_SQL}),
r AS (
  SELECT uuid, date, 'morning' AS slot, morning_endstatus AS stored FROM calls WHERE actual_call
  UNION ALL
  SELECT uuid, date, 'afternoon' AS slot, afternoon_endstatus AS stored FROM calls WHERE actual_call
)
SELECT r.uuid, r.date, r.slot, r.stored, o.endstatus AS derived
FROM r LEFT JOIN o ON o.uuid = r.uuid AND o.slot = r.slot
WHERE r.stored IS DISTINCT FROM o.endstatus
"""

DECISION_SUMMARY_BY_DAY_SQL = """
WITH d AS (""" + CONNECT_DECISIONS_SQL + """)
SELECT business_date, count(*) AS n_events,
       count(*) FILTER (WHERE action = 'play' AND existed) AS n_played,
       count(*) FILTER (WHERE action = 'play' AND NOT existed) AS n_fallback,
       count(*) FILTER (WHERE reason = 'inbound') AS n_inbound,
       count(*) FILTER (WHERE reason = 'no_row') AS n_no_row,
       count(*) FILTER (WHERE reason = 'ambiguous') AS n_ambiguous
FROM d GROUP BY business_date
"""
