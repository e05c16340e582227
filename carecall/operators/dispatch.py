"""Dialling: the outbox of numbers to dial, and reconciling the provider's receipts.

A dial request lists the numbers sent (``numbers``) and the provider's
answer: ``errorMessage`` is the string 'None' on success, the provider's
error text otherwise, and null when the client itself failed (its exception
is in ``client_error``). On success each entry tells how one number was
received; only 'Queued' means queued.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecall.config import as_date
from carecall.functions.events import is_exactly
from carecall.sources.receipts import receipt_entries

CLIENT_ERROR_PREFIX = "BULK ERROR (from client) - "
API_ERROR_PREFIX = "BULK ERROR (from API) - "


def retry_due() -> Column:
    """Actual calls that did not complete in the morning and are not yet queued in the afternoon.

    Only an exact 'Completed' counts as complete, so 'completed', 'Busy'
    and a missing status are all retried.
    """
    return (
        F.col("actual_call")
        & ~is_exactly("morning_endstatus", "Completed")
        & F.col("afternoon_at_queued").isNull()
    )


def afternoon_retry(calls: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The day's calls to retry in the afternoon (before they are flipped)."""
    return calls.where((F.col("date") == F.lit(as_date(as_of))) & retry_due()).select(
        "pid", "phone", "language", "site", "call_type", "phone_type", "uuid"
    )


def retry_backlog(calls: DataFrame) -> DataFrame:
    """Every date's calls that were due an afternoon retry but never got queued for one."""
    return calls.where(retry_due()).select("uuid", "date", "pid", "phone", "curr_call", "morning_endstatus")


def dial_manifest(calls: DataFrame, as_of: dt.date | str | None = None, slot: str = "morning") -> DataFrame:
    """Ledger rows to dial for a date and slot, as an outbox for the voice provider.

    Morning: every actual call of the date. Afternoon: the retry selection.
    Rows sharing a phone are all listed.
    """
    day = as_date(as_of)
    if slot == "morning":
        rows = calls.where((F.col("date") == F.lit(day)) & F.col("actual_call"))
    elif slot == "afternoon":
        rows = calls.where((F.col("date") == F.lit(day)) & retry_due())
    else:
        raise ValueError(f"unknown slot {slot!r}")
    return rows.select("uuid", "date", F.lit(slot).alias("slot"), "phone")


def _entry_count(entries: Column) -> Column:
    return F.when(entries.isNull(), F.lit(0)).otherwise(F.size(entries)).cast("long")


def dispatch_summary(receipts: DataFrame) -> DataFrame:
    """Grade every dial request: clean, some_failed, all_failed, api_error or client_error.

    Entries are counted, not phones. A narrow projection over the receipts,
    computed with array higher-order functions: no shuffle.
    """
    entries = F.col("entries")
    queued = F.filter(entries, lambda e: is_exactly(e["status"], "Queued"))
    n_queued = F.when(entries.isNull(), F.lit(0)).otherwise(F.size(queued)).cast("long")
    all_queued = F.coalesce(F.forall(entries, lambda e: is_exactly(e["status"], "Queued")), F.lit(True))
    outcome = (
        F.when(F.col("errorMessage").isNull(), F.lit("client_error"))
        .when(F.col("errorMessage") != F.lit("None"), F.lit("api_error"))
        .when(all_queued, F.lit("clean"))
        .when(n_queued > 0, F.lit("some_failed"))
        .otherwise(F.lit("all_failed"))
    )
    return receipts.select(
        "batch_id", "date", "slot",
        F.size("numbers").cast("long").alias("n_numbers"),
        _entry_count(entries).alias("n_entries"),
        n_queued.alias("n_queued"),
        outcome.alias("outcome"),
    )


def _dialled(calls: DataFrame, receipts: DataFrame) -> DataFrame:
    """(uuid, slot, request) for every ledger row a request covers.

    A request covers the actual calls of its date whose phone it dialled;
    an afternoon request only covers rows already flipped to the afternoon.
    """
    sent = receipts.select(
        "batch_id", "date", "slot", "sent_at", "errorMessage", "client_error",
        F.explode("numbers").alias("phone"),
    )
    rows = calls.where(F.col("actual_call")).select("uuid", "date", "phone", "curr_call")
    covered = sent.join(rows, ["date", "phone"])
    return covered.where((F.col("slot") == "morning") | (F.col("curr_call") == "afternoon"))


def last_requests(receipts: DataFrame) -> DataFrame:
    """Per (date, phone, slot) the latest request that dialled the phone, with the phone's entry in it.

    Greatest sent_at counts, then batch_id; of a phone's entries in a request the last one. Numbers and entries
    are dealt by date and phone once, which serves both choices and a join with the ledger.
    """
    request = ["date", "slot", "batch_id", "sent_at"]
    sent = receipts.select(*request, F.explode("numbers").alias("phone"), F.struct("errorMessage", "client_error").alias("answer"))
    entries = receipt_entries(receipts).where(F.col("phoneNumber").isNotNull()).select(
        *request, F.col("phoneNumber").alias("phone"), F.struct("entry_pos", "status").alias("entry")
    )
    dealt = sent.unionByName(entries, allowMissingColumns=True).repartition("date", "phone")
    asked = dealt.groupBy("date", "phone", "slot", "batch_id").agg(
        F.max("sent_at").alias("sent_at"), F.max("answer").alias("answer"), F.max("entry").alias("entry")
    )
    return (
        asked.where(F.col("answer").isNotNull()).groupBy("date", "phone", "slot")
        .agg(F.max_by(F.struct("answer", "entry"), F.struct("sent_at", "batch_id")).alias("r"))
        .select("date", "phone", "slot", "r.answer.*", F.col("r.entry").isNotNull().alias("has_entry"), "r.entry.status")
    )


def reconcile_dispatch(calls: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each dialled ledger row's queued flag and queue status, for every date and slot.

    Each covered row takes the latest covering request of its slot. It is the same for all rows of a date and
    phone, so it is chosen before the ledger is joined, and a request sent twice never duplicates rows.
    """
    rows = calls.where(F.col("actual_call")).select("uuid", "date", "phone", "curr_call")
    j = last_requests(receipts).join(rows, ["date", "phone"])
    j = j.where((F.col("slot") == "morning") | (F.col("curr_call") == "afternoon"))
    err = F.col("errorMessage")
    at_queued = (
        F.when(err.isNull(), F.lit(False))
        .when(err != F.lit("None"), F.lit(False))
        .when(F.col("has_entry"), F.coalesce(F.col("status") == F.lit("Queued"), F.lit(False)))
    )
    status = (
        F.when(err.isNull(), F.concat(F.lit(CLIENT_ERROR_PREFIX), F.col("client_error")))
        .when(err != F.lit("None"), F.concat(F.lit(API_ERROR_PREFIX), err))
        .otherwise(F.col("status"))
    )
    return j.select("uuid", "slot", "date", at_queued.alias("at_queued"), status.alias("at_queue_status"))


def unapplied_receipt_entries(calls: DataFrame, receipts: DataFrame) -> DataFrame:
    """Entries whose phone matches no ledger row the request covers: reported, never applied."""
    covered = _dialled(calls, receipts).select("batch_id", F.col("phone").alias("phoneNumber")).distinct()
    e = receipt_entries(receipts).where(F.col("entry_pos").isNotNull())
    return e.join(covered, ["batch_id", "phoneNumber"], "left_anti").select(
        "batch_id", "date", "slot", "entry_pos", "phoneNumber", "status"
    )


def orphan_receipt_entries(receipts: DataFrame) -> DataFrame:
    """Entries for numbers the request never dialled, or with no number.

    Checked against the same request's ``numbers`` array in place: a narrow
    transformation with no join.
    """
    return (
        receipts.select("batch_id", "date", "slot", "numbers", F.posexplode("entries").alias("entry_pos", "e"))
        .where(F.col("e.phoneNumber").isNull() | ~F.array_contains("numbers", F.col("e.phoneNumber")))
        .select(
            "batch_id", "date", "slot",
            F.col("entry_pos").cast("int").alias("entry_pos"),
            F.col("e.phoneNumber").alias("phoneNumber"),
            F.col("e.status").alias("status"),
        )
    )


# Result SQL (DuckDB).
AFTERNOON_RETRY_SQL = """
SELECT pid, phone, language, site, call_type, phone_type, uuid FROM calls
WHERE date = DATE '2024-03-18' AND actual_call
  AND (morning_endstatus IS NULL OR morning_endstatus <> 'Completed') AND afternoon_at_queued IS NULL
"""

RETRY_BACKLOG_SQL = """
SELECT uuid, date, pid, phone, curr_call, morning_endstatus FROM calls
WHERE actual_call AND (morning_endstatus IS NULL OR morning_endstatus <> 'Completed') AND afternoon_at_queued IS NULL
"""

DIAL_MANIFEST_SQL = """
SELECT uuid, date, 'morning' AS slot, phone FROM calls WHERE date = DATE '2024-03-18' AND actual_call
"""

DISPATCH_SUMMARY_SQL = """
SELECT batch_id, date, slot,
       CAST(len(numbers) AS BIGINT) AS n_numbers,
       CAST(coalesce(len(entries), 0) AS BIGINT) AS n_entries,
       CAST(coalesce(len(list_filter(entries, lambda e: e.status IS NOT DISTINCT FROM 'Queued')), 0) AS BIGINT) AS n_queued,
       CASE WHEN errorMessage IS NULL THEN 'client_error'
            WHEN errorMessage <> 'None' THEN 'api_error'
            WHEN coalesce(len(list_filter(entries, lambda e: e.status IS DISTINCT FROM 'Queued')), 0) = 0 THEN 'clean'
            WHEN coalesce(len(list_filter(entries, lambda e: e.status IS NOT DISTINCT FROM 'Queued')), 0) > 0 THEN 'some_failed'
            ELSE 'all_failed' END AS outcome
FROM dial_receipts
"""

RECEIPT_SOURCE_SQL = """
SELECT batch_id, date, slot, sent_at, errorMessage, client_error,
       CAST(pos - 1 AS INTEGER) AS entry_pos, e.phoneNumber AS phoneNumber, e.status AS status
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM dial_receipts)
UNION ALL
SELECT batch_id, date, slot, sent_at, errorMessage, client_error, NULL, NULL, NULL
FROM dial_receipts WHERE entries IS NULL OR len(entries) = 0
"""

ORPHAN_RECEIPT_ENTRIES_SQL = """
SELECT batch_id, date, slot, entry_pos, phoneNumber, status FROM (
  SELECT batch_id, date, slot, numbers, CAST(pos - 1 AS INTEGER) AS entry_pos,
         e.phoneNumber AS phoneNumber, e.status AS status
  FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM dial_receipts)
) WHERE phoneNumber IS NULL OR NOT list_contains(numbers, phoneNumber)
"""

RECONCILE_DISPATCH_SQL = """
WITH sent AS (
  SELECT batch_id, date, slot, sent_at, errorMessage, client_error, unnest(numbers) AS phone FROM dial_receipts
),
covered AS (
  SELECT c.uuid, s.* FROM sent s JOIN calls c ON c.date = s.date AND c.phone = s.phone AND c.actual_call
  WHERE s.slot = 'morning' OR c.curr_call = 'afternoon'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid, slot ORDER BY sent_at DESC, batch_id DESC) AS rn FROM covered
  ) WHERE rn = 1
),
ent AS (
  SELECT batch_id, e.phoneNumber AS phone, e.status AS status, pos
  FROM (SELECT batch_id, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM dial_receipts)
),
last_ent AS (
  SELECT batch_id, phone, arg_max_null(status, pos) AS status, true AS has_entry
  FROM ent WHERE phone IS NOT NULL GROUP BY batch_id, phone
)
SELECT l.uuid, l.slot, l.date,
       CASE WHEN l.errorMessage IS NULL THEN false WHEN l.errorMessage <> 'None' THEN false
            WHEN e.has_entry THEN coalesce(e.status = 'Queued', false) END AS at_queued,
       CASE WHEN l.errorMessage IS NULL THEN 'BULK ERROR (from client) - ' || l.client_error
            WHEN l.errorMessage <> 'None' THEN 'BULK ERROR (from API) - ' || l.errorMessage
            ELSE e.status END AS at_queue_status
FROM latest l LEFT JOIN last_ent e ON e.batch_id = l.batch_id AND e.phone = l.phone
"""
