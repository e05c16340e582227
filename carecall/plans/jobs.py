"""Batch jobs over a folder of tables: each reads what it needs and returns a DataFrame.

These are the entry points a scheduler calls. Each takes the session and
the folder holding the programme's tables (plus the run parameters) and
returns the lazy result; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig, as_date
from carecall.operators import callbacks as cb
from carecall.operators import (
    cohorts, dispatch, households, journey, ledger, lookups, model, outages, patients, planning, refresh, release,
    reports, risk, sessions, trial,
)
from carecall.session import run_folder
from carecall.sources import audio, receipts
from carecall.sources.callbacks import callback_source as _callback_source
from carecall.sources.sql import sql_source as _sql_source
from carecall.sources.tables import TableStore


def _store(spark: SparkSession, tables: str) -> TableStore:
    return TableStore(spark, tables)


def catalog_of(store: TableStore, config: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    return audio.audio_catalog(store.read("audio_listing"), config)


# Cohorts and planning -------------------------------------------------------

def reminder_cohort(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    s = _store(spark, tables)
    return cohorts.reminder_cohort(s.read("patients"), s.read("enrolments"), s.read("assignments"), as_of)


def absentee_cohort(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    s = _store(spark, tables)
    return cohorts.absentee_cohort(s.read("patients"), s.read("enrolments"), s.read("assignments"), as_of)


def morning_plan(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    s = _store(spark, tables)
    candidates = cohorts.daily_candidates(s.read("patients"), s.read("enrolments"), s.read("assignments"), as_of)
    return planning.morning_plan(candidates, None, s.read("calls"), as_of)


def cohort_sizes_by_date(
    spark: SparkSession, tables: str, first: dt.date | str = "2024-01-01", last: dt.date | str = "2024-03-31"
) -> DataFrame:
    s = _store(spark, tables)
    return cohorts.cohort_sizes_by_date(s.read("patients"), s.read("enrolments"), s.read("assignments"), first, last)


def quarter_plan(
    spark: SparkSession, tables: str, first: dt.date | str = "2024-01-01", last: dt.date | str = "2024-03-31"
) -> DataFrame:
    s = _store(spark, tables)
    return planning.plan_dates(
        cohorts.candidates_by_date(s.read("patients"), s.read("enrolments"), s.read("assignments"), first, last)
    )


def ledger_day_scan(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    return planning.ledger_day_scan(_store(spark, tables).read("calls"), as_of)


def preview_rows(spark: SparkSession, tables: str, as_of: dt.date | str | None = None, n: int = 5) -> DataFrame:
    return planning.preview_rows(_store(spark, tables).read("calls"), as_of, n)


# Dialling -------------------------------------------------------------------

def dial_manifest(
    spark: SparkSession, tables: str, as_of: dt.date | str | None = None, slot: str = "morning"
) -> DataFrame:
    return dispatch.dial_manifest(_store(spark, tables).read("calls"), as_of, slot)


def afternoon_retry(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    return dispatch.afternoon_retry(_store(spark, tables).read("calls"), as_of)


def retry_backlog(spark: SparkSession, tables: str) -> DataFrame:
    return dispatch.retry_backlog(_store(spark, tables).read("calls"))


def receipt_source(spark: SparkSession, tables: str) -> DataFrame:
    return receipts.receipt_entries(_store(spark, tables).read("dial_receipts"))


def dispatch_summary(spark: SparkSession, tables: str) -> DataFrame:
    return dispatch.dispatch_summary(_store(spark, tables).read("dial_receipts"))


def reconcile_dispatch(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return dispatch.reconcile_dispatch(s.read("calls"), s.read("dial_receipts"))


def orphan_receipt_entries(spark: SparkSession, tables: str) -> DataFrame:
    return dispatch.orphan_receipt_entries(_store(spark, tables).read("dial_receipts"))


# Callbacks ------------------------------------------------------------------

def callback_source(spark: SparkSession, tables: str) -> DataFrame:
    return _callback_source(_store(spark, tables))


def callback_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return cb.callback_ingest(_callback_source(_store(spark, tables)))


def audio_catalog_source(spark: SparkSession, tables: str) -> DataFrame:
    return catalog_of(_store(spark, tables))


def connect_decisions(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.connect_decisions(s.read("callbacks"), s.read("calls"), catalog_of(s))


def record_outcome(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.record_outcome(s.read("calls"), s.read("callbacks"))


def record_audio(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.record_audio(s.read("callbacks"), s.read("calls"), catalog_of(s))


def unmatched_callbacks(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.unmatched_callbacks(s.read("calls"), s.read("callbacks"))


def unapplied_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.unapplied_outcomes(s.read("calls"), s.read("callbacks"))


def recovered_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.recovered_outcomes(s.read("calls"), s.read("callbacks"))


def returned_calls(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.returned_calls(s.read("calls"), s.read("callbacks"))


def session_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return cb.session_pairs(_store(spark, tables).read("callbacks"))


def audio_coverage(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.audio_coverage(s.read("calls"), catalog_of(s))


def outcome_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    calls = s.read("calls")
    return cb.outcome_counts_by_day(cb.record_outcome(calls, s.read("callbacks")), calls)


def outcome_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    calls = s.read("calls")
    return cb.outcome_mismatches(calls, cb.record_outcome(calls, s.read("callbacks")))


def call_journey(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return journey.call_journey(s.read("calls"), s.read("dial_receipts"), s.read("callbacks"), catalog_of(s))


# Keyed maintenance -----------------------------------------------------------

def constraint_audit(spark: SparkSession, tables: str) -> DataFrame:
    return ledger.constraint_audit(_store(spark, tables).read("calls"))


def conform_to_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return ledger.conform_to_dictionary(s.read("calls"), s.read("column_dictionary"))


def latest_call_by_patient(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's latest dialled call as a table of its own: one row per pid, no uuid twice."""
    s = _store(spark, tables)
    return ledger.conform_to_dictionary(patients.latest_calls(s.read("calls")), s.read("column_dictionary"), key="pid", unique=("uuid",))


def drop_column(spark: SparkSession, tables: str, name: str = "note") -> DataFrame:
    return ledger.drop_column(_store(spark, tables).read("calls"), name)


def append_rows(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ledger with the morning plan appended by column name (what the morning run stores)."""
    s = _store(spark, tables)
    return ledger.append_rows(s.read("calls"), morning_plan(spark, tables, as_of))


# Ledger folds ----------------------------------------------------------------

def ledger_refresh(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return refresh.ledger_refresh(s.read("calls"), s.read("dial_receipts"), s.read("callbacks"), catalog_of(s))


def replay_day(spark: SparkSession, tables: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The final ledger rows of a day replayed from a fresh morning plan.

    The plan is made against the ledger without that day's rows, as the
    morning run saw it.
    """
    s = _store(spark, tables)
    candidates = cohorts.daily_candidates(s.read("patients"), s.read("enrolments"), s.read("assignments"), as_of)
    before = s.read("calls").where(F.col("date") != F.lit(as_date(as_of)))
    plan = planning.morning_plan(candidates, None, before, as_of)
    return refresh.replay_day(plan, s.read("dial_receipts"), s.read("callbacks"), catalog_of(s), as_of)


# Reports ---------------------------------------------------------------------

def phone_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return reports.phone_collisions(_store(spark, tables).read("calls"))


def shared_phone_patients(spark: SparkSession, tables: str) -> DataFrame:
    return reports.shared_phone_patients(_store(spark, tables).read("patients"))


def weekly_reach_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekly_reach_report(_store(spark, tables).read("calls"))


def retry_effectiveness(spark: SparkSession, tables: str) -> DataFrame:
    return reports.retry_effectiveness(_store(spark, tables).read("calls"))


def hot_callers_topk(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return reports.hot_callers_topk(_store(spark, tables).read("callbacks"), k)


def enrolment_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return reports.enrolment_anomalies(s.read("patients"), s.read("enrolments"))


def assignment_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return reports.assignment_conflicts(s.read("patients"), s.read("assignments"))


def consent_coverage(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return reports.consent_coverage(s.read("patients"), s.read("assignments"))


def missed_call_streaks(spark: SparkSession, tables: str) -> DataFrame:
    return reports.missed_call_streaks(_store(spark, tables).read("calls"))


def queue_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.queue_status_counts(_store(spark, tables).read("calls"))


def duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.duration_quantiles(_store(spark, tables).read("calls"))


def distinct_callers_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reports.distinct_callers_approx(_store(spark, tables).read("callbacks"))


def phone_corrections(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return patients.phone_corrections(s.read("patients"), s.read("calls"))


def call_exclusions(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return patients.call_exclusions(s.read("patients"), s.read("assignments"))


# The trial --------------------------------------------------------------------

def trial_exposure(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return trial.trial_exposure(s.read("patients"), s.read("assignments"), s.read("calls"))


def trial_dropout_effect(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return trial.trial_dropout_effect(s.read("patients"), s.read("assignments"), household_clusters(spark, tables))


def trial_release(spark: SparkSession, tables: str, secret: bytes | None = None) -> DataFrame:
    return release.trial_release(trial_exposure(spark, tables), household_clusters(spark, tables), secret)


def reminder_attendance(spark: SparkSession, tables: str) -> DataFrame:
    return trial.reminder_attendance(_store(spark, tables).read("calls"))


def consent_breaches(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return trial.consent_breaches(s.read("calls"), s.read("patients"), s.read("assignments"))


# Lookups, sessions and households ---------------------------------------------

def assign_program_week(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.assign_program_week(_store(spark, tables).read("callbacks"))


def strict_predecessor(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.strict_predecessor(_store(spark, tables).read("callbacks"))


def char_positions(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.char_positions(_store(spark, tables).read("patients"))


def caller_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.caller_sessions(_store(spark, tables).read("callbacks"))


def household_clusters(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return households.household_clusters(s.read("patients"), s.read("calls"))


def answer_propensity_model(spark: SparkSession, tables: str, cutoff: str = "2024-03-01") -> DataFrame:
    """Out-of-time completion scores; the fitted model is saved under the run folder."""
    result = model.answer_propensity_model(
        _store(spark, tables).read("calls"), cutoff, model_path=run_folder(spark, "answer_propensity_model"),
        evaluate=False,
    )
    return result.scores


def dropout_risk(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return risk.dropout_risk(s.read("patients"), s.read("enrolments"), s.read("assignments"), s.read("calls"))


def sql_source(spark: SparkSession, tables: str, query_file: str | None = "reminder_cohort.sql",
               query_text: str | None = None, as_of: str = "2024-03-18") -> DataFrame:
    """Run SQL over the registered tables; by default the reminder cohort as a SQL file."""
    _store(spark, tables).register_views(["patients", "enrolments", "assignments", "calls"])
    args = {"as_of": dt.date.fromisoformat(as_of)} if query_file or (query_text and ":as_of" in query_text) else None
    return _sql_source(spark, query_file=query_file, query_text=query_text, args=args)


def decision_summary_by_day(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return reports.decision_summary_by_day(cb.connect_decisions(s.read("callbacks"), s.read("calls"), catalog_of(s)))


def unreached_patients(spark: SparkSession, tables: str) -> DataFrame:
    return reports.unreached_patients(_store(spark, tables).read("calls"))


def message_play_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.message_play_report(_store(spark, tables).read("calls"))


def dial_outages(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return outages.dial_outages(s.read("dial_receipts"), s.read("callbacks"))


def outcome_history(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return cb.outcome_history(s.read("calls"), s.read("callbacks"))


def dispatch_latency(spark: SparkSession, tables: str) -> DataFrame:
    s = _store(spark, tables)
    return reports.dispatch_latency(s.read("dial_receipts"), s.read("callbacks"))
