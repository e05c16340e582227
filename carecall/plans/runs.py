"""The jobs that change stored tables: the morning and afternoon runs, reconciliation and keyed edits.

Each job reads the ledger from ``ledger_path`` (Parquet partitioned by
``date``), computes the change with the operators, checks the ledger's rules
and the job's guards, and only then replaces or appends the affected date
partitions. A job that refuses raises before anything is written.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.config import DEFAULT_CONFIG, OutreachConfig, as_date
from carecall.functions.events import is_post
from carecall.functions.time import business_date
from carecall.operators import cohorts, dispatch, ledger, planning
from carecall.operators import callbacks as cb
from carecall.operators.refresh import apply_slot_values
from carecall.plans.key_index import dates_of
from carecall.plans.store import (
    append_partitioned,
    dates_in,
    empty_partitions,
    replace_dates,
    replace_partitions,
    stage,
    stage_counted,
    table_exists,
    write_manifest,
)
from carecall.schema import AUDIO_FIELDS, LEDGER_SCHEMA, OUTCOME_FIELDS, QUEUE_FIELDS, SLOTS
from carecall.session import run_folder
from carecall.sources.tables import TableStore


@dataclass
class RunReport:
    """What a job did, for its log."""

    job: str
    n_rows: int = 0
    ok: bool = True
    details: dict = field(default_factory=dict)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select(*LEDGER_SCHEMA.names)


def run_morning(
    spark: SparkSession,
    tables: str,
    ledger_path: str,
    manifest_path: str,
    as_of: dt.date | str | None = None,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> RunReport:
    """Plan the day, append it to the ledger and write the morning dial manifest.

    The manifest lists every actual call of the day in the ledger, so a second run, or one after a run that
    stopped before its manifest, leaves no call out. Nothing is appended when the plan is empty. The whole append is refused
    (with the offending rows) when a row has a null required column or a
    uuid repeats, within the plan or against the day's stored rows.
    """
    day = as_date(as_of)
    s = TableStore(spark, tables)
    candidates = cohorts.daily_candidates(s.read("patients"), s.read("enrolments"), s.read("assignments"), day, config)
    calls = read_ledger(spark, ledger_path) if table_exists(spark, ledger_path) else spark.createDataFrame([], LEDGER_SCHEMA)
    plan = planning.morning_plan(candidates, None, calls, day, config)
    staged, n = stage_counted(spark, ledger.conform_to_schema(plan), "morning_plan")
    today = stage(spark, calls.where(F.col("date") == F.lit(day)), "morning_ledger")
    whole_day = staged.unionByName(today)
    if n:
        ledger.require_valid(whole_day)
        append_partitioned(staged, ledger_path)
    write_manifest(dispatch.dial_manifest(whole_day, day, "morning"), manifest_path)
    if n == 0:
        return RunReport("morning", 0, True, {"reason": "no calls to plan"})
    n_actual = staged.where(F.col("actual_call")).count()
    return RunReport("morning", n, True, {"n_actual": n_actual})


def run_reconcile(
    spark: SparkSession,
    ledger_path: str,
    receipts: DataFrame,
    report_path: str | None = None,
) -> RunReport:
    """Write each covered row's queued flag and status into its slot, for the receipts' dates.

    Entries that match no covered row are reported (written to
    ``report_path``/unapplied_entries when given), never applied. Only the
    receipts' dates of the ledger are read.
    """
    calls = read_ledger(spark, ledger_path).where(F.col("date").isin(*dates_in(receipts)))
    queue = dispatch.reconcile_dispatch(calls, receipts)
    updated = apply_slot_values(calls, queue, QUEUE_FIELDS)
    n = queue.count()
    if report_path:
        dispatch.unapplied_receipt_entries(calls, receipts).write.mode("overwrite").parquet(f"{report_path}/unapplied_entries")
        dispatch.dispatch_summary(receipts).write.mode("overwrite").parquet(f"{report_path}/dispatch_summary")
    replace_partitions(spark, updated, ledger_path)
    return RunReport("reconcile", n)


def run_afternoon(
    spark: SparkSession,
    ledger_path: str,
    manifest_path: str,
    as_of: dt.date | str | None = None,
) -> RunReport:
    """Flip the day's retries to the afternoon slot and write the afternoon manifest.

    Does nothing when no row is selected. The flip is guarded: the number of
    rows it changes must equal the number selected, else nothing is written
    and the report says so.
    """
    day = as_date(as_of)
    calls = read_ledger(spark, ledger_path)
    selected = dispatch.afternoon_retry(calls, day)
    manifest, n_selected = stage_counted(spark, dispatch.dial_manifest(calls, day, "afternoon"), "afternoon_manifest")
    if n_selected == 0:
        return RunReport("afternoon", 0, True, {"reason": "no calls to retry"})
    result = flip_to_afternoon(calls.where(F.col("date") == F.lit(day)), selected.select("uuid"), n_selected)
    if not result.ok:
        return RunReport("afternoon", result.n_rows, False, {"reason": "changed rows differ from selected rows"})
    replace_partitions(spark, result.table, ledger_path)
    write_manifest(manifest, manifest_path)
    return RunReport("afternoon", n_selected)


def flip_to_afternoon(day_rows: DataFrame, uuids: DataFrame, expected: int) -> ledger.KeyedChange:
    """Set curr_call to 'afternoon' on the listed rows, only if exactly ``expected`` rows change."""
    marked = day_rows.join(uuids.distinct().withColumn("__flip", F.lit(True)), "uuid", "left")
    n_changed = marked.where(F.col("__flip")).count()
    out = marked.withColumn(
        "curr_call", F.when(F.col("__flip"), F.lit("afternoon")).otherwise(F.col("curr_call"))
    ).drop("__flip")
    return ledger.KeyedChange(ledger.conform_to_schema(out), n_changed, ok=n_changed == expected)


def _ledger_of_events(spark: SparkSession, ledger_path: str, callbacks: DataFrame, config: OutreachConfig) -> DataFrame:
    """The ledger rows of the business dates on which posted callbacks arrived."""
    arrived = callbacks.where(is_post()).select(business_date("received_at", config.business_offset_seconds).alias("date"))
    return read_ledger(spark, ledger_path).where(F.col("date").isin(*dates_in(arrived)))


def run_record_outcomes(
    spark: SparkSession, ledger_path: str, callbacks: DataFrame, report_path: str,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> RunReport:
    """Write the latest end event per (uuid, slot) into the ledger for the callbacks' business dates.

    A slot whose stored outcome ended later keeps it, so parts of the log may
    be applied in any order. End events that change no row are written to
    ``report_path``/unapplied_events with the reason: no_row or bad_duration.
    """
    calls = _ledger_of_events(spark, ledger_path, callbacks, config)
    stored = calls.select("uuid", F.explode(F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col(f"{s}_endtime").alias("stored_end")) for s in SLOTS
    ])).alias("s")).select("uuid", "s.*").where("stored_end is not null")
    found = cb.record_outcome(calls, callbacks, config).join(stored, ["uuid", "slot"], "left")
    outcome = stage(spark, found.where("stored_end is null or endtime >= stored_end").drop("stored_end"), "record_outcome")
    unapplied = cb.unapplied_outcomes(calls, callbacks, config)
    unapplied.write.mode("overwrite").parquet(f"{report_path}/unapplied_events")
    days = dates_in(outcome.select(business_date("endtime", config.business_offset_seconds).alias("date")))
    if days:
        updated = apply_slot_values(calls.where(F.col("date").isin(*days)), outcome, OUTCOME_FIELDS)
        replace_partitions(spark, updated, ledger_path)
    return RunReport("record_outcome", outcome.count())


def run_recover_outcomes(
    spark: SparkSession, ledger_path: str, callbacks: DataFrame, config: OutreachConfig = DEFAULT_CONFIG
) -> RunReport:
    """Write results that missed the ledger into the slot their session's connect event points to.

    Only slots that hold no result yet are written.
    """
    calls = _ledger_of_events(spark, ledger_path, callbacks, config)
    filled = calls.select("uuid", F.explode(F.array(*[
        F.when(F.col(f"{s}_endtime").isNotNull(), F.lit(s)) for s in SLOTS
    ])).alias("slot")).where("slot is not null")
    found = cb.recovered_outcomes(calls, callbacks, config).join(filled, ["uuid", "slot"], "left_anti")
    outcome, n = stage_counted(spark, found, "recovered_outcomes")
    days = dates_in(calls.join(outcome, "uuid", "left_semi"))
    if days:
        replace_partitions(spark, apply_slot_values(_rows_of(spark, ledger_path, days), outcome, OUTCOME_FIELDS), ledger_path)
    return RunReport("recover_outcomes", n)


def run_quarter_plan(
    spark: SparkSession, tables: str, plan_path: str, quarantine_path: str, first: dt.date | str, last: dt.date | str,
    config: OutreachConfig = DEFAULT_CONFIG,
) -> RunReport:
    """Plan many run dates at once: complete rows go under their date, incomplete ones to a table of their own.

    A quarantined row names its null columns in ``missing``. Both tables replace the dates that they have rows for.
    """
    s = TableStore(spark, tables)
    candidates = cohorts.candidates_by_date(s.read("patients"), s.read("enrolments"), s.read("assignments"), first, last, config)
    plan, n = stage_counted(spark, planning.plan_dates(candidates, config), "quarter_plan")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("site", "language", "phone_type")]), lambda c: c.isNotNull())
    aside, n_aside = stage_counted(spark, plan.where("quarantined").withColumn("missing", missing), "quarantine")
    for rows, path in ((plan.where("not quarantined"), plan_path), (aside, quarantine_path)):
        replace_partitions(spark, rows.drop("quarantined"), path, validate_key=None, stage_first=False)
    return RunReport("quarter_plan", n - n_aside, True, {"n_quarantined": n_aside})


def append_existing(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append a batch to an existing table (no key check) and return one row with n_appended.

    Fails when the target does not exist; an empty batch writes nothing.
    """
    if not table_exists(spark, path):
        raise FileNotFoundError(f"target table {path} does not exist")
    staged, n = stage_counted(spark, ledger.conform_to_schema(batch), "append_existing")
    if n:
        append_partitioned(staged, path)
    return spark.createDataFrame([(n,)], "n_appended bigint")


def _rows_of(spark: SparkSession, ledger_path: str, days: list) -> DataFrame:
    return read_ledger(spark, ledger_path).where(F.col("date").isin(*days))


def store_insert_if_absent(spark: SparkSession, ledger_path: str, batch: DataFrame) -> RunReport:
    """Insert batch rows whose uuid is new, writing only the dates that gain rows."""
    batch = stage(spark, batch, "insert_batch")
    stored = _rows_of(spark, ledger_path, dates_of(spark, ledger_path, batch)).select("uuid")
    new, n = stage_counted(spark, ledger.conform_to_schema(batch.join(stored, "uuid", "left_anti")), "insert")
    if n:
        ledger.require_valid(new)
        append_partitioned(new, ledger_path)
    return RunReport("insert_if_absent", n)


def store_update_by_key(spark: SparkSession, ledger_path: str, updates: DataFrame) -> RunReport:
    """Overwrite columns by uuid and rewrite only the dates that hold the rows before or after; ok says all matched.

    An update of ``date`` moves the row. One that takes a required value away is refused.
    """
    updates = stage(spark, updates, "update_batch")
    days = dates_of(spark, ledger_path, updates)
    change = ledger.update_by_key(_rows_of(spark, ledger_path, days), updates)
    if change.n_rows:
        gaining = [d for d in dates_in(updates) if d not in set(days)] if "date" in updates.columns else []
        replace_dates(spark, change.table.unionByName(_rows_of(spark, ledger_path, gaining)), ledger_path, days + gaining)
    return RunReport("update_by_key", change.n_rows, change.ok)


def store_delete_by_key(spark: SparkSession, ledger_path: str, uuids: DataFrame) -> tuple[RunReport, DataFrame]:
    """Delete listed uuids, rewriting only the dates that lost rows; returns the deletion audit too."""
    # Inputs may be read from the ledger itself; staging them first keeps them valid after the rewrite.
    uuids = stage(spark, uuids.select("uuid"), "delete_list")
    rows = _rows_of(spark, ledger_path, dates_of(spark, ledger_path, uuids))
    audit, n = stage_counted(spark, ledger.deletion_audit(rows, uuids), "deletion_audit")
    days = dates_in(rows.join(uuids, "uuid", "left_semi"))
    if days:
        replace_dates(spark, ledger.delete_by_key(_rows_of(spark, ledger_path, days), uuids), ledger_path, days)
    return RunReport("delete_by_key", n), audit


def store_merge_changes(spark: SparkSession, ledger_path: str, changes: DataFrame) -> RunReport:
    """Bring one batch of new, changed, moved and deleted rows into the ledger (see ``ledger.latest_changes``).

    Only the dates that lose, gain or change rows are rewritten, so merging a batch again writes nothing. The report
    counts the rows inserted, replaced and deleted.
    """
    latest = stage(spark, ledger.latest_changes(stage(spark, changes, "changes")), "latest_changes")
    rows = _rows_of(spark, ledger_path, dates_of(spark, ledger_path, latest))
    stored = rows.select("uuid", F.struct(*rows.columns).alias("stored"))
    due = latest.join(stored, "uuid", "left").where(~F.col("put").eqNullSafe(F.col("stored")))
    due = stage(spark, due.select("uuid", "put", F.col("stored.date").alias("date")), "due_changes")
    is_put, is_stored = F.col("put").isNotNull(), F.col("date").isNotNull()
    counts = due.agg(
        F.count_if(~is_stored).alias("inserted"), F.count_if(is_put & is_stored).alias("replaced"), F.count_if(~is_put).alias("deleted")
    ).first().asDict()
    days = sorted({*dates_in(due), *dates_in(due.select("put.date"))})
    if days:
        replace_dates(spark, ledger.merge_changes(_rows_of(spark, ledger_path, days), due), ledger_path, days)
    return RunReport("merge_changes", sum(counts.values()), True, counts)


def _date_folders(df: DataFrame) -> set[str]:
    return {m for file in df.inputFiles() for m in re.findall(r"/date=([^/]+)/", file)}


def store_drop_column(spark: SparkSession, path: str, name: str = "note") -> RunReport:
    """Rewrite a stored table without a column (staged first, since it reads what it replaces).

    Dates that have lost all their rows are rewritten as well: their empty
    files would still declare the column.
    """
    df = spark.read.parquet(path)
    if name not in df.columns:
        return RunReport("drop_column", 0, True, {"reason": "no such column"})
    staged = stage(spark, ledger.drop_column(df, name), "drop_column", partition_by=("date",))
    emptied = _date_folders(df) - _date_folders(staged)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    empty_partitions(spark, staged, path, "date", sorted(emptied))
    return RunReport("drop_column", 1)


def run_callback_ingest(spark: SparkSession, callbacks: DataFrame, store_path: str,
                        config: OutreachConfig = DEFAULT_CONFIG) -> RunReport:
    """Load the log into the clean event table, partitioned by business date.

    Only event ids not yet stored in the touched dates are appended, so a
    rerun, or a restart after a stop, neither repeats nor loses an event.
    """
    from carecall.streaming.sinks import append_absent

    clean = cb.callback_ingest(callbacks, config)
    touched = append_absent(spark, clean, store_path, ["event_id"], "business_date")
    return RunReport("callback_ingest", len(touched), True, {"dates": len(touched)})


def run_ledger_refresh(spark: SparkSession, tables: str, ledger_path: str, report_path: str | None = None,
                       config: OutreachConfig = DEFAULT_CONFIG) -> RunReport:
    """Rebuild every slot column of the stored ledger from receipts and callbacks.

    The result is validated against the key and NOT NULL rules before any
    date partition is replaced; rerunning on the same input gives the same
    ledger. End events that change no row are written to ``report_path``/unapplied_events (by default under the run's own
    folder, which the report names).
    """
    from carecall.operators.refresh import ledger_refresh
    from carecall.sources.audio import audio_catalog

    s = TableStore(spark, tables)
    calls = read_ledger(spark, ledger_path)
    callbacks, report_path = s.read("callbacks"), report_path or run_folder(spark, "ledger_refresh")
    cb.unapplied_outcomes(calls, callbacks, config).write.mode("overwrite").parquet(f"{report_path}/unapplied_events")
    out = ledger_refresh(calls, s.read("dial_receipts"), callbacks, audio_catalog(s.read("audio_listing"), config), config)
    replace_partitions(spark, out, ledger_path)
    return RunReport("ledger_refresh", 0, True, {"report": report_path})


def run_record_audio(spark: SparkSession, ledger_path: str, callbacks: DataFrame, catalog: DataFrame,
                     config: OutreachConfig = DEFAULT_CONFIG) -> RunReport:
    """Write the chosen message name and whether it existed into each row's slot.

    The ledger keeps no time for a message, so ``callbacks`` must hold all
    events of every business date it touches.
    """
    calls = _ledger_of_events(spark, ledger_path, callbacks, config)
    audio = stage(spark, cb.record_audio(callbacks, calls, catalog, config), "record_audio")
    replace_partitions(spark, apply_slot_values(calls, audio, AUDIO_FIELDS), ledger_path)
    return RunReport("record_audio", audio.count())


def run_propensity_model(spark: SparkSession, tables: str, model_path: str, scores_path: str,
                         cutoff: str = "2024-03-01") -> RunReport:
    """Fit and save the completion model, store the out-of-time scores and report their ROC AUC."""
    from carecall.operators.model import answer_propensity_model

    res = answer_propensity_model(TableStore(spark, tables).read("calls"), cutoff, model_path=model_path)
    res.scores.write.mode("overwrite").parquet(scores_path)
    return RunReport("answer_propensity_model", spark.read.parquet(scores_path).count(), True, {"auc": res.auc})
