"""Jobs that change stored tables: appends, guarded flips, reconciliation, keyed edits and rewrites."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from carecall.operators import dispatch
from carecall.plans import runs
from carecall.schema import CALLBACK_SCHEMA, LEDGER_SCHEMA
from carecall.sources.tables import TableStore
from tests.compare import assert_same, rows_of_spark

AS_OF = dt.date(2024, 3, 18)


@pytest.fixture()
def ledger_copy(spark, folders, scratch):
    """A writable copy of the small ledger, partitioned by date, in a fresh folder."""
    path = os.path.join(scratch, f"ledger-{uuid.uuid4().hex}")
    TableStore(spark, folders["sf0.001"]).read("calls").write.partitionBy("date").parquet(path)
    return path


def _without_day(spark, ledger_path, d):
    calls = runs.read_ledger(spark, ledger_path)
    n_other = calls.where(F.col("date") != F.lit(d)).count()
    runs.store_delete_by_key(spark, ledger_path, calls.where(F.col("date") == F.lit(d)).select("uuid"))
    return n_other


def test_afternoon_run_flips_and_lists(spark, scratch, ledger_copy):
    calls = runs.read_ledger(spark, ledger_copy)
    want = sorted(r["uuid"] for r in dispatch.afternoon_retry(calls, AS_OF).collect())
    already = sorted(r["uuid"] for r in calls.where((F.col("date") == F.lit(AS_OF)) & (F.col("curr_call") == "afternoon")).collect())
    manifest = os.path.join(scratch, f"manifest-{uuid.uuid4().hex}")
    rep = runs.run_afternoon(spark, ledger_copy, manifest, AS_OF)
    assert rep.ok and rep.n_rows == len(want)
    after = runs.read_ledger(spark, ledger_copy).where(F.col("date") == F.lit(AS_OF))
    flipped = sorted(r["uuid"] for r in after.where(F.col("curr_call") == "afternoon").collect())
    assert flipped == sorted(set(want) | set(already))
    assert sorted(r["uuid"] for r in spark.read.parquet(manifest).collect()) == want


def test_reconcile_run_matches_operator(spark, folders, ledger_copy):
    receipts = TableStore(spark, folders["sf0.001"]).read("dial_receipts")
    calls = runs.read_ledger(spark, ledger_copy)
    expected = dispatch.reconcile_dispatch(calls, receipts).collect()
    n_calls = calls.count()
    runs.run_reconcile(spark, ledger_copy, receipts)
    after = runs.read_ledger(spark, ledger_copy)
    by_uuid = {r["uuid"]: r for r in after.collect()}
    for r in expected:
        row = by_uuid[r["uuid"]]
        assert (row[f"{r['slot']}_at_queued"], row[f"{r['slot']}_at_queue_status"]) == (r["at_queued"], r["at_queue_status"])
    assert after.count() == n_calls


def test_delete_empties_a_date(spark, ledger_copy):
    calls = runs.read_ledger(spark, ledger_copy)
    day = dt.date(2024, 2, 5)
    keys = calls.where(F.col("date") == F.lit(day)).select("uuid")
    n_day = keys.count()
    n_calls = calls.count()
    rep, audit = runs.store_delete_by_key(spark, ledger_copy, keys)
    assert rep.n_rows == n_day == audit.count()
    after = runs.read_ledger(spark, ledger_copy)
    assert after.where(F.col("date") == F.lit(day)).count() == 0
    assert after.count() == n_calls - n_day


def test_append_existing_requires_target(spark, scratch, ledger_copy):
    calls = runs.read_ledger(spark, ledger_copy)
    batch = calls.where(F.col("date") == F.lit(dt.date(2024, 3, 29))).withColumn("uuid", F.concat("uuid", F.lit("-x")))
    batch = batch.checkpoint(eager=True)
    n_calls = calls.count()
    out = runs.append_existing(spark, batch, ledger_copy).collect()[0]["n_appended"]
    assert out == batch.count() and runs.read_ledger(spark, ledger_copy).count() == n_calls + out
    assert runs.append_existing(spark, batch.limit(0), ledger_copy).collect()[0]["n_appended"] == 0
    with pytest.raises(FileNotFoundError):
        runs.append_existing(spark, batch, os.path.join(scratch, "no-such-table"))


def test_results_survive_repartitioning(spark, folders):
    from carecall.operators import callbacks as cb

    s = TableStore(spark, folders["odd"])
    calls, events = s.read("calls"), s.read("callbacks")
    base = rows_of_spark(cb.record_outcome(calls, events))
    shuffled = rows_of_spark(cb.record_outcome(calls.repartition(7), events.repartition(13, "sessionId")))
    assert_same(shuffled, base, "record_outcome after repartition")


def test_callback_ingest_is_idempotent(spark, folders, scratch):
    from carecall.operators import callbacks as cb

    cbs = TableStore(spark, folders["odd"]).read("callbacks")
    path = os.path.join(scratch, f"events-{uuid.uuid4().hex}")
    half = cbs.where(F.col("event_id") % 2 == 0)
    runs.run_callback_ingest(spark, half, path)
    runs.run_callback_ingest(spark, cbs, path)
    runs.run_callback_ingest(spark, cbs, path)
    stored = spark.read.parquet(path)
    assert "business_date" in stored.columns
    want = rows_of_spark(cb.callback_ingest(cbs))
    cols = ["event_id", "received_at", "business_date", "kind", "direction", "callerNumber", "callSessionState",
            "duration", "duration_ok", "sessionId"]
    assert_same(rows_of_spark(stored.select(*cols)), want, "ingest")


def test_propensity_run_reports_auc(spark, folders, scratch):
    rep = runs.run_propensity_model(spark, folders["sf0.01"], os.path.join(scratch, f"m-{uuid.uuid4().hex}"),
                                    os.path.join(scratch, f"s-{uuid.uuid4().hex}"))
    assert rep.n_rows > 0 and rep.details["auc"] >= 0.55


def test_dropped_column_is_gone_after_the_first_date_was_emptied(spark, ledger_copy):
    calls = runs.read_ledger(spark, ledger_copy)
    first = calls.agg(F.min("date")).first()[0]
    runs.store_delete_by_key(spark, ledger_copy, calls.where(F.col("date") == F.lit(first)).select("uuid"))
    n = runs.read_ledger(spark, ledger_copy).count()
    runs.store_drop_column(spark, ledger_copy, "note")
    left = spark.read.option("mergeSchema", "true").parquet(ledger_copy)
    assert "note" not in left.columns and left.count() == n


def _one_call(spark, path):
    """A made-up ledger with one call."""
    row = dict.fromkeys(LEDGER_SCHEMA.names) | {
        "uuid": "u1", "pid": "p1", "date": dt.date(2024, 3, 18), "call_type": "wk1", "site": "s", "language": "l",
        "actual_call": True, "morning_answer": False, "phone": "+2341", "curr_call": "morning", "phone_type": "own",
    }
    spark.createDataFrame([tuple(row.values())], LEDGER_SCHEMA).write.partitionBy("date").parquet(path)


def _ended(event_id, hour, state, number="+2341", seconds="5"):
    return (event_id, dt.datetime(2024, 3, 18, hour), "POST", "0", "outbound", number, state, seconds, f"s{event_id}")


def test_an_older_part_of_the_log_changes_nothing_newer(spark, scratch):
    path, report = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex}") for name in ("one", "report"))
    _one_call(spark, path)
    late = spark.createDataFrame([_ended(2, 10, "Completed")], CALLBACK_SCHEMA)
    early = spark.createDataFrame(
        [_ended(1, 9, "NotAnswered"), _ended(3, 9, "Completed", number="+2349"), _ended(4, 9, "Completed", seconds="soon")],
        CALLBACK_SCHEMA,
    )
    runs.run_record_outcomes(spark, path, late, report)
    runs.run_record_outcomes(spark, path, early, report)
    row = runs.read_ledger(spark, path).first()
    assert (row["morning_endstatus"], row["morning_endtime"]) == ("Completed", dt.datetime(2024, 3, 18, 10))
    unapplied = spark.read.parquet(f"{report}/unapplied_events").collect()
    assert {(r["event_id"], r["reason"]) for r in unapplied} == {(3, "no_row"), (4, "bad_duration")}
