"""Hand-worked cases for the outreach rules, on small rows built here (phones and ids are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecall.operators import callbacks as cb
from carecall.operators import cohorts, dispatch, lookups, planning
from carecall.schema import ASSIGNMENT_SCHEMA, CALLBACK_SCHEMA, ENROLMENT_SCHEMA, LEDGER_SCHEMA, PATIENT_SCHEMA, RECEIPT_SCHEMA
from carecall.sources.receipts import receipt_entries

AS_OF = dt.date(2024, 1, 15)  # a Monday in programme week 34


def patient(pid, nvdate, phone="0801", status="active", detail="otp", move=None, consent=True, lang="hausa",
            site="kuri-otp", owner="own"):
    return (pid, phone, lang, site, owner, consent, status, detail, move, nvdate)


def day(n):
    return AS_OF + dt.timedelta(days=n)


def test_cohort_buckets(spark):
    pats = [
        patient("P1", day(1)), patient("P2", day(-6)), patient("P3", day(-13)), patient("P4", day(-20)),
        patient("P5", day(1)), patient("P6", day(1)), patient("P7", day(1)),
        patient("P8", day(-1)), patient("P9", day(-22)),
        patient("P10", day(0)), patient("P11", day(8)), patient("P12", day(-7)), patient("P13", None),
        patient("P14", day(1), status="Active"), patient("P15", day(1), detail="moving", move="to_otp"),
        patient("P16", day(1), detail="moving", move=None), patient("P17", day(1), consent=None),
        patient("P18", day(1), phone=None), patient("P19", day(1), phone=""),
    ]
    enr = [("P1", 33), ("P2", 32), ("P3", 31), ("P4", 35), ("P5", None), ("P7", 30), ("P8", 10),
           ("P15", 33), ("P19", 33)]
    asg = [(p[0], True) for p in pats] + [("P1", False)]
    p = spark.createDataFrame(pats, PATIENT_SCHEMA)
    e = spark.createDataFrame(enr, ENROLMENT_SCHEMA)
    a = spark.createDataFrame(asg, ASSIGNMENT_SCHEMA)
    rem = {r["pid"]: r["call_type"] for r in cohorts.reminder_cohort(p, e, a, AS_OF).collect()}
    assert rem == {"P1": "wk1", "P2": "wk2", "P3": "wk3", "P4": "wk4", "P5": "wk4", "P6": "wk4", "P7": "wk4",
                   "P15": "wk1", "P19": "wk1"}
    absn = {r["pid"]: r["call_type"] for r in cohorts.absentee_cohort(p, e, a, AS_OF).collect()}
    assert absn == {"P8": "drop", "P9": "drop"}


def test_two_enrolments_fan_out(spark):
    p = spark.createDataFrame([patient("P1", day(-1))], PATIENT_SCHEMA)
    e = spark.createDataFrame([("P1", 30), ("P1", 31)], ENROLMENT_SCHEMA)
    a = spark.createDataFrame([("P1", True), ("P1", True)], ASSIGNMENT_SCHEMA)
    absn = cohorts.absentee_cohort(p, e, a, AS_OF)
    assert absn.count() == 2
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    plan = planning.morning_plan(cohorts.reminder_cohort(p, e, a, AS_OF), absn, empty, AS_OF).collect()
    assert len(plan) == 2
    assert sorted(r["actual_call"] for r in plan) == [False, True]
    assert len({r["uuid"] for r in plan}) == 2


def test_plan_one_actual_call_per_raw_phone(spark):
    cands = spark.createDataFrame(
        [("A", "0801", "hausa", "kuri", "wk1", "own"), ("B", "0801", "hausa", "kuri", "drop", "own"),
         ("C", "0802", "hausa", "kuri", "wk2", "own"), ("D", "0802", "hausa", "kuri", "wk2", "own"),
         ("E", "0803", "hausa", "kuri", "wk1", "own"), ("F", "803", "hausa", "kuri", "wk3", "own"),
         ("G", "0804", "hausa", "kuri", "wk4", "own"), ("H", "0804", "hausa", "kuri", "drop", "own"),
         ("I", "+234805", "hausa", "kuri", "wk1", "own")],
        "pid string, phone string, langpref string, site string, call_type string, phoneowner string",
    )
    ledger_rows = spark.createDataFrame(
        [("u-g", "G", AS_OF, "wk4", "kuri", "hausa", True, False, None, None, None, None, None, "+234804", None,
          "morning", None, None, None, None, "own", None, None, None, None, None, None)],
        LEDGER_SCHEMA,
    )
    plan = {r["pid"]: r for r in planning.morning_plan(cands, cands.limit(0), ledger_rows, AS_OF).collect()}
    assert "G" not in plan
    want = {"A": ("+234801", False), "B": ("+234801", True), "C": ("+234802", True), "D": ("+234802", False),
            "E": ("+234803", True), "F": ("+234803", True), "H": ("+234804", True), "I": ("+234+234805", True)}
    assert {k: (v["phone"], v["actual_call"]) for k, v in plan.items()} == want
    r = plan["A"]
    assert (r["date"], r["morning_answer"], r["curr_call"]) == (AS_OF, False, "morning")
    assert all(len(v["uuid"]) == 36 and v["uuid"] == v["uuid"].lower() for v in plan.values())


def _receipt(batch_id, err, client, entries, numbers, slot="morning", sent="2024-01-15 08:00:00"):
    return (batch_id, AS_OF, slot, dt.datetime.fromisoformat(sent), numbers, err, client, entries)


def _ledger_row(uuid, phone, actual=True, curr="morning", mstatus=None, aqueued=None, d=AS_OF):
    return (uuid, "P" + uuid, d, "wk1", "kuri", "hausa", actual, False, mstatus, None, None, None, None, phone,
            None, curr, None, None, None, None, "own", None, None, None, None, None, aqueued)


def test_receipt_cases(spark):
    calls = spark.createDataFrame(
        [_ledger_row("a", "+1"), _ledger_row("b", "+2"), _ledger_row("c", "+3"), _ledger_row("d", "+4"),
         _ledger_row("e", "+5")],
        LEDGER_SCHEMA,
    )
    rx = spark.createDataFrame(
        [
            _receipt(1, "None", None, [("+1", "Queued"), ("+2", "X"), ("+9", "Queued")], ["+1", "+2", "+3"]),
            _receipt(2, "boom", None, [], ["+4"]),
            _receipt(3, None, "boom", None, ["+5"]),
        ],
        RECEIPT_SCHEMA,
    )
    got = {r["uuid"]: (r["at_queued"], r["at_queue_status"]) for r in dispatch.reconcile_dispatch(calls, rx).collect()}
    assert got == {"a": (True, "Queued"), "b": (False, "X"), "c": (None, None),
                   "d": (False, "BULK ERROR (from API) - boom"), "e": (False, "BULK ERROR (from client) - boom")}
    summary = {r["batch_id"]: r["outcome"] for r in dispatch.dispatch_summary(rx).collect()}
    assert summary == {1: "some_failed", 2: "api_error", 3: "client_error"}
    orphans = [r["phoneNumber"] for r in dispatch.orphan_receipt_entries(rx).collect()]
    assert orphans == ["+9"]
    flat = receipt_entries(rx).collect()
    assert len(flat) == 5 and sum(r["entry_pos"] is None for r in flat) == 2


def test_repeated_phone_later_entry_and_latest_request(spark):
    calls = spark.createDataFrame([_ledger_row("a", "+1")], LEDGER_SCHEMA)
    rx = spark.createDataFrame(
        [_receipt(1, "None", None, [("+1", "X"), ("+1", "Queued")], ["+1"]),
         _receipt(2, "None", None, [("+1", "Y")], ["+1"], sent="2024-01-15 07:00:00")],
        RECEIPT_SCHEMA,
    )
    got = dispatch.reconcile_dispatch(calls, rx).collect()
    assert [(r["at_queued"], r["at_queue_status"]) for r in got] == [(True, "Queued")]


def test_retry_selection(spark):
    rows = [
        _ledger_row("a", "+1", mstatus=None), _ledger_row("b", "+2", mstatus="NotAnswered"),
        _ledger_row("c", "+3", mstatus="Busy"), _ledger_row("d", "+4", mstatus="completed"),
        _ledger_row("e", "+5", mstatus="Completed"), _ledger_row("f", "+6", aqueued=True),
        _ledger_row("g", "+7", aqueued=False), _ledger_row("h", "+8", actual=False),
    ]
    calls = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = sorted(r["uuid"] for r in dispatch.afternoon_retry(calls, AS_OF).collect())
    assert got == ["a", "b", "c", "d"]


def _audio(names):
    return [(f"file:/srv/outreach/audio/{n}.wav", 1, dt.datetime(2023, 6, 1)) for n in names]


def _event(eid, ts, phone, active="1", state=None, dur=None, direction="outbound", method="POST", sid="s"):
    return (eid, dt.datetime.fromisoformat(ts), method, active, direction, phone, state, dur, sid)


@pytest.mark.parametrize(
    "events,curr,want",
    [
        ([("08:00", "Busy")], "morning", {"morning": (True, "Busy")}),
        ([("08:00", "NotAnswered"), ("14:00", "Completed")], "afternoon",
         {"morning": (False, "NotAnswered"), "afternoon": (True, "Completed")}),
        ([("14:00", "Completed")], "afternoon", {"afternoon": (True, "Completed")}),
        ([("08:00", "Completed"), ("14:00", "NotAnswered")], "morning", {"morning": (False, "NotAnswered")}),
    ],
)
def test_end_event_sequences(spark, events, curr, want):
    calls = spark.createDataFrame([_ledger_row("a", "+1", curr=curr)], LEDGER_SCHEMA)
    ev = spark.createDataFrame(
        [_event(i, f"2024-01-15 {t}:00", "+1", active="0", state=s, dur="10") for i, (t, s) in enumerate(events, 1)],
        CALLBACK_SCHEMA,
    )
    got = {r["slot"]: (r["answer"], r["endstatus"]) for r in cb.record_outcome(calls, ev).collect()}
    assert got == want


def test_end_events_after_midnight_and_bad_duration(spark):
    calls = spark.createDataFrame([_ledger_row("a", "+1")], LEDGER_SCHEMA)
    ev = spark.createDataFrame(
        [_event(1, "2024-01-15 23:30:00", "+1", active="0", state="Completed", dur="5"),
         _event(2, "2024-01-15 10:00:00", "+1", active="0", state="Completed", dur=""),
         _event(3, "2024-01-15 09:00:00", "+1", active="0", state="NotAnswered", dur=" 12.5 ", direction="inbound")],
        CALLBACK_SCHEMA,
    )
    got = cb.record_outcome(calls, ev).collect()
    assert [(r["slot"], r["endstatus"], float(r["duration"]), r["event_id"]) for r in got] == [
        ("morning", "NotAnswered", 12.5, 3)
    ]
    reasons = {r["event_id"]: r["reason"] for r in cb.unapplied_outcomes(calls, ev).collect()}
    assert reasons == {1: "no_row", 2: "bad_duration"}


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "uuid string, pid string, v int")


def test_a_hot_numbers_events_are_split_over_tasks(spark):
    calls = spark.range(400).select(
        F.date_add(F.lit(dt.date(2024, 3, 18)), (F.col("id") % 3).cast("int")).alias("date"), F.concat(F.lit("+"), "id").alias("phone"), F.lit(True).alias("actual_call"),
        *[F.col("id").cast("string").alias(c) for c in cb.ROW_FIELDS],
    )
    number = F.when(F.col("id") % 10 < 7, F.lit("+1")).otherwise(F.concat(F.lit("+"), F.col("id") % 400))
    events = spark.range(0, 200_000, 1, 8).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(F.lit(1_710_750_000) + F.col("id") % 3600).alias("received_at"),
        F.lit("POST").alias("method"), F.lit("1").alias("isActive"), F.lit("outbound").alias("direction"),
        number.alias("callerNumber"), F.lit(None).cast("string").alias("callSessionState"),
        F.lit(None).cast("string").alias("durationInSeconds"), F.lit(None).cast("string").alias("sessionId"),
    )
    names = spark.createDataFrame([], "name string")
    low = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        ends = events.withColumn("isActive", F.lit("0"))
        for found in (cb.connect_decisions(events, calls, names), cb.unmatched_callbacks(calls, events), cb.unapplied_outcomes(calls, ends)):
            found.collect()
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_flip_guard(spark):
    from carecall.plans.runs import flip_to_afternoon

    rows = spark.createDataFrame([_ledger_row(u, "+1") for u in "abc"], LEDGER_SCHEMA)
    res = flip_to_afternoon(rows, rows.select("uuid"), 2)
    assert not res.ok and res.n_rows == 3
    ok = flip_to_afternoon(rows, rows.where(F.col("uuid") != "c").select("uuid"), 2)
    assert ok.ok and sorted(r["curr_call"] for r in ok.table.collect()) == ["afternoon", "afternoon", "morning"]


def test_calendar(spark):
    weeks = {r["week"]: r for r in lookups.week_calendar(spark).collect()}
    assert weeks[1]["week_start"] == dt.datetime(2023, 5, 28, 22, 59, 59)
    assert weeks[1]["week_end"] == dt.datetime(2023, 6, 4, 22, 59, 59)
    assert weeks[59]["week_end"] == dt.datetime(2024, 7, 14, 22, 59, 59)
    mondays = {r["week"]: r["monday"] for r in lookups.monday_calendar(spark).collect()}
    assert mondays[1] == dt.date(2023, 5, 29) and mondays[58] == dt.date(2024, 7, 1) and 59 not in mondays
    ev = spark.createDataFrame(
        [_event(1, "2023-06-04 22:59:59", "+1"), _event(2, "2023-06-04 23:00:00", "+1"),
         _event(3, "2023-05-28 22:59:59", "+1"), _event(4, "2024-01-01 00:00:00", "+1")],
        CALLBACK_SCHEMA,
    )
    got = {r["event_id"]: r["week"] for r in lookups.assign_program_week(ev).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: 32}


def test_char_positions(spark):
    p = spark.createDataFrame(
        [("P1", "a-b-c"), ("P2", "abc"), ("P3", ""), ("P4", None), ("P5", "é-ü-")], "pid string, site string"
    )
    got = {r["pid"]: r["positions"] for r in lookups.char_positions(p).collect()}
    assert got == {"P1": [1, 3], "P2": [], "P3": [], "P4": None, "P5": [1, 3]}


def test_strict_predecessor(spark):
    ev = spark.createDataFrame(
        [_event(1, "2024-01-15 08:00:00", "+1", "0", "Completed"), _event(2, "2024-01-15 09:00:00", "+1", "0", "NotAnswered"),
         _event(3, "2024-01-16 09:00:00", "+1", "0", "NotAnswered"), _event(4, "2024-01-16 09:00:00", "+1", "0", "Completed"),
         _event(5, "2024-01-15 07:00:00", "+1", "0", "NotAnswered"), _event(6, "2024-01-20 07:00:00", "+2", "0", "NotAnswered")],
        CALLBACK_SCHEMA,
    )
    got = {r["event_id"]: r["prev_completed_at"] for r in lookups.strict_predecessor(ev).collect()}
    assert got == {2: dt.datetime(2024, 1, 15, 8), 3: dt.datetime(2024, 1, 15, 8), 5: None, 6: None}


def test_dispatch_latency_attribution(spark):
    from carecall.operators.reports import dispatch_latency

    rx = spark.createDataFrame(
        [
            _receipt(1, "None", None, [], ["+1", "+2", "+2"], sent="2024-01-15 08:00:00"),
            _receipt(2, "None", None, [], ["+1"], slot="afternoon", sent="2024-01-15 13:05:00"),
            # Two requests sent at the same instant: the larger batch_id owns what follows.
            _receipt(3, "None", None, [], ["+3"], sent="2024-01-15 09:00:00"),
            _receipt(4, "None", None, [], ["+3"], sent="2024-01-15 09:00:00"),
        ],
        RECEIPT_SCHEMA,
    )
    ev = spark.createDataFrame(
        [
            _event(1, "2024-01-15 08:00:00", "+1"),  # at the instant of sending: request 1
            _event(2, "2024-01-15 08:15:00", "+1"),  # a later bucket: carried from request 1
            _event(2, "2024-01-15 08:15:00", "+1"),  # a copy
            _event(3, "2024-01-15 13:07:00", "+1"),  # after the afternoon request: request 2
            _event(4, "2024-01-15 07:59:00", "+1"),  # before any request: nobody's
            _event(5, "2024-01-15 08:30:00", "+1", direction="inbound"),
            _event(6, "2024-01-15 09:01:00", "+3"),
            _event(7, "2024-01-15 23:30:00", "+3"),  # the next business day
            _event(8, "2024-01-15 09:02:00", "+3", active="0", state="Completed"),  # an end event
        ],
        CALLBACK_SCHEMA,
    )
    got = {(r["batch_id"], r["number"]): (r["n_connects"], r["first_connect_at"], r["latency_seconds"])
           for r in dispatch_latency(rx, ev).collect()}
    t = dt.datetime.fromisoformat
    assert got == {
        (1, "+1"): (2, t("2024-01-15 08:00:00"), 0.0),
        (1, "+2"): (0, None, None),
        (2, "+1"): (1, t("2024-01-15 13:07:00"), 120.0),
        (3, "+3"): (0, None, None),
        (4, "+3"): (1, t("2024-01-15 09:01:00"), 60.0),
    }
