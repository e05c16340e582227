"""Hand-worked cases for the trial, recovered results, journeys and plans. All people, phones and events are made up."""

import datetime as dt
import math
import os
import random
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carecall.operators import callbacks as cb
from carecall.operators import dispatch, journey, lookups, planning, trial
from carecall.plans import runs
from carecall.schema import ASSIGNMENT_SCHEMA, CALLBACK_SCHEMA, LEDGER_SCHEMA, PATIENT_SCHEMA, RECEIPT_SCHEMA
from tests.test_stored_edits import row

DAY = dt.date(2024, 3, 18)
NAMES = "name string"


def person(pid, phone="0801", site="kuri-otp", status="active"):
    return (pid, phone, "hausa", site, "own", True, status, "otp", None, DAY)


def event(event_id, time, number, session="s", connect=False, state="Completed", seconds="5", day=18, direction="outbound"):
    at = dt.datetime(2024, 3, day, *map(int, time.split(":")))
    return (event_id, at, "POST", "1" if connect else "0", direction, number, None if connect else state, None if connect else seconds, session)


def test_dropout_effect_adds_deviations_by_household(spark):
    rng = random.Random(3)
    people = [(f"p{i}", rng.choice(["a-1", "a", "b", None]), rng.choice(["defaulted", "active", None]), rng.choice([True, False, None]), f"h{i // 3}") for i in range(60)]
    people += [("lone", "c", "defaulted", True, "h99")]
    table = spark.createDataFrame([person(p, site=s, status=d) for p, s, d, _, _ in people], PATIENT_SCHEMA)
    arms = spark.createDataFrame([(p, a) for p, _, _, a, _ in people] + [("p1", True), ("P1", True)], ASSIGNMENT_SCHEMA)
    homes = spark.createDataFrame([(p, h) for p, *_, h in people], "pid string, cluster_id string")
    found = {(r.scope, r.site): r for r in trial.trial_dropout_effect(table, arms, homes).collect()}
    groups = defaultdict(list)
    for p, site, status, arm, home in people:
        if arm is not None or p == "p1":
            member = ("calls" if arm or p == "p1" else "control", float(status == "defaulted"), home)
            groups["all", None].append(member)
            groups["site", site and site.split("-")[0]].append(member)
    assert set(found) == set(groups)
    for key, members in groups.items():
        size = {arm: sum(m[0] == arm for m in members) for arm in ("calls", "control")}
        drops = {arm: sum(m[1] for m in members if m[0] == arm) for arm in size}
        r = found[key]
        assert (r.n_calls, r.n_control, r.dropped_calls, r.dropped_control) == (*size.values(), *drops.values())
        if not all(size.values()):
            assert r.effect is None and r.std_error is None
            continue
        share = {arm: drops[arm] / size[arm] for arm in size}
        totals = defaultdict(float)
        for arm, y, home in members:
            totals[home] += (y - share[arm]) / size[arm] * (1 if arm == "calls" else -1)
        assert r.effect == pytest.approx(share["calls"] - share["control"])
        assert r.std_error == pytest.approx(math.sqrt(sum(t * t for t in totals.values())), abs=1e-9)
    assert found["site", "c"].effect is None


def test_exposure_equals_a_pairing_of_all_patients_and_calls(spark):
    rng = random.Random(4)
    phones = ["0801", "801", "+234801", "0802", "08000000000", "", None]
    people = {f"p{i}": rng.choice(phones) for i in range(25)}
    dial = lambda phone: None if phone is None else "+234" + phone.lstrip("0")
    states = ["Completed", "completed", "Busy", None]
    calls = []
    for i in range(120):
        pid = rng.choice([*people, "stranger"])
        calls.append(dict(pid=pid, phone=rng.choice([dial(people.get(pid)) or "+234801", "+234802"]), actual_call=rng.random() < 0.8,
                          morning_endstatus=rng.choice(states), morning_duration=rng.choice([None, Decimal(rng.randrange(90))]),
                          afternoon_endstatus=rng.choice(states), afternoon_duration=rng.choice([None, Decimal(rng.randrange(90))])))
    ledger_rows = spark.createDataFrame([row(str(i), **c) for i, c in enumerate(calls)], LEDGER_SCHEMA)
    table = spark.createDataFrame([person(p, n) for p, n in people.items()], PATIENT_SCHEMA)
    arms = spark.createDataFrame([(p, i % 2 == 0) for i, p in enumerate(people)], ASSIGNMENT_SCHEMA)
    for r in trial.trial_exposure(table, arms, ledger_rows).collect():
        number = dial(people[r.pid])
        dialled = [c for c in calls if c["actual_call"]]
        own = [c for c in dialled if c["pid"] == r.pid]
        shared = [c for c in dialled if c["pid"] != r.pid and c["phone"] == number and number not in ("+2348000000000", "+234")]
        done = lambda rows: sum("Completed" in (c["morning_endstatus"], c["afternoon_endstatus"]) for c in rows)
        seconds = sum(c[f"{s}_duration"] or 0 for c in own + shared for s in ("morning", "afternoon") if c[f"{s}_endstatus"] == "Completed")
        assert tuple(r)[4:] == (len(own), done(own), len(shared), done(shared), float(seconds))


@pytest.fixture()
def lost_results(spark):
    """u1: ended after midnight. u2: ended twice without a number. u3: has a result. u4: refused as inbound. u5: two connects."""
    numbers = {f"u{i}": f"+{i}" for i in range(1, 6)}
    calls = spark.createDataFrame([row(u, DAY, phone=n, curr_call="afternoon" if u == "u5" else "morning") for u, n in numbers.items()], LEDGER_SCHEMA)
    events = [
        event(1, "22:50", "+1", "s1", connect=True), event(2, "23:10", "+1", "s1"),
        event(3, "9:0", "+2", "s2", connect=True), event(4, "9:1", None, "s2", state="NotAnswered"), event(5, "9:2", None, "s2", seconds=None),
        event(6, "9:3", None, "s2", seconds="soon"), event(7, "8:59", None, "s2", state="Busy"),
        event(8, "9:0", "+3", "s3", connect=True), event(9, "9:1", "+3", "s3", state="Busy"), event(10, "9:2", None, "s3"),
        event(11, "9:0", "+4", "s4", connect=True, direction="inbound"), event(12, "9:1", None, "s4"),
        event(13, "9:0", "+1", "s5", connect=True), event(14, "14:0", "+5", "s5", connect=True), event(15, "14:0", None, "s5"),
    ]
    return calls, spark.createDataFrame(events + events[:5], CALLBACK_SCHEMA)


def test_lost_results_are_found_by_their_session(spark, lost_results, scratch):
    found = {(r.uuid, r.slot): (r.event_id, r.answer, r.duration) for r in cb.recovered_outcomes(*lost_results).collect()}
    assert found == {("u1", "morning"): (2, True, 5), ("u2", "morning"): (5, True, None), ("u5", "afternoon"): (15, True, 5)}
    reasons = {r.event_id: r.reason for r in cb.unapplied_outcomes(*lost_results).collect()}
    assert reasons == dict.fromkeys([2, 4, 5, 6, 7, 10, 12, 15], "no_row")


def test_only_empty_slots_take_recovered_results(spark, lost_results, scratch):
    calls, events = lost_results
    path = os.path.join(scratch, f"recover-{uuid.uuid4().hex}")
    filled = F.when(F.col("uuid") == "u2", F.lit(dt.datetime(2024, 3, 18, 8)))
    calls.withColumn("morning_endtime", filled).write.partitionBy("date").parquet(path)
    assert runs.run_recover_outcomes(spark, path, events).n_rows == 2
    stored = {r.uuid: (r.morning_endstatus, r.afternoon_endstatus) for r in runs.read_ledger(spark, path).collect()}
    assert stored == {"u1": ("Completed", None), "u2": (None, None), "u3": (None, None), "u4": (None, None), "u5": (None, "Completed")}
    assert runs.run_recover_outcomes(spark, path, events).n_rows == 0


def test_each_result_of_a_journey(spark):
    calls = [row("done", phone="+1"), row("cut", phone="+2"), row("twin1", phone="+3"), row("twin2", phone="+3", curr_call="afternoon"),
             row("silent", phone="+4"), row("refused", phone="+5"), row("never", phone="+6"), row("idle", phone="+7", actual_call=False)]
    events = [event(1, "9:0", "+1", connect=True), event(2, "9:1", "+1"), event(3, "9:0", "+2", connect=True), event(4, "9:1", "+2", state="Busy"),
              event(5, "14:0", "+3", connect=True)]
    entries = [("+1", "Queued"), ("+2", "Queued"), ("+4", "Queued"), ("+5", "InvalidPhoneNumber")]
    receipts = [(1, DAY, "morning", dt.datetime(2024, 3, 18, 8), [n for n, _ in entries], "None", None, entries)]
    found = journey.call_journey(
        spark.createDataFrame(calls, LEDGER_SCHEMA), spark.createDataFrame(receipts, RECEIPT_SCHEMA), spark.createDataFrame(events, CALLBACK_SCHEMA),
        spark.createDataFrame([("own_hausa_kuri_wk1",)], NAMES),
    )
    assert {(r.uuid, r.slot): (r.result, r.played, r.endstatus) for r in found.collect()} == {
        ("done", "morning"): ("delivered", "own_hausa_kuri_wk1", "Completed"), ("cut", "morning"): ("cut_short", "own_hausa_kuri_wk1", "Busy"),
        ("twin1", "morning"): ("rejected", None, None), ("twin2", "morning"): ("not_dialled", None, None), ("twin2", "afternoon"): ("rejected", None, None),
        ("silent", "morning"): ("no_connect", None, None), ("refused", "morning"): ("not_queued", None, None), ("never", "morning"): ("not_dialled", None, None),
    }


CANDIDATE = "as_of date, pid string, phone string, langpref string, site string, call_type string, phoneowner string"


def test_events_and_receipts_are_dealt_once(spark):
    """Joins that shuffle both sides deal the log, the receipts and each reading of the ledger by date and number only once."""
    no_rows = spark.sparkContext.emptyRDD()  # unlike an empty list, it does not let the planner drop the whole plan
    calls, receipts, log = (spark.createDataFrame(no_rows, schema) for schema in (LEDGER_SCHEMA, RECEIPT_SCHEMA, CALLBACK_SCHEMA))
    catalog = spark.createDataFrame(no_rows, "name string")
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, -1)
    try:
        deals = [
            df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
            for df in (cb.record_audio(log, calls, catalog), cb.record_outcome(calls, log), dispatch.reconcile_dispatch(calls, receipts))
        ]
    finally:
        spark.conf.set(small, before)
    assert deals == [3, 3, 2]  # one of the first is the catalogue's


def test_one_call_per_dialled_number_and_date(spark):
    rows = [
        (DAY, "p1", "0801", "hausa", "kuri", "wk1", "own"), (DAY, "p2", "801", "hausa", "kuri", "drop", "own"), (DAY, "p3", "801", None, "kuri", "drop", "own"),
        (DAY, "p4", "801", "hausa", "kuri", "drop", "own"), (DAY + dt.timedelta(1), "p1", "0801", "hausa", "kuri", "wk1", "own"),
        (DAY, "p5", "0802", "hausa", "", "wk2", "own"), (DAY, "p5", "0802", "hausa", "", "wk2", "own"), (DAY, "p6", "0803", "hausa", None, "wk2", "own"),
    ]
    plan = planning.plan_dates(spark.createDataFrame(rows, CANDIDATE)).collect()
    assert len(plan) == len(rows)
    assert sorted((r.pid, r.date.day, r.phone) for r in plan if r.actual_call) == [("p1", 19, "+234801"), ("p2", 18, "+234801"), ("p5", 18, "+234802")]
    assert sorted(r.pid for r in plan if r.quarantined) == ["p3", "p6"]


def test_the_quarter_s_plan_sets_incomplete_rows_aside(spark, folders, scratch):
    plan, aside = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex}") for name in ("plan", "aside"))
    report = runs.run_quarter_plan(spark, folders["odd"], plan, aside, "2024-01-01", "2024-01-31")
    stored, set_aside = spark.read.parquet(plan), spark.read.parquet(aside)
    assert (stored.count(), set_aside.count()) == (report.n_rows, report.details["n_quarantined"]) and report.details["n_quarantined"] > 0
    assert stored.where("site is null or language is null or phone_type is null").isEmpty()
    assert set_aside.where("missing != filter(array(if(site is null, 'site', null), if(language is null, 'language', null), "
                           "if(phone_type is null, 'phone_type', null)), c -> c is not null) or size(missing) = 0").isEmpty()


def test_calls_without_consent_or_assignment(spark):
    table = spark.createDataFrame([person("yes"), person("no")[:5] + (None,) + person("no")[6:]], PATIENT_SCHEMA)
    arms = spark.createDataFrame([("yes", False), ("yes", True), ("no", True), ("gone", None)], ASSIGNMENT_SCHEMA)
    calls = spark.createDataFrame([row("1", pid="yes"), row("2", pid="no"), row("3", pid="gone"), row("4", pid="gone", actual_call=False)], LEDGER_SCHEMA)
    found = {r.uuid: (r.known, r.consented, r.assigned) for r in trial.consent_breaches(calls, table, arms).collect()}
    assert found == {"2": (True, False, True), "3": (False, False, False)}


def test_weeks_of_any_length(spark):
    """A calendar with a gap, a long week and a short one."""
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    weeks = [(1, at(1), at(8)), (2, at(10), at(27)), (3, at(27), at(27, 5)), (4, at(30), at(30))]
    events = [(i, at(1) + dt.timedelta(hours=5 * i)) for i in range(150)]
    calendar = spark.createDataFrame(weeks, "week int, week_start timestamp, week_end timestamp")
    found = lookups.assign_program_week(spark.createDataFrame(events + events[:9], "event_id long, received_at timestamp"), calendar=calendar)
    want = {i: next((w for w, start, end in weeks if start < t <= end), None) for i, t in events}
    rows = found.collect()
    assert {r.event_id: r.week for r in rows} == want and len(rows) == len(want)


def test_open_inbound_calls(spark):
    calls = spark.createDataFrame([row("b", DAY, phone="+1"), row("a", DAY, phone="+1"), row("next", dt.date(2024, 3, 19), phone="+1")], LEDGER_SCHEMA)
    ring = dict(connect=True, direction="inbound")
    events = [event(1, "9:0", "+1", **ring), event(2, "10:0", "+1"), event(3, "10:0", "+1", **ring), event(4, "11:0", "+1", **ring), event(5, "12:0", "+1", direction="inbound"),
              event(6, "9:0", "+2", **ring), event(7, "9:1", "+2", state="Busy"), event(8, "9:0", "+3", **ring), event(9, "9:1", "+3", direction=None), event(10, "9:0", None, **ring)]
    found = {r.callerNumber: (r.n_open, r.n_patients, r.uuid) for r in cb.returned_calls(calls, spark.createDataFrame(events, CALLBACK_SCHEMA)).collect()}
    assert found == {"+1": (2, 3, "a"), "+2": (1, 0, None)}


def test_visits_missed_after_reminders(spark):
    later = dt.date(2024, 3, 20)
    calls = [row("1", pid="a", morning_endstatus="Completed"), row("2", pid="b", afternoon_endstatus="Busy"), row("3", pid="c"), row("4", later, pid="b", call_type="drop"),
             row("5", later, pid="b", call_type="drop", actual_call=False), row("6", later, pid="a"), row("7", pid="d", site="t")]
    found = trial.reminder_attendance(spark.createDataFrame(calls, LEDGER_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("s", "wk1", 1, 2, 0, 1, -0.5), ("t", "wk1", 0, 1, 0, 0, None)]
