"""Hand-worked cases for outages, result histories, the published trial and dropout risk. All people and calls are made up."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carecall.operators import callbacks as cb
from carecall.operators import outages, release, risk
from carecall.schema import ASSIGNMENT_SCHEMA, CALLBACK_SCHEMA, ENROLMENT_SCHEMA, LEDGER_SCHEMA, PATIENT_SCHEMA, RECEIPT_SCHEMA
from tests.test_programme import DAY, event, person
from tests.test_stored_edits import row

SECRET = b"a secret made up for this test"


def request(batch_id, time, numbers, error="None", client=None, date=DAY):
    at = dt.datetime(2024, 3, 18, *map(int, time.split(":")))
    return (batch_id, date, "morning", at, numbers, error, client, [])


def test_outages_across_hours_with_lost_and_repeated_calls(spark):
    sent = [
        request(1, "8:00", ["+1", "+2"]),
        request(3, "8:30", ["+1", "+3", None, "+3"], None, "timeout"),
        request(2, "8:30", ["+4"], "no balance"),
        request(4, "11:05", ["+3", "+5"], "none"),
        request(5, "11:10", ["+5"]),
        request(6, "12:00", ["+5", "+6"], None, None),
    ]
    posts = [event(1, "8:29", "x"), event(2, "8:30", "x"), event(2, "8:30", "x"), event(3, "11:09", "x"), event(4, "11:10", "x"), event(5, "12:00", "x"), event(6, "23:00", "x")]
    found = outages.dial_outages(spark.createDataFrame(sent, RECEIPT_SCHEMA), spark.createDataFrame(posts, CALLBACK_SCHEMA)).orderBy("batch_id").collect()
    at = lambda h, m: dt.datetime(2024, 3, 18, h, m)
    # +1 was only reached before the outage, +5 after it
    assert [tuple(r) for r in found] == [
        (2, at(8, 30), at(11, 10), "no balance", 3, 4, 3, 2),
        (6, at(12, 0), None, None, 1, 2, 2, 2),
    ]
    nothing = outages.dial_outages(spark.createDataFrame(sent, RECEIPT_SCHEMA), spark.createDataFrame([], CALLBACK_SCHEMA))
    assert {r.n_callbacks for r in nothing.collect()} == {0}


def test_history_keeps_overwritten_results_and_ends_with_the_recorded_ones(spark):
    ledger = spark.createDataFrame([row(1, phone="+1", date=DAY), row(2, phone="+1", date=DAY), row(3, phone="+2", date=DAY)], LEDGER_SCHEMA)
    log = [event(3, "9:30", "+1", state="Busy"), event(1, "9:00", "+1", state="NotAnswered"), event(2, "9:00", "+1"), event(1, "9:00", "+1", state="NotAnswered"), event(4, "9:00", "+9")]
    log = spark.createDataFrame(log, CALLBACK_SCHEMA)
    found = cb.outcome_history(ledger, log)
    at = lambda h, m: dt.datetime(2024, 3, 18, h, m)
    periods = [(1, False, at(9, 0), at(9, 0)), (2, True, at(9, 0), at(9, 30)), (3, True, at(9, 30), None)]
    by_row = {}
    for r in found.orderBy("event_id").collect():
        by_row.setdefault(r.uuid, []).append((r.event_id, r.answer, r.valid_from, r.valid_to))
    assert list(by_row.values()) == [periods, periods]
    latest = lambda t, at: sorted(map(tuple, t.select("uuid", "slot", "event_id", "answer", "endstatus", "duration", at).collect()))
    assert latest(found.where("valid_to is null"), "valid_from") == latest(cb.record_outcome(ledger, log), "endtime")


@pytest.fixture(scope="module")
def exposure(spark):
    groups = {("calls", "active", "a-1"): 3, ("calls", "active", "a-2"): 2, ("calls", "active", "b"): 4, ("calls", "active", None): 1, ("control", None, "a"): 4}
    rows = [(arm, status, site) for (arm, status, site), n in groups.items() for _ in range(n)]
    return spark.createDataFrame(
        [(f"P{i}", *r, i, 0, 1, 0) for i, r in enumerate(rows)],
        "pid string, arm string, status string, site string, n_own long, n_own_completed long, n_shared long, n_shared_completed long",
    )


def test_release_hides_small_groups_and_keeps_households_together(spark, exposure):
    homes = exposure.select("pid", F.when(F.col("pid").isin("P0", "P7"), "P0").otherwise(F.col("pid")).alias("cluster_id"))
    rows = release.trial_release(exposure, homes, SECRET).collect()
    # both clinics of site a count together; site b and the unknown site reach five only together; the control group is too small
    assert Counter((r.arm, r.status, r.site) for r in rows) == {("calls", "active", "a"): 5, ("calls", "active", None): 5}
    by_calls = {r.n_own: r for r in rows}
    mac = lambda text: hmac.new(SECRET, text.encode(), hashlib.sha256).hexdigest()
    assert all(r.person == mac(f"person P{n}") for n, r in by_calls.items())
    assert by_calls[0].household == by_calls[7].household == mac("household P0")
    assert len({r.household for r in rows}) == 9
    assert [r.person for r in rows] == sorted(r.person for r in rows)
    other = release.trial_release(exposure, homes).collect()
    assert not {r.person for r in other} & {r.person for r in rows}
    with pytest.raises(ValueError):
        release.trial_release(exposure, homes, b"short")


def test_long_secrets_are_hashed_first(spark):
    key = bytes(range(100))
    found = spark.range(1).select(release.keyed_hash(F.lit("é"), key)).first()[0]
    assert found == hmac.new(key, "é".encode(), hashlib.sha256).hexdigest()


def test_risk_finds_patients_like_those_who_dropped_out(spark):
    rng = random.Random(5)
    people, calls = [], []
    for i in range(400):
        careless = rng.random() < 0.5
        ending = "defaulted" if rng.random() < (0.9 if careless else 0.1) else "discharged"
        people.append(person(f"p{i}", status="active" if i % 2 else ending))
        calls += [row(i * 10 + k, pid=f"p{i}", call_type="drop" if rng.random() < (0.8 if careless else 0.2) else "wk1") for k in range(6)]
    people.append(person("new"))
    tables = [spark.createDataFrame(people, PATIENT_SCHEMA), spark.createDataFrame([("p1", 40)], ENROLMENT_SCHEMA), spark.createDataFrame([("p1", True)], ASSIGNMENT_SCHEMA)]
    found = risk.dropout_risk(*tables, spark.createDataFrame(calls, LEDGER_SCHEMA)).collect()
    assert {r.pid for r in found} == {"new"} | {f"p{i}" for i in range(1, 400, 2)}
    assert [r.p_dropout for r in found] == sorted((r.p_dropout for r in found), reverse=True)
    often = [r.p_dropout for r in found if r.missed_share > 0.6]
    seldom = [r.p_dropout for r in found if r.missed_share < 0.4 and r.pid != "new"]
    assert min(often) > 0.5 > max(seldom)
    unknown = risk.dropout_risk(tables[0].where("status = 'active'"), *tables[1:], spark.createDataFrame([], LEDGER_SCHEMA))
    assert {r.p_dropout for r in unknown.collect()} == {None}
