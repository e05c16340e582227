"""Queries with no exact SQL: checked against brute force, tolerances or held-out accuracy."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carecall.operators import households, model, reports
from carecall.sources.tables import TableStore
from tests.conftest import duck


def _union_find_clusters(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = defaultdict(list)
    for pid, phone in links:
        by_phone[phone].append(pid)
    for pids in by_phone.values():
        for other in pids[1:]:
            a, b = find(pids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for ms in members.values():
        cid = min(ms)
        for m in ms:
            out[m] = (cid, len(ms))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_household_clusters_match_union_find(spark, folders, folder_name):
    store = TableStore(spark, folders[folder_name])
    patients, calls = store.read("patients"), store.read("calls")
    con = duck(folders[folder_name])
    links = con.execute(
        """
        SELECT DISTINCT pid, phone FROM (
          SELECT pid, '+234' || regexp_replace(phone, '^0+', '') AS phone FROM patients WHERE phone IS NOT NULL
          UNION ALL SELECT pid, phone FROM calls WHERE phone IS NOT NULL)
        WHERE phone NOT IN ('+2348000000000', '+234')
        """
    ).fetchall()
    nodes = [r[0] for r in con.execute("SELECT pid FROM patients UNION SELECT pid FROM calls").fetchall()]
    want = _union_find_clusters(links, nodes)
    got = {r["pid"]: (r["cluster_id"], r["cluster_size"]) for r in households.household_clusters(patients, calls).collect()}
    assert got == want


def test_household_chain_needs_several_rounds(spark):
    # A chain P1-x1-P2-x2-P3-x3-P4 (made-up pids and phones) joins in one household.
    patients = spark.createDataFrame([(f"P{i}", None) for i in range(1, 6)], "pid string, phone string")
    calls = spark.createDataFrame(
        [("P1", "+1"), ("P2", "+1"), ("P2", "+2"), ("P3", "+2"), ("P3", "+3"), ("P4", "+3"), ("P5", "+2348000000000"),
         ("P1", "+2348000000000")],
        "pid string, phone string",
    )
    got = {r["pid"]: (r["cluster_id"], r["cluster_size"]) for r in households.household_clusters(patients, calls).collect()}
    assert got == {"P1": ("P1", 4), "P2": ("P1", 4), "P3": ("P1", 4), "P4": ("P1", 4), "P5": ("P5", 1)}


def test_a_long_chain_of_shared_phones_is_one_household(spark):
    patients = spark.range(65).select(F.format_string("P%02d", "id").alias("pid"), F.lit(None).cast("string").alias("phone"))
    calls = spark.range(64).select(
        F.explode(F.array("id", F.col("id") + 1)).alias("at"), F.format_string("+9%02d", "id").alias("phone")
    ).select(F.format_string("P%02d", "at").alias("pid"), "phone")
    got = households.household_clusters(patients, calls).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in got] == [("P00", 65)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_tolerance(spark, folders, folder_name):
    calls = TableStore(spark, folders[folder_name]).read("calls")
    got = reports.duration_quantiles(calls).collect()
    con = duck(folders[folder_name])
    values = defaultdict(list)
    for site, slot, v in con.execute(
        """SELECT site, 'morning', CAST(morning_duration AS DOUBLE) FROM calls
           WHERE morning_endstatus = 'Completed' AND morning_duration IS NOT NULL
           UNION ALL SELECT site, 'afternoon', CAST(afternoon_duration AS DOUBLE) FROM calls
           WHERE afternoon_endstatus = 'Completed' AND afternoon_duration IS NOT NULL"""
    ).fetchall():
        values[(site, slot)].append(v)
    assert {(r["site"], r["slot"]) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r["site"], r["slot"])])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vs
            rank = bisect.bisect_right(vs, v)
            assert abs(rank - q * n) <= max(1, 0.01 * n), (r, q, rank, n)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_callers_within_five_percent(spark, folders, folder_name):
    cbs = TableStore(spark, folders[folder_name]).read("callbacks")
    got = {r["business_date"]: (r["approx_callers"], r["n_events"]) for r in reports.distinct_callers_approx(cbs).collect()}
    want = {
        d: (c, n)
        for d, c, n in duck(folders[folder_name]).execute(
            """SELECT CAST(received_at + INTERVAL 1 HOUR AS DATE), count(DISTINCT callerNumber), count(DISTINCT event_id)
               FROM callbacks WHERE method = 'POST' AND callerNumber IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    assert set(got) == set(want)
    for d, (approx, n) in got.items():
        exact, n_exact = want[d]
        assert n == n_exact
        assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_propensity_model_out_of_time_auc(spark, folders, folder_name, scratch):
    calls = TableStore(spark, folders[folder_name]).read("calls")
    res = model.answer_propensity_model(calls, "2024-03-01", model_path=os.path.join(scratch, f"model-{folder_name}"))
    scored = res.scores.collect()
    assert all(0.0 <= r["p_completed"] <= 1.0 for r in scored)
    n_rows = len(scored)
    expected = (
        model.propensity_rows(calls).where(F.col("date") >= F.lit("2024-03-01")).count()
    )
    assert n_rows == expected
    threshold = 0.60 if n_rows >= 2000 else 0.55
    assert res.auc is not None and res.auc >= threshold, res.auc
    assert os.path.isdir(os.path.join(scratch, f"model-{folder_name}"))
