"""Properties that hold on whole tables: plan invariants, idempotence and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecall.operators import cohorts, planning
from carecall.plans import jobs
from carecall.schema import LEDGER_SCHEMA
from carecall.sources.tables import TableStore


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_first_plan_has_one_actual_call_per_raw_phone(spark, folders, folder_name):
    s = TableStore(spark, folders[folder_name])
    p, e, a = s.read("patients"), s.read("enrolments"), s.read("assignments")
    for d in ("2024-01-15", "2024-03-18"):
        rem, absn = cohorts.reminder_cohort(p, e, a, d), cohorts.absentee_cohort(p, e, a, d)
        assert rem.join(absn, "pid", "left_semi").count() == 0
        flagged = planning.flag_one_per_phone(rem.unionByName(absn))
        per_phone = flagged.groupBy("phone").agg(F.count_if("actual_call").alias("n")).where(F.col("n") != 1)
        assert per_phone.count() == 0
        plan = planning.morning_plan(rem, absn, spark.createDataFrame([], LEDGER_SCHEMA), d)
        assert plan.count() == rem.count() + absn.count()
        assert plan.select("uuid").distinct().count() == plan.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "reminder_cohort", "morning_plan", "reconcile_dispatch", "connect_decisions", "record_outcome",
    "record_audio", "unmatched_callbacks", "ledger_refresh", "caller_sessions", "strict_predecessor",
    "session_pairs", "duration_quantiles", "weekly_reach_report", "missed_call_streaks",
    "message_play_report", "dispatch_latency",
])
def test_plans_have_no_python_or_cartesian(spark, folders, name):
    plan = _plan(getattr(jobs, name)(spark, folders["sf0.001"]))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["ledger_day_scan", "preview_rows", "dial_manifest", "afternoon_retry"])
def test_ledger_day_reads_push_the_date_filter(spark, folders, name):
    import re

    plan = _plan(getattr(jobs, name)(spark, folders["sf0.001"]))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(date,2024-03-18\)", plan), plan


def test_scans_read_only_needed_columns(spark, folders):
    plan = _plan(jobs.ledger_day_scan(spark, folders["sf0.001"]))
    assert "ReadSchema: struct<pid:string,date:date,phone:string>" in plan or \
        "ReadSchema: struct<pid:string,phone:string,date:date>" in plan, plan


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_candidates_equal_both_cohorts(spark, folders, folder_name):
    from tests.compare import assert_same, rows_of_spark

    s = TableStore(spark, folders[folder_name])
    p, e, a = s.read("patients"), s.read("enrolments"), s.read("assignments")
    for d in ("2024-01-15", "2024-03-18"):
        both = cohorts.reminder_cohort(p, e, a, d).unionByName(cohorts.absentee_cohort(p, e, a, d))
        assert_same(rows_of_spark(cohorts.daily_candidates(p, e, a, d)), rows_of_spark(both), d)
