"""Keyed edits of a stored ledger: moved rows, mixed batches and the index. All rows are made up."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from carecall.plans import runs
from carecall.plans.key_index import take_in_new_files
from carecall.plans.store import stage_counted
from carecall.schema import LEDGER_SCHEMA

DAYS = [dt.date(2024, 3, day) for day in (18, 19, 20)]


def row(key, day=DAYS[0], **values):
    full = dict.fromkeys(LEDGER_SCHEMA.names) | {
        "uuid": key, "pid": f"p{key}", "date": day, "call_type": "wk1", "site": "s", "language": "l", "actual_call": True,
        "morning_answer": False, "phone": "+2341", "curr_call": "morning", "phone_type": "own",
    } | values
    return tuple(full.values())


@pytest.fixture()
def stored(spark, scratch):
    """Two rows on the first day, one on each other."""
    path = os.path.join(scratch, f"edits-{uuid.uuid4().hex}")
    rows = [row("a"), row("b"), row("c", DAYS[1]), row("d", DAYS[2])]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.partitionBy("date").parquet(path)
    return path


def held(spark, path):
    return sorted((r["uuid"], r["date"], r["note"]) for r in runs.read_ledger(spark, path).collect())


def test_an_update_moves_rows_between_dates(spark, stored):
    """The only row of a date moves to a new date, another to a date that has rows."""
    new_day = dt.date(2024, 4, 2)
    moves = spark.createDataFrame([("c", new_day, "x"), ("d", DAYS[0], None)], "uuid string, date date, note string")
    report = runs.store_update_by_key(spark, stored, moves)
    assert (report.n_rows, report.ok) == (2, True)
    assert held(spark, stored) == [("a", DAYS[0], None), ("b", DAYS[0], None), ("c", new_day, "x"), ("d", DAYS[0], None)]


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), LEDGER_SCHEMA.__class__().add("uuid", "string").add("seq", "long").add("put", LEDGER_SCHEMA))


def test_a_mixed_batch_is_merged_once(spark, stored):
    batch = changes(
        spark, ("a", 2, row("a", DAYS[1], note="moved")), ("a", 1, None), ("b", 3, row("b")), ("d", 4, None), ("none", 5, None),
        ("e", 6, row("e", DAYS[1])), ("c", 7, row("c", DAYS[1], note="changed")),
    )
    report = runs.store_merge_changes(spark, stored, batch)
    assert report.details == {"inserted": 1, "replaced": 2, "deleted": 1}
    want = [("a", DAYS[1], "moved"), ("b", DAYS[0], None), ("c", DAYS[1], "changed"), ("e", DAYS[1], None)]
    assert held(spark, stored) == want
    files = set(runs.read_ledger(spark, stored).inputFiles())
    again = runs.store_merge_changes(spark, stored, batch)
    assert again.n_rows == 0 and held(spark, stored) == want
    assert set(runs.read_ledger(spark, stored).inputFiles()) == files


def test_an_edit_reads_only_the_dates_of_its_rows(spark, stored):
    """The files of the other dates are spoilt on purpose: reading them would fail."""
    assert take_in_new_files(spark, stored) > 0 and take_in_new_files(spark, stored) == 0
    for day in DAYS[:1] + DAYS[2:]:
        folder = os.path.join(stored, f"date={day}")
        for name in os.listdir(folder):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"spoilt")
    update = spark.createDataFrame([("c", "read")], "uuid string, note string")
    assert runs.store_update_by_key(spark, stored, update).n_rows == 1
    assert runs.store_delete_by_key(spark, stored, spark.createDataFrame([("c",)], "uuid string"))[0].n_rows == 1
    assert runs.store_insert_if_absent(spark, stored, spark.createDataFrame([row("c", DAYS[1])], LEDGER_SCHEMA)).n_rows == 1


def test_rows_of_another_writer_are_found(spark, stored):
    take_in_new_files(spark, stored)
    spark.createDataFrame([row("late", DAYS[2])], LEDGER_SCHEMA).write.mode("append").partitionBy("date").parquet(stored)
    assert runs.store_insert_if_absent(spark, stored, spark.createDataFrame([row("late"), row("new")], LEDGER_SCHEMA)).n_rows == 1
    assert [r[0] for r in held(spark, stored)] == ["a", "b", "c", "d", "late", "new"]


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_written_rows_are_counted(spark, n):
    rows = spark.range(1000).where(F.col("id") < n)
    assert stage_counted(spark, rows, "counted")[1] == n
    assert stage_counted(spark, rows.join(spark.range(n), "id"), "counted")[1] == n
