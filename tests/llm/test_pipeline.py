"""The document steps of the pipeline on small rows: what must go goes, everything else stays whole."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from carecall.plans.store import stage, stage_result

SCHEMA = "doc_id long, text string, source string, _row string"
LONG = " ".join(f"word{i}" for i in range(200))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_exact_copies_leave_one_row_of_each_group(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x", "n"), (1, "a b", "x", "n"), (2, "a  b", "x", None), (None, "c", None, "n"), (3, None, "x", "n"), (4, "", "x", "n")],
        SCHEMA,
    )
    kept = pipeline.remove_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r[1] for r in _rows(kept)].count("a  b") == 1  # the longest original stays
    assert len(_rows(kept)) == 3


def test_near_copies_leave_one_row_of_each_group(spark):
    docs = spark.createDataFrame(
        [(1, LONG, "x", "n"), (2, LONG + " more", "x", "n"), (None, LONG + " end", "x", "n"), (4, "quite other words stand here", "x", "n"),
         (5, None, "x", "n"), (6, None, "x", "n")],
        SCHEMA,
    )
    kept = pipeline.remove_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter(r[1] for r in _rows(kept))
    assert texts[None] == 2 and texts["quite other words stand here"] == 1 and sum(texts.values()) == 4


def test_only_results_stay_stored(spark):
    """The first table is needed until the result is written, and goes with everything else that was staged on the way."""
    def make():
        numbers = stage(spark, spark.range(10), "test")
        inner = stage_result(spark, lambda: stage(spark, numbers.where("id > 2"), "test").where("id > 4"), "test")
        staged.extend([numbers, inner])
        return inner.where("id > 6")

    staged = []
    result = stage_result(spark, make, "test")
    assert sorted(r.id for r in result.collect()) == [7, 8, 9]
    folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in (*staged, result)]
    assert [os.path.exists(f) for f in folders] == [False, False, True]


def test_mix_returns_whole_rows_and_repeats_small_sources(spark):
    docs = spark.createDataFrame([(i, f"{LONG} {i}", "a" if i % 4 == 0 else "b", "n") for i in range(40)], SCHEMA)
    mixed = _rows(pipeline.mix(spark, docs, ""))
    assert set(mixed) <= set(_rows(docs))
    times = Counter(r[0] for r in mixed)
    assert max(times.values()) <= 2
    assert all(times[i] == 2 for i in range(0, 40, 4))  # its weight asks for more than twice its size


@pytest.mark.parametrize("step", [pipeline.remove_exact_copies, pipeline.remove_near_copies, pipeline.mix])
def test_stored_texts_are_not_stored_again(spark, tmp_path, step):
    """Every row of several files has a number of its own, also where whole rows repeat, and the texts are read where they are."""
    rows = [(i % 50, f"{LONG} {i % 50}" if i % 2 else f"text {i % 50} stands alone here", "x", None) for i in range(100)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = step(spark, docs, "")
    assert kept.columns == docs.columns
    with_texts = [f for f in kept.inputFiles() if "text" in spark.read.parquet(f).columns]
    assert sorted(with_texts) == sorted(docs.inputFiles())
    numbered, row = pipeline._numbered(spark, docs)
    assert numbered.select(row).distinct().count() == len(rows)
    texts = Counter(r[1] for r in _rows(kept))
    if step is not pipeline.mix:
        assert all(texts[f"text {i} stands alone here"] == 1 for i in range(0, 50, 2))
        assert sum(texts.values()) == (50 if step is pipeline.remove_exact_copies else 26)


def test_rows_from_one_place_stay_apart(spark, tmp_path):
    spark.createDataFrame([(i, f"text {i}", "x", "n") for i in range(10)], SCHEMA).write.parquet(str(tmp_path / "docs"))
    parts = spark.read.parquet(str(tmp_path / "docs")).withColumn("part", F.explode(F.array(F.lit("a"), F.lit("b"))))
    numbered, row = pipeline._numbered(spark, parts)
    assert numbered.select(row).distinct().count() == numbered.count() == 20
    assert pipeline.remove_exact_copies(spark, parts, "").count() == 10


def test_steps_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for step in (pipeline.remove_exact_copies, pipeline.remove_near_copies, pipeline.mix):
        assert step(spark, docs, "").count() == 0
