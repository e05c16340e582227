"""Sources: declared schemas are enforced, SQL files win over text, audio folders are listed."""

from __future__ import annotations

import dataclasses
import os
import uuid

import pytest
from pyspark.sql import functions as F
from carecall.plans import jobs
from carecall.sources import TableStore, sql_source


def test_sql_file_wins_over_text(spark, folders, scratch):
    path = os.path.join(scratch, f"q-{uuid.uuid4().hex}.sql")
    with open(path, "w") as f:
        f.write("SELECT count(*) AS n FROM patients")
    TableStore(spark, folders["sf0.001"]).register_views(["patients"])
    assert sql_source(spark, query_file=path, query_text="SELECT 1 AS n").collect()[0]["n"] == 240
    assert sql_source(spark, query_text="SELECT count(*) AS n FROM patients WHERE pid IS NOT NULL").collect()[0]["n"] == 240
    with pytest.raises(ValueError):
        sql_source(spark)
    text = jobs.sql_source(spark, folders["sf0.001"], query_file=None,
                           query_text="SELECT pid FROM patients WHERE nvdate = date_add(:as_of, 1)")
    assert text.count() == TableStore(spark, folders["sf0.001"]).read("patients").where(
        F.col("nvdate") == F.lit("2024-03-19")).count()
