"""An index from uuid to date, so that a keyed edit reads only the dates it touches.

The index lies beside the ledger. Before each use it takes in the ledger files that it has not seen, whoever wrote them,
so no writer has to keep it. Entries of replaced or deleted rows stay: they can only name a date too many, and the edit
looks at the rows themselves. The index may be deleted at any time; the next edit builds it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecall.plans.store import dates_in, table_exists

ENTRY = "uuid string, date date"


def index_path(ledger_path: str) -> str:
    return f"{ledger_path.rstrip('/')}-dates-by-uuid"


def take_in_new_files(spark: SparkSession, ledger_path: str) -> int:
    """Index the ledger files that are not indexed yet, and return how many there were."""
    entries, seen = f"{index_path(ledger_path)}/entries", f"{index_path(ledger_path)}/files"
    files = spark.read.schema(ENTRY).parquet(ledger_path).inputFiles()
    known = {r[0] for r in spark.read.parquet(seen).collect()} if table_exists(spark, seen) else set()
    new = [f for f in files if f not in known]
    if new:
        spark.read.schema(ENTRY).option("basePath", ledger_path).parquet(*new).write.mode("append").parquet(entries)
        # Named last: after a stop in between, the files are indexed again.
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(seen)
    return len(new)


def dates_of(spark: SparkSession, ledger_path: str, keys: DataFrame) -> list:
    """The dates on which the ledger may hold any of the uuids."""
    take_in_new_files(spark, ledger_path)
    entries = f"{index_path(ledger_path)}/entries"
    if not table_exists(spark, entries):
        return []
    return dates_in(spark.read.schema(ENTRY).parquet(entries).join(keys.select("uuid"), "uuid", "left_semi"))
