"""Exact copies of texts, found by merging runs of digests in rounds.

Every partition of the input makes a run: one row for each digest, with the best document and the
number of copies. In each round groups of neighbouring runs merge, and again each digest keeps its best
document, until one run is left. A digest that half the rows share is one row per run from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.plans.store import stage

#: Runs that merge into one in each round, as a power of two.
FAN_BITS = 4
SPACE = r"[\x20\x09-\x0D]+"


def _merge(runs: DataFrame) -> DataFrame:
    """One row per run and digest: the best document, and the count of all.

    Rows merge only if the lengths behind their digests agree as well.
    """
    return runs.groupBy("run", "digest", "length").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def exact_copies(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical without white space; null counts as empty. The text with
    the most code points stays, then the one with the smallest id (null ids last), then any one row.
    """
    text = F.coalesce(text_column, F.lit(""))
    bare = F.regexp_replace(text, SPACE, "")
    rank = F.struct((-F.char_length(text)).alias("shortness"), F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                    F.monotonically_increasing_id().alias("row"))
    rows = stage(
        spark,
        docs.select(F.unhex(F.sha2(bare, 256)).alias("digest"), F.char_length(bare).alias("length"), rank.alias("best"),
                    F.spark_partition_id().alias("run")),
        "exact_copies",
    )
    last = rows.agg(F.max("run")).first()[0] or 0
    runs = _merge(rows.withColumn("copies", F.lit(1).cast("long")))
    while last:
        runs, last = _merge(runs.withColumn("run", F.shiftright("run", FAN_BITS))), last >> FAN_BITS
    groups = stage(spark, runs.select("digest", "length", F.col("best").alias("keep"), "copies"), "exact_copies")
    return rows.join(groups, ["digest", "length"]).select(
        F.col("best.id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
