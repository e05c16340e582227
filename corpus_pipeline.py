"""From raw documents to training tokens: filter, deduplicate, mix, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it kept and the
folder of the tables; its result is stored before the next one reads it. The numbers of the rows that a step
drops or takes are stored too, so Spark knows their size before it joins them to the texts: it sends a small
list to the texts, and shuffles the texts only for one above its broadcast limit. What a step stored on the way to
its result is removed once the result is there.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.llm.batches import small_batches
from carecall.llm.exact_copies import exact_copies
from carecall.llm.mixing import mix_sources
from carecall.llm.near_text import near_duplicates
from carecall.llm.toxicity import build_index, drop_toxic
from carecall.llm.word_bpe import encode_words
from carecall.plans.store import stage, stage_result

#: Bits of a row's number that hold its place in its file; the number of the file stands above them.
FILE_BITS = 33


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, so that repeated and null ids stay apart, and the name of that column.

    The rows of Parquet files are numbered by their place there, so their texts need not be stored once more; such
    documents must be the same rows each time they are read. Other rows, and those of which several come from one place,
    are stored with their numbers.
    """
    row = "_row"
    while any(name.lower().startswith(row) for name in docs.columns):
        row += "_"
    file, first = f"{row}file", f"{row}first"
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select("*", place["file_path"].alias(file), place["row_index"].alias(row))
    except AnalysisException:  # not read from such files
        placed = None
    if placed is not None:
        number = F.row_number().over(Window.orderBy(file)).cast("long") - 1
        files = stage(spark, placed.select(file).distinct().select(file, F.shiftleft(number, FILE_BITS).alias(first)), "pipeline")
        rows = placed.join(F.broadcast(files), file).withColumn(row, F.col(first) + F.col(row)).drop(file, first)
        if rows.groupBy(row).agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return rows, row
    return stage(spark, docs.withColumn(row, F.monotonically_increasing_id()), "pipeline"), row


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not read like labelled toxic ones; null and empty texts stay."""
    with small_batches(spark):  # memory that Python and Arrow once took for large batches would be missing in later stages
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        return stage_result(spark, lambda: drop_toxic(docs, build_index(spark, docs, labels)), "pipeline")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    rows, row = _numbered(spark, docs)
    copies = stage_result(spark, lambda: exact_copies(spark, rows, id_column=row).where("not kept").select(row), "pipeline")
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows, row = _numbered(spark, docs)
    copies = stage_result(spark, lambda: near_duplicates(spark, rows, id_column=row).where("not kept").select(row), "pipeline")
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix reads them; one that the end of its source's share cuts counts if at
    least half of it is read."""
    rows, row = _numbered(spark, docs)

    def taken() -> DataFrame:
        sizes, pieces = mix_sources(spark, rows, id_column=row)
        read = pieces.groupBy("row", "pass").agg(F.sum("words").alias("words")).join(sizes.select("row", "id", "size"), "row")
        return read.where("2 * words >= size").select(F.col("id").alias(row))

    return rows.join(stage_result(spark, taken, "pipeline"), row).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_words(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix),
    ("word tokens", encode),
]


def _after(spark: SparkSession, folder: str, steps: list) -> DataFrame:
    """The documents that the given steps leave; each result is removed once the next one is stored."""
    if not steps:
        return spark.read.parquet(f"{folder}/documents.parquet")
    *earlier, (name, step) = steps
    return stage_result(spark, lambda: step(spark, _after(spark, folder, earlier), folder), name.replace(" ", "_"))


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    return STAGES[-1][1](spark, _after(spark, folder, STAGES[:-1]), folder)
