"""Lines that stand in many documents, found in sorted streams of line hashes.

The hashes are range-partitioned and sorted by key, then from the largest document down, so a task reads its range
once: the first document of a key keeps the line, later ones lose it as soon as enough documents have shown it.
Documents are part of a range's bounds, so a very common line spreads over many ranges. What a task cannot know about
its first and its last key is settled by one tally from each end of a range. The result is a compressed bitmap of the
lines to keep for each document that loses any.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.plans.store import stage

SPACE = " \t\n\x0b\f\r"
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
#: Documents without an id count as one, below all others.
NO_ID = -(1 << 63)
#: What a row of a stream says: the line goes; it goes if its key has enough documents; so many documents of a key.
DROPPED, HELD, TALLY = 0, 1, 2
MARKS = "high long, low long, doc long, version long, position long, kind int"


def stream_repeats(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Mark the repeated lines of one range, in the order of its rows.

    Waiting lines are those of a key's second to last-but-one needed document. The range before may hold the start of
    the first key, so all its lines are held.
    """
    key = top = current = None
    documents, leading, waiting, marks = 0, False, [], []
    tally = lambda: (*key, top, 0, documents, TALLY)
    for batch in batches:
        for high, low, doc, version, position in zip(*(column.to_pylist() for column in batch.columns)):
            if (high, low) != key:
                if leading:
                    marks.append(tally())
                leading = key is None
                key, top, current, documents, waiting = (high, low), doc, doc, 1, []
            elif doc != current:
                current, documents = doc, documents + 1
                if documents == least:
                    marks += [(*line, DROPPED) for line in waiting]
                    waiting = []
            line = (high, low, doc, version, position)
            if leading:
                marks.append((*line, HELD))
            elif doc != top and documents >= least:
                marks.append((*line, DROPPED))
            elif doc != top:
                waiting.append(line)
        yield _table(marks)
        marks = []
    if key:
        yield _table([(*line, HELD) for line in waiting] + [tally()])


def _table(marks: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*marks)) or [()] * 6
    types = [pa.int64()] * 5 + [pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in MARKS.split(", ")])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each document's dropped positions into its bitmap, which ends at or soon after the last of them."""
    for batch in batches:
        bitmaps = []
        for positions in batch.column("dropped"):
            gone = positions.values.to_numpy()
            keep = np.ones(-(-(gone.max() + 1) // 8) * 8, np.uint8)
            keep[gone] = 0
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), pa.array(bitmaps, pa.binary())], ["doc", "version", "keep"])


def _identity(id_column: str, text_column: str) -> list:
    """A document's id, and a hash that tells texts under the same id apart."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text_column).alias("version")]


def line_bitmaps(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """(doc, version, keep): the lines to keep of each document that loses any.

    Lines are equal without surrounding white space and the case of A-Z. One of at least ``least_length`` code points
    that stands in ``least_documents`` documents goes everywhere but in the document with the largest id, which keeps
    all its copies. Ids are whole numbers; rows with the same id are one document. Null texts have no such line.
    """
    lines = docs.select(*_identity(id_column, text_column), F.posexplode(F.split(text_column, "\n")).alias("position", "line"))
    bare = lines.select("doc", "version", "position", F.btrim("line", F.lit(SPACE)).alias("line")).where(F.char_length("line") >= least_length)
    line = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    hashes = stage(
        spark, bare.select(F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low"), "doc", "version", F.col("position").cast("long")),
        "line_copies",
    )
    order = ["high", "low", F.desc("doc")]
    marks = stage(
        spark,
        hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda rows: stream_repeats(rows, least_documents), MARKS),
        "line_copies",
    )
    # At most two rows for each range.
    tallies = marks.where(F.col("kind") == TALLY).groupBy("high", "low").agg(F.sum("position").alias("documents"), F.max("doc").alias("top"))
    held = marks.where(F.col("kind") == HELD).join(F.broadcast(tallies), ["high", "low"]).where((F.col("documents") >= least_documents) & (F.col("doc") < F.col("top")))
    place = ["doc", "version", F.col("position").cast("int").alias("position")]
    dropped = marks.where(F.col("kind") == DROPPED).select(*place).unionByName(held.select(*place))
    per_document = dropped.groupBy("doc", "version").agg(F.collect_set("position").alias("dropped"))
    return per_document.mapInArrow(_pack, "doc long, version long, keep binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, losses = [], [], []
        for text, keep in zip(batch.column("text"), batch.column("keep")):
            lines = (text.as_py() or "").split("\n")
            counts.append(len(lines))
            if keep.is_valid:
                stays = np.ones(len(lines), bool)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[: len(lines)]
                stays[: len(bits)] = bits
                lines = [line for line, stay in zip(lines, stays) if stay]
            losses.append(counts[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(losses, pa.int64()), pa.array(texts, pa.string())],
            ["id", "n_lines", "n_dropped", "text"],
        )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: int
) -> DataFrame:
    """(id, n_lines, n_dropped, text) for every row of ``docs``: its text without the lines that ``line_bitmaps`` drops.

    ``n_lines`` counts the lines before dropping; a null or empty text is one empty line.
    """
    bitmaps = stage(spark, line_bitmaps(spark, docs, id_column, text_column, **limits), "line_copies")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *_identity(id_column, text_column))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.join(bitmaps, ["doc", "version"], "left").select("id", "text", "keep").mapInArrow(
        _cut, f"id {id_type}, n_lines long, n_dropped long, text string"
    )


def line_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every document."""
    return drop_repeated_lines(spark, docs).select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
