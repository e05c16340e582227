"""Removing passages that stand anywhere else in the corpus, by prefix-free parsing.

A rolling hash cuts texts into phrases at triggers (see ``phrases``). Every window of 200 bytes belongs to
one trigger, so the corpus parses into contexts: a trigger with all bytes of its windows. Equal windows
have equal triggers. So a trigger string that stands once settles all its windows, and so does a
context that stands twice. What is left are the places where repeats begin and end: different contexts of one
trigger string. They form a dictionary that holds each distinct context once. Its suffixes are sorted for each
trigger string, and suffixes that share their first 200 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm.phrases import TRIGGER, RollingHash, last_minima, suffix_ranks
from carecall.llm.shingles import SLICE_BYTES, mix, slices, text_bytes
from carecall.plans.store import stage

WINDOW = 200
#: Contexts of one trigger string that a task may hold; those of more common ones are counted by Spark.
HELD_CONTEXTS = 5_000


def _contexts(batch: pa.RecordBatch, window: int) -> Iterator[dict]:
    """The contexts of each slice of texts, as arrays; places count from the start of the text."""
    data, offsets = text_bytes(batch.column("text"))
    docs = batch.column("doc").to_numpy()
    for a, e in slices(offsets):
        part, bounds = data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a]
        rolling = RollingHash(part)
        lowest = last_minima(rolling.every(TRIGGER), window - TRIGGER + 1)
        row = np.repeat(np.arange(e - a), np.diff(bounds))[: len(lowest)]
        start = np.flatnonzero(np.arange(len(lowest)) + window <= bounds[1:][row])
        if not len(start):
            continue
        trigger = lowest[start]
        new = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (start[1:] != start[:-1] + 1)]))
        last = start[np.append(new[1:] - 1, len(start) - 1)]
        first, trigger = start[new], trigger[new]
        size = last - first + 1
        shape = mix(((trigger - first) * 65536 + size).astype(np.uint64))
        yield {
            "key": rolling(trigger, trigger + TRIGGER).view(np.int64),
            "context": (rolling(first, last + window) ^ shape).view(np.int64),
            "doc": docs[a + row[first]], "start": first - bounds[row[first]], "size": size,
        }


def _parse(window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _contexts(batch, window):
                yield pa.RecordBatch.from_arrays([pa.array(found[c]) for c in columns], columns)

    return run


def _cut_contexts(window: int):
    """The bytes of the contexts listed for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, e in slices(offsets):
                listed = batch.column("contexts").slice(a, e - a)
                row, found = listed.value_parent_indices().to_numpy(), listed.flatten()
                key, start, size = (found.field(c) for c in ("key", "start", "size"))
                first = offsets[a:e][row] + start.to_numpy()
                own = [data[i:j].tobytes() for i, j in zip(first, first + size.to_numpy() + window - 1)]
                yield pa.RecordBatch.from_arrays(
                    [key, batch.column("doc").slice(a, e - a).take(pa.array(row)), start, pa.array(own, pa.binary())],
                    ["key", "doc", "start", "bytes"],
                )

    return run


def _windows(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the row of every window of the contexts."""
    sizes = np.diff(bounds) - window + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Neighbouring windows as one run."""
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])) if len(doc) else doc
    size = np.diff(np.append(new, len(doc)))
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(size)], ["doc", "start", "size"])


def _by_trigger(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` that hold all contexts of their trigger strings; few suffixes sort faster than many."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    part = bounds[ends] // SLICE_BYTES
    cuts = ends[np.append(part[1:] != part[:-1], True)].tolist()
    return zip([0, *cuts], cuts)


def _repeated_windows(window: int):
    """Runs of windows that stand in two contexts; the contexts come sorted by trigger string."""

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        data, bounds = text_bytes(table.column("bytes"))
        docs, starts = table.column("doc").to_numpy(), table.column("start").to_numpy()
        for a, e in _by_trigger(table.column("key").to_numpy(), bounds):
            own = bounds[a : e + 1] - bounds[a]
            row, place = _windows(own, window)
            ranks = suffix_ranks(data[bounds[a] : bounds[e]], window)[own[row] + place]
            hit = np.bincount(ranks)[ranks] > 1
            yield _runs(docs[a + row[hit]], starts[a + row[hit]] + place[hit])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:  # all contexts of the earlier trigger strings are here
                yield from settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and len(keys) and held[-1].column("key")[0].as_py() != keys[0]:
                yield from settle(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from settle(pa.Table.from_batches(held))

    return run


def _list_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("bytes"))
            row, place = _windows(bounds, window)
            hashes = RollingHash(data)(bounds[row] + place, bounds[row] + place + window)
            doc, start = batch.column("doc").to_numpy()[row], batch.column("start").to_numpy()[row] + place
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(doc), pa.array(start)], ["window", "doc", "start"])

    return run


def repeated_runs(spark: SparkSession, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, start, size): runs of window starts whose bytes stand somewhere else too.

    ``texts`` has a number ``doc`` and a ``text``. Runs may touch or overlap.
    """
    columns = ["key", "context", "doc", "start", "size"]
    keys = texts.mapInArrow(_parse(window, ["key"]), "key long")
    keys = stage(spark, keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeats")
    parsed = texts.mapInArrow(_parse(window, columns), "key long, context long, doc long, start long, size long")
    repeated = stage(spark, parsed.join(keys, "key"), "repeats")
    classes = stage(
        spark, repeated.groupBy("key", "context").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "size")).alias("at")), "repeats"
    )
    whole = repeated.join(classes.where("copies > 1").select("key", "context"), ["key", "context"]).select("doc", "start", "size")
    mixed = stage(spark, classes.groupBy("key").agg(F.count("*").alias("contexts")).where("contexts > 1"), "repeats")
    # only these contexts are read again, so the work keeps to their number however many others the texts hold
    open_ends = classes.join(mixed, "key").groupBy("at.doc").agg(F.collect_list(F.struct("key", "at.start", "at.size")).alias("contexts"))
    contexts = texts.join(open_ends, "doc").select("doc", "text", "contexts").mapInArrow(
        _cut_contexts(window), "key long, doc long, start long, bytes binary"
    )
    common = mixed.where(F.col("contexts") > HELD_CONTEXTS).select("key")
    if common.isEmpty():
        few, many = contexts, None
    else:
        contexts = stage(spark, contexts, "repeats")
        few, many = contexts.join(common, "key", "left_anti"), contexts.join(common, "key", "left_semi")
    schema = "doc long, start long, size long"
    ends = few.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated_windows(window), schema)
    if many is not None:
        listed = many.mapInArrow(_list_windows(window), "window long, doc long, start long")
        again = listed.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        ends = ends.unionByName(listed.join(again, "window").select("doc", "start", F.lit(1).cast("long").alias("size")))
    return whole.unionByName(ends)


def _remove(window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = (text.as_py() or "").encode()
                gone: list[list[int]] = []
                for run_ in sorted(runs.as_py() or (), key=lambda r: r["start"]):
                    start, end = run_["start"], run_["start"] + run_["size"] + window - 1
                    if gone and start <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], end)
                    else:
                        gone.append([start, end])
                edges = [0, *(x for span in gone for x in span), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                sizes.append(len(data))
                removed.append(len(data) - len(left))
                spans.append(gone)
                kept.append(left if keep_text else hashlib.sha256(left).hexdigest())
            counts = [pa.array(c, pa.int64()) for c in (sizes, removed, [len(s) for s in spans])]
            extra = [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))] if keep_text else [pa.array(kept, pa.string())]
            names = ["id", "n_bytes", "n_removed", "n_spans", *(["kept", "spans"] if keep_text else ["kept_sha256"])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, *extra], names)

    return run


def remove_repeats(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, digests: bool = False
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept, spans) for every row.

    A byte goes if a string of ``window`` bytes covers it that also starts anywhere else, in the same text
    or another one. ``kept`` holds the other bytes (cuts may split a character), ``spans`` the removed
    ranges; with ``digests`` only their SHA-256 is given, as kept_sha256. Null counts as empty. Shorter texts
    stay whole. A repeated row repeats all its text.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    runs = repeated_runs(spark, texts.select("doc", "text"), window)
    runs = stage(spark, runs.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("start", "size")).alias("runs")), "repeats")
    kind = texts.schema["id"].dataType.simpleString()
    result = "kept_sha256 string" if digests else "kept binary, spans array<array<bigint>>"
    return (
        texts.join(runs, F.col("doc") == F.col("_doc"), "left").select("id", "text", "runs")
        .mapInArrow(_remove(window, not digests), f"id {kind}, n_bytes long, n_removed long, n_spans long, {result}")
        .withColumnRenamed("id", id_column)
    )


def repeat_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return remove_repeats(spark, docs, digests=True)
