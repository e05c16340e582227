"""Near-duplicate texts: HyperMinHash bands find candidates, full shingle sets confirm them.

1. Each text becomes a sketch of 128 small registers; equal shingle sets fold into one row.
2. Four registers make a band key. Sets that share a key are compared with a few pivots of that
   key only: the members that meet most others there, which in a group of edited copies are the
   least edited ones. So most of a group of any size is joined by a few pairs per member.
3. Pairs whose estimated similarity is far below the threshold go; the rest are confirmed on
   their full sets. Confirmed links make the components.
4. Members that share a key but are neither compared nor in one component yet may still be linked,
   such as two texts of a family whose other members all lie below the threshold. They are matched
   exactly: two similar sets must share one of their rarest shingles, so each set is looked up by
   those. What all of a family shares is common, and brings no pairs by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm.batches import small_batches
from carecall.llm.shingles import jaccard_counts, shingle_sets, slices, text_bytes
from carecall.llm.sketches import estimate_jaccard, registers
from carecall.operators.components import connected_components
from carecall.plans.store import stage

PIVOTS = 4
#: How far below the threshold an estimate may lie: five standard deviations of 128 registers.
SLACK = 0.2
#: Bits of the filter that tells which texts may share a band; its size does not grow with the data.
FILTER_BITS = 1 << 23
#: Counters that tell common shingles from rare ones; shingles share them by hash, so their number does not grow with the data.
COUNTERS = 1 << 20


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(batch.column("text"))
    for a, e in slices(offsets):
        yield batch.column("id").slice(a, e - a), *shingle_sets(data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a])


def _binary(rows: list[bytes | None]) -> pa.Array:
    return pa.array(rows, pa.binary())


def _bands(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    keys = np.ascontiguousarray(registers(values, bounds)).view(np.int64)
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, values, bounds in _sets(batch):
            own = [values[a:e].tobytes() for a, e in zip(bounds[:-1], bounds[1:])]
            keys = [hashlib.blake2b(x, digest_size=16).digest() if x else None for x in own]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(bounds)), _binary(keys), _bands(values, bounds)], ["id", "size", "set_key", "bands"]
            )


def _marked_sets(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Full sets of the texts whose id is marked in the filter."""
    for batch in batches:
        spot = batch.column("spot").to_numpy()
        yield from _sets(batch.filter(pa.array((marked[spot >> 6] >> (spot & 63)) & 1 == 1)))


def _keep_sets(marked: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, bounds in _marked_sets(batches, marked):
            own = [values[a:e].tobytes() for a, e in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([ids, _binary(own)], ["id", "shingles"])

    return run


def _counter(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(COUNTERS)).astype(np.int64)


def _count(marked: np.ndarray):
    """How often the shingles of each counter stand in the marked texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for _, values, _ in _marked_sets(batches, marked):
            np.add.at(counts, _counter(values), 1)
        met = pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["counter", "n"])
        yield from (met.slice(at, 1 << 16) for at in range(0, len(met), 1 << 16))

    return run


def _rarest(marked: np.ndarray, common: np.ndarray, percent: int):
    """The shingles by which a marked text can be found: its rarest, as many as a similar set may lack, and one more.

    ``place`` is the shingle's rank in the text; ``common`` tells for each counter how common its shingles are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, bounds in _marked_sets(batches, marked):
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, common[_counter(values)], row))
            place = np.arange(len(values)) - bounds[:-1][row]
            first = place <= (sizes - -(-percent * sizes // 100))[row]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[first])), pa.array(sizes[row[first]]), pa.array(place[first]),
                 pa.array(values[order][first].view(np.int64))],
                ["id", "size", "place", "shingle"],
            )

    return run


def _estimate(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (
                np.ascontiguousarray(batch.column(c).flatten().to_numpy()).view(np.uint16).reshape(batch.num_rows, -1)
                for c in ("bands_a", "bands_b")
            )
            sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            likely = estimate_jaccard(a, b, *sizes) >= threshold - SLACK
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return run


def _confirm(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sure = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                shared, union = jaccard_counts(*(np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)))
                sure.append(100 * shared >= round(100 * threshold) * union)
            yield batch.select(["a", "b"]).filter(pa.array(sure, pa.bool_()))

    return run


def _mark(members: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hashed ids of all members set."""
    words = members.select(_spot("id").alias("spot")).groupBy(F.shiftright("spot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")
    )
    marked = np.zeros(FILTER_BITS >> 6, np.int64)
    for r in words.collect():  # at most FILTER_BITS / 64 rows
        marked[r.word] = r.bits
    return marked


def _spot(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _side(df: DataFrame, name: str, **columns: str) -> DataFrame:
    return df.select(F.col("id").alias(name), *(F.col(c).alias(f"{c2}_{name}") for c2, c in columns.items()))


def _confirmed(spark: SparkSession, texts: DataFrame, classes: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    kind = texts.schema["id"].dataType.simpleString()
    sketch = {"size": "size", "bands": "bands"}
    likely = stage(
        spark,
        pairs.join(_side(classes, "a", **sketch), "a").join(_side(classes, "b", **sketch), "b")
        .mapInArrow(_estimate(threshold), f"a {kind}, b {kind}"),
        "near_text",
    )
    compared = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stage(
        spark,
        texts.where("id is not null").withColumn("spot", _spot("id"))
        .mapInArrow(_keep_sets(_mark(compared)), f"id {kind}, shingles binary"),
        "near_text",
    )
    full = {"set": "shingles"}
    return likely.join(_side(sets, "a", **full), "a").join(_side(sets, "b", **full), "b").mapInArrow(
        _confirm(threshold), f"a {kind}, b {kind}"
    )


def _similar_pairs(spark: SparkSession, texts: DataFrame, unsettled: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of unsettled texts of different components that can reach the threshold.

    Sets of m and n shingles reach it if they share at least ``needed`` of them. In an order common to all, the
    first shared one then has ``needed`` - 1 more behind it in both sets, which bounds its place in each.
    """
    kind, percent = texts.schema["id"].dataType.simpleString(), round(100 * threshold)
    if unsettled.isEmpty():
        return unsettled.select(F.col("id").alias("a"), F.col("id").alias("b"))
    marked = _mark(unsettled)
    spots = texts.where("id is not null").withColumn("spot", _spot("id"))
    found = spots.mapInArrow(_count(marked), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)  # 8 MB, whatever the number of rows
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    common = np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8)  # one byte each, as every Python worker gets them
    keys = stage(
        spark,
        spots.mapInArrow(_rarest(marked, common, percent), f"id {kind}, size long, place long, shingle long").join(unsettled, "id"),
        "near_text",
    )
    # the smaller set of a pair needs fewer keys, as the larger one must share more with it
    short = keys.where(F.col("place") <= F.col("size") - F.ceil(2 * percent * F.col("size") / (100 + percent)))
    needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    return (
        keys.alias("x").join(short.alias("y"), "shingle")
        .where("x.component != y.component and (x.size > y.size or x.size = y.size and x.id > y.id)")
        .where((F.col("x.place") + needed <= F.col("x.size")) & (F.col("y.place") + needed <= F.col("y.size")))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.75
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when the Jaccard similarity of their sets of distinct five-word shingles is at
    least ``threshold``; a component is everything reachable by links and is named by its smallest
    id, whose row is kept. A text without words has an empty set and no links. Repeated ids are
    treated row by row and end in one component if one of their texts is linked. A row with a null
    id belongs to no component of others: its component_id is null and it is kept.
    """
    with small_batches(spark):  # every step in Python has run and is stored when this ends
        return _grouped(spark, docs, id_column, text_column, threshold)


def _grouped(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str, threshold: float) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketched = stage(
        spark, texts.mapInArrow(_sketch, f"id {kind}, size long, set_key binary, bands array<bigint>"), "near_text"
    )
    classes = stage(
        spark,
        sketched.where("set_key is not null and id is not null")
        .groupBy("set_key").agg(F.min(F.struct("id", "size", "bands")).alias("s")).select("set_key", "s.*"),
        "near_text",
    )
    keyed = classes.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("band"))
    shared = stage(spark, keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "near_text")
    members = stage(spark, keyed.join(shared, "band"), "near_text")
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = stage(spark, members.join(met, "id").select("band", "id", "met"), "near_text")

    def rank(k: int) -> F.Column:  # the first pivot has met most others; the next ones take turns near the top
        luck = F.lit(1.0) if k == 0 else 0.5 + F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1024)) / 2048
        return F.struct((F.col("met") * luck).alias("score"), F.col("id"))

    pivots = stage(
        spark,
        members.groupBy("band").agg(*(F.max(rank(k))["id"].alias(f"p{k}") for k in range(PIVOTS)))
        .select("band", F.array_distinct(F.array(*(f"p{k}" for k in range(PIVOTS)))).alias("pivots")),
        "near_text",
    )
    pairs = (
        members.join(pivots, "band").select("id", F.explode("pivots").alias("pivot")).where("id != pivot")
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirmed(spark, texts, classes, pairs, threshold)

    found = stage(spark, connected_components(spark, confirmed(pairs)), "near_text")
    placed = members.join(found, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = apart.where("low != high").join(pivots, "band").where(F.size("pivots") < F.col("n") - 1)
    unsettled = stage(spark, placed.join(apart.select("band"), "band", "left_semi").select("id", "component").distinct(), "near_text")
    links = confirmed(_similar_pairs(spark, texts, unsettled, threshold))
    own = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    between = links.join(own("a"), "a", "left").join(own("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")
    )
    merged = stage(spark, connected_components(spark, between).withColumnRenamed("component", "whole"), "near_text")
    named = stage(
        spark,
        classes.select("set_key", "id").join(found, F.col("id") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "id").alias("part"))
        .join(merged, F.col("part") == F.col("node"), "left")
        .select("set_key", F.coalesce("whole", "part").alias("class_component")),
        "near_text",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id"))
    return sketched.join(named, "set_key", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
