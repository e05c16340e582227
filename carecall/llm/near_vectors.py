"""Near-duplicate vectors by cosine, compared in tiles with the leading principal axes first.

Vectors are rotated onto the corpus's principal axes and dealt into blocks by their place on the first. Near vectors are
near there too, so a block meets only the blocks around it. A tile of dot products is summed over the first
axes; what the other axes can add is bounded by the norms of the rests. Only pairs that can still reach
the threshold are summed in full. Equal vectors are one row with a count, and a tile reports counts and
a spanning forest, so a group of many copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.operators.components import connected_components
from carecall.plans.store import stage

BLOCK_VECTORS = 8192
TILE = 1024
#: Axes that are summed before the first decision.
LEADING = 16
HAIR = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("vector"))
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.reshape(-1))], ["place", "value"])


def _near(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows whose cosine reaches the threshold, some at a time, as a dense group has very many."""
    turned = [x @ axes for x in (a, b)]
    rest = [np.sqrt(np.maximum(0, 1 - (x[:, :LEADING] ** 2).sum(axis=1))) for x in turned]
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            head = turned[0][i : i + TILE, :LEADING] @ turned[1][j : j + TILE, :LEADING].T
            head += rest[0][i : i + TILE, None] * rest[1][None, j : j + TILE]
            left, right = np.nonzero(head >= threshold - 1e-9)
            for k in range(0, len(left), TILE * 64):
                x, y = left[k : k + TILE * 64] + i, right[k : k + TILE * 64] + j
                sure = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
                yield x[sure], y[sure]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes can reach over the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare(axes: np.ndarray, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        block = table.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        table, block = table.take(pa.array(order)), block[order]
        x, ids, copies = _matrix(table.column("vector")), table.column("id"), table.column("copies").to_numpy()
        split = int(np.searchsorted(block, low, "right"))
        links, trees = np.zeros(len(x), np.int64), [np.zeros((2, 0), np.int64)]
        for a, b in _near(x, x, axes, threshold) if low == high else _near(x[:split], x[split:], axes, threshold):
            if low == high:
                a, b = a[a < b], b[a < b]
            else:
                b = b + split
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = _forest(len(x), a, b)
            joined = np.flatnonzero(root != np.arange(len(x)))
            trees.append(np.stack([joined, root[joined]]))
        touched = np.flatnonzero(links)
        root = _forest(len(x), *np.concatenate(trees, axis=1))[touched]
        return pa.table({"id": ids.take(pa.array(touched)), "links": links[touched], "root": ids.take(pa.array(root))})

    return run


def _places(batch: pa.RecordBatch, axis: np.ndarray) -> np.ndarray:
    """Where the vectors lie on an axis. A hair's breadth of chance keeps equal places apart, so that blocks stay even."""
    return _matrix(batch.column("vector")) @ axis + batch.column("chance").to_numpy() * HAIR


def _place(axis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_places(batch, axis))], ["place"])

    return run


def _deal(axis: np.ndarray, cuts: np.ndarray, threshold: float):
    """Give each vector its block, and the first and last block that can hold vectors near it.

    Vectors with this cosine lie at most sqrt(2 - 2 cosine) apart, on any axis.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 3 * HAIR
    edges = np.concatenate([[-np.inf], cuts, [np.inf]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = np.searchsorted(cuts, _places(batch, axis), "right")
                first, last = np.searchsorted(cuts, edges[block] - reach), np.searchsorted(cuts, edges[block + 1] + reach, "right")
                columns = [batch.column(c) for c in ("id", "copies", "vector")] + [pa.array(c) for c in (block, first, last)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "vector", "block", "first", "last"])

    return run


def near_vectors(
    spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Vectors are linked when their cosine in double precision reaches ``threshold``. Null, empty and zero
    vectors, and those with null or non-finite components, have no links; nor have vectors of different
    lengths with each other. Rows with a null id are linked with nothing and are kept.
    """
    x = F.col(vector_column)
    sound = F.col(id_column).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~F.exists(
        x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    ) & F.exists(x, lambda v: v != 0)
    rows = stage(
        spark, vectors.select(F.col(id_column).alias("id"), F.when(sound, x).alias("vector")).withColumn("key", F.sha2(F.to_json(F.struct("vector")), 256)),
        "near_vectors",
    )
    classes = stage(
        spark, rows.where("vector is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "near_vectors",
    )
    kind = rows.schema["id"].dataType.simpleString()
    found = None
    for (width,) in classes.select(F.size("vector")).distinct().collect():  # the few lengths that models give
        part = _links(classes.where(F.size("vector") == width), width, threshold, kind)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], f"id {kind}, links long, root {kind}")
    found = stage(spark, found, "near_vectors")
    components = connected_components(spark, found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = stage(
        spark,
        classes.select("key", "id", "copies").join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")),
        "near_vectors",
    )
    component = F.coalesce("component", "id")
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame, width: int, threshold: float, kind: str) -> DataFrame:
    """Link counts and local roots of every pair of blocks of vectors of one length."""
    vectors = classes.select("id", "copies", "vector")
    moments = vectors.select("vector").mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value"))
    square = np.zeros(width * width)
    for place, value in moments.collect():  # the square of the length, whatever the number of vectors
        square[place] = value
    axes = np.linalg.eigh(square.reshape(width, width))[1][:, ::-1]
    blocks = -(-vectors.count() // BLOCK_VECTORS)
    placed = vectors.withColumn("chance", F.xxhash64("id") / 2.0**63)
    shares = [i / blocks for i in range(1, blocks)]
    cuts = placed.mapInArrow(_place(axes[:, 0]), "place double").approxQuantile("place", shares, 0.1 / blocks) if shares else []
    dealt = placed.mapInArrow(
        _deal(axes[:, 0], np.array(cuts), threshold), f"id {kind}, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, block long, first long, last long"
    )
    spread = dealt.withColumn("other", F.explode(F.sequence("first", "last")))
    spread = spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return spread.select("id", "copies", "vector", "block", "low", "high").groupBy("low", "high").applyInArrow(
        _compare(axes, threshold), f"id {kind}, links long, root {kind}"
    )
