"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled by a hash of their id and read as one stream of words, cut into
blocks of equal length; the stream may be read ``passes`` times. The slots of the mix are the points
of the van der Corput sequence; a point falls into one source's share of the weights, and the k-th
slot of a source takes its k-th block. So every stretch of the mix holds the sources near their
weights, and a rerun gives the same mix. Each source is read to its target exactly: its last block is cut
there, and blocks that no point fell to follow at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.llm.offsets import running_start
from carecall.plans.store import stage

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
PASSES = 2
MOST_BLOCK_WORDS = 4096
LEAST_SLOTS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME, passes: int = PASSES
) -> DataFrame:
    """(source, source_size, target): words wanted of each source.

    Sources take the weights in turn by code point, null last, and share ``volume`` times all words. A
    target stops at ``passes`` times its source; the others share the excess by weight. Sources are
    filled in the order in which they would reach their stop: the first that does not reach it with
    what is left shows the level for all after it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    stop = passes * F.col("source_size")
    rows = per_source.withColumn("weight", weight).withColumn("stop_at", stop / F.col("weight"))
    order = Window.orderBy("stop_at", F.col("source").asc_nulls_last())
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(earlier), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("stop_at") >= F.col("level"), F.struct("stop_at", "level"))).over(everything)["level"]
    return rows.withColumn("common", level).select(
        "source", "source_size", F.least(stop, F.coalesce(F.col("common") * F.col("weight"), stop)).cast("double").alias("target")
    )


def _schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """(source, block, slot): which source each slot takes, and which of its blocks; ``wanted`` blocks of each."""
    ahead = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("target").over(Window.partitionBy())
    low = F.coalesce(F.sum("target").over(ahead), F.lit(0.0)) / whole
    shares = targets.where("target > 0").select("source", low.alias("low"), (low + F.col("target") / whole).alias("high"))
    cells = 1024  # equal cells of the unit interval make the lookup an equality join
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    bits = 40
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("double") / float(1 << bits)
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    taken = stage(
        spark,
        points.join(shares, "cell").where("point >= low and point < high")
        .select("slot", "source", F.floor(F.col("slot") / 65536).alias("stretch"), F.lit(1).alias("one")),
        "mixing",
    )
    met = taken.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("met"))
    known = targets.select("source", "wanted").join(met, F.col("source").eqNullSafe(F.col("_source")), "left")
    late = known.withColumn("met", F.coalesce("met", F.lit(0))).where("met < wanted").select(
        "source", F.explode(F.sequence("met", F.col("wanted") - 1)).alias("block")
    )
    late = late.withColumn("slot", slots - 1 + F.row_number().over(Window.orderBy("block", F.col("source").asc_nulls_last())))
    placed = running_start(taken, "source", "stretch", ["slot"], "one", "block").select("source", "block", "slot")
    return placed.unionByName(late)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    volume: float = VOLUME,
    passes: int = PASSES,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the pieces of them that the mix takes.

    Documents: (row, id, source, size, source_size, target), one for every row of ``docs``. Pieces: (row,
    pass, slot, words): ``words`` words of the document in that pass stand in that slot. Texts without words
    are in no piece. Repeated ids are separate documents.
    """
    sizes = stage(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing",
    )
    n, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, min(MOST_BLOCK_WORDS, int(words * volume) // LEAST_SLOTS))
    targets = stage(spark, source_targets(sizes, weights, volume, passes), "mixing")
    ranges = max(16, n // 100_000)
    shuffled = sizes.where("size > 0").withColumn("luck", F.xxhash64("id", F.lit("mix")))
    shuffled = shuffled.withColumn("range", F.floor((F.col("luck") / 2.0**64 + 0.5) * ranges))
    shuffled = running_start(shuffled, "source", "range", ["luck", "row"], "size", "start")
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    end = F.ceil(F.round("target", 3))
    same = F.col("source").eqNullSafe(F.col("_source"))
    again = shuffled.join(known, same).select(
        "row", "source", "size", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"),
        (F.col("start") + F.col("pass") * F.col("source_size")).alias("start"), end.alias("end"),
    )
    cut = again.where("start < end").select(
        "*", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.least(F.col("start") + F.col("size"), "end") - 1) / block))).alias("at")
    )
    plan = _schedule(spark, targets.withColumn("wanted", F.ceil(end / block)), -(-int(words * volume) // block)).withColumnRenamed("source", "_source")
    overlap = F.least(F.col("start") + F.col("size"), (F.col("at") + 1) * block, "end") - F.greatest(F.col("start"), F.col("at") * block)
    pieces = cut.join(plan, same & (F.col("at") == F.col("block"))).select("row", "pass", "slot", overlap.alias("words"))
    return sizes.join(known, same).drop("_source"), pieces


def mix_shares(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words of each document, and how many the mix takes of it."""
    rows, pieces = mix_sources(spark, docs)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
