"""Conversations rebuilt from quotations in plain-text messages.

Lines that begin with ``>`` quote another message, and more marks quote what that one quoted. Neighbouring lines
of one level are a passage. A passage, each of its paragraphs and each of its lines are looked up, by a hash of the
normalised text, among those that messages wrote themselves, so a quotation may leave out parts. A message answers
the one whose words it quotes at the first level, or at the next deeper one if that message is not there; answers
make conversations, in which the quotations are no longer needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm.offsets import running_start
from carecall.plans.store import stage

MARKS = r"^[ \t]*((?:>[ \t]?)+)"


def _passages(text: str) -> F.Column:
    """Array of (level, text): runs of lines with equally many quotation marks; empty lines join what is before."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", ""))
    lines = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n"),
        lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, MARKS, "").alias("text")),
    )
    # a line joins the passage before it if the levels agree; the finished passages stay in ``done``
    none = F.lit(None).cast("struct<level:int,text:string>")
    start = F.struct(F.expr("cast(array() as array<struct<level:int,text:string>>)").alias("done"), none.alias("last"))
    joined = lambda state, line: F.struct(
        state["done"].alias("done"), F.struct(state["last"]["level"].alias("level"), F.concat_ws("\n", state["last"]["text"], line["text"]).alias("text")).alias("last")
    )
    begun = lambda state, line: F.struct(
        F.when(state["last"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["last"]))).alias("done"), line.alias("last")
    )
    same = lambda state, line: (state["last"]["level"] == line["level"]) | ((line["level"] == 0) & (F.trim(line["text"]) == "") & state["last"].isNotNull())
    return F.aggregate(
        lines, start, lambda state, line: F.when(same(state, line), joined(state, line)).otherwise(begun(state, line)),
        lambda state: F.concat(state["done"], F.array(state["last"])),
    )


def _pieces(text: F.Column) -> F.Column:
    """The passage, its paragraphs and its lines."""
    return F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n")))


def _normal(text: F.Column) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _first_messages(spark: SparkSession, parents: DataFrame) -> DataFrame:
    """(id, first) for every answer: the message at the top of its thread.

    An answer that has not reached the top yet takes over what the message it points at has found, which doubles
    its reach in each round. Answers come after what they answer, so there are no circles.
    """
    known = climbing = parents.select("id", F.col("parent_id").alias("up"), F.lit(False).alias("at_top"))
    arrived = []
    while True:
        above = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("at_top").alias("next_at_top"))
        moved = stage(
            spark,
            climbing.join(above, "up", "left").select(
                "id", F.coalesce("next", "up").alias("up"), F.coalesce("next_at_top", F.lit(True)).alias("at_top")
            ),
            "quotations",
        )
        arrived.append(moved.where("at_top"))
        climbing = moved.where("not at_top")
        if climbing.isEmpty():
            return reduce(DataFrame.unionByName, arrived).select("id", F.col("up").alias("first"))
        known = reduce(DataFrame.unionByName, arrived, climbing)


def link_quotations(
    spark: SparkSession, messages: DataFrame, id_column: str = "message_id", text_column: str = "text",
    order_column: str = "sent", channel_column: str = "channel",
) -> DataFrame:
    """(id, conversation_id, parent_id, position, text) for every message with an id.

    Quotations are looked up within a channel, among messages sent earlier (ties by id). Of several authors of
    a piece the first counts; of several quoted messages the one at the lowest level, then the one with the longest
    piece. A conversation is
    named by its first message; ``position`` counts its messages in the order they were sent, so an
    answer follows what it answers. ``text`` is what the message wrote itself. Repeated ids are one message, the
    one with the smallest text; rows with a null id are left out, as nothing can refer to them. A quotation
    that nobody wrote links nothing.
    """
    rows = messages.select(
        F.col(id_column).alias("id"), F.col(channel_column).alias("channel"), F.col(order_column).alias("sent"), F.col(text_column).alias("raw")
    ).where("id is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("raw", "channel", "sent")).alias("m")).select("id", "m.*")
    rows = stage(spark, rows.select("id", "channel", "sent", _passages("raw").alias("passages")), "quotations")
    parts = rows.select("id", "channel", "sent", F.explode("passages").alias("p")).select(
        "id", "channel", "sent", "p.level", F.explode(_pieces(F.col("p.text"))).alias("piece")
    ).withColumn("words", _normal(F.col("piece"))).drop("piece").where("words != ''").withColumn("hash", F.sha2("words", 256))
    own = stage(
        spark, parts.where("level = 0").groupBy("channel", "hash").agg(F.min(F.struct("sent", "id")).alias("author")), "quotations"
    )
    quoted = parts.where("level > 0").withColumn("length", F.length("words")).drop("words")
    same_channel = F.col("q.channel").eqNullSafe(F.col("o.channel")) & (F.col("q.hash") == F.col("o.hash"))
    parents = stage(
        spark,
        quoted.alias("q").join(own.alias("o"), same_channel).where(F.col("author") < F.struct("q.sent", "q.id"))
        .groupBy("q.id").agg(F.max(F.struct(-F.col("level"), "length", "author"))["author"]["id"].alias("parent_id")),
        "quotations",
    )
    found = _first_messages(spark, parents)
    text = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: F.trim(p["text"])), "\n")
    linked = stage(
        spark,
        rows.join(parents, "id", "left").join(found, "id", "left").select(
            "id", F.coalesce("first", "id").alias("conversation_id"), "parent_id", "sent", F.trim(text).alias("text"),
            F.lit(1).alias("one"), F.coalesce(F.floor(F.unix_seconds(F.col("sent").cast("timestamp")) / 86_400), F.lit(-1)).alias("day"),
        ),
        "quotations",
    )
    placed = running_start(linked, "conversation_id", "day", ["sent", "id"], "one", "position")
    return placed.select(F.col("id").alias(id_column), "conversation_id", "parent_id", "position", "text")
