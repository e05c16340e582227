"""The main text of web pages, by a wrapper learned for each host.

Pages become trees of containers. All tree shapes of a host are matched with its most common shape, so
that the same slot of the layout is known on every page. A slot whose text is the same on most pages of
the host is template, as is one made of links or named as a part beside the main text; slots that vary are
content. Where a layout has an article or main element, only slots inside it are content, linked headlines and
lists included; a part whose name hints at something beside the text goes if its slot is template too. Paragraphs in a row share a slot, so a text that returns on most pages with its slot is left out
by itself, inside an article too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm import dom
from carecall.plans.store import stage

#: A slot is template if at least so many different pages show it and most of them show one text.
LEAST_PAGES = 5
CONSTANT_SHARE = 0.5
LINK_SHARE = 0.6


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("node", pa.int32()), ("text", pa.string()), ("links", pa.int32())])
    for batch in batches:
        shapes, blocks = [], []
        for html in batch.column("html"):
            root, found = dom.parse(html.as_py() or "")
            numbers: dict[int, int] = {}
            shapes.append(json.dumps(dom.shape_of(root, numbers, [0]), separators=(",", ":")))
            blocks.append([{"node": numbers[id(n)], "text": t, "links": k} for n, t, k in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), batch.column("url"), pa.array(shapes, pa.string()), pa.array(blocks, pa.list_(block))],
            ["page", "url", "shape", "blocks"],
        )


def _tuples(shape: list) -> dom.Shape:
    return shape[0], tuple(map(_tuples, shape[1]))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each place of a shape lies in the host's common shape, and what its labels say.

    A place without a partner is a slot of its own, named by its labels.
    """
    for batch in batches:
        rows = []
        for host, layout, shape, common in zip(*(batch.column(c).to_pylist() for c in ("host", "layout", "shape", "common"))):
            own, other = _tuples(json.loads(shape)), _tuples(json.loads(common))
            partner = dict(dom.match(own, other)[1])
            for place, path in enumerate(dom.labels(own)):
                tags = [p.rstrip("!?").split(".")[0] for p in path]
                slot = f"#{partner[place]}" if place in partner else "/".join(path)
                ends = {p[-1:] for p in path}
                rows.append((host, layout, place, slot, "!" in ends, "?" in ends, any(t in dom.MAIN for t in tags)))
        names = ["host", "layout", "node", "slot", "beside", "hinted", "main"]
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def main_text(
    spark: SparkSession, pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """(id, url, text, blocks) for every row: the content blocks in page order, and joined by an empty line.

    Character references are decoded and white space inside a block is one space. Null or empty html, and pages
    without content, give an empty text. Pages without a url share one layout; repeated rows are separate pages.
    """
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    parsed = rows.mapInArrow(
        _parse, f"page {kinds['page']}, url {kinds['url']}, shape string, blocks array<struct<node:int,text:string,links:int>>"
    )
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][^:/?#]*://(?:[^@/?#]*@)?([^/?#]*)", 1)), F.lit(""))
    parsed = stage(spark, parsed.withColumn("host", host).withColumn("layout", F.xxhash64("shape")), "page_text")
    shapes = stage(spark, parsed.groupBy("host", "layout", "shape").agg(F.count("*").alias("n")), "page_text")
    common = shapes.groupBy("host").agg(F.max(F.struct("n", "shape"))["shape"].alias("common"))
    slots = stage(
        spark,
        shapes.join(common, "host").select("host", "layout", "shape", "common")
        .mapInArrow(_slots, "host string, layout long, node int, slot string, beside boolean, hinted boolean, main boolean"),
        "page_text",
    )
    # Copies of a page count once, or their text would look like a template's. Only hashes of the texts travel.
    texts = F.transform("blocks", lambda b: F.struct(
        b["node"].alias("node"), F.xxhash64(b["text"]).alias("text"), F.length(b["text"]).alias("chars"), b["links"].alias("links")
    ))
    hashed = parsed.select("host", "layout", texts.alias("texts"))
    once = hashed.withColumn("whole", F.xxhash64(F.col("texts.text"))).dropDuplicates(["host", "layout", "whole"])
    once = stage(spark, once.select("host", "layout", F.array_distinct("texts").alias("texts")), "page_text")
    per_text = once.select("host", "layout", F.explode("texts").alias("b")).groupBy("host", "layout", "b.node", "b.text").agg(
        F.count("*").alias("n"), F.sum("b.chars").alias("chars"), F.sum("b.links").alias("links")
    )
    per_slot_text = per_text.join(slots, ["host", "layout", "node"]).groupBy("host", "slot", "text").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    per_slot_text = stage(spark, per_slot_text, "page_text")
    per_slot = per_slot_text.groupBy("host", "slot").agg(
        F.sum("n").alias("shown"), F.max("n").alias("same"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    constant = (F.col("shown") >= LEAST_PAGES) & (F.col("same") > CONSTANT_SHARE * F.col("shown"))
    template = constant | (F.col("links") > LINK_SHARE * F.col("chars"))
    layouts = once.groupBy("host", "layout").agg(F.count("*").alias("pages"))
    places = slots.select("host", "layout", "slot").distinct().join(layouts, ["host", "layout"]).groupBy("host", "slot").agg(F.sum("pages").alias("pages"))
    returning = (
        per_slot_text.where(F.col("n") >= LEAST_PAGES)
        .join(places, ["host", "slot"]).where(F.col("n") > CONSTANT_SHARE * F.col("pages"))
        .groupBy("host", "slot").agg(F.collect_set("text").alias("returning"))
    )
    framed = slots.groupBy("host", "layout").agg(F.max("main").alias("framed"))
    is_template = F.coalesce("template", F.lit(False))
    content = F.when(F.col("framed"), F.col("main") & ~(F.col("hinted") & is_template)).otherwise(~is_template) & ~F.col("beside")
    wrappers = stage(
        spark,
        slots.join(per_slot.select("host", "slot", template.alias("template")), ["host", "slot"], "left").join(framed, ["host", "layout"])
        .where(content).join(returning, ["host", "slot"], "left")
        .groupBy("host", "layout")
        .agg(F.map_from_entries(F.collect_list(F.struct("node", F.coalesce("returning", F.expr("cast(array() as array<bigint>)"))))).alias("content")),
        "page_text",
    )
    kept = F.transform(F.filter("blocks", lambda b: ~F.array_contains(F.col("content")[b["node"]], F.xxhash64(b["text"]))), lambda b: b["text"])
    return parsed.join(wrappers, ["host", "layout"], "left").select(
        F.col("page").alias(id_column), F.col("url").alias(url_column), F.coalesce(kept, F.array()).alias("blocks")
    ).withColumn("text", F.array_join("blocks", "\n\n"))


def page_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars)."""
    return main_text(spark, pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
