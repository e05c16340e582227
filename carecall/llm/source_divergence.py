"""How far the sources of each language differ in the words they use, and which words set a source apart.

The comparison of all sources over all terms is a cube, cut along its three axes: a task owns the cell of one block of
sources, another block of sources and a block of terms. It gets the two blocks' shares for its terms, adds up the
divergence of every pair of sources there, and the cells of a pair are added along the axis of terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.plans.store import stage

#: Terms hold ASCII letters and all characters beyond ASCII; the rest becomes a space.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c) in string.ascii_letters else 32 for c in range(256))
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SOURCES_IN_BLOCK = 32
TERMS_IN_BLOCK = 4096
#: Entries that a task counts before it passes them on, and bytes of a text that it splits at a time.
MOST_ENTRIES = 400_000
PIECE = 1 << 20
COUNTS = "lang string, source string, term string, documents long, n long"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a stretch at a time."""
    text, start = text.translate(FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of (lang, source, term); a row without a term stands for the group itself."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in uses]
        rows += [(*group, term.decode(), documents[group][term], n) for group, terms in uses.items() for term, n in terms.items()]
        uses.clear()
        documents.clear()
        types = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], [c.split()[0] for c in COUNTS.split(", ")])

    entries = 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            terms, own = uses[lang, source], set()
            entries -= len(terms)
            for piece in _pieces(text.as_py()):
                terms.update(piece)
                own.update(piece)
            documents[lang, source].update(own)
            entries += len(terms)
            if entries > MOST_ENTRIES:
                entries = 0
                yield flush()
    yield flush()


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, exact for counts of any size."""
    return F.expr(f"1 + {SCALE} * CAST({n} + 2 AS DECIMAL(20, 0)) div ({total} + 2 * {terms})")


def _compare(cell: pa.Table) -> pa.Table:
    """Partial divergences of all pairs of sources in one cell, smaller number first.

    A row with a negative slot stands for a source, with the share of the terms it lacks; the others are its terms.
    """
    slot, number, share = (cell.column(c).to_numpy() for c in ("slot", "number", "share"))
    heads = np.flatnonzero(slot < 0)
    heads = heads[np.argsort(number[heads])]
    numbers, width = number[heads], cell.column("terms").to_numpy()[heads[0]]
    shares = np.repeat(share[heads][:, None], width, axis=1)
    used = slot >= 0
    shares[np.searchsorted(numbers, number[used]), slot[used]] = share[used]
    names, own = cell.column("source").take(pa.array(heads)).to_pylist(), cell.column("own").to_numpy()[heads]
    left, right = cell.column("left")[0].as_py(), cell.column("right")[0].as_py()
    found = []
    for i in np.flatnonzero(own == left):
        others = np.flatnonzero((own == right) & (numbers > numbers[i]))
        gap = shares[others] - shares[i]
        values = (gap * gap // (shares[others] + shares[i])).sum(axis=1)
        found += [(names[i], names[j], int(value)) for j, value in zip(others, values)]
    source, item, value = zip(*found) if found else ((), (), ())
    lang = [cell.column("lang")[0].as_py()] * len(found)
    return pa.table({"lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(
    spark: SparkSession,
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): the other sources of the language by divergence (part ``pair``), and the
    terms that a source uses more than its language does (part ``term``, the first ``top_terms``).

    A language keeps the terms of at least ``least_documents`` of its documents. Nulls count as empty. A source without
    any kept term is compared too; if the language keeps none, all its divergences are 0.
    """
    empty = lambda c: F.coalesce(c, F.lit(""))
    named = docs.select(empty(lang_column).alias("lang"), empty(source_column).alias("source"), empty(text_column).cast("binary").alias("text"))
    counts = stage(
        spark, named.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")),
        "source_divergence",
    )
    kept = stage(
        spark,
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
        .where(F.col("documents") >= least_documents).drop("documents"),
        "source_divergence",
    )
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = counts.where("term is null").select("lang", "source", number.cast("long").alias("number"))
    langs = (
        sources.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_IN_BLOCK).alias("source_blocks"))
        .join(kept.groupBy("lang").agg(F.count("*").alias("all_terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
        .fillna(0, ["all_terms", "lang_total"])
        .withColumn("term_blocks", F.greatest(F.ceil(F.col("all_terms") / TERMS_IN_BLOCK), F.lit(1)))
    )
    langs = stage(spark, langs, "source_divergence")
    block = F.pmod(F.xxhash64("term"), "term_blocks")
    slot = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    terms = kept.join(langs, "lang").withColumn("block", block).withColumn("slot", slot)
    used = stage(spark, counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "source_divergence")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stage(spark, sources.join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "source_divergence")
    used = used.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "all_terms"))

    # Each source's slice goes to the cells of its block with every other block.
    blocks = langs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))).join(
        terms.groupBy("lang", "block").agg(F.count("*").alias("terms")), ["lang", "block"], "left"
    ).fillna(0, ["terms"])
    absent = F.when(F.col("all_terms") > 0, _share("0", "total", "all_terms")).otherwise(F.lit(1))
    heads = sources.join(blocks, "lang").withColumn("share", absent).withColumn("slot", F.lit(-1))
    own, other = F.floor(F.col("number") / SOURCES_IN_BLOCK), F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))
    slices = heads.select("lang", "block", "source", "number", "slot", "share", "terms", own.alias("own"), other.alias("other")).unionByName(
        used.select("lang", "block", F.lit(None).cast("string").alias("source"), "number", "slot", "share", F.lit(None).cast("long").alias("terms"),
                    own.alias("own"), other.alias("other"))
    )
    cells = slices.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other")).drop("other")
    partial = cells.groupBy("lang", "left", "right", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    )).alias("s"), "value").select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")

    common = _share("lang_n", "lang_total", "all_terms")
    over = used.withColumn("common", common).where("n > 0 and share > common").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - common) * (share - common) div (share + common)").alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(both).unionByName(ranked(over).where(F.col("rank") <= top_terms))
