"""What each filter removes in every possible order of the filters.

Documents are counted by the set of filters that they fail, so the orders are tried on a few rows for each part of the
corpus. A filter costs nothing if the document fails it and more than any position otherwise; the smallest sum of cost
and position is the step that removes the document. Counts scattered by that step give what each filter removes, what it
would have removed had others not come first, and its fair share over all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.plans.store import stage

WORD = r"[^\x20\x09-\x0D]+"
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step (from 1) that removes each row under each order, or one more than there are filters.

    ``fails``: rows by filters, true where the row fails. ``places``: filters by orders, the filter's step in that order.
    """
    cost = np.where(fails, 0, len(places))[:, :, None]
    return np.minimum((cost + places).min(axis=1), len(places) + 1)


def _report(part: pa.Table, letters: str) -> pa.Table:
    """All orders for one part: its rows are the sets of failed filters, as bits, with their counts."""
    orders = np.array(list(permutations(range(len(letters)))))
    places = np.argsort(orders, axis=1).T + 1
    bits = part.column("failed").to_numpy()
    fails = (bits[:, None] >> np.arange(len(letters)) & 1).astype(bool)
    counts = np.stack([part.column(c).to_numpy() for c in ("rows", "good", "toxic")], axis=1)
    steps = removal_steps(fails, places)
    lost = np.zeros((len(orders), len(letters) + 2, 3), np.int64)
    np.add.at(lost, (np.arange(len(orders))[None], steps), counts[:, None])
    lost = lost[:, 1:-1]
    removed, rows = lost[:, :, 0], counts[:, 0]
    failing = rows @ fails
    alone = rows @ (fails & (fails.sum(axis=1) == 1)[:, None])
    shares = np.zeros(len(letters), np.int64)
    np.add.at(shares, orders, removed)
    names = np.repeat(["".join(letters[i] for i in order) for order in orders], len(letters))
    columns = [
        pa.array([part.column("part")[0].as_py()] * len(names), pa.string()), names,
        np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders)),
        rows.sum() - removed.cumsum(axis=1), removed, failing[orders] - removed, alone[orders], lost[:, :, 1], lost[:, :, 2], shares[orders],
    ]
    return pa.table([c if isinstance(c, pa.Array) else pa.array(c.ravel()) for c in columns], [c.split()[0] for c in REPORT.split(", ")])


def audit_orders(counted: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step (see ``REPORT``).

    ``counted`` has one row per ``part`` and set of failed filters: ``failed`` holds bit i for the filter ``letters[i]``,
    ``rows``, ``good`` and ``toxic`` how many documents it stands for. Each part is one small group.
    """
    return counted.groupBy("part").applyInArrow(lambda part: _report(part, letters), REPORT)


def _bits(conditions: Sequence[Column]) -> Column:
    return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)), F.lit(0))


def failed_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each language fail which of the five filters, for ``audit_orders`` with ABCDE.

    A: under 100 words. B: under 80% distinct words. C: over 10% capitals A-Z. D: any of #$%&*|. E: a copy of a text with a
    smaller id. Null texts and languages count as empty. Rows with the same id are no copies of each other, and null ids come
    last. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    own = _bits([
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ])
    rows = stage(spark, docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), own.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter_audit")
    marked = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    same = ["digest", "part", "failed", "good", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    # Copies are counted before they meet: a text has one row per language and label, however often it stands.
    per_id = rows.join(marked, "doc_id", "left").groupBy(*same, place.alias("place")).agg(F.count("*").alias("rows"))
    copies = stage(spark, per_id.groupBy(*same).agg(F.sum("rows").alias("rows"), F.min(F.struct("place", "rows")).alias("first")), "filter_audit")
    first = copies.groupBy("digest").agg(F.min("first.place").alias("kept"))
    stays = F.when(F.col("first.place").eqNullSafe(F.col("kept")), F.col("first.rows")).otherwise(F.lit(0))
    split = copies.join(first, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", stays.alias("rows")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - stays).alias("rows"))
    )).alias("s")).select("part", "good", "toxic", "s.*")
    weighted = lambda label: F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("rows"))), F.lit(0)).alias(label)
    return split.groupBy("part", "failed").agg(F.sum("rows").alias("rows"), weighted("good"), weighted("toxic"))


def filter_audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of the five filters over the documents of each language."""
    return audit_orders(failed_filters(spark, docs, labels), "ABCDE")
