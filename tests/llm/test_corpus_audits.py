"""Line removal, filter orders and source divergence against brute force on small rows; all texts are made up."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from carecall.llm import filter_audit, line_copies, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, keep string, part string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACE = " \t\n\x0b\f\r"


def corpus() -> list[tuple]:
    rng = np.random.default_rng(7)
    lines = [f"a made-up line number {i} that is long enough" + " ü" * (i % 3) for i in range(40)] + ["short", "", "\t", "x" * 39, "Y" * 40]
    rows = []
    for i in range(150):
        own = [lines[j] for j in rng.zipf(1.3, rng.integers(1, 12)) % len(lines)]
        text = "\n".join(f" {line.upper()}\r" if rng.random() < 0.2 else line for line in own) + (" $" if i % 7 == 0 else "")
        rows.append((i, text, ["en", "de", None][i % 3], [f"s{i % 40}", None, ""][i % 5 % 3], "k", "p"))
    rows += [(200, rows[3][1], "en", "s1", "", ""), (201, rows[3][1], "de", "s1", "", ""), (202, None, "en", "s2", "", ""), (203, "", "xx", "s2", "", ""),
             (204, "one two " * 80, "yy", "s2", "", ""), (205, " ".join(f"w{i}" for i in range(150)), "en", "s3", "", ""), (206, None, "xx", "s9", "", "")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected_lines(rows: list[tuple]) -> dict:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(-1 if row[0] is None else row[0])
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    result = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if gone.get(key(line), row[0]) == (-1 if row[0] is None else row[0]) or key(line) not in gone]
        result.append((row[0], len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("ranges", ["1", "8", "60"])
def test_line_removal(spark, docs, rows, ranges):
    """With many ranges, a common line starts, fills and ends ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = sorted(map(tuple, line_copies.line_digests(spark, docs).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == expected_lines(rows)
    assert sum(r[2] for r in found) > 100


def test_line_removal_with_null_and_repeated_ids(spark):
    line = "a made-up line that stands in all of these rows"
    rows = [(None, line), (None, f"{line}\nend"), (1, line), (1, f"top\n{line}"), (2, line), (3, line), (4, f"{line}\n{line}"), (4, line), (5, None)]
    found = sorted(map(tuple, line_copies.line_digests(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == expected_lines(rows)


def expected_audit(rows: list[tuple], labels: dict) -> dict:
    fails, first = {}, {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, holds in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": first.setdefault(text, doc_id) < doc_id}.items() if holds}
        fails[doc_id] = failed
    result = {}
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in fails[i]}
                left -= removed
                shapley[f] += len(removed)
                result[part, "".join(order), step] = [
                    len(left), len(removed), len([i for i in own if f in fails[i]]) - len(removed), len([i for i in own if fails[i] == {f}]),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return result


def test_filter_orders(spark, docs, rows):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 210, 2)} | {1: (None, 1)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.filter_audit(spark, docs, table).collect()}
    assert found == expected_audit(rows, labels)


def test_copies_with_null_and_repeated_ids(spark):
    """Only the copy under id 2 and the one without an id follow a smaller id."""
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b")], "doc_id long, text string").selectExpr("*", "'en' lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    audit = filter_audit.filter_audit(spark, docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (audit.removed, audit.kept) == (2, 3)


def expected_divergence(rows: list[tuple], least: int, top: int) -> set:
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    result = set()
    for lang, source in uses:
        kept = [t for t, n in held[lang].items() if n >= least]
        total = lambda counts: sum(counts[t] for t in kept)
        share = lambda counts, t: 1 + 10**9 * (counts[t] + 2) // (total(counts) + 2 * len(kept))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        own, whole = uses[lang, source], sum((c for (l, _), c in uses.items() if l == lang), Counter())
        pairs = [(other, sum(gap(share(own, t), share(uses[lang, other], t)) for t in kept)) for l, other in uses if l == lang and other != source]
        terms = [(t, gap(share(own, t), share(whole, t))) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, items, most in (("pair", pairs, math.inf), ("term", terms, top)):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            result |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if rank <= most}
    return result


@pytest.mark.parametrize("sources, terms", [(32, 4096), (3, 5)])
def test_source_divergence(spark, docs, rows, monkeypatch, sources, terms):
    """Small blocks give many cells for each language."""
    monkeypatch.setattr(source_divergence, "SOURCES_IN_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERMS_IN_BLOCK", terms)
    found = source_divergence.source_divergence(spark, docs).collect()
    assert set(map(tuple, found)) == expected_divergence(rows, 10, 10) and len(found) == len(set(found))


def test_a_long_text_is_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 7)
    assert sum(source_divergence._pieces("Ein langer, längerer Satz".encode()), []) == ["ein".encode(), b"langer", "längerer".encode(), b"satz"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_copies.line_digests(spark, none).count() == 0
    assert filter_audit.filter_audit(spark, none, labels).count() == 0
    assert source_divergence.source_divergence(spark, none).count() == 0
