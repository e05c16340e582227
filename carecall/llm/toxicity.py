"""Toxicity by the nearest labelled examples.

Features are words and the first four and five bytes of longer words, so that inflected forms of an
insult meet. Those that labelled examples tie to toxicity make up the vocabulary; a text's vector holds
the TF-IDF weights of its vocabulary, with document frequencies from the whole corpus. The examples lie in
an inverted index whose postings are grouped in blocks with their largest weight. A text visits the
blocks in the order of the best cosine they can give and stops when the rest cannot reach its nearest
examples. Their votes, weighted by cosine, give the score; they are also its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm.shingles import slices, span_hashes, text_bytes, word_spans
from carecall.plans.store import stage

#: Labelled texts that examples and vocabulary are taken from, at most. They bound the vocabulary too.
MAX_EXAMPLES = 12_000
#: Least log-likelihood ratio of a feature and the label: chance rarely gives more.
LEAST_EVIDENCE = 13.0
#: Least share of the toxic examples that a feature stands in, so that words of one family of copies stay out.
LEAST_SHARE = 0.01
NEIGHBOURS = 15
BLOCK = 64
#: Weight of the base rate beside the votes of the neighbours.
PRIOR_WEIGHT = 0.1
TOXIC_FROM = 0.7


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of each slice, and the row and hash of all its features."""
    data, offsets = text_bytes(batch.column("text"))
    for a, e in slices(offsets):
        part, bounds = data[offsets[a] : offsets[e]], offsets[a : e + 1] - offsets[a]
        lower = part | 32
        start, end = word_spans(((lower >= 97) & (lower <= 122)) | (part >= 128), bounds) if len(part) else (bounds[:0], bounds[:0])
        spans, rows = [(start, end)], [np.searchsorted(bounds, start, "right") - 1]
        for size in (4, 5):
            longer = end - start > size
            spans.append((start[longer], start[longer] + size))
            rows.append(rows[0][longer])
        hashes = [h + np.uint64(k) for k, h in enumerate(span_hashes(part, *spans))]
        yield a, np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other examples each feature stands."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, rows, hashes in _features(batch):
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            rows, hashes = rows[new], hashes[new]
            names, at, n = np.unique(hashes, return_index=True, return_counts=True)
            bad = np.add.reduceat(toxic[first + rows], at).astype(np.int64) if len(at) else n
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(bad), pa.array(n - bad)], ["feature", "toxic", "other"])


def _term_counts(vocabulary: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place in the vocabulary, count) of the vocabulary's features in each text."""
    for first, rows, hashes in _features(batch):
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = vocabulary[place] == hashes
        keys, n = np.unique((first + rows[hit]) * len(vocabulary) + place[hit], return_counts=True)
        yield keys // len(vocabulary), keys % len(vocabulary), n


def _document_frequencies(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        texts = 0
        for batch in batches:
            texts += batch.num_rows
            for _, terms, _ in _term_counts(vocabulary, batch):
                total += np.bincount(terms, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(vocabulary)), -1]), pa.array([*total, texts])], ["term", "n"])

    return run


@dataclass
class ExampleIndex:
    """Examples with a known term, by term and block, and what is needed to weigh a text."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: list
    toxic: np.ndarray
    weights: np.ndarray  # of the postings, ordered by term, then example
    examples: np.ndarray
    bounds: np.ndarray  # terms x (blocks + 1): where the postings of a block begin
    best: np.ndarray  # terms x blocks: the largest weight
    base_rate: float  # toxic share of the examples without any known term

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(weights @ weights)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine, and the cosines; ties go to the earlier example."""
        query = self.weigh(terms, counts)
        reach = query @ self.best[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= 0 or len(found) == NEIGHBOURS and reach[block] < cosines[-1] - 1e-12:
                break
            dots = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                a, e = self.bounds[term, block], self.bounds[term, block + 1]
                dots[self.examples[a:e] - block * BLOCK] += weight * self.weights[a:e]
            own = np.flatnonzero(dots)
            found, cosines = np.concatenate([found, own + block * BLOCK]), np.concatenate([cosines, dots[own]])
            order = np.lexsort((found, -np.round(cosines, 12)))[:NEIGHBOURS]
            found, cosines = found[order], cosines[order]
        return found, cosines

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        return float((cosines @ self.toxic[found] + PRIOR_WEIGHT * self.base_rate) / (cosines.sum() + PRIOR_WEIGHT))


def held_out(id_column: str) -> F.Column:
    """Rows whose labels are never learned from: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def build_index(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex | None:
    """Learn from labelled documents that are not held out; None if no feature tells toxic ones apart.

    At most ``max_examples`` of them, chosen by a hash of their id, serve as examples. Document frequencies
    count every document.
    """
    chosen = (
        labels.where(~held_out("doc_id") & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text")
    examples = stage(spark, texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text", "toxic"]), "toxicity")
    n_toxic, n_other = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not n_toxic or not n_other:
        return None
    tally = examples.mapInArrow(_tally, "feature long, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    share = F.col("toxic") / (F.col("toxic") + F.col("other"))
    usual = n_toxic / (n_toxic + n_other)
    evidence = 2 * (F.col("toxic") * F.log(share / usual) + F.when(F.col("other") > 0, F.col("other") * F.log((1 - share) / (1 - usual))).otherwise(0))
    known = (
        tally.where((F.col("toxic") > max(1, LEAST_SHARE * n_toxic)) & (share > 0.5)).withColumn("evidence", evidence)
        .where(F.col("evidence") >= LEAST_EVIDENCE).select("feature").collect()
    )
    if not known:
        return None
    vocabulary = np.array(sorted(r.feature for r in known), np.int64)
    counted = texts.mapInArrow(_document_frequencies(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    counted = dict(map(tuple, counted))  # one row for each term, and one for all texts
    idf = np.log((1 + counted[-1]) / (1 + np.array([counted[t] for t in range(len(vocabulary))]))) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms, n in _term_counts(vocabulary, batch):
                picked = batch.select(["doc_id", "toxic"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(terms), pa.array(n)], ["doc_id", "toxic", "term", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = examples.mapInArrow(vectors, f"doc_id {kind}, toxic int, term long, n long").toPandas()
    found = found.groupby(["doc_id", "toxic", "term"], as_index=False)["n"].max()
    raw = (1 + np.log(found["n"])) * idf[found["term"]]
    found["weight"] = raw / np.sqrt((raw**2).groupby(found["doc_id"]).transform("sum"))
    # examples with the same strongest term lie together, which makes the blocks' bounds tight
    main = found.sort_values(["doc_id", "weight", "term"]).groupby("doc_id").last().sort_values(["term", "weight"], kind="stable")
    number = {name: i for i, name in enumerate(main.index)}
    found["example"] = found["doc_id"].map(number)
    found = found.sort_values(["term", "example"])
    blocks = -(-len(number) // BLOCK)
    place = found["term"].to_numpy() * blocks + found["example"].to_numpy() // BLOCK
    starts = np.searchsorted(place, np.arange(len(vocabulary) * blocks + 1))
    bounds = np.stack([np.append(starts[t * blocks : (t + 1) * blocks], starts[(t + 1) * blocks]) for t in range(len(vocabulary))])
    best = np.zeros(len(vocabulary) * blocks)
    np.maximum.at(best, place, found["weight"].to_numpy())
    silent = n_toxic + n_other - len(number), n_toxic - int(main["toxic"].sum())
    return ExampleIndex(
        vocabulary, idf, list(main.index), main["toxic"].to_numpy(float), found["weight"].to_numpy(),
        found["example"].to_numpy(np.int64), bounds, best.reshape(len(vocabulary), blocks), (silent[1] + 0.5) / (silent[0] + 1),
    )


def _scores(index: ExampleIndex, batch: pa.RecordBatch) -> tuple[np.ndarray, list[list]]:
    """The score of each text, and the examples behind it."""
    scores = np.full(batch.num_rows, index.base_rate)
    evidence: list[list] = [[]] * batch.num_rows
    for rows, terms, counts in _term_counts(index.vocabulary, batch):
        at = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else rows
        for a, e in zip(at, np.append(at[1:], len(rows))):
            found, cosines = index.nearest(terms[a:e], counts[a:e])
            scores[rows[a]] = index.score(found, cosines)
            evidence[rows[a]] = [index.ids[i] for i in found]
    return scores, evidence


def _score(index: ExampleIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = _scores(index, batch)
            names = pa.array(evidence, pa.list_(batch.schema.field("id").type))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), names], ["id", "score", "evidence"])

    return run


def score_toxicity(docs: DataFrame, index: ExampleIndex | None) -> DataFrame:
    """(doc_id, score, evidence) for every row: how likely the text is toxic, and the examples that say so.

    A text without any known term, an empty or null one included, gets the rate of such examples, and
    without an index a score of 0.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    if index is None:
        return texts.select(F.col("id").alias("doc_id"), F.lit(0.0).alias("score"), F.expr(f"cast(array() as array<{kind}>)").alias("evidence"))
    out = texts.mapInArrow(_score(index), f"id {kind}, score double, evidence array<{kind}>")
    return out.withColumnRenamed("id", "doc_id")


def drop_toxic(docs: DataFrame, index: ExampleIndex | None, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    if index is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(index, batch)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
