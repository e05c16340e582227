"""Token ids of a corpus in compressed binary files.

A folder holds two Parquet tables. ``codes`` has one row: the code length of every id. ``segments`` has
rows of whole documents in id order: ``part`` and ``start`` place the segment, ``ids`` and ``sizes`` list
its documents and their numbers of tokens, ``stream`` holds the Huffman-coded token ids and ``blocks``
the bit offsets at which decoding can begin. Spark writes and commits the files, so a lost task leaves
no half of one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecall.llm import huffman
from carecall.llm.shingles import text_bytes
from carecall.plans.store import stage
from carecall.session import run_folder

SEGMENT_TOKENS = 1 << 20
#: Distinct pieces of text whose tokens a task remembers.
KNOWN_PIECES = 1 << 20
#: A word of Latin letters with at most three plain marks after it, and perhaps a line before it. A byte-level split
#: pattern always cuts between these, so the word goes straight to the model and the rest is often known.
PLAIN_PIECE = re.compile(r"(?:([^\n]*\S)\n)?([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?$]{0,3})")
SPACE_RUN = re.compile(r" (?=\s|\Z)")


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_code(path: str) -> str:
    """Type code of the unsigned integers that hold a tokenizer's ids: two bytes if all fit, else four."""
    return "H" if _tokenizer(path).get_vocab_size() <= 1 << 16 else "I"


@cache
def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Token ids, as bytes, of a space and the text up to the next one."""

    def __init__(self, tokenizer, code: str):
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, code
        self.marks = cache(self.word)

    def word(self, word: str) -> bytes:
        """Ids of a single word as the split pattern cuts it."""
        letters = word.encode().decode("latin-1").translate(_byte_letters())
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        plain = PLAIN_PIECE.fullmatch(piece)
        if not plain:
            found = array(self.code, self.tokenizer.encode(" " + piece, add_special_tokens=False).ids).tobytes()
        else:
            before, word, marks = plain.groups()
            if before:
                found = self[before] + self.marks("\n") + self.word(word)
            else:
                found = self[word] if marks else self.word(" " + word)
            if marks:
                found += self.marks(marks)
        if len(self) < KNOWN_PIECES:  # frequent pieces come early
            self[piece] = found
        return found


@cache
def byte_level_encoder(path: str):
    """A function from a text to its token ids as the bytes of integers of type ``id_code``.

    The split pattern of a byte-level tokenizer always begins a new word at a space before a
    character that is not white space, so text may be cut there and each distinct piece encoded once.
    Texts with other spaces, or with a special token's name, are encoded whole.
    """
    tokenizer, code = _tokenizer(path), id_code(path)
    pieces = _Pieces(tokenizer, code)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def run(text: str) -> bytes:
        if not SPACE_RUN.search(text) and not any(s in text for s in special):
            first, *rest = text.split(" ")
            head = array(code, tokenizer.encode(first, add_special_tokens=False).ids).tobytes()
            return head + b"".join(map(pieces.__getitem__, rest))
        return array(code, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return run


def _encode_texts(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = byte_level_encoder(path), array(id_code(path), [end])
        for batch in batches:
            rows = [encode(t or "") + last.tobytes() for t in batch.column("text").to_pylist()]
            sizes = [len(r) // last.itemsize for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())],
                ["id", "size", "tokens"],
            )

    return run


def _count(code: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(text_bytes(batch.column("tokens"))[0].view(code), minlength=len(total))
            more[: len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    return run


def _write_segments(lengths: np.ndarray, code: str):
    """Sorted documents to segments; a segment ends with the document that fills it."""
    codes = huffman.canonical_codes(lengths)

    def segment(part: int, start: int, ids: list, sizes: list[int], tokens: list[bytes], kind: pa.DataType) -> pa.RecordBatch:
        stream, blocks = huffman.encode(np.frombuffer(b"".join(tokens), code), codes, lengths)
        values = [
            pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([sum(sizes)], pa.int64()),
            pa.array([ids], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64())),
            pa.array([blocks.astype(np.int64).tobytes()], pa.binary()), pa.array([stream], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(values, ["part", "start", "size", "ids", "sizes", "blocks", "stream"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, 0
        ids, sizes, tokens, kind = [], [], [], None
        for batch in batches:
            kind = batch.schema.field("id").type
            for name, size, row in zip(*(batch.column(c).to_pylist() for c in ("id", "size", "tokens"))):
                ids.append(name)
                sizes.append(size)
                tokens.append(row)
                held += sizes[-1]
                if held >= SEGMENT_TOKENS:
                    yield segment(part, start, ids, sizes, tokens, kind)
                    start, held, ids, sizes, tokens = start + held, 0, [], [], []
        if ids:
            yield segment(part, start, ids, sizes, tokens, kind)

    return run


def write_token_files(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_token: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Write every text of ``docs`` to ``folder``, in ascending id order (null ids first).

    A text is encoded whole by a byte-level tokenizer of the tokenizers library, without special tokens of
    its own, and ends with ``end_token``; null counts as empty. Repeated ids are separate documents.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, code = texts.schema["id"].dataType.simpleString(), id_code(tokenizer_file)
    encoded = stage(
        spark, texts.mapInArrow(_encode_texts(tokenizer_file, end_token), f"id {kind}, size long, tokens binary"), "token_files"
    )
    counts = encoded.select("tokens").mapInArrow(_count(code), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most one row for each id of the vocabulary
    total = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    total[found["token"].to_numpy(np.int64)] = found["n"]
    lengths = huffman.code_lengths(total)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codes")
    (
        encoded.repartitionByRange("id").sortWithinPartitions("id")
        .mapInArrow(
            _write_segments(lengths, code),
            f"part int, start long, size long, ids array<{kind}>, sizes array<bigint>, blocks binary, stream binary",
        )
        .write.parquet(f"{folder}/segments")
    )


def _read_segments(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, size, ids, sizes, blocks, stream = (batch.column(c)[i] for c in batch.schema.names)
                found = huffman.decode(stream.as_buffer(), np.frombuffer(blocks.as_buffer(), np.int64), size.as_py(), table)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                tokens = [found[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.array(tokens, pa.binary())],
                    ["part", "id", "start", "n_tokens", "tokens"],
                )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, tokens) for every document: the tokens of all documents before it, its own
    number, and its ids as little-endian unsigned 32-bit integers."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes").first()[0], np.uint8)
    segments = spark.read.parquet(f"{folder}/segments")
    kind = segments.schema["ids"].dataType.elementType.simpleString()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    rows = segments.select("part", "start", "size", "ids", "sizes", "blocks", "stream").join(parts, "part").select(
        "part", (F.col("start") + F.col("base")).alias("start"), "size", "ids", "sizes", "blocks", "stream"
    )
    return rows.mapInArrow(
        _read_segments(lengths), f"part int, id {kind}, start long, n_tokens long, tokens binary"
    ).drop("part")


def token_checksums(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_token: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32), read back from files just written."""
    folder = run_folder(spark, "tokens")
    write_token_files(spark, docs, folder, tokenizer_file, end_token)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
