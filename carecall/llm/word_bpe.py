"""Byte-pair encoding of words at forced boundaries, and decoding.

Two bytes that stand side by side inside no token of the vocabulary can never be merged, so text may be
cut between them. A space or line feed is such a place for every word vocabulary, and leaves pieces that
repeat; what is left of a piece is cut again by the table of byte pairs. Fragments are merged on their
own, once each, and the results joined in order.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.llm.batches import BATCH_ROWS

#: Distinct pieces whose result a task remembers.
KNOWN_PIECES = 1 << 18


def _joined(parts: list[tuple[bytes, str]]) -> tuple[bytes, str]:
    """Ids and decoded text of parts in a row; parts without ids leave no space."""
    return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts if p[0]])


class WordCodec:
    """Encodes like the tokenizer file's own model, and decodes; the file names an end-of-word suffix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.end: str = model["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        bare = (t.removesuffix(self.end) if self.end else t for t in self.ids)
        self.joined = {pair for t in bare for pair in zip(t, t[1:])}
        self.forget()

    def forget(self) -> None:
        """Free the remembered results; the process may run other jobs' tasks next."""
        self.inner: dict[str, tuple[bytes, str]] = {}  # fragments that stand before a cut
        self.words: dict[str, tuple[bytes, str]] = {}  # whole words, and fragments that end one
        self.pieces: dict[str, tuple[bytes, str]] = {"": (b"", "")}

    def _merge(self, fragment: str, last: bool) -> list[int]:
        """Ids of one fragment: the pair of lowest rank merges first, everywhere, until none is left.

        The library's model takes every fragment for the end of a word, so it serves for the last one only.
        """
        if last:
            return [t.id for t in self.model.tokenize(fragment)]
        parts = list(fragment)
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            merged, i = [], 0
            while i < len(parts):
                if tuple(parts[i : i + 2]) == best:
                    merged.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    merged.append(parts[i])
                    i += 1
            parts = merged
        return [self.ids[p] for p in parts if p in self.ids]

    def _fragment(self, fragment: str, last: bool) -> tuple[bytes, str]:
        known = self.words if last else self.inner
        found = known.get(fragment)
        if found is None:
            ids = self._merge(fragment, last)
            found = array("I", ids).tobytes(), self.decode(ids)
            self._keep(known, fragment, found)
        return found

    def _keep(self, known: dict[str, tuple[bytes, str]], text: str, found: tuple[bytes, str]) -> None:
        if len(known) >= KNOWN_PIECES:
            known.clear()
        known[text] = found

    def _word(self, word: str) -> tuple[bytes, str]:
        found = self.words.get(word)
        if found is None:
            cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
            if not cuts:
                return self._fragment(word, True)
            found = _joined([self._fragment(word[a:b], b == len(word)) for a, b in zip([0, *cuts], [*cuts, len(word)])])
            self._keep(self.words, word, found)
        return found

    def _learn(self, pieces: list[str]) -> dict[str, tuple[bytes, str]]:
        """Results of new pieces, which are normalised and split into words together."""
        text = " ".join(pieces)
        if len(pieces) > 1 and text.split() != pieces:  # other white space in a piece would blur where it ends
            half = len(pieces) // 2
            return self._learn(pieces[:half]) | self._learn(pieces[half:])
        text = self.normalizer.normalize_str(text)
        words = self.splitter.pre_tokenize_str(text)
        found, at, end = {}, 0, 0
        for piece, normal in zip(pieces, text.split(" ") if len(pieces) > 1 else [text], strict=True):
            end += len(normal) + 1
            parts = []
            while at < len(words) and words[at][1][0] < end:
                parts.append(self._word(words[at][0]))
                at += 1
            found[piece] = parts[0] if len(parts) == 1 else _joined(parts)
        return found

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        pieces, known = text.replace("\n", " ").split(" "), self.pieces
        new = list(set(pieces).difference(known))
        found = self._learn(new) if new else {}
        if len(known) < KNOWN_PIECES:  # frequent pieces come early
            known |= found
        return [known.get(p) or found[p] for p in pieces]

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian unsigned 32-bit integers, and the text they decode to."""
        parts: list[tuple[bytes, str]] = []
        while text:
            at, name = min(((text.find(s), s) for s in self.special if s in text), default=(len(text), ""))
            parts += self._plain(text[:at])
            if name:
                parts.append((np.array([self.special[name]], "<u4").tobytes(), name))
            text = text[at + len(name) :]
        return _joined(parts)

    def decode(self, ids: list[int]) -> str:
        """Tokens as they stand in the vocabulary, with a space between."""
        return " ".join([self.tokens[i] for i in ids])


@cache
def word_codec(path: str) -> WordCodec:
    return WordCodec(path)


def _run(path: str, keep_text: bool):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(path)
        codec.forget()  # what an earlier task in this process has kept
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
            rows = [codec.encode_and_decode(t.as_py() or "") for t in batch.column("text")]
            columns = [batch.column("id"), pa.array([len(i) // 4 for i, _ in rows], pa.int64())]
            if keep_text:
                columns += [pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i, _ in rows], pa.list_(pa.int32())),
                            pa.array([t for _, t in rows], pa.string())]
            else:
                columns += [pa.array([hashlib.sha256(x).hexdigest() for x in column], pa.string())
                            for column in ([i for i, _ in rows], [t.encode() for _, t in rows])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "a", "b"])
        codec.forget()

    return digests


def encode_words(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) for every row; null counts as empty and gives no ids.

    Ids and decoded texts equal those of the tokenizers library with the same file, without added special
    tokens, truncation or padding.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(_run(tokenizer_file, True), f"id {kind}, n_tokens long, a array<int>, b string")
    return out.select(F.col("id").alias(id_column), "n_tokens", F.col("a").alias("ids"), F.col("b").alias("decoded"))


def word_token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what ``encode_words`` gives, made in place."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(_run(tokenizer_file, False), f"id {kind}, n_tokens long, a string, b string")
    return out.select(F.col("id").alias("doc_id"), "n_tokens", F.col("a").alias("ids_sha256"), F.col("b").alias("decoded_sha256"))
