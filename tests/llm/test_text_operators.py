"""Text operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from carecall.llm import huffman, mixing, near_text, phrases, repeats, word_bpe
from carecall.llm.exact_copies import exact_copies
from carecall.llm.mixing import mix_shares
from carecall.llm.near_text import near_duplicates
from carecall.llm.repeats import remove_repeats
from carecall.llm.token_files import token_checksums
from carecall.llm.toxicity import build_index, score_toxicity
from carecall.llm.word_bpe import WordCodec, encode_words

SCHEMA = "doc_id long, text string, source string, note string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120).split(" ")
    rows = [(i, " ".join(base[: 120 - 4 * i] + words(50 + i, 4 * i).split(" ")[: 4 * i])) for i in range(8)]
    rows += [(20, words(2, 80)), (21, words(2, 80)), (22, "\n" + words(2, 80).replace(" ", "\t ")), (30, None), (31, ""), (32, " \n "),
             (33, "One two"), (34, "one  TWO"), (35, "don't <|endoftext|> İ ΣΑΣ\x1c 日本"), (40, words(3, 5000)), (41, words(4, 60) + "é" * 300 + words(5, 60))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "abc"[i % 3] if i % 4 else None, "x") for i, t in texts], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(spark, docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(sets) - 3


def test_pairs_inside_a_large_family_are_linked(spark):
    """Made-up texts that share a long passage but stay below the threshold, except for planted pairs."""
    passage = words(6, 404)
    rows = [(i, f"{passage} {words(1000 + i // 2, 18)} {words(2000 + i, 64)}") for i in range(400)]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_shingles_of_all_marked_texts_are_counted():
    """Made-up texts in many batches: each marked one has all its shingles in the counts."""
    spots = np.arange(60) % 20 * 5
    marked = np.array([-1, 0])  # the first 64 of 128 places
    batches = [pa.RecordBatch.from_pydict({"id": [i], "text": [words(i, 1000)], "spot": [spots[i]]}) for i in range(60)]
    counts = Counter()
    for batch in near_text._count(marked)(iter(batches)):
        counts.update(dict(zip(*(batch.column(c).to_pylist() for c in ("counter", "n")))))
    assert sum(counts.values()) == 996 * int((spots < 64).sum())


def test_exact_copies_match_a_plain_grouping(spark, docs, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts}
    keep = {i: min((j for j in bare if bare[j] == bare[i]), key=lambda j: (-len(dict(texts)[j] or ""), j)) for i in bare}
    for r in exact_copies(spark, docs).collect():
        assert (r.keep_id, r.kept, r.group_size) == (keep[r.doc_id], keep[r.doc_id] == r.doc_id, list(bare.values()).count(bare[r.doc_id]))
        assert r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest()


def test_one_row_of_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    assert [r.doc_id for r in exact_copies(spark, rows).where("kept").orderBy("doc_id").collect()] == [1, 2]


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs):
    first, again = ({r.doc_id: r for r in mix_shares(spark, docs).collect()} for _ in range(2))
    assert first == again and len(first) == docs.count()
    assert all(r.taken <= 2 * r.size for r in first.values())
    sources = {r.doc_id: r.source for r in docs.collect()}
    for source in set(sources.values()):
        own = [r for i, r in first.items() if sources[i] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=max(20, 0.02 * own[0].target))
    assert sum({sources[i]: r.target for i, r in first.items()}.values()) == pytest.approx(1.5 * sum(r.size for r in first.values()))


def test_a_source_smaller_than_a_block_is_read_to_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_SLOTS", 16)
    rows = [(i, words(i, 100), "large", "") for i in range(60)] + [(100 + i, words(100 + i, 5), f"small {i}", "") for i in range(6)]
    found = mix_shares(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.taken for r in found if r.doc_id >= 100} == {100 + i: 10 for i in range(6)}
    large = [r for r in found if r.doc_id < 100]
    assert sum(r.taken for r in large) == pytest.approx(large[0].target, abs=1)


def test_suffix_ranks_follow_the_order_of_strings():
    data = np.random.default_rng(6).integers(0, 3, 400).astype(np.uint8)
    for size in (3, 8, 13, 60, 400, 401):
        strings = [data[k : k + size].tobytes() for k in range(len(data) - size + 1)]
        place = {s: k for k, s in enumerate(sorted(set(strings)))}
        assert phrases.suffix_ranks(data, size).tolist() == [place[s] for s in strings]


@pytest.mark.parametrize("held", [5_000, 1])
def test_repeats_match_a_count_of_all_windows(spark, docs, texts, monkeypatch, held):
    monkeypatch.setattr(repeats, "HELD_CONTEXTS", held)
    window, data = 60, {i: (t or "").encode() for i, t in texts}
    count = Counter(b[k : k + window] for b in data.values() for k in range(len(b) - window + 1))
    for r in remove_repeats(spark, docs, window=window).collect():
        gone = np.zeros(len(data[r.doc_id]), bool)
        for k in range(len(gone) - window + 1):
            gone[k : k + window] |= count[data[r.doc_id][k : k + window]] > 1
        assert bytes(r.kept) == bytes(np.frombuffer(data[r.doc_id], np.uint8)[~gone]), r.doc_id
        assert r.n_removed == gone.sum() and r.n_spans == len(r.spans)


def test_suffixes_are_sorted_a_few_trigger_strings_at_a_time(monkeypatch):
    """Random bytes as contexts, each of which stands twice under its own trigger string, and once more under another one."""
    rng, window, sorted_bytes = np.random.default_rng(7), 60, []
    ranks = repeats.suffix_ranks
    monkeypatch.setattr(repeats, "suffix_ranks", lambda data, size: sorted_bytes.append(len(data)) or ranks(data, size))
    own = [rng.integers(0, 256, 100).astype(np.uint8).tobytes() for _ in range(4000)]
    rows = [(k, k, own[k // 2]) for k in range(8000)] + [(8000 + k, 8000 + k, own[k]) for k in range(4000)]
    batch = pa.RecordBatch.from_pydict({
        "key": [k // 2 if k < 8000 else k for k, _, _ in rows], "doc": [d for _, d, _ in rows], "start": [0] * len(rows), "bytes": [b for _, _, b in rows],
    })
    found = [r for b in repeats._repeated_windows(window)(iter([batch])) for r in b.to_pylist()]
    assert {r["doc"]: (r["start"], r["size"]) for r in found if r["doc"] < 8000} == dict.fromkeys(range(8000), (0, 41))
    assert sum(sorted_bytes) == 100 * len(rows) and max(sorted_bytes) < 2 * repeats.SLICE_BYTES


def test_token_files_give_back_the_library_s_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_checksums(spark, docs, path).collect()}
    for i, t in sorted(texts):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_word_tokens_equal_the_library_s(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    for r in encode_words(docs, path).collect():
        ids = plain.encode(dict(texts)[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, plain.decode(ids, skip_special_tokens=False))


def test_new_words_are_split_together():
    """Made-up words and white space of all kinds: few calls of the library, and its results."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, codec, calls = Tokenizer.from_file(path), WordCodec(path), []
    splitter = codec.splitter
    codec.splitter = SimpleNamespace(pre_tokenize_str=lambda text: calls.append(text) or splitter.pre_tokenize_str(text))
    texts = [" ".join(f"Wörd{chr(97 + i % 26)}{chr(97 + i // 26)}," for i in range(600)), "a \t b x\u00a0y\u2003 \u0301c\r\n\x1cd \u0130 it's 12", "\u0301 \t"]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert codec.encode_and_decode(text) == (np.array(ids, "<u4").tobytes(), plain.decode(ids, skip_special_tokens=False))
    assert len(calls) < 30


def test_word_tokens_leave_in_small_batches():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": [f"text {i}" for i in range(1000)]})
    found = list(word_bpe._run(path, True)(iter([batch])))
    assert [i for b in found for i in b["id"].to_pylist()] == list(range(1000))
    assert max(b.num_rows for b in found) <= 256


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, words(i, 30) + (" vile fool" if i % 5 == 0 else "") + " " + words(i + 9000, 30)) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows[:400]] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, build_index(spark, docs, labels)).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert held and all((scores[i] >= 0.7) == (i % 5 == 0) for i in held)
    assert len(scores) == 402 and scores[900] == scores[901] < 0.3


def test_nearest_examples_equal_a_search_of_all(spark):
    """Made-up texts with many telling words; blocks that are left out must not hold a nearer example."""
    rng = np.random.default_rng(8)
    bad, common = words(78, 700).split(" "), words(77, 300).split(" ")
    rows = [(i, " ".join([*rng.choice(common, 20), *(rng.choice(bad[i % 7 :: 7], 60) if i % 3 else [])])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = build_index(spark, docs, spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, toxic int"))
    assert len(index.vocabulary) > 600
    whole = np.zeros((len(index.ids), len(index.vocabulary)))
    terms = np.repeat(np.arange(len(index.vocabulary)), index.bounds[:, -1] - index.bounds[:, 0])
    whole[index.examples, terms] = index.weights
    for _ in range(40):
        terms = np.sort(rng.choice(len(index.vocabulary), 30, replace=False))
        counts = rng.integers(1, 4, 30)
        cosines = whole[:, terms] @ index.weigh(terms, counts)
        assert np.allclose(index.nearest(terms, counts)[1], np.sort(cosines)[::-1][:15])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = build_index(spark, none, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (near_duplicates(spark, none), exact_copies(spark, none), mix_shares(spark, none), remove_repeats(spark, none),
                   token_checksums(spark, none, path), score_toxicity(none, index)):
        assert result.count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_huffman_round_trip(n):
    symbols = np.random.default_rng(n).geometric(0.01, n).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(symbols, minlength=4), longest=12)
    stream, starts = huffman.encode(symbols, huffman.canonical_codes(lengths), lengths)
    assert lengths.max(initial=0) <= 12
    assert np.array_equal(huffman.decode(stream, starts, n, huffman.decoding_table(lengths)), symbols)
