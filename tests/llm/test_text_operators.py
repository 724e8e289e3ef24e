"""Text operators against plain Python, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridpanel.llm import chunks, wordpieces
from gridpanel.llm.id_store import read_ids, write_ids
from gridpanel.llm.keyhash import KeyHash
from gridpanel.llm.ngram_join import similar_documents
from gridpanel.llm.packing import pack
from gridpanel.sources.sinks import run_folder

SCHEMA = "doc_id long, text string, ids string, key string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(count=300, seed=1):
    draw = random.Random(seed)
    letters = list("abAB19.,'! \n\té»́ ") + [" ", " ", "<", "<|endoftext|>", "<|startoftext|>"]
    return [None, "", " ", "a", "it's.  don't,\n\nyes"] + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(count)]


def table(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def encoded(name, values):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in tokenizer.encode_batch([v or "" for v in values], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("block", [64, 4 << 20])
def test_chunked_ids_equal_whole_text_ids(name, block, monkeypatch):
    monkeypatch.setattr(chunks, "BLOCK_BYTES", block)
    values = texts(2000)
    ids, bounds = chunks.encoder(tokenizer_path(name)).per_text(pa.array(values))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == encoded(name, values)


def test_piece_counts_equal_greedy_matching():
    vocabulary = [tuple(x.encode()) for x in ("a", "b", "c", "ab", "abc", "bcd", "abcde")] + [(*b"c", wordpieces.WORD_END), (wordpieces.WORD_END,)]
    counter, known, draw = wordpieces.PieceCounter(vocabulary), set(vocabulary), random.Random(3)

    def greedy(word):
        at = count = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
            if end is None:
                return 1
            at, count = end, count + 1
        return count

    for _ in range(3000):
        word = (*"".join(draw.choices("abcde", k=draw.randrange(1, 9))).encode(), wordpieces.WORD_END)
        assert counter.count(word) == greedy(word)


def test_piece_counts_with_the_real_vocabulary():
    vocabulary = wordpieces.read_vocabulary(tokenizer_path("word_bpe_49k.json"))
    counter, known, draw = wordpieces.PieceCounter(vocabulary), set(vocabulary), random.Random(8)
    assert (wordpieces.WORD_END,) not in known

    def greedy(word):
        """Longest pieces first; the last one carries the end mark."""
        at = count = 0
        while at < len(word):
            at = next(e for e in range(len(word), at, -1) if e != len(word) - 1 and word[at:e] in known)
            count += 1
        return count

    words = ["für", "ciónue", "the", "é", "一"] + ["".join(draw.choices("aeinorstéüßçñ一", k=draw.randrange(1, 14))) for _ in range(3000)]
    for word in words:
        symbols = (*word.encode(), wordpieces.WORD_END)
        assert counter.count(symbols) == greedy(symbols), word
    assert [counter.count((*w.encode(), wordpieces.WORD_END)) for w in words[:2]] == [3, 4]


def test_counts_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "the the"), (3, "the the"), (None, "the")]
    got = wordpieces.count_pieces(table(spark, rows), tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert wordpieces.count_pieces(table(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_packing_is_a_round_trip(spark):
    values = texts(100) + ["word " * 9000]
    got = pack(table(spark, list(enumerate(values))), tokenizer_path("word_bpe_49k.json"), end_id=2, longest=4096).collect()
    want = [[*ids, 2] for ids in encoded("word_bpe_49k.json", values)]
    found = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        own = found.setdefault(r.doc_id, [])
        assert (r.start, r.length, r.doc_tokens) == (len(own), 1 << r.bucket, len(want[r.doc_id]))
        own.extend(np.frombuffer(r.ids, "<u4").tolist())
    assert [found[i] for i in range(len(values))] == want
    assert len({r.sequence_id for r in got}) == len(got) and max(r.length for r in got) == 4096
    with pytest.raises(ValueError):
        pack(table(spark, []), "", 2, longest=1000)


def test_key_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000)).astype(np.uint64)
    places = KeyHash.build(keys)
    assert sorted(places.slots(keys)) == list(range(len(keys)))
    assert len(KeyHash.build(keys[:0]).slots(keys[:3])) == 3


def test_stored_ids_come_back_in_key_order(spark):
    values = texts(200)
    rows = [(i * 3 - 50, v) for i, v in enumerate(values)] + [(700, "copy"), (700, "copy"), (None, "no key")]
    docs = table(spark, rows).repartition(5)
    folder = run_folder(spark, "ids-test")
    write_ids(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=0, vocabulary_size=50_257, shards=3)
    ask = spark.createDataFrame([(k,) for k, _ in rows] + [(10**9,), (1,)], "doc_id long")
    got = sorted(read_ids(spark, folder, ask).collect(), key=lambda r: r.start)
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    want = [[*ids, 0] for ids in encoded("byte_bpe_50k.json", [v for _, v in ordered])]
    assert [(r.doc_id, list(np.frombuffer(r.ids, "<u4"))) for r in got] == [(k, w) for (k, _), w in zip(ordered, want)]
    start = len(encoded("byte_bpe_50k.json", ["no key"])[0]) + 1
    for r, ids in zip(got, want):
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def near_copies(seed=5):
    """A text and its changed copies, texts with one common passage, exact copies, and odd texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage, base = draw.choices(words, k=30), draw.choices(words, k=120)
    rows = [None, "", "  ", "One", "one", "a b c", "A B c", "a b c d e f"]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append(" ".join(copy))
    rows += [" ".join([*draw.choices(words, k=draw.randrange(5, 60)), *passage]) for _ in range(60)]
    return rows + rows[8:20]


def test_similar_documents_equal_brute_force(spark):
    values = near_copies()

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(v) for v in values]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, list(enumerate(values)))).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(values))}
    assert similar_documents(table(spark, [])).count() == 0
    assert {r.component_id for r in similar_documents(table(spark, [(None, "a b"), (4, "a b"), (4, "a b")])).collect()} == {4}
