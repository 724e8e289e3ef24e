"""Whitening, hard negatives and text scores against brute force. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpanel.llm import hard_negatives as mining
from gridpanel.llm import text_scores
from gridpanel.llm.hard_negatives import hard_negatives
from gridpanel.llm.text_scores import score_texts
from gridpanel.llm.whitening import leading_components, whiten

NAN = float("nan")
# Rows that take no part: null, empty, not finite, partly null, of another length.
UNUSABLE = [(900, None, 1), (901, [], 1), (902, [NAN] * 11, 1), (903, [None] + [1.0] * 10, 1), (904, [math.inf] * 11, 1), (905, [1.0] * 3, 1)]


def vectors(spark, rows):
    """Rows with extra columns whose names the operators use inside."""
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return table.withColumns({n: F.lit("other") for n in ("key", "x", "id", "asked", "n", "rank")})


def drawn(count, width=11, seed=1):
    draw = np.random.default_rng(seed)
    return [(i, (draw.normal(size=width) * np.linspace(2, 0.2, width) - 0.3).astype(np.float32).tolist(), i % 4) for i in range(count)]


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.9, 60), np.array([5.0, 5, 5, 1, 0, 0]), np.array([3.0]), 10.0 ** -np.arange(12)])
def test_leading_components_of_known_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    count = min(4, len(spectrum))
    values, axes = leading_components(lambda x: matrix @ x, len(spectrum), count)
    assert np.allclose(values, spectrum[:count], rtol=0, atol=1e-12 * spectrum[0])
    assert np.allclose(matrix @ axes, axes * values, atol=1e-11 * spectrum[0]) and np.allclose(axes.T @ axes, np.eye(count), atol=1e-13)


def test_whitening_equals_brute_force(spark):
    rows = drawn(400)
    rows += [(400 + i, rows[0][1], None) for i in range(300)] + [(None, rows[1][1], 1), (7, rows[2][1], 1)]
    got = whiten(vectors(spark, rows + UNUSABLE)).collect()
    assert len(got) == 4 * len(rows)
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = {i: (x[i] - sums / n) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9)) for i in range(400) if i != 7}
    of = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        sign = np.sign(of[0, c].whitened * want[0][c - 1])
        for i, w in want.items():
            r = of[i, c]
            assert abs(r.whitened - sign * w[c - 1]) < 1e-9 and (r.n, r.deviation) == (n, ((n * x[i] - sums) ** 2).sum())
            assert abs(r.explained - values[::-1][c - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    for few in ([], rows[:1], UNUSABLE, [rows[0]] * 5):
        assert whiten(vectors(spark, few)).count() == 0
    assert {r.component for r in whiten(vectors(spark, rows[:3])).collect()} == {1, 2}


@pytest.mark.parametrize("wave", [4096, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, wave):
    monkeypatch.setattr(mining, "WAVE", wave)
    rows = drawn(500)
    rows += [(500 + i, rows[30][1], i % 2) for i in range(60)]  # ties
    odd = [(906, rows[0][1], None), (None, rows[0][1], 1), (30, [9.0] * 11, 9)]
    got = hard_negatives(vectors(spark, rows + odd + UNUSABLE), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_hard_negatives(rows)
    assert hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    assert hard_negatives(vectors(spark, rows[:1]), F.lit(True)).count() == 0


def brute_hard_negatives(rows):
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    want = []
    for a in range(0, len(rows), 10):
        order = sorted((i for i in range(len(rows)) if i != a), key=lambda i: (-int(x[a] @ x[i]), i))
        for p in [i for i in order if rows[i][2] == rows[a][2]][:5]:
            score = int(x[a] @ x[p])
            found = [i for i in order if rows[i][2] != rows[a][2] and 80 * score <= 100 * int(x[a] @ x[i]) <= 100 * score][:5]
            want += [(a, p, k, i, score, int(x[a] @ x[i])) for k, i in enumerate(found, 1)]
    return sorted(want)


def chained(draw, words, count):
    """A text in which each word mostly decides the next one."""
    at, text = draw.randrange(words), []
    for _ in range(count):
        text.append(f"{'W' if draw.random() < 0.1 else 'w'}{at}")
        at = (at * 7 + 1) % words if draw.random() < 0.8 else draw.randrange(words)
    return "\t".join(text)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return [(i, chained(draw, 300, draw.randrange(1, 80))) for i in range(600)] + [(600, None), (601, ""), (602, " \n"), (603, chained(draw, 300, 200_000)), (None, "w1 w2"), (5, "w1 Étude")]


def test_text_scores(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, key string, levels string")
    training = F.col("doc_id") % 3 != 1
    got = score_texts(docs, training).collect()
    tokens = [[*(w.lower() if w.isascii() else w for w in re.findall("[^\x20\x09-\x0d]+", t or "")), None] for _, t in texts]
    taught = Counter(w for (i, _), own in zip(texts, tokens) if i is not None and i % 3 != 1 for w in own)
    total = sum(taught.values())
    want = sorted(
        (len(own), sum(w in taught for w in own), i is None or i % 3 == 1, round(sum(math.log10((taught[w] + 0.5) / (total + 0.5 * (len(taught) + 1))) for w in own), 4))
        for (i, _), own in zip(texts, tokens)
    )
    assert sorted((r.n_tokens, r.n_known, r.held_out, round(r.base_score, 4)) for r in got) == want and {r.train_tokens for r in got} == {total}
    long = [r for r in got if r.held_out and r.n_tokens > 20]
    assert all(r.base_score + 0.3 * r.n_tokens < r.score < 0 for r in long)
    # In slices the model knows the same.
    again = score_texts(docs, training, slice_bytes=20_000).collect()
    assert sorted((r.n_tokens, round(r.base_score, 6), round(r.score, 6)) for r in again) == sorted((r.n_tokens, round(r.base_score, 6), round(r.score, 6)) for r in got)


def test_text_scores_without_training_texts(spark, texts):
    docs = spark.createDataFrame(texts[:3], "doc_id long, text string")
    assert all((r.held_out, r.n_known, r.train_tokens) == (True, 0, 0) and math.isfinite(r.score) for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_text_scores_learn_from_every_training_text(spark):
    draw = random.Random(6)
    rows = [(i, chained(draw, 300, 12) if i % 2 else " ".join(f"w{draw.randrange(300)}" for _ in range(12))) for i in range(6000)]
    # Other orders and partitions of the same texts teach the same model.
    scores = [
        {r.doc_id: r.score for r in score_texts(spark.createDataFrame(own, "doc_id long, text string").repartition(parts), F.col("doc_id") % 5 != 1).collect()}
        for own, parts in ((rows, 2), (rows[::-1], 5))
    ]
    assert len(scores[0]) == len(rows) and all(abs(scores[1][i] - score) < 1e-7 for i, score in scores[0].items())


def test_filter_never_understates_counts(spark):
    draw = random.Random(8)
    words = [[f"w{int(draw.paretovariate(0.7))}" for _ in range(40)] for _ in range(500)]
    texts = pa.array([" ".join(w) for w in words])
    model = text_scores._learn(spark.createDataFrame([(t,) for t in texts.to_pylist()], "text string"), 3).toArrow()
    pairs, triples, has_pair, has_triple = text_scores.grams(*text_scores.marked_tokens(texts))
    for found in (pairs[has_pair], triples[has_triple]):
        keys, counts = np.unique(found, return_counts=True)
        wrong = text_scores.Slice(model, 3).gram_levels(keys).astype(int) - np.searchsorted(text_scores.LEVELS, counts, side="right")
        assert wrong.min() == 0 and (wrong > 0).mean() < 0.05


def test_probabilities_add_up_to_at_most_one():
    # All words of a vocabulary after every context of a small text, with exact levels.
    draw = random.Random(9)
    text = [0, 0, *(draw.choice("aaabbcd") for _ in range(400)), 1]
    one, two, three = Counter(text[1:]), Counter(zip(text[1:], text[2:])), Counter(zip(text, text[1:], text[2:]))
    level = lambda n: int(np.searchsorted(text_scores.LEVELS, n, side="right"))
    weights = np.linspace(0, 0.9, 2 * len(text_scores._LOW)), np.linspace(0, 0.7, 2 * len(text_scores._LOW))
    for u, v in [("a", "b"), ("d", "d"), ("c", "a"), ("x", "y")]:
        total = 0.0
        for w in [*"abcd", 1, "unknown"]:
            levels = np.array([[0, level(one[u]), level(one[v]), level(one[w])], [0, 0, level(two[u, v]), level(two[v, w])], [0, 0, 0, level(three[u, v, w])]], np.uint8)
            total += 10 ** text_scores.log_probabilities(levels, weights, len(text) - 2, 5)[-1]
        assert 0.2 < total <= 1
