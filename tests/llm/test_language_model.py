"""Counts against plain Python, normalisation, and held-out texts."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from skyvane.llm import language_model as lm
from skyvane.llm.quality_classifier import held_out_fold
from skyvane.llm.words import text_slices


def words(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def check(rows, out):
    train = Counter(w for k, t in rows if k is None or zlib.crc32(str(k).encode()) % 7 != 2 for w in words(t))
    total, distinct = sum(train.values()), len(train)
    want = Counter()
    for k, t in rows:
        w = words(t)
        base = sum(math.log10((train[x] + 1) / (total + distinct + 1)) for x in w)
        want[k, len(w), sum(train[x] > 0 for x in w), total, round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in out) == want


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "LISTED", 70)
    rows = [(i, " ".join(f"W{(i * k) % 97}" if k % 3 else "é the" for k in range(i % 40))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "never-seen " * 9_000), (None, "the the"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", lm.F.lit("x"))
    check(rows, lm.score_texts(docs, held_out_fold(7, 2)).collect())
    assert lm.score_texts(docs.limit(0), held_out_fold(7, 2)).count() == 0


def test_words_of_many_texts_are_those_of_each():
    texts = [" The\x0bthe ", None, "", "É\x1ca\x85b\u2003c", "\t\r\n", "x" * 500, "A b\n\nC"] * 30
    for limit in (1, 100, 1 << 20):
        got = []
        for *_, data, offsets in text_slices(pa.array(texts)[3:], limit):
            found, sizes = lm.split_words(data, offsets)
            got += [x.tolist() for x in np.split(np.array(found.to_pylist(), object), np.cumsum(sizes)[:-1])]
        assert got == [lm.text_words(x) for x in texts[3:]]


def test_probabilities_sum_to_one():
    for k in (lm.SINGLE + lm.SHARED, 1_000):
        model = lm.LogBilinear.start(np.full(k, 1 / k))
        line = np.concatenate([[*range(lm.CONTEXT), x] for x in range(k)]).astype(np.int32)
        assert np.isclose(np.exp(model.log_probabilities(line)[:: lm.CONTEXT + 1]).sum(), 1, atol=1e-4)


def test_every_word_is_learnt(monkeypatch):
    learnt = []
    monkeypatch.setattr(lm.LogBilinear, "learn", lambda self, line, *_: learnt.extend(x for x in line[lm.CONTEXT :].tolist() if x < self.size))
    known = lm.Vocabulary([b"a", b"b", b"\n"], np.array([9, 8, 7]), 24, 3, 3, np.ones(lm.SHARED))
    texts = ["a b " * n for n in (0, 1, 700, 3, 20_000)] + [None]
    seen = lm.learn_texts(lm.LogBilinear.start(known.shares), [pa.array(texts)], known, np.random.default_rng(1))
    assert seen.sum() == len(learnt) == sum(len(words(t)) for t in texts)
    assert Counter(learnt) == {0: 20_704, 1: 20_704, 2: 6}


def test_context_tells_infrequent_words_apart(spark):
    """Each of 100 words that begin alike follows a word of its own."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"left{k} right{k}" for k in rng.integers(100, 200, 100)) for _ in range(600)]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(-1, "left150 right150 " * 20, True), (-2, "left150 right151 " * 20, True)]
    out = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(2), lm.F.col("held"))
    score = {r.doc_id: r.score for r in out.where("doc_id < 0").collect()}
    assert score[-1] > score[-2] + 2


def test_vocabulary_grows_with_the_texts(spark):
    texts = spark.createDataFrame([(" ".join(f"w{k}" for k in range(n)),) for n in (300, 900) for _ in range(lm.OFTEN)], "text string")
    sizes = [lm.vocabulary(lm.count_words(x)).own for x in (texts.where("length(text) < 2000"), texts)]
    assert sizes == [301, 901]


def test_held_out_texts_are_likelier_than_under_the_base(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = lm.text_scores(spark, folder).where("held_out").toPandas()
    gain = (out.score.sum() - out.base_score.sum()) / out.n_tokens.sum()
    print("gain in log10 a token", gain, "better", (out.score > out.base_score).mean())
    assert gain > 0.02 and (out.score > out.base_score).mean() > 0.7
