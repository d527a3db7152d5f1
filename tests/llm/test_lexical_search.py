"""Ranked search against scores of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from skyvane.llm import lexical_search as ls


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def all_scores(docs, queries, top):
    """(query id, rank, doc id, score) from the scores of all pairs."""
    counts = [(k, Counter(terms(t))) for k, t in docs if terms(t)]
    n_docs, n_all = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for key, c in counts:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_all
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -s) for rank, (s, _, key) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("places", [1, 7, 2048])
def test_same_as_all_pairs(spark, monkeypatch, places):
    monkeypatch.setattr(ls, "PLACES", places)
    monkeypatch.setattr(ls, "QUERY_BYTES", 2000)
    monkeypatch.setattr(ls, "DOCS_AT_ONCE", 50)
    monkeypatch.setattr(ls, "QUERIES_AT_ONCE", 7)
    rng = random.Random(places)
    word = lambda: rng.choice(["The", "é", "É", "a1", "x", "日本", "K"]) + str(int(rng.paretovariate(0.6)) % 300)
    sentence = lambda n: "".join(word() + rng.choice([" ", "-", "\n", "_", ". "]) for _ in range(n))
    texts = [sentence(rng.choice([1, 5, 30, 200])) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, texts[0]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (None, texts[1]), (7, texts[2])]
    queries = [(i, sentence(rng.choice([1, 8, 40]))) for i in range(40)] + [(90, texts[0]), (91, texts[1]), (92, None), (93, "?"), (None, "x1"), (5, "k1")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(6)
    items = spark.createDataFrame([(*q, 1) for q in [*queries, queries[0]]], "item_id int, text string, rank int")
    got = sorted((tuple(r) for r in ls.search(frame, items, 10).collect()), key=repr)
    assert got == all_scores(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ls.search(docs, items.limit(0)).count() == ls.search(docs.limit(0), items).count() == 0
    assert ls.search(docs, items.withColumn("text", ls.F.lit("!"))).count() == 0
    assert ls.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
