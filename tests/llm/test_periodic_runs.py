"""Periodic runs against a search that tries every start and period."""

import hashlib
import random
import re

import pytest

from skyvane.llm import periodic_runs as pr


def every_run(words, min_words, min_repeats):
    n, found = len(words), []
    for p in range(1, n):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(min_words, min_repeats * p):
                stretch = words[i : i + length]
                if not any(all(stretch[k] == stretch[k + q] for k in range(length - q)) for q in range(1, p)):
                    found.append((i, length, p))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_texts():
    """Made-up texts with runs of many periods, some inside each other."""
    rng = random.Random(8)
    texts = []
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            part = [rng.choice("abcD") for _ in range(rng.randint(1, 5))] + words[-rng.randint(1, 4) :]
            words += part * rng.randint(1, 7) + part[: rng.randint(0, 3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (2, 2), (9, 3)])
def test_all_runs(spark, min_words, min_repeats):
    texts = [*repeating_texts(), None, "", " \n", "é é é é É é é é é é é", "x\xa0x " * 7, "a", "w " * 5000, " ".join(map(str, range(3000)))]
    rows = [(i, t, [1]) for i, t in enumerate(texts)] + [(None, "a " * 9, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    out = pr.find_periodic_runs(docs, min_words, min_repeats).collect()
    assert len(out) == len(rows)
    for r in out:
        words = re.findall(r"[^\x20\x09-\x0D]+", ("a " * 9 if r.doc_id is None else texts[r.doc_id]) or "")
        want = every_run(words, min_words, min_repeats) if len(words) < 1000 else [(0, 5000, 1)] if words[0] == "w" else []
        assert [tuple(x) for x in r.runs] == want, words[:50]
        assert (r.n_words, r.collapsed) == (len(words), collapsed(words, want))


def test_sets_in_many_pieces(monkeypatch):
    monkeypatch.setattr(pr, "PIECE", 4)
    rng, held, order = random.Random(1), [50], pr.Positions(50)
    for x in rng.sample([i for i in range(100) if i != 50], 90):
        before, after = order.add(x)
        assert before == max((y for y in held if y < x), default=-1) and after == min((y for y in held if y > x), default=-1)
        held.append(x)
    assert [x for piece in order.pieces for x in piece] == sorted(held)


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    one, two = sorted(pr.run_report(docs).collect())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert pr.run_report(docs.limit(0)).count() == 0
