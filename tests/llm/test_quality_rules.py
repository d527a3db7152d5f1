"""Counts and host verdicts against plain Python."""

import random
import re

from skyvane.llm.quality_rules import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ["", None, " \n\t", "a b c d e a b c d e", "x " * 40, "é ü ß " * 9, "one\n\none\n \none", "w" * 50_000]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "cd", "é#", "|", "𝒳"]) + rng.choice([" ", "\n", "\r\n", "\x0b", " \t"]) for _ in range(rng.randint(1, 60))))
    rows = [(i, t, rng.choice(["h", None, "k"]), i) for i, t in enumerate(texts)] + [(None, texts[3], None, 1)] * 2
    out = judge(spark.createDataFrame(rows, "doc_id long, text string, source string, host long")).collect()
    assert len(out) == len(rows) and out[0].asDict().keys() == {"doc_id", "source", "host", "rules"}
    want = {(k, *counts(t)) for k, t, _, _ in rows}
    r = lambda x: x.rules
    assert {(x.doc_id, r(x).n_words, r(x).word_chars, r(x).n_symbols, r(x).n_dup_lines, r(x).n_repeat_words) for x in out} == want
    for x in out:
        assert r(x).base_failed == (r(x).n_words < 10 or 100 * r(x).n_repeat_words > 20 * r(x).n_words)
        assert not (r(x).kept and r(x).base_failed)


def test_soft_signs_count_only_on_bad_hosts(spark):
    clean = " ".join(f"plain{i}" for i in range(30))
    odd = clean + " ####"
    rows = [(i, odd, "bad") for i in range(300)] + [(400 + i, clean, "good") for i in range(300)]
    rows += [(900, clean, "bad"), (901, odd, "good")]
    out = {r.doc_id: r.rules.kept for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not out[5] and out[900] and out[901] and out[405]


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
