"""Leaks planted in made-up documents, with and without replaced words."""

import itertools
import random
import re

from pyspark.sql import functions as F

from skyvane.llm import benchmark_leaks
from skyvane.llm.benchmark_leaks import find_leaks
from skyvane.session import session_settings


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
    items = [[word() for _ in range(rng.randint(20, 50))] for _ in range(8)] + [[word() for _ in range(9)], [word() for _ in range(4)]]
    rows, want = [], {}
    for i in range(80):
        text = [word() for _ in range(rng.randint(20, 200))]
        if i % 2:
            n = rng.randrange(9)
            passage = list(items[n])
            if i % 4 == 1 and n < 8:
                for k in range(i % 6, len(passage), 6):
                    passage[k] = word()
            elif n < 8:
                passage = passage[3:18]
            at = rng.choice([0, len(text), rng.randrange(len(text))])
            text[at:at] = passage
            want[i] = n
        rows.append((i, ", ".join(text).upper() if i % 3 else "\n".join(text)))
    rows += [(90, None), (91, ""), (92, "the " * 20_000), (1, rows[1][1]), (None, rows[1][1])]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, ""), (3, " ".join(items[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame(bench, "item_id long, text string"))
    got = docs.withColumn("text_key", F.xxhash64("text")).join(leaks, "text_key").collect()
    assert {r.doc_id: r["items"] for r in got} == {**{k: [v] for k, v in want.items()}, None: [want[1]]}
    assert len(got) == len(want) + 2


def test_every_accepted_pattern_of_replaced_words_is_found(spark):
    rows, want = [], set()
    for size, lacking in ((13, 3), (12, 2), (11, 2), (10, 2), (9, 1), (8, 1)):
        for gone in itertools.combinations(range(size), lacking):
            rows.append((len(rows), " ".join(f"other{k}" if k in gone else f"item{size}x{k}" for k in range(size))))
            want.add((rows[-1][0], size))
    rows.append((-1, " ".join(f"other{k}" if k in (0, 4, 8, 12) else f"item13x{k}" for k in range(13))))
    rows.append((-2, " ".join(f"other{k}" if k % 4 == 2 else f"long{k}" for k in range(60))))
    bench = [(n, " ".join(f"item{n}x{k}" for k in range(n))) for n in range(8, 14)] + [(60, " ".join(f"long{k}" for k in range(60)))]
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"), keep=("doc_id",))
    assert {(r.doc_id, i) for r in leaks.collect() for i in r["items"]} == want | {(-2, 60)}


def test_short_items_are_found_as_a_whole(spark):
    bench = [(1, "Lisbon"), (4, "what is the answer"), (7, "a b c d e f g")]
    rows = [(0, "to lisbon."), (1, "So what is the answer?"), (2, "what is an answer"), (3, "x a b c d e f g"), (4, "a b c d e f"), (5, "What is the answer: Lisbon")]
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"), keep=("doc_id",))
    assert {r.doc_id: r["items"] for r in leaks.collect()} == {0: [1], 1: [4], 3: [7], 5: [1, 4]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(docs, spark.createDataFrame([(1, "a " * 30)], "item_id long, text string")).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_kept_columns_name_the_documents(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (None, text), (3, "other words")], "doc_id long, text string")
    out = find_leaks(docs, spark.createDataFrame([(7, text)], "item_id long, text string"), keep=("doc_id",))
    assert sorted((r.doc_id or 0, r["items"]) for r in out.collect()) == [(0, [7]), (1, [7]), (2, [7])]


def test_seeds_are_compiled_with_the_join(spark, monkeypatch):
    """No step between the words and the join runs by interpreting expressions for each window."""
    plans, stored = [], benchmark_leaks.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(benchmark_leaks, "stored", seen)
    texts = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert find_leaks(texts.select("text"), texts).count() == 1
    steps = [line for plan in plans for line in plan.splitlines() if "Generate " in line]
    assert steps and all(re.search(r"\*\(\d+\) Generate ", line) for line in steps)
