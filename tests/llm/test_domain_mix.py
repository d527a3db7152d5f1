"""Token shares after mixing, and odd inputs."""

import os

import numpy as np

from skyvane.llm import domain_mix as dm


def test_language_shares_reach_their_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = dm.language_rates(spark, folder).toPandas()
    p = np.stack(out.domains)
    totals = (out.rate.to_numpy() * out.n_tokens.to_numpy()) @ p
    assert np.allclose(totals / totals.sum(), list(dm.LANGUAGE_SHARES.values()), atol=1e-4) and (out.rate >= 0).all()
    known = out.merge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas())
    guess = np.array(list(dm.LANGUAGE_SHARES))[np.stack(known.domains).argmax(axis=1)]
    assert (guess == known.lang).mean() > 0.97


def test_sample_has_distinct_texts_within_its_bound(spark):
    rows = [(None, "x")] * 3_000 + [("", "x")] * 500 + [("copied text", "y")] * 2_000 + [("copied text", "x")] + [(f"text {i}", "x") for i in range(2_000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    some = [r.text for r in dm.sampled_texts(docs, "text", "lang", 500).collect()]
    assert len(some) == len(set(some)) == 500 and None not in some and "" not in some
    everything = {r.text: r.lang for r in dm.sampled_texts(docs, "text", "lang", 5_000).collect()}
    assert len(everything) == 2_001 and everything["copied text"] == "y"


def test_rates_stop_at_zero(spark):
    rows = [(i, "aaa " * 50, "x") for i in range(20)] + [(20 + i, "bbb " * 50, "y") for i in range(20)]
    rows += [(50, None, "x"), (51, "", None), (None, "b" * 70_000, "y"), (1, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("rate", dm.F.lit(1))
    mixed = dm.mix_domains(docs, docs, {"x": 0.0, "y": 1.0}, keep_text=True)
    out = mixed.collect()
    assert len(out) == len(rows) and all(r.mix.rate >= 0 for r in out)
    rates = {r.doc_id: r.mix.rate for r in out}
    assert rates[3] < 0.1 and rates[25] > 1.9
    assert abs(dm.drawn(mixed).where("doc_id between 20 and 39").count() - 40) <= 4
    assert dm.mix_domains(docs.limit(0), docs.limit(0), {"x": 1.0, "y": 1.0}).count() == 0
