"""Held-out accuracy of the quality scores, and odd inputs."""

import os
import random

import numpy as np

from skyvane.llm.quality_classifier import Discriminant, held_out_fold, quality_scores, score_quality


def test_log_densities_match_direct_formula():
    rng = np.random.default_rng(1)
    x = [rng.normal(k, 1 + k, (400, 3)) for k in (0, 1)]
    model = Discriminant.fit(np.array([400.0, 400.0]), np.array([a.sum(0) for a in x]), np.array([a.T @ a for a in x]))
    point = np.array([[0.3, 0.2, 1.0]])
    logs = []
    for k in (0, 1):
        lower = np.linalg.inv(model.factors[k])
        cov, d = lower @ lower.T, point[0] - x[k].mean(0)
        logs.append(-0.5 * d @ np.linalg.solve(cov, d) - 0.5 * np.linalg.slogdet(cov)[1])
    assert np.isclose(model.score(point)[0], 1 / (1 + np.exp(logs[0] - logs[1])))


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    bad, good = out[out.quality == 0].score.to_numpy(), out[out.quality == 1].score.to_numpy()
    auc = np.mean(good[:, None] > bad[None, :])
    right = (out.predicted == out.quality).mean()
    print("auc", auc, "accuracy", right, "recall of bad", (out[out.quality == 0].predicted == 0).mean())
    assert auc > 0.95 and right > 0.93


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["plain", "word", "text"]) for _ in range(20)) + "#$% " * (i % 2) * 30, None) for i in range(60)]
    rows += [(100, "", 1), (101, None, 1), (None, "x" * 100_000, 1), (3, rows[3][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(5, None), (None, 1), (999, 1), (7, 4)], "doc_id long, quality int")
    out = score_quality(docs, labels, held_out_fold(5, 0)).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in out if r.doc_id is not None and r.doc_id < 60)
    assert score_quality(docs, labels.limit(0), held_out_fold(5, 0)).first().score == 0.5
    assert score_quality(docs.limit(0), labels, held_out_fold(5, 0)).count() == 0
