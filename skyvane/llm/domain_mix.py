"""Mixing documents so that domains reach target shares of all tokens.

A document need not belong to one domain: a classifier trained on labelled rows
gives the probability of each. Every document then gets a nonnegative rate, how
often it should occur in the mix, so that the expected tokens of each domain
match the targets. Rates start at 1 and follow projected gradient steps on the
weighted squared error; each step needs one distributed sum over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import corpus_table, stored
from skyvane.llm.words import LOWER, text_slices

#: Labelled texts, at most this many, from which the classifier learns.
SAMPLE_ROWS = 5_000
ROUNDS, TOLERANCE = 40, 1e-6
#: Target shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def letter_shares(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Square roots of byte shares (lower case), and word counts, by slices."""
    for _, _, data, offsets in text_slices(column):
        raw = data.tobytes().translate(LOWER)
        texts = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        counts = np.stack([np.bincount(np.frombuffer(x, np.uint8), minlength=256) for x in texts])
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), np.array([len(x.split()) for x in texts])


@dataclass
class DomainClassifier:
    """Softmax regression on letter shares."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, classes: int, rounds: int = 300, rate: float = 20.0) -> DomainClassifier:
        model = cls(np.zeros((x.shape[1], classes)), np.zeros(classes))
        gold = np.eye(classes)[y]
        for _ in range(rounds if len(x) else 0):
            error = (model.predict(x) - gold) / len(x)
            model.weights -= rate * (x.T @ error + 1e-5 * model.weights)
            model.bias -= rate * 0.1 * error.sum(axis=0)
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def sampled_texts(labelled: DataFrame, text: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct texts that are not empty, with their labels."""
    known = labelled.where(F.length(text) > 0).select(F.xxhash64(text).alias("key"), text, label)
    distinct = known.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    share = min(1.0, 1.2 * rows / max(distinct, 1))  # some more, as the count is not exact
    picked = known.where(F.pmod("key", F.lit(1 << 40)) < int(share * (1 << 40)))
    keys = picked.groupBy("key").agg(F.mode(label, True).alias(label)).orderBy("key").limit(rows)
    texts = picked.select("key", text).dropDuplicates(["key"])
    return texts.join(F.broadcast(keys), "key").select(text, label)


def fit_domains(labelled: DataFrame, domains: list[str], text: str, label: str, rows: int = SAMPLE_ROWS) -> DomainClassifier:
    """Learn from at most ``rows`` distinct texts, chosen by a hash of the text.

    Null and empty texts teach nothing. A text with several labels counts for
    its most frequent one.
    """
    picked = sampled_texts(labelled.where(F.col(label).isin(domains)), text, label, rows)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x, _ in letter_shares(batch.column(0)):
                own = batch.column(1).slice(at, len(x))
                yield pa.record_batch([pa.array(list(x), pa.list_(pa.float64())), own], ["x", "label"])
                at += len(x)

    table = picked.mapInArrow(vectors, "x array<double>, label string").toArrow()
    x = np.stack(table["x"].to_numpy()) if len(table) else np.zeros((0, 256))
    return DomainClassifier.fit(x, np.array([domains.index(v) for v in table["label"].to_pylist()], dtype=int), len(domains))


def _dot(p: Column, step: Column) -> Column:
    return F.aggregate(F.zip_with(p, step, lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)


def _rate(p: Column, steps: list[np.ndarray]) -> Column:
    """The rate of a document after all steps so far."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(v)) for v in s]) for s in steps])
    return F.aggregate(moves, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - _dot(p, s)))


def fit_rates(docs: DataFrame, tokens: Column, p: Column, targets: np.ndarray) -> tuple[Column, np.ndarray]:
    """The rate expression, and the token totals that it gives.

    ``targets`` are tokens by domain. If they cannot be met (a domain without
    documents), the totals are as close as the squared error allows.
    """
    k = len(targets)
    cells = docs.agg(*[F.sum(tokens * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
    metric = np.linalg.pinv(np.array([v or 0.0 for v in cells]).reshape(k, k), rcond=1e-9)
    steps: list[np.ndarray] = []
    while True:
        rate = _rate(p, steps)
        totals = np.array([v or 0.0 for v in docs.select(p.alias("p"), (rate * tokens).alias("t")).agg(*[F.sum(F.col("t") * F.col("p")[i]) for i in range(k)]).first()])
        if len(steps) >= ROUNDS or np.abs(totals - targets).max() <= TOLERANCE * max(targets.sum(), 1):
            return rate, totals
        steps.append(metric @ (totals - targets))


def mix_domains(
    docs: DataFrame, labelled: DataFrame, shares: dict[str, float], text: str = "text", label: str = "lang", keep_text: bool = False
) -> DataFrame:
    """The table's columns with ``mix``: ``n_tokens`` (words), ``domains``
    (probability of each, in the order of ``shares``) and ``rate``.

    The targets are ``shares`` of the table's present total. ``labelled`` holds
    texts with known domains; labels outside ``shares`` and nulls are ignored.
    Null and empty texts have no tokens; their rate follows their (uninformed)
    probabilities. Every row stays. The text is dropped unless ``keep_text``.
    """
    domains = list(shares)
    model = fit_domains(labelled, domains, text, label)

    @F.pandas_udf("n_tokens long, domains array<double>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        tokens, p = [], []
        for x, n in letter_shares(pa.array(texts, pa.large_string())):
            tokens += n.tolist()
            p += model.predict(x).tolist()
        return pd.DataFrame({"n_tokens": tokens, "domains": p})

    out = docs.withColumn("mix", judged(F.col(text)))
    out = stored(out if keep_text else out.drop(text), "domains")
    tokens, p = F.col("mix.n_tokens"), F.col("mix.domains")
    total = out.agg(F.sum(tokens)).first()[0] or 0
    weights = np.array(list(shares.values()), dtype=float)
    rate, _ = fit_rates(out, tokens, p, total * weights / weights.sum())
    return out.withColumn("mix", F.col("mix").withField("rate", rate))


def drawn(mixed: DataFrame) -> DataFrame:
    """Repeat each row by its rate: the whole part always, the rest by a hash
    of the row, so that a rerun draws the same rows."""
    rate = F.col("mix.rate")
    chance = F.pmod(F.xxhash64(*[c for c in mixed.columns if c != "mix"]), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    return mixed.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))


def language_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates at which all ``documents`` give the target language shares."""
    docs = corpus_table(spark, folder, "documents")
    out = mix_domains(docs.select("doc_id", "text"), docs, LANGUAGE_SHARES)
    return out.select("doc_id", "mix.n_tokens", "mix.domains", "mix.rate")
