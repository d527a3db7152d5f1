"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Per label, the mean
and covariance of these vectors come from sums over all labelled rows. The
covariances are shrunk towards their pooled form and its diagonal. A document's
score is the logistic of the difference of the two normal log densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import corpus_table, stored
from skyvane.llm.words import text_slices

THRESHOLD = 0.3
#: Weight of the pooled covariance, and of its diagonal, in each class covariance.
POOLED, DIAGONAL = 0.1, 0.05

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@=^~_", b"|", b"!?", b".,;:", b" \t\n\r\x0b\x0c", bytes(range(128, 256))]
_TABLE = np.full(256, len(_CLASSES), dtype=np.uint8)
for _n, _members in enumerate(_CLASSES):
    _TABLE[list(_members)] = _n


def statistics(data: bytes) -> list[float]:
    """Transformed statistics of one text; defined for an empty one too."""
    n = max(len(data), 1)
    kinds = np.bincount(_TABLE[np.frombuffer(data, np.uint8)], minlength=len(_CLASSES) + 1) / n
    words = data.split()
    m = max(len(words), 1)
    lines = [x for x in data.split(b"\n") if x]
    repeats = sum(map(bytes.__eq__, words, words[1:])) / m
    distinct = len(set(words))
    return [
        *np.sqrt(kinds).tolist(), np.log1p(m), np.log1p(len(data) / m), np.sqrt(repeats),
        np.log1p(distinct) / np.log1p(m), np.sqrt(1 - len(set(lines)) / max(len(lines), 1)),
    ]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_slices(batch.column(1)):
            raw = data.tobytes()
            rows += [statistics(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])


@dataclass
class Discriminant:
    """Two normal densities: means, inverse Cholesky factors and constants."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From each class's row count, sum of vectors and sum of outer products."""
        counts = np.maximum(counts, 1.0)
        means = sums / counts[:, None]
        spread = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = spread.sum(axis=0) / counts.sum()
        own = spread / counts[:, None, None]
        diagonal = np.diag(np.diag(pooled))
        shrunk = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * diagonal + 1e-6 * np.eye(len(pooled))
        lower = np.linalg.cholesky(shrunk)
        logs = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(lower), np.log(counts / counts.sum()) - logs)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the second class for each row of ``x``."""
        density = [
            c - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, x: str = "x", label: str = "label") -> Discriminant | None:
    """Fit on all rows with label 0 or 1; null when a class has none."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            rows = np.stack(batch.column(0).to_numpy(zero_copy_only=False)) if len(labels) else np.zeros((0, 1))
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            for k in set(labels.tolist()):
                own = rows[labels == k]
                total[k] = total.get(k, 0) + own.T @ own
        for k, v in total.items():
            at = np.arange(v.size)
            yield pa.record_batch([np.full(v.size, k, np.int32), at.astype(np.int32), v.ravel()], ["label", "at", "value"])

    rows = labelled.where(F.col(label).isin(0, 1)).select(x, F.col(label).cast("int"))
    moments = rows.mapInArrow(sums, "label int, at int, value double").groupBy("label", "at").agg(F.sum("value").alias("value"))
    cells = moments.collect()  # one value per class and pair of statistics
    if {c.label for c in cells} != {0, 1}:
        return None
    full = np.zeros((2, len(cells) // 2))
    for c in cells:
        full[c.label, c["at"]] = c.value
    d = int(np.sqrt(full.shape[1]))
    full = full.reshape(2, d, d)
    return Discriminant.fit(full[:, 0, 0], full[:, 0, 1:], full[:, 1:, 1:])


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row for each document: id, ``score`` (0 to 1) and ``predicted``.

    ``held_out`` is an expression on the id column; labels of rows where it
    holds are not learnt from. Null texts score as empty ones. Documents with a
    null id are scored and never learnt from; labels other than 0 and 1 and ids
    without a document are ignored. Without labels of both kinds every score
    is 0.5.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text)
    vectors = stored(texts.mapInArrow(_vectors, "id long, x array<double>"), "vectors")
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label"))
    kept = known.withColumnRenamed("id", id_col).where(~held_out).withColumnRenamed(id_col, "id")
    model = fit_discriminant(vectors.join(kept, "id"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).to_numpy(zero_copy_only=False)
            s = model.score(np.stack(x)) if model and len(x) else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column(0), pa.array(s)], ["id", "score"])

    out = vectors.mapInArrow(scores, "id long, score double")
    return out.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def held_out_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """True for ids whose CRC-32 (as text) falls into one of ``folds`` folds."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels`` outside one fold in five."""
    fold = held_out_fold(5, 0)
    out = score_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"), fold)
    return out.select("doc_id", fold.alias("held_out"), "score", "predicted")
