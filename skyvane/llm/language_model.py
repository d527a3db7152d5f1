"""Language-model scores from a log-bilinear model of words.

Every word that occurs often enough in the training texts has its own vectors,
so the vocabulary grows with the texts; rarer words share vectors with words that
begin alike. The vectors of the words before, weighted by position, add up to a
query. Its products with the vectors of the next words are their scores. Entries
are dealt into groups by frequency, about as many as the square root of their
number. Normalising over the groups, then within one group, gives exact
probabilities without a sum over the whole vocabulary.

The model is trained in numpy by noise-contrastive estimation: learners, each with
a fixed amount of text at least, start from common values, and their results are
averaged, a bounded number at a time.
Words that share vectors have their smoothed share of the training counts, so the
probabilities of all words, known or not, sum to one.

Counts cover all words of the training texts. The most frequent words travel to
the tasks as one list of bounded length; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.quality_classifier import held_out_fold
from skyvane.llm.tables import corpus_table, stored
from skyvane.llm.words import LOWER, text_slices

#: Words sent to every task; words with own vectors at least; entries of other words.
LISTED, SINGLE, SHARED = 200_000, 64, 64
#: Training count from which every listed word has its own vectors.
OFTEN = 100
CONTEXT, DIMENSIONS = 5, 16
#: Noise words for a batch, and words of a batch.
NOISE, BATCH = 32, 4096
RATE = 0.05
#: Training words of one learner at least, learners averaged at once, and vectors sent in a row.
LEARNER_WORDS, MERGED, BLOCK = 8_000_000, 64, 1_000
#: Text bytes looked up at once, and words scored at once.
LOOK_UP_BYTES, SCORED = 2 << 20, 1 << 15
#: No word holds white space, so this stands for the end of a text.
END = b"\n"


def text_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, then its end."""
    words = text.encode("utf-8").translate(LOWER).split() if text else []
    words.append(END)
    return words


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[str | None]:
    for x in batch.column(column):
        yield x.as_py()


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The same words for many texts at once, and how many each text has."""
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().cast(pa.large_binary())
    full = pc.binary_length(words).to_numpy() > 0
    ends = np.append(0, np.cumsum(full))[lists.offsets.to_numpy()]
    order = np.insert(np.flatnonzero(full), ends[1:], len(words))
    return pa.concat_arrays([words, pa.array([END], pa.large_binary())]).take(pa.array(order)), np.diff(ends) + 1


def beginnings(words: pa.Array) -> np.ndarray:
    """Which of the shared entries each rare word has, from its first letters."""
    if not len(words):
        return np.zeros(0, np.int64)
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    starts = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1]
    letters = np.frombuffer(data, np.uint8)
    return (31 * letters[starts[:-1]].astype(np.int64) + letters[np.minimum(starts[:-1] + 1, starts[1:] - 1)]) % SHARED


def group_of(entries: np.ndarray) -> np.ndarray:
    """Groups of 1, 3, 5, ... entries, so that frequent ones have few neighbours."""
    return np.sqrt(entries).astype(np.int32)


def sums_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, and the sum of the rows of each."""
    order = np.argsort(ids)
    ids = ids.take(order)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids.take(starts), np.add.reduceat(rows.take(order, axis=0), starts, axis=0)


def line_of(entries: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The entries of all texts in one line, with ``start`` before each text."""
    line = np.full(len(entries) + CONTEXT * len(sizes), start, np.int32)
    line[np.arange(len(entries)) + CONTEXT * np.repeat(np.arange(1, len(sizes) + 1), sizes)] = entries
    return line


def stretches(line: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Parts of a line with so many words to predict, each with the words before."""
    for a in range(0, len(line) - CONTEXT, words):
        yield line[a : a + words + CONTEXT]


class LogBilinear:
    """Vectors of context words and of predicted entries and groups, with biases.

    Entries are in the order of their ``shares``, the most frequent first; the
    context entry after the last stands for the start of a text.
    """

    def __init__(self, shares: np.ndarray, context: np.ndarray, target: np.ndarray, position: np.ndarray):
        self.size, self.context, self.target, self.position = len(shares), context, target, position
        groups = np.bincount(group_of(np.arange(self.size)), shares)
        #: Entries and groups are told from noise alike, each among their own kind.
        self.heads = [(first, np.cumsum(x), np.log(NOISE * x).astype(np.float32)) for first, x in ((0, shares), (self.size, groups))]
        #: Sums of squared slopes, by which later steps shrink.
        self.past = [np.full_like(x, 1e-6) for x in self.parts()]

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        rng, k = np.random.default_rng(3), len(shares)
        groups = np.bincount(group_of(np.arange(k)), shares)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        target = draw(k + len(groups), DIMENSIONS + 1)
        target[:, -1] = np.log(np.append(shares, groups))
        return cls(shares, draw(k + 1, DIMENSIONS), target, np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT**0.5, np.float32))

    def queries(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context vectors of a line; which of its words after the first
        ``CONTEXT`` are predicted; and their queries, with a one for the bias."""
        vectors, n = self.context.take(line, axis=0), len(line) - CONTEXT
        q = sum(vectors[CONTEXT - 1 - m :][:n] * self.position[m] for m in range(CONTEXT))
        real = np.flatnonzero(line[CONTEXT:] != self.size)
        return vectors, real, np.column_stack([q.take(real, axis=0), np.ones(len(real), np.float32)])

    def log_probabilities(self, line: np.ndarray) -> np.ndarray:
        """Normalised natural log probability of each predicted word of a line."""

        def chosen(q: np.ndarray, among: np.ndarray, at: np.ndarray) -> np.ndarray:
            out, ones = np.empty(len(q), np.float32), np.ones(len(among), np.float32)
            for a in range(0, len(q), 1024):
                logits = q[a : a + 1024] @ among.T
                if max(logits.max(), -logits.min()) > 80:  # beyond this, sums of 32-bit powers fail
                    logits -= logits.max(axis=1, keepdims=True)
                own = logits[np.arange(len(logits)), at[a : a + 1024]]
                out[a : a + 1024] = own - np.log(np.exp(logits, out=logits) @ ones)
            return out

        _, real, q = self.queries(line)
        entries = line[CONTEXT:][real]
        groups = group_of(entries)
        out = chosen(q, self.target[self.size :], groups)
        order = np.argsort(groups, kind="stable")
        ends = np.cumsum(np.bincount(groups))
        for g in np.unique(groups[groups > 0]).tolist():
            part, first = order[ends[g - 1] : ends[g]], g * g
            out[part] += chosen(q[part], self.target[first : min(first + 2 * g + 1, self.size)], entries[part] - first)
        return out

    def learn(self, line: np.ndarray, rng: np.random.Generator, rate: float) -> None:
        """One noise-contrastive step on a line; its words share their noise."""
        vectors, real, q = self.queries(line)
        if not len(real):
            return
        entries = line[CONTEXT:][real]
        back, ids, slopes = np.zeros_like(q), [], []
        for (first, sums, offset), at in zip(self.heads, (entries, group_of(entries))):
            noise = np.searchsorted(sums, rng.random(NOISE)).clip(max=len(sums) - 1)
            own, false = self.target.take(first + at, axis=0), self.target[first + noise]
            up = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", q, own) - offset[at], -30, 30)))
            down = q @ -false.T
            down += offset[noise]
            np.exp(np.minimum(down, 30, out=down), out=down)
            down += 1
            np.divide(-1, down, out=down)
            own *= up[:, None]
            back += own
            back += down @ false
            ids += [first + at, first + noise]
            slopes += [up[:, None] * q, down.T @ q]
        n = len(line) - CONTEXT
        dq, dv, dp = np.zeros((n, DIMENSIONS), np.float32), np.zeros_like(vectors), np.zeros_like(self.position)
        dq[real] = back[:, :-1]
        for m in range(CONTEXT):
            behind = slice(CONTEXT - 1 - m, CONTEXT - 1 - m + n)
            dv[behind] += dq * self.position[m]
            dp[m] = np.einsum("ij,ij->j", dq, vectors[behind])
        steps = sums_by_id(line, dv), sums_by_id(np.concatenate(ids), np.concatenate(slopes)), (np.arange(CONTEXT), dp)
        for value, past, (at, slope) in zip(self.parts(), self.past, steps):
            slope /= len(real)
            squares = past.take(at, axis=0) + slope * slope
            past[at] = squares
            value[at] += rate * slope / np.sqrt(squares)

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.target, self.position


@dataclass
class Vocabulary:
    """The listed words with their counts, and totals over all training words.

    The first ``own`` words have an entry each; ``rare_mass`` has the smoothed
    counts of the entries that the others share.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    own: int
    rare_mass: np.ndarray

    def __post_init__(self):
        mass = np.append(self.counts[: self.own], self.rare_mass)
        order = np.argsort(-mass, kind="stable")
        self.shares = mass[order] / mass.sum()
        #: The entry of each own word, then of each beginning.
        self.entries = np.argsort(order).astype(np.int32)
        self.index = pa.array(self.words, pa.large_binary())
        self.listed = self.entries[np.append(np.arange(self.own), self.own + beginnings(self.index[self.own :]))]

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index (-1 if not listed) and entry of each word."""
        at = pc.index_in(words, value_set=self.index).fill_null(-1).to_numpy()
        entries = np.append(self.listed, np.int32(0))[at]
        entries[at < 0] = self.entries[self.own + beginnings(words.filter(pa.array(at < 0)))]
        return at, entries


def count_words(texts: DataFrame) -> DataFrame:
    """Training count of every word: ``word binary, times long``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

        counts: Counter = Counter()
        for batch in batches:
            for text in _texts(batch, 0):
                counts.update(text_words(text))
                if len(counts) > LISTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return stored(texts.mapInArrow(run, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times")), "counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all words, and the most frequent ones as a list."""
    total, distinct = counts.agg(F.sum("times"), F.count("*")).first()
    top = counts.orderBy(F.desc("times"), "word").limit(LISTED).toArrow()
    words, times = top["word"].to_pylist(), top["times"].to_numpy()
    own = max(min(SINGLE, len(words)), int((times >= OFTEN).sum()))
    alone = pa.array(words[:own], pa.binary())

    def mass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(SHARED)
        for batch in batches:
            rare = batch.filter(pc.invert(pc.is_in(batch.column(0), value_set=alone)))
            out += np.bincount(beginnings(rare.column(0)), rare.column(1).to_numpy() + 1, len(out))
        yield pa.record_batch([pa.array(np.arange(len(out))), pa.array(out)], ["beginning", "mass"])

    sums = counts.mapInArrow(mass, "beginning long, mass double").groupBy("beginning").agg(F.sum("mass").alias("mass")).collect()
    masses = np.ones(SHARED)  # one more for words never seen
    for r in sums:
        masses[r.beginning] += r.mass
    return Vocabulary(words, times, total or 0, distinct, own, masses)


def learn_texts(model: LogBilinear, columns: Iterable[pa.Array], known: Vocabulary, rng: np.random.Generator) -> np.ndarray:
    """Learn every word of columns of texts from the words before it; how often
    each entry occurred."""
    seen = np.zeros(model.size, np.int64)
    for column in columns:
        for *_, data, offsets in text_slices(column, LOOK_UP_BYTES):
            words, sizes = split_words(data, offsets)
            _, entries = known.look_up(words)
            seen += np.bincount(entries, minlength=model.size)
            for line in stretches(line_of(entries, sizes, model.size), BATCH):
                model.learn(line, rng, RATE)
    return seen


def average(key: tuple, table: pa.Table) -> pa.Table:
    """One row for a block of vectors: their means, weighted by the last column."""
    total = 0
    for row in table["vectors"]:
        vectors = np.frombuffer(row.as_buffer(), np.float32).reshape(-1, DIMENSIONS + 2).astype(float)
        vectors[:, :-1] *= vectors[:, -1:]
        total += vectors
    total[:, :-1] /= np.maximum(total[:, -1:], 1)
    learner, part, block = (x.as_py() for x in key)
    return pa.table({"learner": [learner], "part": [part], "block": [block], "vectors": [total.astype(np.float32).tobytes()]})


def train(texts: DataFrame, known: Vocabulary) -> LogBilinear:
    """Average of the models that the learners train on their texts.

    Each learner counts for a word as much as the word occurs in its texts. Vectors
    travel in blocks of 32-bit numbers, so their volume follows that of the texts.
    """
    learners = max(1, known.total // LEARNER_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = TaskContext.get().partitionId()
        model = LogBilinear.start(known.shares)
        seen = learn_texts(model, (x.column(0) for x in batches), known, np.random.default_rng(learner))
        for part, values in enumerate(model.parts()):
            rows = np.zeros((len(values), DIMENSIONS + 2), np.float32)
            rows[:, : values.shape[1]], rows[:, -1] = values, seen.sum()
            if part < 2:
                rows[: model.size, -1] = seen
            for block, a in enumerate(range(0, len(rows), BLOCK)):
                if rows[a : a + BLOCK, -1].any():
                    yield pa.RecordBatch.from_pydict({"learner": [learner], "part": [part], "block": [block], "vectors": [rows[a : a + BLOCK].tobytes()]})

    schema = "learner long, part long, block long, vectors binary"
    blocks = texts.coalesce(learners).mapInArrow(run, schema)
    while True:
        learners = -(-learners // MERGED)
        blocks = blocks.withColumn("learner", F.floor(F.col("learner") / MERGED)).groupBy("learner", "part", "block").applyInArrow(average, schema)
        if learners == 1:
            break
    model = LogBilinear.start(known.shares)
    for r in blocks.collect():
        vectors = np.frombuffer(r.vectors, np.float32).reshape(-1, DIMENSIONS + 2)
        values = model.parts()[r.part][r.block * BLOCK :][: len(vectors)]
        learnt = vectors[:, -1] > 0
        values[learnt] = vectors[learnt, : values.shape[1]]
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row: id, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both as
    log10 probability of the whole text with its end.

    Rows where ``held_out`` is true are not learnt from. Null and empty texts
    consist of their end alone. Repeated rows are learnt from and scored each.
    Without training rows all words are unknown.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), held_out.alias("held"))
    training = texts.where("not held").select("text")
    counts = count_words(training)
    known = vocabulary(counts)
    model = train(training, known)
    within = np.zeros(model.size)
    within[known.entries[known.own :]] = -np.log10(known.rare_mass)
    listed = np.log10(np.append(known.counts, 0) + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1), LOOK_UP_BYTES):
                words, sizes = split_words(data, offsets)
                at, entries = known.look_up(words)
                logs = np.concatenate([model.log_probabilities(x) for x in stretches(line_of(entries, sizes, model.size), SCORED)]) / np.log(10)
                times = listed[at]
                inner = np.where((at >= 0) & (at < known.own), 0.0, times + within[entries])
                cuts, rare = np.cumsum(sizes) - sizes, at < 0
                ends = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), cuts))).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(np.arange(row, row + len(sizes))), batch.column(0)[a:b], pa.array(sizes),
                        pa.array(sizes - np.diff(ends)), pa.array(np.add.reduceat(times, cuts)),
                        pa.array(np.add.reduceat(logs + inner, cuts)),
                        pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(rare)).cast(pa.binary())),
                    ],
                    ["row", "id", "n_tokens", "n_listed", "times", "score", "rare"],
                )
                row += len(sizes)

    scored = stored(
        texts.select("id", "text").mapInArrow(run, "row long, id long, n_tokens long, n_listed long, times double, score double, rare array<binary>"),
        "scores",
    )
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 1)).alias("logs")
    )
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_listed") + more).alias("n_known"), F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("times") + logs - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; one fold in seven is held out of training."""
    fold = held_out_fold(7, 2)
    out = score_texts(corpus_table(spark, folder, "documents"), fold)
    return out.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
