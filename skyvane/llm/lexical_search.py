"""Ranked lexical search of many queries at once over a whole corpus.

A document's score for a query adds up the impacts of the query's terms. The
impacts of each document are folded into a short sketch: terms are hashed to its
places, and each place keeps the greatest impact. Looking up the terms of all
queries in the sketches, as one matrix product, bounds every score from above.
For each query the documents are then scored exactly in the order of descending
bounds, until no bound reaches the last of the best scores found so far.

Each task keeps the best documents of its own part of the corpus; only these are
shuffled. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyvane.llm.tables import corpus_table, stored, text_bytes
from skyvane.llm.words import text_slices, word_bounds, word_hashes

TOP = 10
#: Places of a sketch.
PLACES = 2048
#: Query text searched in one pass, documents and queries compared at once.
QUERY_BYTES = 4 << 20
DOCS_AT_ONCE = 512
QUERIES_AT_ONCE = 512
#: Documents scored exactly before the bound is tested again.
STEP = 16
#: Share of the length of a document in its scores, in hundredths.
LENGTH_SHARE = 75

COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<long>"
HITS = "query int, doc_id long, score long"

#: ASCII bytes other than letters and digits stand between terms.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of some texts, and how many each text has."""
    data = _TERM[data]
    starts, ends, counts = word_bounds(data, offsets)
    return word_hashes(data, starts, ends), counts


def _counted(text: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, and how often each occurs."""
    pairs, times = np.unique(text * n_terms + term, return_counts=True)
    return pairs // max(n_terms, 1), pairs % max(n_terms, 1), times


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each text's number of terms, and how often it holds those of a sorted
    vocabulary. Texts without any term are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found, n_terms = term_hashes(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                known = vocabulary[at] == found
                text, term, times = _counted(np.repeat(np.arange(end - first), n_terms)[known], at[known], len(vocabulary))
                ends = np.searchsorted(text, np.arange(end - first + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(first, end - first), pa.array(n_terms, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(n_terms > 0))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)


class Best:
    """The best documents of one query so far: highest score, then smallest id."""

    def __init__(self, size: int):
        self.size, self.found, self.least = size, [], 1

    def add(self, scores: np.ndarray, keys: list[int | None]) -> None:
        new = [(-int(s), k is None, k or 0) for s, k in zip(scores, keys) if s >= self.least]
        if new:
            self.found = sorted(self.found + new)[: self.size]
            if len(self.found) == self.size:
                self.least = -self.found[-1][0]


class Searcher:
    """Scores parts of a corpus against a block of queries."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_all: int, top: int):
        self.queries, self.weights, self.n_docs, self.n_all = queries, weights, n_docs, n_all
        self.best = [Best(top) for _ in queries]
        self.place = np.random.default_rng(13).permutation(len(weights)) % PLACES

    def add(self, keys: list[int | None], n_terms: np.ndarray, doc: np.ndarray, term: np.ndarray, counts: np.ndarray) -> None:
        """Search some documents; ``doc``, ``term``, ``counts`` are ordered by document."""
        length = 100 - LENGTH_SHARE + (LENGTH_SHARE * n_terms * self.n_docs) // self.n_all
        impact = self.weights[term] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[doc]))
        sketch = np.zeros((len(keys), PLACES))
        np.maximum.at(sketch, (doc, self.place[term]), impact)
        ends = np.searchsorted(doc, np.arange(len(keys) + 1))
        for first in range(0, len(self.queries), QUERIES_AT_ONCE):
            some = self.queries[first : first + QUERIES_AT_ONCE]
            lookup = np.zeros((PLACES, len(some)))
            for q, (terms, times) in enumerate(some):
                np.add.at(lookup[:, q], self.place[terms], times)
            bounds = sketch @ lookup
            least = np.array([b.least for b in self.best[first : first + len(some)]])
            for q in np.flatnonzero((bounds >= least).any(axis=0)).tolist():
                self._score(self.best[first + q], some[q], bounds[:, q], keys, ends, term, impact)

    def _score(self, best: Best, query: tuple[np.ndarray, np.ndarray], bounds: np.ndarray, keys, ends, term, impact) -> None:
        """Score documents exactly while their bounds reach the best ones."""
        times = np.zeros(len(self.weights), dtype=np.int64)
        times[query[0]] = query[1]
        open_ = np.flatnonzero(bounds >= best.least)
        open_ = open_[np.argsort(-bounds[open_], kind="stable")]
        for i in range(0, len(open_), STEP):
            some = open_[i : i + STEP].tolist()
            if bounds[some[0]] < best.least:
                break
            spans = [slice(ends[d], ends[d + 1]) for d in some]
            scores = np.array([times[term[s]] @ impact[s] for s in spans])
            best.add(scores, [keys[d] for d in some])


def _lists(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _search_block(docs: DataFrame, queries: list[tuple], top: int) -> DataFrame:
    """The best documents for each query (id, text) of a block."""
    texts = pa.array([text for _, text in queries], pa.string())
    parts = [term_hashes(data, offsets) for _, _, data, offsets in text_slices(texts)]
    hashes, n_terms = (np.concatenate(x) for x in zip(*parts))
    vocabulary, at = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], HITS)
    owner, term, times = _counted(np.repeat(np.arange(len(queries)), n_terms), at, len(vocabulary))
    ends = np.searchsorted(owner, np.arange(len(queries) + 1))
    wanted = [(term[a:b], times[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    counted = stored(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_all = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), dtype=np.int64)
    for t, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Searcher(wanted, weights, n_docs, n_all, top)
        for batch in batches:
            for i in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(i, DOCS_AT_ONCE)
                doc = np.repeat(np.arange(some.num_rows), np.diff(some.column(2).offsets.to_numpy()))
                tool.add(some.column(0).to_pylist(), some.column(1).to_numpy(), doc, _lists(some.column(2)), _lists(some.column(3)))
        hits = [(q, None if missing else k, -s) for q, best in enumerate(tool.best) for s, missing, k in best.found]
        yield pa.record_batch(
            [pa.array([h[i] for h in hits], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            ["query", "doc_id", "score"],
        )

    return counted.mapInArrow(search, HITS)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with a score above 0 for each query.

    ``docs`` has ``doc_id, text`` and ``queries`` ``item_id, text``; other columns
    are left out. Returns ``item_id, rank, doc_id, score``; equal scores go by
    ascending id, missing ids last. Terms are runs of letters, digits and all
    characters beyond ASCII; only A-Z count as a-z. Null and empty texts have
    none and are neither found nor counted. Repeated documents are found as often
    as they stand in the table; equal rows of ``queries`` count once, and an id
    with several texts gets a list for each.
    """
    queries = queries.select("item_id", F.col("text").cast("string")).distinct()
    blocks = text_bytes(queries) // QUERY_BYTES + 1
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "queries")
    results = []
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in queries.where(F.col("block") == block).select("item_id", "text").collect()]
        if not rows:
            continue
        hits = _search_block(docs, rows, top).withColumn("part", F.spark_partition_id() % 64)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for keys in (["query", "part"], ["query"]):
            hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame(
            [(i, item) for i, (item, _) in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}"
        )
        results.append(stored(hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "found"))
    if not results:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, results)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each ``benchmark`` item best, among all ``documents``."""
    return search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
