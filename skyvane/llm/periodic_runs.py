"""Periodic runs: stretches of words that repeat with a fixed period.

Generated and scraped texts get stuck: a phrase follows itself again and again.
Such a stretch shows in the suffixes of the text. Two suffixes that start one
period apart share a long prefix, and no suffix between them shares as much.
Suffix classes are therefore united in the order of decreasing common prefixes,
and each union keeps its start positions in order: two positions that become
neighbours, at a distance within their common prefix, seed a run. Every run has
exactly one such seed at its first word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.llm.words import EXACT, mix, range_hashes, shingles, text_slices, word_bounds

#: Words of the shortest run, and how often it holds its period at least.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Positions in one piece of an ordered set.
PIECE = 1024

RUN = "struct<start: long, length: long, period: long>"
OUTPUT = f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"


class Positions:
    """Positions in ascending order, in short pieces so that adding stays cheap."""

    __slots__ = ("pieces", "firsts", "size")

    def __init__(self, first: int):
        self.pieces, self.firsts, self.size = [[first]], [first], 1

    def add(self, x: int) -> tuple[int, int]:
        """Add a position; return the ones before and after it, -1 for none."""
        k = max(bisect_right(self.firsts, x) - 1, 0)
        piece = self.pieces[k]
        i = bisect_right(piece, x)
        before = piece[i - 1] if i else -1
        after = piece[i] if i < len(piece) else self.firsts[k + 1] if k + 1 < len(self.firsts) else -1
        piece.insert(i, x)
        self.firsts[k] = piece[0]
        self.size += 1
        if len(piece) > PIECE:
            self.pieces[k : k + 1] = piece[: PIECE // 2], piece[PIECE // 2 :]
            self.firsts.insert(k + 1, piece[PIECE // 2])
        return before, after


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Only classes of several positions are sorted again in each step.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = words[order][1:] != words[order][:-1]
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    size = 1
    while len(open_ := np.flatnonzero(~(new & np.append(new[1:], True)))):
        at = order[open_]
        key = rank[at] * (n + 1) + rank[np.minimum(at + size, n)] + 1
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[open_] = at
        new[open_[1:]] = key[1:] != key[:-1]
        rank[at] = open_[np.maximum.accumulate(np.where(new[open_], np.arange(len(open_)), 0))]
        size *= 2
    return order


def common_prefixes(words: list[int], order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix of the order shares with the one
    before it; zero for positions that are not wanted."""
    before = np.full(len(order), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before, shared, h, last = before.tolist(), [0] * len(order), 0, -2
    n = len(words)
    for i in np.flatnonzero(wanted).tolist():
        if i != last + 1:
            h = 0
        last, j = i, before[i]
        if j < 0:
            h = 0
            continue
        while i + h < n and j + h < n and words[i + h] == words[j + h]:
            h += 1
        shared[i] = h
        h -= h > 0
    return np.array(shared, dtype=np.int64)[order]


def seeds(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(position, next position, common prefix) whenever a union of classes
    with ``least`` common words or more makes two positions neighbours."""
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    parent = {r: r for r in np.union1d(links, links - 1).tolist()}
    members = {r: Positions(int(order[r])) for r in parent}

    def find(r: int) -> int:
        while parent[r] != r:
            parent[r] = r = parent[parent[r]]
        return r

    for r, depth in zip(links.tolist(), shared[links].tolist()):
        large, small = find(r - 1), find(r)
        if members[large].size < members[small].size:
            large, small = small, large
        parent[small] = large
        into = members[large]
        added = [x for piece in members.pop(small).pieces for x in piece]
        previous = -1
        for x, following in zip(added, [*added[1:], len(order)]):
            before, after = into.add(x)
            if before >= 0 and before != previous:
                yield before, x, depth
            if 0 <= after < following:
                yield x, after, depth
            previous = x


def runs_in(words: np.ndarray, wanted: np.ndarray, least: int, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, in order. Texts that stand behind
    each other must have no word in common."""
    order = suffix_order(words)
    rank = np.unique(words, return_inverse=True)[1].tolist()
    shared = common_prefixes(rank, order, wanted)
    found = []
    for a, b, depth in seeds(order, shared, least):
        period, length = b - a, b - a + depth
        if length >= max(min_words, min_repeats * period) and (not a or rank[a - 1] != rank[b - 1]):
            found.append((a, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def slice_runs(data: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text of a slice that has any.

    The suffix at the start of a run shares some least number of words with
    another one, so texts without two equal shingles of that width are done.
    """
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))
    starts, ends, counts = word_bounds(data, offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    words = mix(range_hashes(data, EXACT)(starts, ends) + mix(text.astype(np.uint64) + np.uint64(1)))
    found, many = shingles(words, counts, least)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    at = np.arange(len(found)) + np.repeat(first - (np.cumsum(many) - many), many)
    order = np.argsort(found)
    same = found[order][1:] == found[order][:-1]
    wanted = np.zeros(len(words), dtype=bool)
    wanted[at[order[1:][same]]] = wanted[at[order[:-1][same]]] = True
    repeating = np.zeros(len(counts), dtype=bool)
    repeating[text[wanted]] = True
    if not repeating.any():
        return {}
    chosen = np.flatnonzero(repeating[text])
    out: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in runs_in(words[chosen], wanted[chosen], least, min_words, min_repeats):
        word = int(chosen[start])
        t = int(text[word])
        out.setdefault(t, []).append((word - int(first[t]), length, period))
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when each run keeps its first period only, unless
    another run repeats these words too."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, depth in zip(words, np.cumsum(edges).tolist()) if not depth]


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The periodic runs of each text of ``doc_id, text``, and the text without them.

    Returns ``doc_id``, ``n_words``, ``runs`` (start, length, period in words,
    by start, then period) and ``collapsed``, the remaining words with one space
    between them. A run is a longest stretch with its smallest period that has
    at least ``min_words`` words and ``min_repeats`` periods (two or more).
    Null and empty texts have no words; repeated rows are judged alike; other
    columns are left out. Memory grows with the longest single text.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period twice at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                runs = slice_runs(data, offsets, min_words, min_repeats)
                whole, n_words, collapsed = data.tobytes(), [], []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    words = whole[a:b].split()
                    n_words.append(len(words))
                    collapsed.append(b" ".join(without_repeats(words, runs[i]) if i in runs else words))
                listed = [[dict(zip(("start", "length", "period"), r)) for r in runs.get(i, ())] for i in range(end - first)]
                columns = [
                    batch.column(0).slice(first, end - first), pa.array(n_words, pa.int64()), pa.array(listed, kind),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, OUTPUT)


def run_report(docs: DataFrame) -> DataFrame:
    """One row a document: its longest run, how many it has, and digests of all
    runs and of the text without them."""
    found = find_periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"),
        (-F.col("longest.col1")).alias("length"),
        F.col("longest.period"),
        F.expr("(-1000 * longest.col1) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
