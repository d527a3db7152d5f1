"""Removal of byte strings that occur earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier,
in a document with a smaller id or before in the same one. All strings are
judged on the input texts.

Each window of ``LENGTH`` bytes is filed under the least hash among its short
substrings, so equal windows always meet, while neighbouring windows mostly
share one entry, a segment. Segments that repeat as a whole are settled by
their hashes. Where segments agree only in part, at the edges of copies, a
Burrows-Wheeler transform of the segments is built. Backward extension splits
its intervals by common prefixes of 1, 2, 3 ... bytes and stops at ``LENGTH``;
windows left in one interval are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import broadcast_if_small, corpus_table, stored, text_bytes
from skyvane.llm.words import EXACT, range_hashes, text_slices

LENGTH, GRAM = 100, 24
#: Text bytes for each group of entries; bytes that one transform covers.
GROUP_BYTES, BLOCK_BYTES = 16 << 20, 1 << 20
SLICE = 2 << 20

ENTRY = np.dtype([("gram", "<u8"), ("whole", "<u8"), ("id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("windows", "<i4")])
SPANS = "id long, version int, start int, end int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def entries(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """The segments of some texts: runs of windows that share their least substring."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not counts.sum():
        return np.zeros(0, ENTRY)
    hashes = range_hashes(data, EXACT)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes(at, at + GRAM)
    high = np.uint64(0xFFFFFFFF00000000)
    least = _least((grams & high) | at.astype(np.uint64), LENGTH - GRAM + 1) & ~high
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[text]
    least = least[window].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    runs = np.diff(np.r_[first, len(text)])
    out = np.zeros(len(first), ENTRY)
    start, text = window[first], text[first]
    out["gram"], out["whole"] = grams[least[first]], hashes(start, start + runs - 1 + LENGTH)
    out["id"], out["version"], out["start"], out["windows"] = ids[text], versions[text], start - offsets[text], runs
    return out


def _filed(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b, data, offsets in text_slices(batch.column(2), SLICE):
                rows = entries(data, offsets, ids[a:b], versions[a:b])
                group = (rows["gram"] % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                rows, cuts = rows[order], np.searchsorted(group[order], np.arange(groups + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch(
                    [pa.array(full.astype(np.int32)), pa.array([rows[cuts[g] : cuts[g + 1]].tobytes() for g in full], pa.binary())], ["bucket", "entries"]
                )

    return run


def _later(keys: list[np.ndarray], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether an equal key stands at a smaller id, or at the same id and a smaller start."""
    order = np.lexsort((starts, ids, *keys))
    fresh = np.zeros(len(order), dtype=bool)
    fresh[:1] = True
    for key in keys:
        k = key[order]
        fresh[1:] |= k[1:] != k[:-1]
    lead = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    out = np.empty(len(order), dtype=bool)
    out[order] = (ids[order] != ids[lead]) | (starts[order] != starts[lead])
    return out


def _settled(table: pa.Table) -> pa.Table:
    """Spans that repeat as whole segments, and segments to compare byte by byte."""
    rows = np.frombuffer(b"".join(table["entries"].to_pylist()), ENTRY)
    _, inverse, times = np.unique(rows["gram"], return_inverse=True, return_counts=True)
    rows = rows[times[inverse] > 1]
    later = _later([rows["whole"], rows["gram"]], rows["id"], rows["start"])
    first = rows[~later]
    _, inverse = np.unique(first["gram"], return_inverse=True)
    kinds = np.unique(np.stack([inverse, first["whole"].view(np.int64)]), axis=1)[0] if len(first) else inverse
    partly = first[np.bincount(kinds, minlength=1)[inverse] > 1] if len(first) else first
    gram = np.r_[np.zeros(later.sum(), np.int64), partly["gram"].view(np.int64)]
    both = np.concatenate([rows[later], partly])
    end = both["start"] + both["windows"] - 1 + LENGTH
    return pa.table(
        {"id": both["id"], "version": both["version"], "start": both["start"], "end": end.astype(np.int32), "gram": gram, "whole": np.arange(len(both)) < later.sum()}
    )


def window_classes(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Equal numbers for positions whose next ``length`` symbols are equal.

    ``text`` holds bytes plus one, and 0 after each segment.
    """
    n = len(text)
    key = np.zeros(n, np.int64)
    for k in range(7):
        key = key * 512 + np.r_[text[k:], np.zeros(min(k, n), text.dtype)]
    depth = 7
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if depth > length:
            break
        key = rank * (n + 1) + np.r_[rank[depth:] + 1, np.zeros(min(depth, n), np.int64)]
        depth *= 2
    transform = text[order - 1].astype(np.int16)
    following = np.argsort(transform, kind="stable")  # row of the suffix one symbol shorter
    symbol = transform[following]
    split = np.r_[True, symbol[1:] != symbol[:-1]]
    joined = np.flatnonzero(~split)
    for _ in range(length - 1):
        if not len(joined):
            break
        interval = np.cumsum(split, dtype=np.int32)
        parts = interval[following[joined]] != interval[following[joined - 1]]
        split[joined[parts]] = True
        joined = joined[~parts]
    out = np.empty(n, np.int64)
    out[order] = np.cumsum(split)
    return out


def _compared(table: pa.Table) -> pa.Table:
    """Spans of windows that repeat among segments with a common substring."""
    table = table.sort_by("gram")
    gram, out = table["gram"].to_numpy(), []
    sizes = np.array([len(x) for x in table["data"].to_pylist()])
    begin = 0
    while begin < len(gram):
        end = int(np.searchsorted(np.cumsum(sizes[begin:]), BLOCK_BYTES)) + begin
        end = int(np.searchsorted(gram, gram[min(end, len(gram) - 1)], side="right"))
        part = table.slice(begin, end - begin)
        ids, version, start = (part[c].to_numpy() for c in ("id", "version", "start"))
        n = sizes[begin:end]
        raw = np.frombuffer(b"\0".join(part["data"].to_pylist()) + b"\0", np.uint8).astype(np.int64) + 1
        firsts = np.cumsum(n + 1) - n - 1
        raw[firsts + n] = 0
        classes = window_classes(raw)
        windows = n - LENGTH + 1
        own = np.repeat(np.arange(len(n)), windows)
        shift = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        later = _later([classes[firsts[own] + shift]], ids[own], start[own] + shift)
        own, shift = own[later], shift[later]
        cut = np.r_[True, (own[1:] != own[:-1]) | (shift[1:] != shift[:-1] + 1)][: len(own)]
        last = np.r_[cut[1:], True][: len(own)]
        a, b = own[cut], start[own[last]] + shift[last] + LENGTH
        out.append((ids[a], version[a], (start[a] + shift[cut]).astype(np.int32), b.astype(np.int32)))
        begin = end
    columns = [np.concatenate(x) for x in zip(*out)]
    return pa.table(dict(zip(("id", "version", "start", "end"), columns)))


def _merged(spans: list) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """One row for each row: id, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256``, and with ``keep_text`` the remaining bytes as ``kept``.

    Null counts as empty. Rows with one id, or without any, are versions of one
    document: a string is earlier in them only if it starts earlier. Rows
    without an id come last. Other columns are ignored.
    """
    last = (1 << 63) - 1
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.pmod(F.xxhash64(text_col), F.lit(1 << 31)).cast("int").alias("version"),
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(id_col).alias("_id"),
    )
    groups = max(8, text_bytes(texts) // GROUP_BYTES)
    filed = texts.select("id", "version", "text").mapInArrow(_filed(groups), "bucket int, entries binary")
    found = stored(filed.groupBy("bucket").applyInArrow(_settled, SPANS + ", gram long, whole boolean"), "segments")

    partly = found.where("not whole").groupBy("id", "version").agg(F.collect_set(F.struct("start", "end", "gram")).alias("parts"))
    partly = stored(partly, "parts")
    names = broadcast_if_small(partly.select("id", "version"), partly.count(), 24)
    edges = texts.join(names, ["id", "version"], "left_semi").dropDuplicates(["id", "version"]).join(partly, ["id", "version"])
    edges = edges.select("id", "version", F.encode("text", "UTF-8").alias("data"), F.explode("parts").alias("p")).select(
        "id", "version", "p.start", "p.gram", F.expr("substring(data, p.start + 1, p.end - p.start)").alias("data"),
        F.pmod("p.gram", F.lit(groups)).alias("bucket"),
    )
    compared = edges.groupBy("bucket").applyInArrow(_compared, SPANS)
    spans = found.where("whole").select("id", "version", "start", "end").unionByName(compared)
    spans = stored(spans.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeats")

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data, out, at = text.encode("utf-8"), [], 0
            merged = _merged(own)
            for a, b in merged:
                out.append(data[at:a])
                at = b
            kept = b"".join([*out, data[at:]])
            rows.append((len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256", "kept"])

    names = broadcast_if_small(spans.select("id", "version"), spans.count(), 24)
    size = F.octet_length("text").cast("long").alias("n_bytes")
    whole = F.encode("text", "UTF-8")
    clean = texts.join(names, ["id", "version"], "left_anti").select(
        "_id", size, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2(whole, 256).alias("kept_sha256"),
        (whole if keep_text else F.lit(None).cast("binary")).alias("kept"),
    )
    changed = texts.join(names, ["id", "version"], "left_semi").join(spans, ["id", "version"]).select("_id", size, cut("text", "spans").alias("x"))
    out = clean.unionByName(changed.select("_id", "n_bytes", "x.*")).withColumnRenamed("_id", id_col)
    return out if keep_text else out.drop("kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of all ``documents`` without strings that occur earlier."""
    return remove_repeats(corpus_table(spark, folder, "documents"))
