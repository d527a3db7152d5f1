"""Benchmark passages in training documents, found with spaced seeds.

A seed hashes the words of a short window at fixed positions and ignores the
others, so a passage is still found when single words were replaced. Seeds of
the documents are joined with seeds of the benchmark. A hit fixes how document
and item line up; the aligned words around it then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.native_text import let, words
from skyvane.llm.tables import broadcast_if_small, corpus_table, stored

#: Window positions that count (1) or are ignored (0). However the words that a
#: leak may lack are spread, one of these windows avoids them.
MASKS = ("111011", "1100001011", "11010011")
#: Items with fewer words have to occur as a whole.
SPAN = 8
#: A leak has a stretch of so many aligned words of which so many agree.
STRETCH, AGREE = 13, 10
SEPARATOR = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Words in lower case without punctuation."""
    return words(F.lower(text), SEPARATOR)


def _seeds(texts: DataFrame, text_words: str, masks: list[str]) -> DataFrame:
    """A row for each window of each text and mask, with the column of words
    replaced by the window's first word ``at``, the number ``mask`` and ``seed``.

    Each word is hashed once; a seed then combines a few numbers. The windows are
    rows, not an array, so that Spark compiles the loop over them with the join
    that follows.
    """
    others = [c for c in texts.columns if c != text_words]
    hashed = texts.select(*others, F.transform(text_words, lambda w: F.xxhash64(w)).alias("_words"))
    n_words = F.size("_words")
    starts = F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1))
    at = F.col("at")
    seeds = [
        F.when(
            at + len(mask) <= n_words,
            F.xxhash64(F.lit(n), *[F.get("_words", at + k) for k, x in enumerate(mask) if x == "1"]),
        )
        for n, mask in enumerate(masks)
    ]
    windows = hashed.select(*others, "_words", F.explode(starts).alias("at"))
    return windows.select(*others, "at", F.posexplode(F.array(*seeds)).alias("mask", "seed")).where(F.col("seed").isNotNull())


def _longest_agreement(doc: Column, item: Column, shift: Column) -> Column:
    """Most words that agree in one stretch when item word i meets word i + shift."""
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(doc) - shift) - 1
    same = F.transform(
        F.arrays_zip(F.slice(doc, first + shift + 1, last - first + 1), F.slice(item, first + 1, last - first + 1)),
        lambda x: (x["0"] == x["1"]).cast("int"),
    )
    return let(
        same,
        lambda s: F.array_max(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(s) - STRETCH + 1)),
                lambda i: F.aggregate(F.slice(s, i, STRETCH), F.lit(0), lambda a, x: a + x),
            )
        ),
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Leaked items by document text: ``text_key``, ``items`` (sorted ids) and
    ``agreement`` (most words that agree in a stretch), after the ``keep``
    columns of the documents if any are named (then a row for each distinct
    combination).

    ``text_key`` is ``xxhash64`` of the text; equal texts leak alike, whatever
    their other columns hold. An item with fewer than eight words leaks when all
    of them occur in a row, one of 8 to 12 words when at least four fifths agree.
    Null and empty texts on either side match nothing.
    """
    items = stored(
        benchmark.select(F.col(item).alias("item"), tokens(F.col(item_text)).alias("item_words")).where(F.size("item_words") > 0),
        "benchmark",
    )
    n_words = F.size("item_words")
    short = sorted(r.n for r in items.where(n_words < SPAN).select(n_words.alias("n")).distinct().collect())
    masks = [*MASKS, *("1" * n for n in short)]
    whole = F.array_position(F.array(*map(F.lit, [0, *short])), F.col("n")) + len(MASKS) - 2
    wanted = stored(
        _seeds(items.select("item", n_words.alias("n"), "item_words"), "item_words", masks)
        .where(F.when(F.col("n") < SPAN, F.col("mask") == whole).otherwise(F.col("mask") < len(MASKS)))
        .select("item", "seed", F.col("at").alias("item_at")),
        "seeds",
    )
    small = broadcast_if_small(wanted, wanted.count(), 32)
    keyed = docs.select(*keep, F.xxhash64(text).alias("text_key"), tokens(F.col(text)).alias("_text_words"))
    hits = (
        _seeds(keyed, "_text_words", masks).join(small, "seed")
        .select(*keep, "text_key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    hits = stored(hits, "hits")
    lined = hits.select("text_key", "item", "shift").distinct().join(broadcast_if_small(items, items.count(), 4096), "item")
    keys = hits.select("text_key").distinct()
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("_text"))
    texts = texts.join(broadcast_if_small(keys, hits.count(), 16), "text_key", "left_semi").dropDuplicates(["text_key"])
    texts = texts.select("text_key", tokens(F.col("_text")).alias("doc_words"))
    agreed = lined.join(texts, "text_key").withColumn("agreement", _longest_agreement(F.col("doc_words"), F.col("item_words"), F.col("shift")))
    enough = F.when(n_words < SPAN, n_words).when(n_words < STRETCH, F.ceil(n_words * 0.8)).otherwise(AGREE)
    leaks = (
        agreed.where(F.col("agreement") >= enough).groupBy("text_key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("agreement").alias("agreement"))
    )
    return hits.select(*keep, "text_key").distinct().join(leaks, "text_key") if keep else leaks


def leaking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` that hold passages of ``benchmark``, with the items."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, corpus_table(spark, folder, "benchmark"), keep=("doc_id",))
    return leaks.select("doc_id", "items", "agreement")
