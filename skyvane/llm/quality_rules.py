"""Quality rules for documents, with verdicts on the hosts they come from.

Some rules reject a document by itself. Softer signs of junk (many symbols,
repeated lines, odd word lengths) are weak evidence in one document but strong
evidence across a host. Failures are therefore counted by host, each host's
failure rate is shrunk towards a beta prior fitted to all hosts, and a document
that shows a soft sign is rejected only if its host's rate is high. Clean
documents of a bad host stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.native_text import NOT_SPACE, let, words
from skyvane.llm.tables import broadcast_if_small, corpus_table, stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Shrunk failure rate from which a host counts as bad.
HOST_LIMIT = 0.4

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(w: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the text."""
    windows = F.when(
        F.size(w) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, j: F.when(
                        (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(twice), start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        )["n"]

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules look at; all 0 for null or empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Documents, failures and the shrunk failure rate of each host.

    The beta prior has the mean and variance of the hosts' own rates; with one
    host or equal rates it has the weight of a hundred documents.
    """
    hosts = stored(
        judged.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failed")
        ),
        "hosts",
    )
    rate = F.col("host_failed") / F.col("host_docs")
    mean, var = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-4), 1 - 1e-4)
    weight = min(max(mean * (1 - mean) / var - 1, 2.0), 100.0) if var else 100.0
    return hosts.withColumn(
        "host_rate", (F.col("host_failed") + mean * weight) / (F.col("host_docs") + weight)
    )


def judge(docs: DataFrame, text: str = "text", host: str = "source", limit: float = HOST_LIMIT, keep_text: bool = False) -> DataFrame:
    """The table's columns with ``rules``: counts, ``base_failed``, ``host_rate``
    and ``kept``.

    A document fails by itself with fewer than 10 words, or with more than a
    fifth of its words in repeated windows. Null and empty texts fail so. Rows
    without a host are judged as one host of their own. Every row stays, in
    repeated rows too. The text column is dropped unless ``keep_text``; then the
    texts are measured twice, which costs less than to write them in between.
    """
    m = F.col("rules")
    measured = docs.withColumn("rules", measures(F.col(text)))
    measured = measured if keep_text else measured.drop(text)
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    signs = (
        (10 * m["n_symbols"] > m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]) | (m["word_chars"] < 3 * m["n_words"])
        | (m["n_dup_lines"] >= 3)
    )
    measured = measured.withColumn("rules", m.withField("base_failed", failed).withField("signs", signs))
    measured = measured if keep_text else stored(measured, "measured")
    flat = measured.select(F.col(host).alias("host"), (m["base_failed"] | m["signs"]).alias("failed"))
    rates = host_rates(flat, "host", "failed")
    rates = broadcast_if_small(rates.select(F.struct("host", "host_rate").alias("_host")), rates.count(), 64)
    joined = measured.join(rates, F.col(host).eqNullSafe(F.col("_host.host")), "left")
    verdict = ~m["base_failed"] & ~(m["signs"] & (F.col("_host.host_rate") >= limit))
    return joined.withColumn("rules", m.withField("host_rate", F.col("_host.host_rate")).withField("kept", verdict)).drop("_host")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for each of the ``documents``."""
    judged = judge(corpus_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *[f"rules.{c}" for c in (*MEASURES, "base_failed", "kept", "host_rate")])
