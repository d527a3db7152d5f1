"""Jobs over the summary table: keyed views, cleanup, growth, merge, backfill, audit."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators import sink_history as sh
from skyvane.plans.common import READINGS_SQL, WRITES, table, windows_sql
from skyvane.plans.windowed import telemetry_batch_means
from skyvane.session import new_work_dir
from skyvane.functions.ids import stable_window_id
from skyvane.operators.joins import cut_lineage
from skyvane.sources.sinks import SummaryTable, keyed_view, upsert_windows

#: Default backfill range: the middle day of the archive span.
BACKFILL_FROM = datetime(2026, 5, 4, 12, 0, 0, tzinfo=timezone.utc)
BACKFILL_TO = datetime(2026, 5, 5, 12, 0, 0, tzinfo=timezone.utc)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table's write history in a data folder."""
    return table(spark, data_dir, WRITES)


def upsert_window_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary history collapsed to the last write per device and window."""
    return sh.latest_writes(history(spark, data_dir))


def dedupe_sink_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary history without batches written twice after failures."""
    return sh.first_write_per_batch(history(spark, data_dir))


def sink_growth_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, windows, new windows and write times per batch of the history."""
    return sh.growth_per_batch(history(spark, data_dir))


def merge_results_into_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly computed means into the stored view and upsert the result.

    The merged rows are written as upserts under their stable window id to a
    keyed summary table (a fresh Parquet table here); its keyed view is read
    back.
    """
    merged = sh.merge_computed(history(spark, data_dir), telemetry_batch_means(spark, data_dir))
    sink = SummaryTable.parquet(new_work_dir(spark, "merged-view"), partition_by=("batch_id",))
    upsert_windows(sink, merged.withColumn("uuid", stable_window_id()), batch_id=0)
    return keyed_view(sink.read(spark)).select(
        "device", "temp", "humd", "pres", "period_start", "period_end", "origin"
    )


def backfill_window_means(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_FROM,
    end: datetime = BACKFILL_TO,
) -> DataFrame:
    """Current view with windows starting in [start, end) recomputed from the archive.

    The recomputed rows are also written as one new batch of the summary table
    under new version-1 ids (to a fresh Parquet folder here, as the given table
    is only read); rows outside the range are untouched.
    """
    hist = history(spark, data_dir)
    view = sh.backfill_range(
        hist,
        telemetry_batch_means(spark, data_dir),
        F.lit(start).cast("timestamp"),
        F.lit(end).cast("timestamp"),
    )
    view = cut_lineage(view)
    new_batch = SummaryTable.parquet(new_work_dir(spark, "backfill"))
    fresh = view.where(F.col("source") == "backfill").drop("source")
    new_batch.append(sh.next_batch_rows(hist, fresh))
    return view


def sink_window_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose stored means disagree with means recomputed from the archive."""
    return sh.reconcile(history(spark, data_dir), telemetry_batch_means(spark, data_dir))


def append_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after appending one batch of window means.

    The new batch goes through the summary-table writer into a fresh Parquet
    folder under the checkpoint directory (the given table is only read);
    the result is the stored history followed by the rows read back.
    """
    hist = history(spark, data_dir).select(*sh.HISTORY_COLUMNS)
    sink = SummaryTable.parquet(new_work_dir(spark, "summary-append"))
    sink.append(sh.next_batch_rows(hist, telemetry_batch_means(spark, data_dir)))
    return hist.unionByName(sink.read(spark).select(*sh.HISTORY_COLUMNS))


_LATEST_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device, period_start, period_end
                                 ORDER BY written_at DESC, uuid DESC) AS rn
    FROM window_writes) WHERE rn = 1"""

#: Reference SQL (DuckDB): last write per device and window, with its versions.
UPSERT_WINDOW_WRITES_SQL = """
SELECT uuid, batch_id, device, "temp", humd, pres, period_start, period_end, written_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY device, period_start, period_end ORDER BY written_at DESC, uuid DESC) AS rn,
           count(*) OVER (PARTITION BY device, period_start, period_end) AS versions
    FROM window_writes) WHERE rn = 1"""

#: Reference SQL (DuckDB): first write per batch and window.
DEDUPE_SINK_HISTORY_SQL = """
SELECT uuid, batch_id, device, "temp", humd, pres, period_start, period_end, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, device, period_start, period_end ORDER BY written_at, uuid) AS rn
    FROM window_writes) WHERE rn = 1"""

#: Reference SQL (DuckDB): growth of the write history per batch.
SINK_GROWTH_PER_BATCH_SQL = """
WITH per_key AS (
    SELECT batch_id, device, period_start, period_end, count(*) AS n,
           min(written_at) AS fw, max(written_at) AS lw
    FROM window_writes GROUP BY ALL
), firsts AS (
    SELECT device, period_start, period_end, min(batch_id) AS fb FROM window_writes GROUP BY ALL
)
SELECT p.batch_id, sum(n) AS rows, count(*) AS windows, count(*) FILTER (WHERE p.batch_id = f.fb) AS new_windows,
       min(fw) AS first_written, max(lw) AS last_written
FROM per_key p JOIN firsts f
  ON p.device IS NOT DISTINCT FROM f.device AND p.period_start = f.period_start AND p.period_end = f.period_end
GROUP BY p.batch_id"""

_COMPUTED_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + """, computed AS (
    SELECT device, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres, period_start, period_end
    FROM windowed GROUP BY device, period_start, period_end
), stored AS ("""
    + _LATEST_SQL
    + """
)"""
)

_SAME_KEY = """c.device IS NOT DISTINCT FROM s.device AND c.period_start = s.period_start
    AND c.period_end = s.period_end"""

#: Reference SQL (DuckDB): current view after merging computed means.
MERGE_RESULTS_INTO_SINK_SQL = _COMPUTED_SQL + f"""
SELECT CASE WHEN c.period_start IS NOT NULL THEN c.device ELSE s.device END AS device,
       CASE WHEN c.period_start IS NOT NULL THEN c."temp" ELSE s."temp" END AS "temp",
       CASE WHEN c.period_start IS NOT NULL THEN c.humd ELSE s.humd END AS humd,
       CASE WHEN c.period_start IS NOT NULL THEN c.pres ELSE s.pres END AS pres,
       coalesce(c.period_start, s.period_start) AS period_start,
       coalesce(c.period_end, s.period_end) AS period_end,
       CASE WHEN c.period_start IS NOT NULL AND s.period_start IS NOT NULL THEN 'both'
            WHEN c.period_start IS NOT NULL THEN 'computed' ELSE 'stored' END AS origin
FROM computed c FULL OUTER JOIN stored s ON {_SAME_KEY}"""

_RANGE = """period_start >= TIMESTAMPTZ '2026-05-04 12:00:00+00' AND period_start < TIMESTAMPTZ '2026-05-05 12:00:00+00'"""

#: Reference SQL (DuckDB): current view with the default range backfilled.
BACKFILL_WINDOW_MEANS_SQL = _COMPUTED_SQL + f"""
SELECT device, "temp", humd, pres, period_start, period_end, 'backfill' AS source FROM computed WHERE {_RANGE}
UNION ALL
SELECT device, "temp", humd, pres, period_start, period_end, 'sink' AS source FROM stored WHERE NOT ({_RANGE})"""


def _agree_sql(m: str) -> str:
    a, b = f's."{m}"', f'c."{m}"'
    return (
        f"coalesce(({a} IS NULL AND {b} IS NULL) OR (isnan({a}) AND isnan({b})) OR {a} = {b}"
        f" OR abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})), false)"
    )


#: Reference SQL (DuckDB): windows whose stored and recomputed means disagree.
SINK_WINDOW_RECONCILE_SQL = _COMPUTED_SQL + f"""
SELECT * FROM (
    SELECT CASE WHEN c.period_start IS NOT NULL THEN c.device ELSE s.device END AS device,
           coalesce(c.period_start, s.period_start) AS period_start,
           coalesce(c.period_end, s.period_end) AS period_end,
           s."temp" AS stored_temp, s.humd AS stored_humd, s.pres AS stored_pres,
           c."temp" AS computed_temp, c.humd AS computed_humd, c.pres AS computed_pres,
           CASE WHEN c.period_start IS NULL THEN 'stored_only'
                WHEN s.period_start IS NULL THEN 'computed_only'
                WHEN NOT ({_agree_sql('temp')} AND {_agree_sql('humd')} AND {_agree_sql('pres')}) THEN 'differs'
           END AS status
    FROM computed c FULL OUTER JOIN stored s ON {_SAME_KEY}
) WHERE status IS NOT NULL"""
