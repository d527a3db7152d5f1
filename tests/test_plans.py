"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from skyvane.plans import replay, sink, topic, windowed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_means_prune_columns_and_aggregate_before_the_shuffle(spark, data_root):
    plan = plan_of(windowed.telemetry_batch_means(spark, f"{data_root}/sf0.01"))
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert len(scans) == 1 and scans[0].split("#")[0] == "value"
    assert plan.count("from_json") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    assert "SinglePartition" not in plan


def test_replay_joins_batches_by_broadcast(spark, data_root):
    plan = plan_of(replay.replay(spark, f"{data_root}/sf0.01").late_rows())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dedupe_and_views_combine_copies_map_side(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for df in (
        topic.dedupe_topic_records(spark, folder),
        topic.drop_resent_readings(spark, folder),
        sink.upsert_window_writes(spark, folder),
    ):
        plan = plan_of(df)
        assert "Window" not in plan and "SinglePartition" not in plan
        assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate)\(keys?=\[[^\]]*\], functions=\[partial_", plan)


def test_offset_gaps_sort_only_inside_blocks(spark, data_root):
    plan = plan_of(topic.partition_offset_gaps(spark, f"{data_root}/sf0.01"))
    assert "SinglePartition" not in plan
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("partition" in w for w in windows)
