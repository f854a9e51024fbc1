"""Tests for the query plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from airtally.algorithms.containment import join_on_substring
from airtally.algorithms.spreading import except_all, join_summary
from airtally.algorithms.star_join import distinct_join, fits_broadcast, join_lookups
from airtally.defaults import WEEKLY_RUN
from airtally.operators.extract import Load
from airtally.operators.history import format_for_delivery, select_load
from airtally.operators.ott import build_ott_lookups
from airtally.plans.extract_table import ExtractTable, import_history
from airtally.plans.unload import unload
from airtally.quality import queries as quality
from airtally.reports.sketches import estimate_station_overlap
from airtally.sources.delivery_files import read_delivery
from airtally.sources.warehouse import Warehouse
from tests.builders import (
    row_multiset,
    crosswalk,
    make_df,
    order,
    settings,
    make_tuning_event,
    warehouse,
)
from tests.shuffles import get_shuffled_columns

# Lower the thresholds so that the sample data behaves like tables too large to broadcast.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_event_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "_events.parquet" in line
    ]


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" in get_final_plan(
            join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(
    ("exposures", "day"),
    [
        (Load.linear_exposures, "ad_evnt_start_dt"),
        (Load.streaming_exposures, "evnt_utc_dt"),
    ],
)
def test_date_filters_are_pushed_down_and_exposures_match_without_broadcast(
    spark, small_dir, exposures, day
):
    load = Load.weekly(Warehouse.from_folder(spark, small_dir), WEEKLY_RUN)
    broadcast_df = exposures(load)
    assert len(find_event_scans(get_final_plan(broadcast_df))) == 1

    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        shuffled_df = exposures(load)
        plan = get_final_plan(shuffled_df)
        assert row_multiset(shuffled_df) == row_multiset(broadcast_df) != {}
    assert "Broadcast" not in plan
    assert len(find_event_scans(plan)) == 2
    for scan in find_event_scans(plan):
        assert (
            f"GreaterThanOrEqual({day},2024-01-08), LessThanOrEqual({day},2024-01-21)"
            in scan
        )
        assert "rcvd_ts" not in scan


@pytest.mark.parametrize(
    ("exposures", "keys"),
    [
        (Load.linear_exposures, lambda load: load.clients.select("cust_key")),
        (
            Load.streaming_exposures,
            lambda load: build_ott_lookups(load.warehouse, load.clients)[0].select(
                "cmpgn_key"
            ),
        ),
    ],
)
def test_non_client_events_are_filtered_before_any_shuffle(
    spark, sample_dir, exposures, keys
):
    load = Load.weekly(Warehouse.from_folder(spark, sample_dir), WEEKLY_RUN)
    expected = row_multiset(exposures(load))
    keys_size_bytes = (
        keys(load)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(keys_size_bytes)}
    ):
        prefiltered_df = exposures(load)
        plan_lines = (
            prefiltered_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        assert row_multiset(prefiltered_df) == expected
    scan_indices = [
        index for index, line in enumerate(plan_lines) if find_event_scans(line)
    ]
    assert scan_indices
    for index in scan_indices:
        downstream_operator = next(
            line
            for line in reversed(plan_lines[:index])
            if "Exchange" in line or "Join" in line
        )
        assert (
            "BroadcastHashJoin" in downstream_operator
            and "LeftSemi" in downstream_operator
        )


def test_station_overlap_avoids_single_partition_exchange(spark, small_dir):
    events = Warehouse.from_folder(spark, small_dir).tuning_events
    broadcast_df = estimate_station_overlap(events)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        block_join_df = estimate_station_overlap(events)
        assert not re.search("Broadcast|SinglePartition", get_final_plan(block_join_df))
    assert "SinglePartition" not in get_final_plan(broadcast_df)
    assert row_multiset(block_join_df) == row_multiset(broadcast_df)


def test_drop_reasons_do_not_depend_on_join_strategy(spark, small_dir):
    expected = row_multiset(quality.linear_drop_reasons(spark, small_dir))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert row_multiset(quality.linear_drop_reasons(spark, small_dir)) == expected


@pytest.mark.parametrize("threshold", ["-1", "1k", "8k", "10m"])
def test_join_lookups_matches_plain_join_at_any_broadcast_threshold(spark, threshold):
    facts = spark.range(300).selectExpr(
        "id % 50 AS a", "nullif(id % 7, 0) AS b", "id % 3 AS c"
    )
    lookups = [
        (
            spark.range(size).selectExpr(f"id div 2 AS {key}", f"id AS {key}_detail"),
            [key],
        )
        for key, size in (("a", 20), ("b", 200), ("c", 2000))
    ]
    expected_df = facts.join(*lookups[0]).join(*lookups[1]).join(*lookups[2])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert row_multiset(
            join_lookups(facts, *lookups), *expected_df.columns
        ) == row_multiset(expected_df)


def test_linear_views_are_shuffled_twice_without_descriptive_columns(spark):
    extra_records = {
        "tuning_events": [
            make_tuning_event(),
            make_tuning_event(sbsc_guid_key=10),
            make_tuning_event(ord_nbr=21),
        ],
        "subscriber_records": [crosswalk(sbsc_guid_key=10)],
        "ad_orders": [order(ord_nbr=21)],
    }
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        exposures = Load.weekly(
            warehouse(spark, plus=extra_records), WEEKLY_RUN
        ).linear_exposures()
        shuffles = get_shuffled_columns(exposures)
        assert row_multiset(exposures, "campaign", "bgid", "spot_name") == {
            ("555001", "H9", "Big Sale"): 1
        }
    assert not any({"bgid", "spot_name"} <= columns for columns in shuffles)
    assert sum("ad_evnt_start_ts" in columns for columns in shuffles) == 2


@pytest.mark.parametrize("threshold", ["-1", "1k", "8k", "10m"])
def test_distinct_join_matches_plain_join_and_splits_skewed_group(spark, threshold):
    facts = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 1)) AS g",
        "id % 7 AS a",
        "nullif(id % 5, 0) AS b",
        "id % 997 AS who",
    )
    member_lookup = (
        spark.range(1900).selectExpr("id div 2 AS who", "id % 400 AS member"),
        ["who"],
    )
    detail_lookups = [
        (
            spark.range(size).selectExpr(
                f"id div 2 AS {key}", f"id % 3 AS {key}_detail"
            ),
            [key],
        )
        for key, size in (("a", 10), ("b", 200))
    ]
    columns = ["g", "member", "a_detail", "b_detail"]
    expected_df = (
        facts.join(*member_lookup)
        .join(*detail_lookups[0])
        .join(*detail_lookups[1])
        .select(columns)
        .distinct()
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold, **no_coalesce_conf}
    ):
        joined_df = distinct_join(
            facts,
            member_lookup,
            detail_lookups,
            columns,
            "g",
            "member",
            split_above=1000,
        )
        assert row_multiset(joined_df) == row_multiset(expected_df)
        partition_sizes = row_multiset(
            joined_df.withColumn("task", F.spark_partition_id()).where("g = 0"), "task"
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize(
    ("size", "tasks"), [(0, 0), (2000, 8), (8000, 16), (24_000, 48)]
)
def test_distinct_join_scales_partition_count_and_bounds_partition_size(
    spark, size, tasks
):
    facts = spark.range(size).selectExpr(
        "if(id % 3 = 0, 0, id) AS g", "id % 7 AS a", "id AS who"
    )
    member_lookup = (spark.range(size).selectExpr("id AS who", "id AS member"), ["who"])
    detail_lookups = [(spark.range(7).selectExpr("id AS a", "id % 3 AS detail"), ["a"])]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        columns = ["g", "member", "detail"]
        limits = dict(split_above=200, rows_per_task=500)
        joined_df = distinct_join(
            facts, member_lookup, detail_lookups, columns, "g", "member", **limits
        )
        assert row_multiset(joined_df) == row_multiset(
            facts.selectExpr("g", "who", "a % 3")
        )
        partition_sizes = row_multiset(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        ).values()
    assert len(partition_sizes) == tasks
    assert max(partition_sizes, default=0) < 600


@pytest.mark.parametrize(
    ("size", "join"), [(1000, "ShuffledHashJoin"), (10**12, "SortMergeJoin")]
)
def test_distinct_join_uses_sort_merge_only_if_member_lookup_is_too_large_to_hash(
    spark, capsys, size, join
):
    facts = spark.range(100).selectExpr("id % 5 AS g", "id % 50 AS who")
    member_lookup = (
        spark.range(size).selectExpr("id div 2 AS who", "id AS member"),
        ["who"],
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        distinct_join(
            facts, member_lookup, [], ["g", "member"], "g", "member"
        ).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == [join]


def test_except_all_subtracts_exact_counts_and_distributes_duplicates_across_partitions(
    spark,
):
    df = make_df(spark, "x int", [(None,)] * 1001 + [(1,)] * 2 + [(2,)])
    remaining_df = except_all(
        df,
        make_df(spark, "x int", [(None,), (1,), (2,), (2,), (3,)]),
        copies_per_chunk=30,
    )
    assert row_multiset(remaining_df) == {(None,): 1000, (1,): 1}
    assert max(row_multiset(remaining_df.select(F.spark_partition_id())).values()) < 400


def test_lookup_of_unknown_size_is_not_broadcast(spark):
    large_df = spark.range(10**15)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(large_df.join(large_df, "id"))


def test_task_retries_leave_no_partial_or_duplicate_output(spark, small_dir, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    history = Warehouse.from_folder(spark, small_dir).history
    flaky_df = history.mapInArrow(fail_first_attempt, history.schema)
    table = ExtractTable(folder / "extract")
    import_history(table, flaky_df)
    assert row_multiset(table.read()) == row_multiset(history)
    assert row_multiset(
        read_delivery(unload(flaky_df, folder / "outbox"))
    ) == row_multiset(format_for_delivery(select_load(history)))


def test_substring_join_scales_to_ten_billion_possible_pairs_for_one_customer(spark):
    numbers = spark.range(100_000).selectExpr(
        "'one' AS customer", "string(400000000 + 7 * id) AS number"
    )
    texts = numbers.select(
        "customer", F.concat(F.lit("IO-"), "number", F.lit(" spring")).alias("text")
    )
    assert (
        join_on_substring(texts, numbers, "customer", ["text"], "number").count()
        == 100_000
    )


def test_substring_join_does_not_copy_long_text_into_exploded_rows(spark):
    name_expr = F.expr(
        "concat(array_join(sequence(id, id + 5000), 'é'), ' #', id, '.')"
    )
    texts = spark.range(200).select(
        F.lit(1).alias("customer"), "id", name_expr.alias("name")
    )
    numbers = make_df(
        spark,
        "customer int, number string",
        [(1, ""), (1, "%"), (1, "#7."), (1, "é5198%#"), (1, "#1_.")],
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        matches = join_on_substring(texts, numbers, "customer", ["name"], "number")
        (passthrough_columns,) = re.findall(
            r"Generate explode.*, \[(.*?)\], false", get_final_plan(matches)
        )
        assert row_multiset(matches, "number") == {
            ("",): 200,
            ("%",): 200,
            ("#7.",): 1,
            ("é5198%#",): 2,
            ("#1_.",): 10,
        }
    assert "name" not in passthrough_columns
