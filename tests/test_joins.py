"""Test skew-handling operators against brute-force results and by inspecting their query plans."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    md5,
    sort_array,
    spark_partition_id,
)

from ledgerspark.operators import joins
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.merchants import categorize_by_history
from ledgerspark.operators.ordered import (
    RangePartitionedRows,
    exact_median,
    max_before,
    min_after,
    sum_before,
)
from ledgerspark.runtime import configured, materialize, create_small_df
from ledgerspark.schemas import LONG, columns
from tests.support.comparing import values
from tests.support.sessions import get_query_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_lookup_splits_hot_key_when_joining_to_aggregate(spark):
    df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 997)")
    )
    df = df.withColumn("payload", md5(col("id").cast("string")))
    with configured(spark, NO_BROADCAST | NO_COALESCING | TINY_PARTITIONS):
        joined_df = joins.lookup(
            df, df.groupBy("key").agg(count("*").alias("size")), ["key"]
        )
        partitions = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("size").alias("rows"), F.max("payload"))
            .collect()
        )
    assert sum(partition.rows for partition in partitions) == 90_000
    assert max(partition.rows for partition in partitions) < 10_000


def test_salting_distributes_duplicates_and_null_keys_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    join_key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END")
    df = materialize(
        spark.range(90_000).select(join_key.alias("key"), lit("wide").alias("unread"))
    )
    lookup_df = spark.range(997).selectExpr("id AS key", "-id AS answer")
    with configured(
        spark, NO_BROADCAST | TINY_PARTITIONS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.salted_lookup(df, lookup_df, ["key"])
        partition_counts_df = (
            joined_df.where("answer <=> -key").groupBy(spark_partition_id()).count()
        )
        assert joined_df.columns == ["key", "unread", "answer"]
        assert not re.search("ReadSchema.*unread", get_query_plan(partition_counts_df))
        partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 10_000


def test_hot_merchant_key_is_split_with_default_skew_settings(spark):
    merchant_expr = "if(id % 3 = 0, 'HOT', translate(string(id % 997), '0123456789', 'ABCDEFGHIJ')) AS normalized_desc"
    label_expr = "if(id < 3000, 'Food', NULL) AS user_feedback_cat"
    df = spark.range(300_000).selectExpr(
        "'T' AS transaction_id", merchant_expr, label_expr
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, NO_BROADCAST | NO_COALESCING | skew_conf):
        partition_sizes = values(
            categorize_by_history(materialize(df))
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert sum(partition_sizes) == 297_000
    assert max(partition_sizes) < 40_000


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    df = spark.range(100)
    with configured(spark, NO_BROADCAST):
        assert "Broadcast" in get_query_plan(
            joins.lookup(df, joins.broadcast_if_small(df), ["id"])
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
        assert "Broadcast" not in get_query_plan(
            joins.lookup(df, joins.broadcast_if_small(df), ["id"])
        )


def test_prefilters_only_when_key_count_is_within_threshold(spark, monkeypatch):
    assert values(
        joins.prefilter_by_keys(spark.range(9), spark.range(3), ["id"]), "id"
    ) == [0, 1, 2]
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 2)
    assert joins.prefilter_by_keys(spark.range(9), spark.range(3), ["id"]).count() == 9


def test_running_aggregates_span_range_partitions_of_hot_key(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([5, 5, rng.randrange(12)]), position, rng.randrange(50))
        for position in range(400)
    ]
    expected = []
    for key, position, _ in sorted(rows):
        preceding = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position < position
        ]
        following = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position > position
        ]
        expected.append(
            (
                key,
                position,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )

    value = col("value")
    with configured(spark, NO_COALESCING):
        partitioned = RangePartitionedRows.of(
            create_small_df(spark, rows, columns(key=LONG, at=LONG, value=LONG)),
            ["key"],
            ["at"],
        )
        result_df = partitioned.running(
            total=sum_before(value), high=max_before(value), low=min_after(value)
        ).frame()
    assert partitioned.rows.where("key = 5").select("_range").distinct().count() > 3
    assert values(result_df, "key", "at", "total", "high", "low") == expected


def test_exact_median(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(size + 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 301)
    }
    rows = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    with configured(spark, NO_COALESCING):
        medians_df = exact_median(
            create_small_df(spark, rows, columns(key=LONG, value=LONG)),
            ["key"],
            "value",
        )
    assert dict(values(medians_df, "key", "median")) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize("finish_at", [0, 50])
def test_connected_components_of_long_chain_star_and_cycle(spark, finish_at):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1_000, n) for n in range(1_001, 1_100)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1)]
    components_df = connected_components(
        create_small_df(spark, edges * 2, columns(a=LONG, b=LONG)), finish_at
    )
    members = values(
        components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert members == [[-3, -2, -1], list(range(201)), list(range(1_000, 1_100))]
