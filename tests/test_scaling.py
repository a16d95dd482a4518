"""Tests for the query plan properties needed to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from fleetlake.ingest.batches import deduplicate_valid_events
from fleetlake.ingest.wire import decode_records
from fleetlake.metrics import queries
from fleetlake.operators.joins import join_aggregate
from fleetlake.operators.narrowing import MAX_BROADCAST_KEYS_SETTING, split_by_keys
from fleetlake.plans.hourly import rebuild_tables
from fleetlake.session import default_settings
from fleetlake.sources.extract import read_table
from fleetlake.sources.lake import Lake
from fleetlake.warehouse.facts import event_facts
from tests.support import NOW, get_query_plan, collect_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_KEYS_SETTING: "0",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def built(spark, data_dir):
    lake = Lake.scratch(spark)
    rebuild_tables(lake, read_table(spark, data_dir, "raw_events"), NOW)
    return lake


def test_payload_is_parsed_once_without_python_udfs(spark, data_dir, capsys):
    decoded_df = decode_records(read_table(spark, data_dir, "stream_records"))
    plan = get_query_plan(deduplicate_valid_events(decoded_df), capsys)
    assert plan.count("from_json(") == plan.count("unbase64(") == 1
    assert "Python" not in plan


def test_join_aggregate_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) key"
    )
    scaled_down_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with default_settings(spark, NO_BROADCAST_CONF | scaled_down_conf):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        rows = collect_rows(joined_df, "id", "key", "count", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for _, key, count, partition_id in rows
                if (key, count) == (0, 10_000)
            }
        )
        > 3
    )


def test_fixed_size_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    with default_settings(spark, {MAX_BROADCAST_KEYS_SETTING: "200"}):
        candidates_df, unmatched_df = split_by_keys(df, keys_df, "id")
    assert candidates_df.filter("id % 100 = 0").count() == 1000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 3000
