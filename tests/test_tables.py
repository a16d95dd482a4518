"""Tests that table writes commit atomically, stay in sync with the catalog and never lose files."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.quality.rules import RowRule, UniqueRule, build_rule_report
from fleetlake.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    new_scratch_dir,
    ensure_checkpoint_dir,
)
from fleetlake.sources import files
from fleetlake.sources.raw_zone import RawZone
from fleetlake.sources.tables import Table
from fleetlake.sources.upserts import UpsertTable
from fleetlake.sources.workspace import Workspace
from tests.support import (
    HOUR,
    NOW,
    list_data_files,
    event,
    create_raw_df,
    collect_rows,
    corrupt_and_backdate_files,
    table,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (22, 23, 24))


def assert_table_rows(target, expected_rows):
    catalog_df = target.zone.spark.table(target.zone.full_name(target.name))
    assert collect_rows(target.read()) == collect_rows(catalog_df) == expected_rows


def test_table_can_be_overwritten_by_query_on_itself(spark, lake):
    target = Table(lake.curated, "numbers")
    original_df = target.replace(spark.range(2))
    target.replace(
        original_df.select((F.col("id") + 10).alias("id"), F.lit("new").alias("added"))
    )
    assert_table_rows(target, [(10, "new"), (11, "new")])
    assert collect_rows(original_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, lake):
    target = Table(lake.curated, "numbers")
    target.replace(spark.range(2))
    with pytest.raises(PySparkException):
        target.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert_table_rows(target, [(0,), (1,)])


def test_only_first_concurrent_writer_commits(spark, lake):
    target = Table(lake.curated, "numbers")
    first_write = target.stage(spark.range(1))
    second_write = target.stage(spark.range(5))
    target.publish(first_write)
    with pytest.raises(FileExistsError):
        target.publish(second_write)
    assert_table_rows(target, [(0,)])


def test_partition_overwrite_keeps_other_dates_and_lists_superseded_paths(spark, lake):
    target = Table.daily(lake.curated, "days", "n bigint")
    assert collect_rows(target.read()) == []
    target.replace(table(spark, n=[1, 2, 3], event_date=[MONDAY, TUESDAY, WEDNESDAY]))
    target.replace_dates(table(spark, n=[20], event_date=[TUESDAY]), [TUESDAY])
    assert_table_rows(target, [(1, MONDAY), (3, WEDNESDAY), (20, TUESDAY)])
    target.replace_from(table(spark, n=[30], event_date=[WEDNESDAY]), TUESDAY)
    assert_table_rows(target, [(1, MONDAY), (30, WEDNESDAY)])
    assert lake.curated.superseded(keep=2) == []
    assert [
        "days/write=0000000002" in path for path in lake.curated.superseded(keep=1)
    ] == [True]


def test_upsert_keeps_min_row_per_key_and_compacts_only_small_writes(spark, lake):
    schema = StructType.fromDDL("key bigint, note string, rank bigint")
    target = UpsertTable(lake.staging, "ranked", schema, "key", ["rank", "note"])
    target.upsert(table(spark, key=list(range(50)), note=["bulk"] * 50, rank=[5] * 50))
    bulk_folder = target.versions.latest().folders[0]
    for key, rank in enumerate([9, 1, 5, 1, 9, 1]):
        target.upsert(table(spark, key=[key], note=["late"], rank=[rank]))
    assert_table_rows(
        target,
        [(n, "late", 1) if n in (1, 3, 5) else (n, "bulk", 5) for n in range(50)],
    )
    folders = target.versions.latest().folders
    assert folders[0] == bulk_folder and len(folders) <= 4


def test_reregistering_discovers_partitions_and_columns_from_new_files_only(
    spark, lake
):
    lake.raw.append_events(create_raw_df(spark, [event(NOW + 7 * HOUR)]))
    assert "signal" not in lake.raw.register_events().columns
    (old_file,) = list_data_files(lake.raw.events_folder())
    original_bytes = old_file.read_bytes()
    corrupt_and_backdate_files([old_file])
    lake.raw.append_events(
        create_raw_df(spark, [event(NOW + 8 * HOUR)]).withColumn("signal", F.lit(3))
    )
    catalog_df = lake.raw.register_events()
    old_file.write_bytes(original_bytes)
    assert collect_rows(catalog_df, "hour", "signal") == [("07", None), ("08", 3)]


def test_workspace_cleans_up_only_its_own_tables_and_leaves_no_catalog_entries(spark):
    other_workspace_df = Workspace(spark).store(spark.range(2))
    with Workspace(spark) as workspace:
        bucketed_df = workspace.store_bucketed(spark.range(3), "id")
        assert collect_rows(bucketed_df.groupBy("id").count()) == [
            (0, 1),
            (1, 1),
            (2, 1),
        ]
        paths = bucketed_df.inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert (
        collect_rows(other_workspace_df) == [(0,), (1,)]
        and spark.catalog.listTables("default") == []
    )


def test_zone_requires_location(spark):
    with pytest.raises(ValueError, match="needs a location"):
        RawZone(spark, "raw", "")


def test_scratch_data_uses_checkpoint_dir_which_is_required_on_cluster(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get(CHECKPOINT_DIR_SETTING))
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_checkpoints_use_currently_configured_dir(spark, tmp_path):
    original_dir = ensure_checkpoint_dir(spark)
    SparkSession.builder.config(CHECKPOINT_DIR_SETTING, tmp_path.as_uri()).getOrCreate()
    try:
        df = materialize(materialize(spark.range(2)))
    finally:
        SparkSession.builder.config(CHECKPOINT_DIR_SETTING, original_dir).getOrCreate()
    assert len(list(tmp_path.iterdir())) == 1 and list(tmp_path.glob("*/rdd-*"))
    assert collect_rows(df) == [(0,), (1,)]


def test_rule_report_supports_custom_rules(spark):
    raw_df = create_raw_df(
        spark, [event(message=text) for text in ("same", "same", None, "")]
    )
    rules = [RowRule("filled", F.col("message").isNull()), UniqueRule("new", "message")]
    assert collect_rows(build_rule_report(raw_df, rules).drop("dt")) == [
        ("filled", 4, 1),
        ("new", 4, 2),
    ]
    with pytest.raises(ValueError, match="name of its own"):
        build_rule_report(raw_df, rules * 2)
