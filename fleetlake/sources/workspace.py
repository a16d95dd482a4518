"""Materialize intermediate results as Parquet in shared storage, so they survive executor loss.

Unlike a checkpoint, such a table is compressed, supports column pruning, and has a known size
that Spark uses to decide whether to broadcast it.
"""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from fleetlake.session import default_settings, new_scratch_dir
from fleetlake.sources import files

# Upstream shuffle files are no longer needed once a table is written.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A single row can be megabytes, so the writer checks its buffer size starting at the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

# A task writes this many files concurrently, each with a small buffer, before it has to sort.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_PARTITIONED_WRITE_OPTIONS = {"parquet.block.size": str(4 << 20)}


class Workspace:
    """A scratch directory for one job's intermediate tables.

    The directory is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.qualify_path(spark, new_scratch_dir(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.locate(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        return files.join_path(self._folder, uuid.uuid4().hex)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = self.new_path()
        with default_settings(self._spark, _WRITE_SETTINGS):
            _parquet_writer(rows).save(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also collect named aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.store(rows.observe(observation, *metric_columns)), observation.get

    def deal(self, rows: DataFrame, partition_column: str) -> str:
        """Write ``rows`` partitioned by a low-cardinality column and return the output path.

        Concurrent writers stream rows directly to their files. A default partitioned write would
        first buffer all of a task's rows in memory to sort them by the partition column.
        """
        path = self.new_path()
        with default_settings(self._spark, _PARTITIONED_WRITE_SETTINGS):
            _parquet_writer(rows).options(**_PARTITIONED_WRITE_OPTIONS).partitionBy(
                partition_column
            ).save(path)
        return path

    def store_bucketed(self, rows: DataFrame, key: str) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so joins and aggregations on it avoid a shuffle."""
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(self._spark.conf.get(conf_key)) for conf_key in conf_keys)
        table_name = f"workspace_{uuid.uuid4().hex}"
        with default_settings(self._spark, _WRITE_SETTINGS):
            _parquet_writer(rows).bucketBy(num_buckets, key).saveAsTable(
                table_name, path=self.new_path()
            )
        bucketed_df = self._spark.table(table_name)
        # Safe to drop: the DataFrame has the bucket spec, and an external table keeps its files.
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").options(**_PARQUET_OPTIONS)
