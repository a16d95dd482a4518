"""Read extracts: directories with one Parquet table per source, such as ``raw_events.parquet``.

Every package has a ``queries`` module whose functions run directly against an extract.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.session import QUERY_SETTINGS, apply_defaults
from fleetlake.sources.files import join_path, exists, is_file
from fleetlake.sources.frames import create_empty_df

# Default as-of timestamp for evaluating an extract.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

TABLES = {
    "raw_events": schemas.RAW_EVENTS,
    "stream_records": schemas.STREAM_RECORDS,
    "backfill_records": schemas.BACKFILL_RECORDS,
    "prior_dim_devices": schemas.DIM_DEVICES,
    "dead_letters": schemas.DEAD_LETTERS,
    "monitor_points": schemas.MONITOR_POINTS,
    "etl_runs": schemas.ETL_RUNS,
}


def get_table_path(data_dir: str, name: str) -> str:
    return join_path(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the extract using its declared schema."""
    apply_defaults(spark, QUERY_SETTINGS)
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly job's audit rows; empty if the extract predates the job's first run."""
    if not exists(spark, get_table_path(data_dir, "etl_runs")):
        return create_empty_df(spark, schemas.ETL_RUNS)
    return read_table(spark, data_dir, "etl_runs")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the extract as a streaming DataFrame."""
    return read_parquet_stream(spark, get_table_path(data_dir, name), TABLES[name])


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first; by default, all new files per trigger."""
    apply_defaults(spark, QUERY_SETTINGS)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return reader.parquet(path)
