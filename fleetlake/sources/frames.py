"""Empty and single-row DataFrames, built in the JVM to avoid starting a Python worker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame. Columns missing from ``values`` are null."""
    literals = [F.lit(values.get(field.name)).cast(field.dataType) for field in schema]
    return spark.range(1, numPartitions=1).select(*literals).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_single_row_df(spark, schema, {}).limit(0)
