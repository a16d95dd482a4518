"""Register Parquet directories in the session catalog so that they can be queried by name."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetlake.sources import files


def quoted_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quoted_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    identifier = quoted_name(database)
    location_literal = quoted_text(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier} LOCATION {location_literal}")


def describe_table(spark: SparkSession, table: str) -> dict | None:
    """Return table metadata (``type``, ``location``, ``columns``, etc.), or None if not found."""
    if not spark.catalog.tableExists(table):
        return None
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Point an external table at ``location``, creating it or adding columns as needed.

    If its schema or partitions are incompatible, the table is dropped and recreated. This does
    not affect the data files.
    """
    if metadata := describe_table(spark, table):
        # The catalog owns a managed table's files, so dropping the table would delete them.
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        existing_schema = spark.table(table).schema
        # Changing a table's location does not update the locations of its partitions.
        can_set_location = (
            not partition_by
            or files.qualify_path(spark, metadata["location"]) == location
        )
        same_partitioning = metadata.get("partition_columns", []) == list(partition_by)
        if (
            can_set_location
            and same_partitioning
            and _is_schema_superset(schema, existing_schema)
        ):
            new_columns = StructType(
                [field for field in schema if field.name not in existing_schema.names]
            )
            if new_columns.fields:
                spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(new_columns)})"
                )
            spark.sql(f"ALTER TABLE {table} SET LOCATION {quoted_text(location)}")
            return
        spark.sql(f"DROP TABLE {table}")
    partition_columns = ", ".join(quoted_name(name) for name in partition_by)
    partition_clause = f"PARTITIONED BY ({partition_columns})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {table} ({_columns_ddl(schema)}) USING parquet {partition_clause} "
        f"LOCATION {quoted_text(location)}"
    )


def set_partitions(
    spark: SparkSession,
    table: str,
    partition_paths: Sequence[str],
    *,
    depth: int = 1,
    moved: Collection[str] = (),
) -> None:
    """Add and drop an external table's partitions to match ``partition_paths``.

    ``depth`` is the number of partition columns. An existing partition keeps its location unless
    its path is listed in ``moved``.
    """

    def to_spec(path: str) -> str:
        return _partition_spec(path.split("/")[-depth:])

    existing_specs = {
        to_spec(row[0]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    if stale_specs := existing_specs - set(map(to_spec, partition_paths)):
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(stale_specs)}")
    for path in moved:
        if to_spec(path) in existing_specs:
            spark.sql(
                f"ALTER TABLE {table} {to_spec(path)} SET LOCATION {quoted_text(path)}"
            )
    if new_paths := [
        path for path in partition_paths if to_spec(path) not in existing_specs
    ]:
        clauses = (
            f"{to_spec(path)} LOCATION {quoted_text(path)}" for path in new_paths
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")


def add_partitions(
    spark: SparkSession, table: str, partition_paths: Collection[str]
) -> None:
    """Add partitions given as paths relative to the table location, such as ``a=1/b=2``."""
    if partition_paths:
        specs = (_partition_spec(path.split("/")) for path in sorted(partition_paths))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. Drops any external table of the same name but keeps its files."""
    if (describe_table(spark, name) or {}).get("type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def get_table_property(
    spark: SparkSession, table: str, location: str, key: str
) -> str | None:
    """Return a table property, or None if it is unset or the table is not at ``location``."""
    metadata = describe_table(spark, table) or {}
    if (
        "location" not in metadata
        or files.qualify_path(spark, metadata["location"]) != location
    ):
        return None
    return metadata.get("table_properties", {}).get(key)


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({quoted_text(key)} = {quoted_text(value)})"
    )


def parse_partition_value(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]


def _partition_spec(segments: Sequence[str]) -> str:
    pairs = (segment.split("=") for segment in segments)
    return f"PARTITION ({', '.join(f'{column} = {quoted_text(value)}' for column, value in pairs)})"


def _is_schema_superset(schema: StructType, existing_schema: StructType) -> bool:
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return all(
        column_types.get(field.name) == field.dataType.simpleString()
        for field in existing_schema
    )


def _columns_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
