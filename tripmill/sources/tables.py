"""Plain Parquet tables: inputs read with declared schemas, and outputs that are fully overwritten."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill import schemas
from tripmill.sources.store import read_store
from tripmill.sources.tableset import is_table_set
from tripmill.workspace import run_concurrently

INPUT_SCHEMAS = {
    "trips": schemas.KEYED_TRIP,
    "trip_feed": schemas.FEED,
    "trip_export": schemas.EXPORT_LINES,
    "counter_log": schemas.COUNTER_LOG,
    "api_requests": schemas.REQUESTS,
    "prior_hour_counts": schemas.HOUR_COUNTS,
    "prior_zone_counts": schemas.ZONE_COUNTS,
    "service_zones": schemas.SERVICE_ZONES,
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, verify: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema.

    Spark fills missing columns with nulls. With `verify`, the file schema is validated
    first, and a missing column or type mismatch raises `SchemaError` before any rows are read.
    """
    if verify:
        schemas.require_columns(
            spark.read.parquet(str(path), mergeSchema=True).schema, schema
        )
    return spark.read.schema(schema).parquet(str(path))


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table from `data_dir`. If the directory is a trip store, read `trips` from the store."""
    if name == "trips" and is_table_set(spark, data_dir):
        return read_store(spark, data_dir).select(schemas.KEYED_TRIP.names)
    return read_parquet(spark, input_path(data_dir, name), INPUT_SCHEMAS[name], verify)


def output_path(spark: SparkSession, target: str, name: str) -> str:
    """Return the output path for table `name`. Reject a store as `target` to avoid overwriting its tables."""
    if is_table_set(spark, target):
        raise ValueError(
            f"{target} holds a store; write '{name}' to a folder of its own"
        )
    return f"{target}/{name}"


def save_table(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `target/name` with `rows` and read it back."""
    path = output_path(rows.sparkSession, target, name)
    rows.write.mode("overwrite").options(**schemas.PARQUET_OPTIONS).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def save_tables(tables: Mapping[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Save several named tables concurrently with `save_table`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(save_table, df, target, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def load_tables(
    spark: SparkSession, source: str, table_schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Read the tables written by `save_tables`."""
    return {
        name: read_parquet(spark, f"{source}/{name}", schema)
        for name, schema in table_schemas.items()
    }
