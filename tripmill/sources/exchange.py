"""File import and export for exchanging trips with other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tripmill.schemas import PARQUET_OPTIONS, TRIP
from tripmill.sources.tables import output_path

# Formats that round-trip losslessly, and the options they require. By default, Spark's JSON source drops
# null fields, truncates timestamps to milliseconds, and reads a malformed line as a row of nulls.
FORMATS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
    "orc": {},
    "parquet": PARQUET_OPTIONS,
}


def write_trips(trips: DataFrame, export_dir: str, file_format: str = "json") -> None:
    """Write the eleven trip columns to `export_dir/trips`, overwriting any prior export. JSON is line-delimited."""
    writer = (
        trips.select(TRIP.names)
        .write.format(file_format)
        .options(**FORMATS[file_format])
    )
    writer.mode("overwrite").save(output_path(trips.sparkSession, export_dir, "trips"))


def read_trips(
    spark: SparkSession, export_dir: str, file_format: str = "json"
) -> DataFrame:
    """Read trips exported by `write_trips`. A malformed line or unreadable file fails the job."""
    return (
        spark.read.format(file_format)
        .schema(TRIP)
        .options(**FORMATS[file_format])
        .load(f"{export_dir}/trips")
    )


def read_raw_lines(spark: SparkSession, source_path: str) -> DataFrame:
    """Read unvalidated text files as one row per line, with a unique line ID and the source file name."""
    return spark.read.text(str(source_path)).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )
