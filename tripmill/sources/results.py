"""Read and publish the standard aggregates as JSON files that a web service can serve directly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    assert_true,
    col,
    concat,
    expr,
    forall,
    format_string,
    from_json,
    lit,
    map_keys,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripmill.functions.text import wrap_json_with_checksum
from tripmill.operators.aggregates import RESULT_SPECS
from tripmill.schemas import LONG, build_schema
from tripmill.sources.files import Folder

# Cap the size because each result is a single file, and a JSON array is read by a single task.
MAX_RESULT_BYTES = 256 << 20

_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


def write_result(
    rows: DataFrame, results_dir: str, name: str, as_array: bool = True
) -> None:
    """Publish a standard result to `NAME.json` in its defined sort order, as a JSON array or JSON Lines.

    Spark sorts and serializes the rows. The part files are then concatenated and the output is renamed
    atomically, so readers never see a partial file. A result larger than `MAX_RESULT_BYTES`
    raises `ValueError` and leaves the previous file intact.
    """
    spec = RESULT_SPECS[name]
    record = to_json(struct(*spec.schema.names), {"ignoreNullFields": "false"})
    prefix, separator, suffix = ("[", ",", "]\n") if as_array else ("", "", "")
    folder = Folder(rows.sparkSession, results_dir)
    with folder.draft() as staging_dir:
        spec.ordered(rows).select(concat(lit(separator), record)).write.text(
            folder.locate(staging_dir), compression="none"
        )
        if (size := folder.size(staging_dir)) > MAX_RESULT_BYTES:
            raise ValueError(
                f"'{name}' takes {size} bytes, too many for one file; save it as a table instead"
            )
        part_files = (
            f"{staging_dir}/{part_file}" for part_file in folder.names(staging_dir)
        )
        with folder.publishing(f"{name}.json") as output:
            output.write(prefix.encode())
            for index, part_file in enumerate(
                filter(folder.first_character, part_files)
            ):
                folder.copy_into(part_file, output, skip=0 if index else len(separator))
            output.write(suffix.encode())


def read_result(spark: SparkSession, results_dir: str, name: str) -> DataFrame | None:
    """Read a published result, or return None if it does not exist.

    `NAME.json` may contain a JSON array or JSON Lines, or be a directory of JSON Lines files.
    Truncated or malformed input fails the read instead of producing null rows.
    """
    folder = Folder(spark, results_dir)
    file_name = f"{name}.json"
    if not folder.exists(file_name):
        return None
    if folder.is_file(file_name) and folder.first_character(file_name) == "[":
        return read_result_array(spark, results_dir, name).drop("position")
    lines = spark.read.text(folder.locate(file_name)).filter(
        col("value").rlike(r"[^ \t]")
    )
    return _explode_json_arrays(
        lines.select(format_string("[%s]", "value").alias("value")), name, single=True
    ).drop("position")


def read_result_array(spark: SparkSession, results_dir: str, name: str) -> DataFrame:
    """Read a result published as a JSON array, adding each element's 1-based `position`."""
    return _explode_json_arrays(
        spark.read.text(f"{results_dir}/{name}.json", wholetext=True), name
    )


def _explode_json_arrays(
    json_df: DataFrame, name: str, single: bool = False
) -> DataFrame:
    """Parse and explode the JSON arrays in `value`. Each element must have every result column, even if null."""
    text = col("value")
    schema = RESULT_SPECS[name].schema
    parsed = json_df.select(
        from_json(
            wrap_json_with_checksum(text),
            ArrayType(ArrayType(build_schema(schema, seal=LONG))),
            _STRICT_JSON_OPTIONS,
        ).alias("file"),
        from_json(text, "array<map<string, string>>", _STRICT_JSON_OPTIONS).alias(
            "members"
        ),
        xxhash64(text).alias("seal"),
    )
    is_fully_parsed = expr(
        f"get(get(file, 1), 0).seal = seal AND (NOT {single} OR size(members) = 1)"
    )
    has_all_columns = forall(
        "members",
        lambda record: F.size(array_except(lit(schema.names), map_keys(record))) == 0,
    )
    payload = when(
        _assert_well_formed(is_fully_parsed & has_all_columns, name), col("file")[0]
    )
    elements = (
        parsed.select(posexplode(payload))
        .selectExpr("pos + 1 AS position", "col.*")
        .drop("seal")
    )
    return elements.filter(_assert_well_formed(col("trip_count").isNotNull(), name))


def _assert_well_formed(condition: Column, name: str) -> Column:
    return assert_true(
        condition, f"the published result '{name}' is malformed"
    ).isNull()
