"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode_outer,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate IDs. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Exploding a single-element array prevents Spark from re-evaluating the struct for each downstream filter.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode_outer(array(struct_col)))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that filters, duplicates or rewrites documents, and return only the columns of `docs`.

    The step receives `doc_id`, `text` and `source`. The other columns are passed through in a struct so that
    columns it adds cannot overwrite them. If present, `n_chars` is recomputed wherever the text length changed.
    """
    packed = struct(
        "*", length("text").alias(length_col := unique_column_name(docs, "length"))
    ).dropFields("text")
    result_df = step(docs.select("doc_id", "text", "source", packed.alias("given")))
    original = col("given")
    columns = {name: original[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            length("text") != original[length_col], new_length
        ).otherwise(original["n_chars"])
    return result_df.select(*(column.alias(name) for name, column in columns.items()))
