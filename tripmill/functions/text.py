"""Strict parsing and normalisation of identifiers, dates, timestamps, JSON and names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, pandas_udf, when, xxhash64

# Regular expressions for a UUID, a date and a time of day.
UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exactly YYYY-MM-DD format, returning null if it is malformed or invalid."""
    return when(matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.ffffff] as `timestamp_ntz`, returning null if it is malformed or invalid."""
    return when(
        matches(text, f"{DATE_PATTERN}T{TIME_PATTERN}"), text.try_cast("timestamp_ntz")
    )


def wrap_json_with_checksum(text: Column) -> Column:
    """Wrap the text in the JSON array `[<text>, [{"seal": <xxhash64 of the text>}]]`.

    Spark's JSON parsers ignore everything after the first value. The checksum parses as the second element
    only if the text is exactly one value, which makes trailing characters and extra values detectable.
    """
    return concat(
        lit("["), text, lit(',[{"seal":'), xxhash64(text).cast("string"), lit("}]]")
    )


def normalize_text_key(column: str) -> Column:
    """Build a matching key by trimming spaces, applying Unicode NFC normalisation and lowercasing.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names, not to every trip.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.normalize("NFC").str.lower()

    return normalize(column)
