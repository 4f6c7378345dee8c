"""Small synthetic corpora for tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th the ing wh sh ly ea nd ble ould",
    "de": "sch ung ein ü ä keit tz pf ß ach",
    "fr": "eau è é oi ç aux ment elle que ê",
}
# Column names that the operators add or use internally.
CONFLICTING_COLUMN_NAMES = """
    key _key __key _record _cell cell _lot lot _ahead ahead _plan _copy _length given node count label language
    subtotal place weight schedule demand owner repository rank start end length row fingerprint component_id
    secrets score lang_pred rejected predicted kept n_words size target reads epoch position shard slot
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_docs() -> list[dict]:
    """Build rows with nulls in each column, empty and very long texts, unusual characters, duplicate rows and ids."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "Two WORDS", "123 456 !!"]
    texts += ["\0 😀 É\u00a0é \ufeff\x1c\u2028 中文 <|endoftext|>"]
    texts += [generate_text(1, 40_000), "x" * 50_000, "again " * 20_000]
    return [
        *(make_doc(9000 + index, text) for index, text in enumerate(texts)),
        *[make_doc(9100, generate_text(2))] * 3,
        make_doc(9100, generate_text(3)),
        make_doc(9101, generate_text(2), lang=None, source=None),
        make_doc(None, generate_text(4)),
        make_doc(None, generate_text(2)),
        make_doc(None, None, None, None),
        make_doc(-(2**63), generate_text(5), source=""),
    ]


def create_docs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those the operators use."""
    names = (
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    )
    return df.select("*", *(lit("extra").alias(name) for name in names))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
