"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's full output and the data directory. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tripmill.llm.columns import in_fold, apply_preserving_columns
from tripmill.llm.language_id import fit_language_identifier, identify_languages
from tripmill.llm.mixing import assign_weights_round_robin, mix_sources
from tripmill.llm.packing import pack_documents
from tripmill.llm.queries import CLASSIFIER_FOLD, SOURCE_CYCLE
from tripmill.llm.secret_scan import redact_secrets, scan_secrets
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.sources.tables import input_path
from tripmill.workspace import repartition_for_parallelism, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low-confidence language prediction, including null, empty and letterless texts.

    The model is trained on the input's `lang` column. Documents with a null `lang` are still classified.
    """
    model = fit_language_identifier(docs.filter(~in_fold(*CLASSIFIER_FOLD)))
    repartitioned_df = repartition_for_parallelism(docs, "doc_id")
    return apply_preserving_columns(
        repartitioned_df,
        lambda df: identify_languages(df, model).filter("NOT rejected"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples. No rows are dropped, and other texts are unchanged."""
    return apply_preserving_columns(docs, lambda df: redact_secrets(scan_secrets(df)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per time they are sampled. Texts with no words are excluded."""
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, assign_weights_round_robin(df, SOURCE_CYCLE))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks with token ids, a checksum and a sequence position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
