"""Predefined corpus queries over a data directory: functions of `(spark, data_dir)` that return a DataFrame.

Each applies one operator with its standard parameters to all of `documents.parquet` or `embeddings.parquet` and
returns results for every row. The SQL constants are DuckDB reference queries that independently verify the
columns that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from tripmill.llm.columns import in_fold
from tripmill.llm.embedding_dedup import group_similar_embeddings
from tripmill.llm.language_id import fit_language_identifier, identify_languages
from tripmill.llm.lm_scoring import fit_corpus_model, score_texts
from tripmill.llm.mixing import (
    DECAY_SCHEDULE,
    RAMP_UP_SCHEDULE,
    CONSTANT_SCHEDULE,
    assign_weights_round_robin,
    mix_sources,
)
from tripmill.llm.packing import pack_documents
from tripmill.llm.quality_classifier import fit_quality_model, score_quality
from tripmill.llm.quality_rules import apply_quality_rules
from tripmill.llm.secret_scan import scan_secrets
from tripmill.llm.sharding import (
    assign_shards,
    find_duplicate_edges,
    build_document_manifest,
)
from tripmill.llm.simhash import group_by_simhash
from tripmill.sources.tables import input_path
from tripmill.workspace import repartition_for_parallelism, stage

SHARDS = 40
# High-weight sources are concentrated early in training and low-weight sources late.
SOURCE_CYCLE = ((3, DECAY_SCHEDULE), (1, RAMP_UP_SCHEDULE), (2, CONSTANT_SCHEDULE))
# The number of folds, and the fold held out from training.
CLASSIFIER_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (5, 1)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document as `kind:start:end`, and count those that look live or are copied examples.

    `base_sha256` is a digest of the spans of the base kinds, and `values_sha256` covers only their value spans.
    """

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_findings = F.filter("secrets", lambda finding: finding["base"])
    value_spans = sort_array(
        transform(
            base_findings,
            lambda finding: finding.withField("start", finding["value_start"]),
        )
    )
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
        sha2(format_spans(value_spans), 256).alias("values_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked `held_out` is excluded from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*CLASSIFIER_FOLD)
    predictions = identify_languages(
        repartition_for_parallelism(docs, "doc_id"),
        fit_language_identifier(docs.filter(~held_out)),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, keeping identical texts in the same shard."""
    manifest = stage(build_document_manifest(_read_documents(spark, data_dir)))
    return assign_shards(manifest, find_duplicate_edges(manifest), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine similarity of at least 0.95."""
    return group_similar_embeddings(
        spark.read.parquet(input_path(data_dir, "embeddings"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of the quarter marked `held_out` are excluded from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*CLASSIFIER_FOLD)
    model = fit_quality_model(
        docs, spark.read.parquet(input_path(data_dir, "labels")).filter(~held_out)
    )
    scored = score_quality(repartition_for_parallelism(docs, "doc_id"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the curriculum, ordered by first training position."""
    docs = _read_documents(spark, data_dir)
    stream = mix_sources(
        repartition_for_parallelism(docs, "doc_id"),
        assign_weights_round_robin(docs, SOURCE_CYCLE),
        keep_unread=True,
    )
    return stream.filter("epoch IS NULL OR epoch = 0").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * reads AS taken",
        "position AS first_position",
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it violates."""
    evaluated = apply_quality_rules(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT number, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY number ORDER BY place)),
repeated AS (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY number, phrase) > 1),
covered AS (
    SELECT number, count(DISTINCT place) AS places
    FROM (SELECT number, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY number)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (number)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the language models. The fifth marked `held_out` is excluded from training."""
    docs = repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    scored = score_texts(docs, fit_corpus_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group at a Hamming distance of at most 2."""
    groups = group_by_simhash(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and a checksum of its token ids."""
    pieces = pack_documents(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))
