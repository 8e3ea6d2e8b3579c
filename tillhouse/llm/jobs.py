"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, quality_rules, sentence_pieces
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.frames import get_tokenizer_path
from tillhouse.llm.license_templates import BASE_PHRASES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.minhash_dedup import cluster_near_duplicates
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.substring_dedup import dedup_substrings
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.session import (
    configure_session,
    ensure_parallelism,
    scale_shuffle_partitions,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
MIN_PASSAGE_WORDS = 51

# Spark redacts config keys containing "secret" in its logs. The default secret is public.
SECRET_CONF_KEY = "spark.tillhouse.surrogates.secret"
_TRIAL_SECRET = "for trial runs only"


def prepare_scan(df: DataFrame) -> DataFrame:
    """Tune the session for a scan, and repartition across all cores if the input is too small to split."""
    configure_session(df.sparkSession)
    return ensure_parallelism(scale_shuffle_partitions(df))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return prepare_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_rules = F.lit([rule.ratio for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(_read_texts(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken", ",").alias("broken_rules"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster representative."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of MIT, Apache or GPL name matches."""
    base_matches = F.expr(
        f"filter(matches, match -> match.template < {len(BASE_PHRASES)})"
    )
    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("base", base_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "nvl(array_max(matches.score), 0D) AS score",
        )
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, verified by decoding."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = sentence_pieces.encode(_read_texts(spark, data_dir), model_path)
    return encoded.withColumn("n_tokens", F.expr("bigint(nvl(array_size(ids), 0))"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible."""
    return packing_layout(_read_texts(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings; return each document's removed byte count and a hash of the rest.

    ``n_repeated_words`` counts the words in duplicate passages of over 50 words, removed or not.
    """
    return dedup_substrings(
        _read_texts(spark, data_dir), passage_words=MIN_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, words) -> n + words.stop - words.start) AS n_repeated_words",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    return dedup_lines(_read_texts(spark, data_dir)).selectExpr(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(nvl(document.text, ''), 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using only positive labels for training, with a 20% test holdout."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    positives = (
        read_table(spark, data_dir, "labels").filter("quality = 1").filter(~is_held_out)
    )
    return score_quality(_read_texts(spark, data_dir), positives, is_held_out).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config, or a public default for trial runs only."""
    return spark.conf.get(SECRET_CONF_KEY, _TRIAL_SECRET)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and count the replacements."""
    return replace_personal_data(
        _read_texts(spark, data_dir), get_surrogate_secret(spark)
    ).selectExpr(
        "document.*",
        "bigint(size(entities)) AS n_replaced",
        "array_join(sort_array(array_distinct(entities.kind)), ',') AS kinds",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).drop("class_size")
