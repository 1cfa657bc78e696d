"""Queries that run each corpus operator on its full table, as functions of `(spark, data_dir)`.

Results contain counts and checksums instead of the full text, so runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillworks.llm import settings
from tillworks.llm.boilerplate import remove_boilerplate
from tillworks.llm.mixing import mix_sources
from tillworks.llm.neighbours import TreeIndex
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality import TEXT_COUNT_FIELDS, evaluate_quality
from tillworks.llm.repeats import remove_repeats
from tillworks.llm.secrets import PATTERN_KINDS, find_secrets
from tillworks.llm.sharding import assign_shards, rendezvous_shard
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.text import encode_utf8
from tillworks.llm.tokens import TextEncoder, resolve_tokenizer_path
from tillworks.llm.urls import classify_urls
from tillworks.sources.extracts import extract_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages` or `embeddings`."""
    return spark.read.parquet(extract_path(data_dir, table))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, template line statistics and quality flags."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *TEXT_COUNT_FIELDS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_share",
    )


def build_packed_chunks(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning chunks with token ids and their CRC32."""
    encoder = TextEncoder(resolve_tokenizer_path(settings.TOKENIZER_FILENAME))
    chunks = pack_documents(
        docs, encoder, settings.END_OF_DOCUMENT_ID, settings.SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the Hilbert-ordered sequences."""
    return build_packed_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), settings.MIX_PLAN)
    return mix.documents.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines common to many sources, returning the cleaned text and the removed lines."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("clean_text").alias("text"),
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "removed_lines",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using its score if no rule matches."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), settings.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "threshold"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the neighbours of those whose id is a multiple of the query step."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % settings.QUERY_ID_STEP == 0)
    return TreeIndex(embeddings).search(queries, settings.NUM_NEIGHBOURS)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated substring statistics and a checksum of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text = encode_utf8(col("text"))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    weights = [1.0] * settings.NUM_SHARDS
    assigned = assign_shards(records, "doc_id", weights, ties=["size", "text_crc32"])
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), [*weights, 1.0])
    )


def _format_secrets(secrets: Column) -> Column:
    def format_secret(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    return array_join(transform(secrets, format_secret), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_secrets(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
        array_max("secrets.bits").alias("max_guess_bits"),
    )
