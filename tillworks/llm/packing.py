"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's token counts are feature-hashed into a vector and randomly projected to a few
dimensions. Sorting by the Hilbert key of that point places documents with similar vocabulary close
together. Documents are concatenated in that order and split into fixed-length sequences, so only
the final sequence needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from tillworks.llm.hilbert import hilbert_keys
from tillworks.llm.rows import quoted_col, document_key
from tillworks.llm.text import let, coalesce_empty
from tillworks.llm.tokens import TextEncoder
from tillworks.llm.workers import broadcast, split_batches
from tillworks.operators.ordering import with_prefix_sum
from tillworks.sources.frames import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_DOCUMENT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CurveSettings:
    """Settings for hashing token ids into `buckets` and randomly projecting to `dimensions`."""

    dimensions: int = 6
    buckets: int = 1024
    seed: int = 42


class _Projection:
    """Seeded feature hashing and random projection for one vocabulary."""

    def __init__(self, curve: CurveSettings, vocabulary_size: int):
        rng = np.random.default_rng(curve.seed)
        self._buckets = rng.integers(curve.buckets, size=vocabulary_size)
        self._directions = rng.standard_normal((curve.dimensions, curve.buckets))
        self._bits = min(16, 63 // curve.dimensions)

    def _point(self, ids: np.ndarray) -> np.ndarray:
        # Square roots of relative frequencies form a unit vector that common tokens don't dominate.
        counts = np.bincount(self._buckets[ids], minlength=self._directions.shape[1])
        return self._directions @ np.sqrt(counts / max(len(ids), 1))

    def keys(self, documents: Iterator[np.ndarray]) -> np.ndarray:
        """Compute the Hilbert key of each document from its token ids."""
        # Map the roughly normal coordinates to a roughly uniform distribution on [0, 1].
        scaled = (
            np.tanh(0.85 * np.stack([self._point(ids) for ids in documents])) + 1
        ) / 2
        return hilbert_keys(np.rint(scaled * (2**self._bits - 1)), self._bits)


def _tokenize_texts(
    texts: DataFrame, encoder: TextEncoder, eos_id: int, curve: CurveSettings
) -> DataFrame:
    """Tokenize each `text` into binary `ids` (encoder dtype), with a token count and curve key."""
    broadcast_encoder = broadcast(texts.sparkSession, encoder)
    dtype = encoder.dtype
    eos_bytes = np.array([eos_id], dtype).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = _Projection(curve, broadcast_encoder.value.greatest_id + 1)
        for batch in split_batches(batches, _DOCUMENT_BATCH_SIZE):
            encoded = broadcast_encoder.value.encode(batch["text"]).to_pylist()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "curve_key": projection.keys(
                        np.frombuffer(ids, dtype) for ids in encoded
                    ),
                    "doc_tokens": [len(ids) // dtype.itemsize + 1 for ids in encoded],
                    "ids": [ids + eos_bytes for ids in encoded],
                }
            )
        # Release memory, since this worker may now sit idle while other tasks need it.
        pa.default_memory_pool().release_unused()

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, curve_key bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize, schema)


def _widen_token_ids(ids: Column, dtype: np.dtype) -> Column:
    @arrow_udf("binary")
    def widen(chunks: pa.Array) -> pa.Array:
        widened = (
            np.frombuffer(chunk.as_buffer(), dtype).astype(TOKEN_ID_DTYPE).tobytes()
            for chunk in chunks
        )
        return pa.array(widened, chunks.type, size=len(chunks))

    return ids if dtype == TOKEN_ID_DTYPE else widen(ids)


def _split_into_chunks(sequence_tokens: int, bytes_per_id: int) -> Column:
    """Split a document into an array of chunks, one for each sequence it overlaps."""
    doc_start = col("doc_position")
    doc_end = col("doc_position") + col("doc_tokens")

    def build_chunk(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        start = greatest(sequence_start, doc_start)
        length = least(sequence_start + sequence_tokens, doc_end) - start
        byte_offset, byte_length = (
            (n * bytes_per_id).cast("int") for n in (start - doc_start, length)
        )
        return struct(
            (start - doc_start).alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (start - sequence_start).alias("offset"),
            substring(ids, byte_offset + 1, byte_length).alias("ids"),
        )

    first, last = (
        call_function("div", pos, lit(sequence_tokens))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_ids = sequence(first, last)
    return let(
        col("ids"),
        lambda ids: transform(sequence_ids, lambda seq_id: build_chunk(ids, seq_id)),
    )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    sequence_tokens: int = 4096,
    curve: CurveSettings = CurveSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences.

    Returns one row per chunk, the part of a document that falls in one sequence. Each row has the
    document's `doc_id`, `doc_tokens`, `curve_key` and `doc_position` in the global token stream;
    the chunk's `start` within the document and its `length`; its `sequence_id` and `offset` within
    that sequence; and its `ids` as little-endian uint32. Every token is in exactly one chunk.

    Null or empty text yields only `eos_id`. Long documents span consecutive sequences. Ties on the
    curve key are broken by document id, nulls last, so the result is independent of partitioning.
    Each duplicate row is packed separately, at its own `doc_position`. Other columns are dropped.
    """
    text = make_valid_utf8(coalesce_empty(quoted_col(text_column)))
    texts = docs.select(
        document_key(id_column, text_column).alias("key"), text.alias("text")
    )
    tokenized = _tokenize_texts(texts, encoder, eos_id, curve)
    indexed = materialize(
        tokenized.withColumn("row", monotonically_increasing_id()), "zstd"
    )
    # Range-sort only the keys and lengths. Token ids are shuffled once, on the unique row id.
    sort_columns = ["curve_key", "key", "row"]
    positions = with_prefix_sum(
        indexed.drop("ids"), "doc_position", "doc_tokens", sort_columns
    )
    joined = positions.join(indexed.select("row", "ids").hint("merge"), "row")
    chunks = inline(_split_into_chunks(sequence_tokens, encoder.dtype.itemsize))
    return joined.select(
        col("key.id").alias("doc_id"), "doc_tokens", "curve_key", "doc_position", chunks
    ).withColumn("ids", _widen_token_ids(col("ids"), encoder.dtype))


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id`, with padded `ids`, the non-padding count in `tokens`, and
    the chunks' `doc_ids` and `offsets`, which trainers use to mask cross-document attention.
    """
    parts = col("parts")
    concatenated = array_join(parts["ids"].cast("array<string>"), "").cast("binary")
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
            F.sum("length").alias("tokens"),
        )
        .select(
            "sequence_id",
            rpad(
                concatenated, sequence_tokens * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            "tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
