"""Tokenize texts into blocks of hashed words, so n-grams can be built without string operations.

A word is a run of characters other than ASCII whitespace, with A-Z lowercased. Words and n-grams
are identified by 63-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlake.llm.parcels import pack, unpack
from fleetlake.llm.post import MAIL
from fleetlake.llm.workers import to_single_row_list, rebatch_by_size, ship_package

WORD = r"[^\x20\x09-\x0D]+"

# Target bytes of text per block. An n-gram shard receives about as much data as one block emits.
BLOCK_BYTES = 10 << 20
MIN_SHARDS = 8

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 32


class WordBlock(NamedTuple):
    """Dictionary-encoded texts: distinct word hashes, token indices into them, and token counts."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.ChunkedArray) -> Self:
        """Tokenize and hash ``texts``. The hashes in ``words`` are sorted ascending and never 0."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.combine_chunks()))
        tokenized = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokenized.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        words, word_indices = np.unique(
            np.maximum(hashes >> 1, 1).view(np.int64), return_inverse=True
        )
        lengths = pc.list_value_length(tokenized).fill_null(0).to_numpy()
        return cls(
            words, word_indices[encoded.indices.to_numpy()], lengths.astype(np.int64)
        )

    @classmethod
    def of_parcel(cls, parcel: pa.BinaryScalar) -> Self:
        return cls(*unpack(parcel.as_py()))


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def row_bytes(text_col: str) -> Column:
    """Return the number of bytes a row contributes to its block, including per-row overhead."""
    return F.octet_length(text_or_empty(text_col)) + _ROW_BYTES


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into blocks. The ``bytes`` column must hold each row's ``row_bytes``."""
    yield from rebatch_by_size(batches, "bytes", BLOCK_BYTES)
    # The Python worker is reused, and its later tasks mostly allocate outside Arrow's memory pool.
    pa.default_memory_pool().release_unused()


def estimate_shard_count(texts: DataFrame) -> int:
    """Estimate the number of n-gram shards from the ``bytes`` column of rows or blocks."""
    text_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    return max(MIN_SHARDS, math.ceil(text_bytes / BLOCK_BYTES))


def extend_ngram_hashes(ngram_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    # The multipliers come from the SplitMix64 generator.
    mixed = ngram_hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    mixed += words.view(np.uint64)
    mixed ^= mixed >> 31
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed >>= 1
    return mixed.view(np.int64)


def build_word_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Tokenize documents into one row per ``block``, with ``ids``, ``bytes`` and ``parcel``.

    ``parcel`` is the serialized ``WordBlock``. Block membership depends on row order, so
    materialize the result before using it.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_blocks(batches):
            ids = to_single_row_list(rows["id"].combine_chunks())
            num_bytes = pc.sum(rows["bytes"]).as_py()
            payload = pack(*WordBlock.of_texts(rows["text"]))
            yield pa.record_batch(
                {"ids": ids, "bytes": [num_bytes], "parcel": [payload]}
            )

    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        row_bytes(text_col).alias("bytes"),
    )
    schema = StructType().add("ids", ArrayType(texts.schema["id"].dataType))
    blocks = texts.mapInArrow(
        encode_blocks, schema.add("bytes", "long").add("parcel", "binary")
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def map_blocks_to_messages(
    blocks: DataFrame, func: Callable[[int, WordBlock], pa.RecordBatch]
) -> DataFrame:
    """Apply ``func`` to each block's id and ``WordBlock``, and return the messages it emits."""

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["parcel"]):
                yield func(block_id, WordBlock.of_parcel(payload))

    return blocks.select("block", "parcel").mapInArrow(emit_messages, MAIL)
