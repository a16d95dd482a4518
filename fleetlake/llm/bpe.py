"""Byte-level BPE tokenization using a sharded table of distinct words.

Spark pre-tokenizes the texts into words. Each distinct word in the corpus is encoded once, and its
token ids are joined back to every occurrence. Decoding joins token ids to their pieces.

To avoid shuffling one row per word occurrence, consecutive documents are grouped into blocks and
dictionary-encoded: each distinct word gets a slot (its dictionary index), and each position stores
a slot. Positions are not shuffled. Only the dictionary words are sent to the word table's shards,
which return the token ids for each slot. A word is thus shuffled once per block, however frequent.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetlake.llm.parcels import pack, unpack
from fleetlake.llm.post import MAIL, MessageBatch, ShardRouter
from fleetlake.llm.words import (
    iter_blocks,
    row_bytes,
    estimate_shard_count,
    text_or_empty,
)
from fleetlake.llm.workers import (
    to_binary_array,
    to_single_row_list,
    to_list_array,
    iter_list_slices,
    offsets_of,
    ship_package,
)
from fleetlake.sources.workspace import Workspace

# Unicode has letters and numbers only in its first four planes.
_CODE_POINTS = (range(0x21, 0xD800), range(0xE000, 0x40000))

# Bytes that map to their own code point in pieces. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTE_CODE_POINTS = {
    byte: 0x100 + n
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class ByteBpe:
    """A byte-level BPE tokenizer built from a Hugging Face ``tokenizers`` JSON definition.

    Output matches that library's without truncation, padding or added special tokens. A special
    token that appears literally in a text is encoded as its own id and restored by ``decode``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        expected_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        unsupported_options = ("single_word", "lstrip", "rstrip")
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or not expected_pre_tokenizer.items()
            <= (config["pre_tokenizer"] or {}).items()
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in unsupported_options
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        self._definition = definition
        self._vocabulary = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        decoded_col: str | None = None,
    ) -> DataFrame:
        """Return each row's id and the ``token_ids`` of its full text (empty for null or empty text).

        Rows with duplicate or null ids are encoded normally. Other columns are ignored.
        ``decoded_col`` adds the output of ``decode`` without needing a second Python worker.
        """
        spark = docs.sparkSession
        ship_package(spark)
        pre_tokenized = docs.select(
            F.col(id_col).alias("id"),
            self.words(text_or_empty(text_col)).alias("words"),
            row_bytes(text_col).alias("bytes"),
        )
        blocks = Workspace(spark).store_bucketed(_build_blocks(pre_tokenized), "block")
        router = ShardRouter.serving(estimate_shard_count(blocks))
        broadcast_encoder = spark.sparkContext.broadcast(
            _WordEncoder(self._definition, self._added)
        )

        def send_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield _send_words_to_shards(router, **row)

        def encode_words(messages: pa.Table) -> pa.Table:
            return _encode_shard(
                router, MessageBatch.opened(messages), broadcast_encoder.value
            )

        word_requests = blocks.select("block", "words").mapInArrow(send_words, MAIL)
        token_id_replies = router.delivered(word_requests).applyInArrow(
            encode_words, MAIL
        )
        schema = StructType().add(id_col, pre_tokenized.schema["id"].dataType)
        schema = schema.add("token_ids", ArrayType(IntegerType()))
        broadcast_pieces = spark.sparkContext.broadcast(self.pieces())

        def assemble_documents(block: pa.Table, replies: pa.Table) -> pa.Table:
            token_ids = _assemble_token_ids(block["positions"][0].as_py(), replies)
            decoded = (
                {decoded_col: _join_pieces(token_ids, broadcast_pieces.value)}
                if decoded_col
                else {}
            )
            return pa.table(
                {id_col: block["ids"][0].values, "token_ids": token_ids, **decoded}
            )

        return (
            blocks.select("block", "ids", "positions")
            .groupBy("block")
            .cogroup(router.delivered(token_id_replies))
            .applyInArrow(
                assemble_documents,
                schema.add(decoded_col, "string") if decoded_col else schema,
            )
        )

    def decode(
        self, encoded: DataFrame, ids_col: str = "token_ids", text_col: str = "text"
    ) -> DataFrame:
        """Add or replace ``text_col`` with each row's decoded text (empty for a null array).

        Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD. The piece table
        is broadcast and joined to each batch of ids to avoid a shuffle.
        """
        ship_package(encoded.sparkSession)
        broadcast_pieces = encoded.sparkSession.sparkContext.broadcast(self.pieces())

        @F.arrow_udf("string")
        def decode_token_ids(token_ids: pa.Array) -> pa.Array:
            return _join_pieces(token_ids, broadcast_pieces.value)

        return encoded.withColumn(text_col, decode_token_ids(ids_col))

    def words(self, text: Column) -> Column:
        """Pre-tokenize the text into added tokens and words. BPE merges apply within each word."""

        def split_words(segment: Column) -> Column:
            return F.regexp_extract_all(segment, F.lit(_word_pattern()), 0)

        if not self._added:
            return split_words(text)
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        words_by_segment = F.zip_with(
            F.split(text, added_token_pattern),
            F.regexp_extract_all(text, F.lit(added_token_pattern), 0),
            lambda segment, token: F.concat(
                split_words(segment), F.array_compact(F.array(token))
            ),
        )
        return F.when(
            text.rlike(added_token_pattern), F.flatten(words_by_segment)
        ).otherwise(split_words(text))

    def pieces(self) -> pa.RecordBatch:
        """Return a lookup table from ``token_id`` to the bytes of its ``piece``."""
        code_point_to_byte = {
            code_point: byte
            for byte, code_point in _UNPRINTABLE_BYTE_CODE_POINTS.items()
        }
        pieces = {
            token_id: piece.translate(code_point_to_byte).encode("latin-1")
            for piece, token_id in self._vocabulary.items()
            if piece not in self._added
        } | {token_id: content.encode() for content, token_id in self._added.items()}
        token_ids = pa.array(list(pieces), pa.int32())
        return pa.record_batch({"token_id": token_ids, "piece": list(pieces.values())})


class _WordEncoder:
    """Applies BPE merges to individual words. The model is loaded lazily on the worker."""

    def __init__(self, definition: str, added_tokens: dict[str, int]):
        self._definition = definition
        self._added = {
            content.encode(): [token_id] for content, token_id in added_tokens.items()
        }

    def ids(self, word: bytes) -> list[int]:
        byte_level_word = word.decode("latin-1").translate(
            _UNPRINTABLE_BYTE_CODE_POINTS
        )
        return self._added.get(word) or [
            token.id for token in self._model.tokenize(byte_level_word)
        ]

    @cached_property
    def _model(self) -> models.BPE:
        return Tokenizer.from_str(self._definition).model


@cache
def _word_pattern() -> str:
    """Build the byte-level pre-tokenization regex for the JVM.

    The tokenizer may support a newer Unicode version than the JVM, so code points that are
    unassigned in the JVM are classified as letters or numbers by probing the tokenizer.
    """
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    runs = []
    for code_points in _CODE_POINTS:
        words = pre_tokenize("".join(map(chr, code_points)))
        runs += [
            (code_points[start], code_points[end - 1]) for _, (start, end) in words
        ]

    def build_char_class(example: str, category: str) -> str:
        matching_runs = (
            run for run in runs if len(pre_tokenize(example + chr(run[0]))) == 1
        )
        ranges = "".join(
            rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in matching_runs
        )
        return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"

    letter = build_char_class("a", "L")
    number = build_char_class("1", "N")
    space = r"\p{IsWhite_Space}"
    # The first two alternatives are only a fast path for ASCII words and punctuation.
    return (
        r" ?[a-zA-Z]++(?=[\x00-\x7F])|[.,](?= )|"
        rf"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letter}]+|[{number}]+|[^{space}{letter}{number}]+)"
        rf"|{space}+(?![^{space}])|{space}+"
    )


def _build_blocks(pre_tokenized: DataFrame) -> DataFrame:
    """Return one row per ``block``: its ``ids``, total ``bytes``, ``words`` and ``positions``."""

    def build_partition_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_build_block, iter_blocks(batches))

    schema = (
        StructType()
        .add("ids", ArrayType(pre_tokenized.schema["id"].dataType))
        .add("bytes", "long")
    )
    schema = schema.add("words", "binary").add("positions", "binary")
    return pre_tokenized.mapInArrow(build_partition_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_block(rows: pa.Table) -> pa.RecordBatch:
    word_lists = rows["words"].combine_chunks()
    dict_encoded = word_lists.flatten().dictionary_encode()
    word_indices = dict_encoded.indices.to_numpy()
    # Assign slots by descending frequency, then alphabetically; both improve compression.
    word_counts = pa.table(
        {"count": np.bincount(word_indices), "word": dict_encoded.dictionary}
    )
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    slots = np.argsort(order).astype(np.int32)[word_indices]
    return pa.record_batch(
        {
            "ids": to_single_row_list(rows["id"].combine_chunks()),
            "bytes": [pc.sum(rows["bytes"]).as_py()],
            "words": [pack(*_to_byte_arrays(dict_encoded.dictionary.take(order)))],
            "positions": [pack(slots, pc.list_value_length(word_lists).to_numpy())],
        }
    )


def _to_byte_arrays(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the byte length of each word."""
    joined = pc.binary_join(to_single_row_list(words.cast(pa.binary())), b"")[0].as_py()
    return np.frombuffer(joined, np.uint8), pc.binary_length(words).to_numpy()


def _send_words_to_shards(
    router: ShardRouter, block: int, words: bytes
) -> pa.RecordBatch:
    """Hash-partition a block's words, with their slots, across the shards of the word table."""
    word_bytes, lengths = unpack(words)
    word_bytes = word_bytes.astype(np.uint8)
    block_words = to_binary_array(word_bytes, lengths).to_numpy(zero_copy_only=False)
    shard_ids = (
        np.fromiter(map(xxhash.xxh32_intdigest, block_words), np.int64) % router.shards
    )
    slots = np.argsort(shard_ids, kind="stable")
    return router.send(
        block, shard_ids[slots], slots, to_list_array(word_bytes, lengths).take(slots)
    )


def _encode_shard(
    router: ShardRouter, requests: MessageBatch, encoder: _WordEncoder
) -> pa.Table:
    """Encode each distinct word in a shard once and reply with the token ids for every slot."""
    slots, lengths, word_bytes = requests.columns
    words = to_binary_array(word_bytes.astype(np.uint8), lengths).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    token_ids = pa.array(list(map(encoder.ids, distinct_words)), pa.list_(pa.int32()))
    return pa.table(router.reply(requests, slots, token_ids.take(words.indices)))


def _assemble_token_ids(packed_positions: bytes, replies: pa.Table) -> pa.ListArray:
    """Return the token ids of each text in a block by concatenating its words' ids in order."""
    slots, lengths, token_ids = MessageBatch.opened(replies, 3).columns
    ids_by_slot = to_list_array(token_ids.astype(np.int32), lengths).take(
        np.argsort(slots)
    )
    positions, words_per_text = unpack(packed_positions)
    ids_by_position = ids_by_slot.take(positions)
    tokens_per_text = np.diff(
        ids_by_position.offsets.to_numpy()[offsets_of(words_per_text)]
    )
    return to_list_array(ids_by_position.flatten(), tokens_per_text)


def _join_pieces(token_ids: pa.ListArray, pieces: pa.RecordBatch) -> pa.StringArray:
    texts = [pa.array([], pa.string())]
    for chunk in iter_list_slices(token_ids):
        matched_pieces = (
            pieces["piece"]
            .take(pc.index_in(chunk.flatten(), pieces["token_id"]))
            .fill_null(b"")
        )
        text_bytes = pc.binary_join(
            to_list_array(
                matched_pieces, chunk.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        texts.append(
            pa.array([text.decode(errors="replace") for text in text_bytes.to_pylist()])
        )
    return pa.concat_arrays(texts)
