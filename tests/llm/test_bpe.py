"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import post, queries
from fleetlake.llm.bpe import ByteBpe
from fleetlake.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from fleetlake.session import default_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    make_table_df,
)

HARD_TEXTS = [
    "I'm sure they'll've 'd 'S it's ''s",
    "a  b   c \n d\n\n\ne \t",
    "<|endoftext|>",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>!<|endoftext| <|endoftext|>\n",
    "12 ½ ²³ x1y2 ٣٤ Ⅷ",
    "᠎​ 　 x ﻿\U0010ffff",
    "letters of Unicode 15 and 16: a\U00011f04b \U00031350c Ᲊd 1\U00011f50",
    "z" * 30_000,
    " " * 5000 + "end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(tokenizer_path(BYTE_BPE_FILE))


def test_edge_case_encoding_matches_library_and_round_trips(
    spark, bpe, library, monkeypatch
):
    monkeypatch.setattr(post, "MAX_FAN_OUT", 3)
    rng = random.Random(0)
    fragments = [*"ab1 '!\n\té😀\xa0", "'s", "'re", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts = [*EDGE_CASE_TEXTS, *HARD_TEXTS, *random_texts, generate_text(0, 50_000)]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    encoded = bpe.encode(make_table_df(spark, "documents", rows).repartition(9))
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        decoded = bpe.decode(encoded).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row.text == (dict(rows)[row.doc_id] or "")
        assert row.token_ids == library.encode(row.text, add_special_tokens=False).ids


def test_pre_tokenization_matches_library_across_unicode(spark, bpe, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"a{chr(p)}1{chr(p)}" for p in code_points[offset::40])
        for offset in range(40)
    ]
    lengths = F.transform(bpe.words(F.col("text")), F.length)
    for doc_id, actual_lengths in (
        documents(spark, texts).select("doc_id", lengths).collect()
    ):
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(texts[doc_id])
        assert actual_lengths == [end - start for _, (start, end) in pre_tokens]


def test_decoding_arbitrary_ids_matches_library(spark, bpe, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(20)] for limit in (256, 60_000) * 50
    ]
    rows = [
        (n, ids, "old") for n, ids in enumerate([*id_lists, [], None, [None, 50256]])
    ]
    decoded = index_by_id(
        bpe.decode(
            spark.createDataFrame(rows, "row int, token_ids array<int>, text string")
        )
    )
    for row_id, ids, _ in rows:
        non_null_ids = [token for token in ids or [] if token is not None]
        assert decoded[row_id] == (
            row_id,
            ids,
            library.decode(non_null_ids, skip_special_tokens=False),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_path("word_bpe_49k.json"))


def test_corpus_digests_match_library(spark, corpus_dir, library):
    actual = index_by_id(queries.bpe_round_trip(spark, corpus_dir))
    for row in read_rows(corpus_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        assert actual.pop(row["doc_id"]) == (row["doc_id"], len(ids), *digests)
    assert not actual
