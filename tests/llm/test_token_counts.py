"""Test token counts against the reference unigram model from the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetlake.llm import queries
from fleetlake.llm.corpus import SENTENCEPIECE_MODEL_FILE, tokenizer_path
from fleetlake.llm.token_counts import (
    TokenCounter,
    UnigramVocabulary,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    read_rows,
    make_table_df,
)


def make_reference_counter(vocabulary):
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    min_score = min(vocabulary.scores.values(), default=0.0)
    pieces = [
        *((piece, min_score) for piece in special_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text or "").ids)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-4, -1).map(float)
    ),
    st.booleans(),
    st.text("ab é😀▁", max_size=24),
)
def test_matches_reference_on_ties_and_unknown_characters(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(text) == make_reference_counter(vocabulary)(
        text
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert TokenCounter(UnigramVocabulary(scores)).count("abc") == 3


def test_counts_edge_case_and_duplicate_rows_and_preserves_columns(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "x" * 20_000]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    docs_df = make_table_df(spark, "documents", rows)
    count_tokens = make_reference_counter(vocabulary)
    result_df = with_token_counts(docs_df, vocabulary)
    assert result_df.columns == docs_df.columns
    assert sorted(
        to_multiset(result_df, "doc_id", "n_tokens").elements(), key=str
    ) == sorted(((doc_id, count_tokens(text)) for doc_id, text in rows), key=str)


def test_corpus_token_counts_match_reference(spark, corpus_dir, vocabulary):
    count_tokens = make_reference_counter(vocabulary)
    expected = {
        row["doc_id"]: count_tokens(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    assert dict(queries.token_counts(spark, corpus_dir).collect()) == expected
