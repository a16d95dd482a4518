"""Test all corpus queries and the pipeline on a sample corpus, edge-case rows and empty tables."""

import inspect
import math
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlake.llm import expected_sql, queries
from fleetlake.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from fleetlake.sources.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    to_multiset,
    replace_words,
    generate_text,
    make_table_df,
    split_words,
    write_corpus,
)

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        None,
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, 0.0],
        [-0.7, 0.1],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        embeddings=[(50 * n, vector) for n, vector in enumerate(vectors)],
        pages=[
            (n, None, text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, "é" * 50, "x" * 99] * 2)
        ],
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(expected_sql, name.upper())]
)
@pytest.mark.parametrize("folder", ["corpus_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(expected_sql, name.upper())).to_arrow_table()
    result = QUERIES[name](spark, data_dir)
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert to_multiset(result) == Counter(
        tuple(row.values()) for row in expected.to_pylist()
    )


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, tmp_path):
    # The insult and the password are synthetic test data.
    texts = [
        generate_text(n, 150) + (" You nitwit!" if n % 4 == 0 else "")
        for n in range(200)
    ]
    texts += [
        texts[1],
        replace_words(texts[1], 1, 0),
        f"{generate_text(900, 50)} password=made-up-1",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, "large" if n < 170 else "few", 0)
        for n, text in enumerate(texts)
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(160)]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs = make_table_df(spark, "documents", rows)
    workspace = Workspace(spark)
    outputs = {}
    input_dtypes = docs.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = workspace.store(stage(spark, docs, data_dir))
        outputs[stage_name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in outputs[stage_name])

    assert get_doc_ids("toxicity") == [
        n for n in range(len(texts)) if n % 4 or n >= 200
    ]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secrets")
        == [n for n in get_doc_ids("toxicity") if n not in (200, 201)]
    )
    (redacted,) = (row for row in outputs["secrets"] if row.text != texts[row.doc_id])
    assert redacted.text.endswith("password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )

    words_per_source = Counter()
    for row in outputs["mixing"]:
        words_per_source[row.source] += len(split_words(row.text))
    assert words_per_source["few"] == 3 * sum(
        len(split_words(r.text)) for r in outputs["secrets"] if r.source == "few"
    )
    assert words_per_source.total() == pytest.approx(
        sum(len(split_words(r.text)) for r in outputs["secrets"]), abs=75
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    mixed_texts = {row.doc_id: row.text or "" for row in outputs["mixing"]}
    assert get_doc_ids("tokens") == get_doc_ids("mixing")
    for row in outputs["tokens"]:
        assert row.token_ids == tokenizer.encode(mixed_texts[row.doc_id]).ids
        assert (
            row.decoded_sha256 == sha256(mixed_texts[row.doc_id].encode()).hexdigest()
        )
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        outputs["tokens"]
    )
