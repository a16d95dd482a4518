"""Queries that run each operator on a full corpus table and report one row per input row."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import stages, warc
from fleetlake.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    is_held_out,
    read_table,
    tokenizer_path,
)
from fleetlake.llm.embedding_dedup import find_near_duplicate_vectors
from fleetlake.llm.jaccard import find_near_duplicate_texts
from fleetlake.llm.pitman_yor import PitmanYorModel
from fleetlake.llm.token_counts import UnigramVocabulary, with_token_counts
from fleetlake.llm.top_k import top_k
from fleetlake.llm.vectors import quantized
from fleetlake.sources.extract import get_table_path
from fleetlake.sources.workspace import Workspace

LANGUAGE_MODEL_FOLDS = 10
QUANTIZATION_SCALE = 1024
QUERY_EVERY = 100


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram model built from a SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    counts_df = with_token_counts(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of them, and with a baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = PitmanYorModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return stages.tokenize_round_trip(docs, tokenizer_dir).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return (
        stages.train_toxicity_model(spark, data_dir)
        .with_scores(docs)
        .select(
            "doc_id",
            is_held_out(stages.TOXICITY_FOLDS).alias("held_out"),
            "score",
            (F.col("score") >= stages.TOXICITY_THRESHOLD)
            .cast("int")
            .alias("predicted"),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized(F.col("embedding"), QUANTIZATION_SCALE).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=10)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each page's record."""
    pages = read_table(spark, data_dir, "pages")
    warc_dir = Workspace(spark).new_path()
    warc.write_warc(pages, warc_dir, datetime.now(UTC))

    fields = F.col("fields")
    payload = F.when(F.col("record_type") == "response", F.col("payload"))
    # A revisit record has no payload; its headers declare the original's size and digest.
    declared_bytes = F.col("http_fields")["content-length"].cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    id_type = pages.schema["page_id"].dataType
    return warc.read_warc(spark, warc_dir).select(
        fields[warc.PAGE_ID].cast(id_type).alias("page_id"),
        F.coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), declared_digest).alias("payload_digest"),
        "record_type",
        fields[warc.REFERS_TO_PAGE_ID].cast(id_type).alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for the training mix, and its source's target."""
    plan = stages.MIXTURE.plan(
        spark.read.parquet(get_table_path(data_dir, "documents"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose word trigrams have a Jaccard similarity of 0.9 or more."""
    return find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), 0.9, shingle_words=3
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of 0.9 or more, and flag one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
