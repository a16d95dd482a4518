"""Pipeline stages that turn raw documents into training tokens.

Each stage takes the Spark session, the remaining documents, and the corpus directory. All except
``tokenize`` preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import credentials, jaccard, toxicity
from fleetlake.llm.bpe import ByteBpe
from fleetlake.llm.corpus import BYTE_BPE_FILE, is_held_out, read_table, tokenizer_path
from fleetlake.llm.mixing import SourceMixture, cyclic_weights
from fleetlake.session import repartition_small_scan

TOXICITY_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
MIXTURE = SourceMixture(cyclic_weights(5, 2, 1), max_repeats=3)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents classified as toxic. Null text is treated as empty."""
    return train_toxicity_model(spark, data_dir).drop_toxic(
        repartition_small_scan(docs), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping the first of each group.

    Documents without words never match another document and are always kept.
    """
    return jaccard.drop_near_duplicates(
        repartition_small_scan(docs), threshold=0.8, shingle_words=5
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and their associated credentials. No documents are dropped."""
    return credentials.redact_secrets(
        repartition_small_scan(docs), length_col="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times so that sources reach their target weights."""
    return MIXTURE.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with the verification columns of ``tokenize_round_trip``."""
    return tokenize_round_trip(repartition_small_scan(docs))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the classifier on the corpus's labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text."""
    tokenizer = ByteBpe.from_file(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokenizer.encode(docs, decoded_col="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
