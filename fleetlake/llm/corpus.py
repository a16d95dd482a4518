"""Helpers for a corpus: a folder of Parquet tables for documents, labels, embeddings and pages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import repartition_small_scan
from fleetlake.sources.extract import get_table_path

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with at least one partition per core."""
    return repartition_small_scan(spark.read.parquet(get_table_path(data_dir, name)))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_VARIABLE], name))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``num_folds`` folds; false for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(0)
