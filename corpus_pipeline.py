"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import stages
from fleetlake.session import build_session
from fleetlake.sources.extract import get_table_path
from fleetlake.sources.workspace import Workspace

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secrets", stages.redact_secrets),
    ("mixing", stages.mix_sources),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the corpus documents, materializing each stage's output."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
