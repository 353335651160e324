"""From stored documents to training sequences, in five stages.

Each stage is a function ``(spark, docs, folder)``; what it returns is written
as Parquet and read again as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmatch.llm import decontaminate, mixing, quality, simhash, token_files
from feedmatch.llm.common import materialize, read_input


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_input(spark, folder, "benchmark"))


def weighted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source up to its target, repeating documents where it must."""
    return mixing.take_mix(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files; returns where each document's ids stand in them."""
    return token_files.write_tokens(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("source mix", weighted_documents),
    ("token files", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
