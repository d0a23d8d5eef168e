"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it has kept and returns a
DataFrame with the same columns; the last one returns the packed pieces. Between
stages the documents are written to the shared checkpoint folder, so a stage can
be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm import decontaminate, near_dedup, packing, pii, quality_net
from chalkline.llm.tables import written
from chalkline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    return quality_net.keep_good(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.keep_first(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def anonymise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", deduplicate),
    ("benchmark", decontaminated),
    ("personal_data", anonymise),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
