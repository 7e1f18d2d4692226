"""Turn a table of documents into packed training sequences.

Five stages run in order.  Each one reads what the one before it kept, as Parquet in the
shared checkpoint folder, so a lost executor never costs more than its own stage.

Stages decide about rows, not ids, so missing and repeated ids are no problem.  A null text counts as empty,
and one empty text stays.  Other columns, whatever their names, are kept until packing.  Labels other than 0 and 1
teach nothing; without labels of both kinds nothing counts as toxic.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontamination, exact_dedup, packing, simhash, toxicity
from tidewater.llm.queries import END_ID, TOKENIZER, TOXIC_FROM
from tidewater.llm.shared import staged
from tidewater.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on all labelled ones doesn't call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels), TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
