"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import centroids, decontamination, exact_dedup, html_text, language, packing, quality_rules, range_coding, simhash, toxicity, whitening
from tidewater.llm.shared import held_out, staged
from tidewater.llm.tokens import tokenizer_file
from tidewater.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a compressed file, read it back, and list what it holds."""
    path = f"{checkpoint_dir(spark)}/token-file-{uuid.uuid4().hex}"
    range_coding.write_token_file(_table(spark, folder, "documents"), path, tokenizer_file(TOKENIZER), END_ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return range_coding.read_token_file(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~held_out("doc_id")))
    return language.predict(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share contained."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(TOKENIZER), END_ID)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether base rules and rules learned from all labelled documents keep it."""
    statistics = staged(quality_rules.text_statistics(_table(spark, folder, "documents")), "text-statistics")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    return quality_rules.judge(statistics, quality_rules.learn(statistics.join(labels, "doc_id")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's eight leading whitened coordinates."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Which of eight clusters every embedding belongs to."""
    return centroids.cluster(_table(spark, folder, "embeddings"))
