"""From raw documents to token ids of a clean training corpus.

Each stage takes all documents that the one before kept.  Its result is
written as Parquet and read again, so a lost executor never sets the work back
by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neighborly.llm import bpe, decontaminate, jaccard_join, quality
from neighborly.llm.frames import stored
from neighborly.llm.jobs import tokenizer_file
from neighborly.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor or toxic."""
    return quality.judge(docs, read_table(spark, sf_dir, "labels")).where("verdict.keep").drop("verdict")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file())
    return encoded.select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
