"""Corpus jobs over whole tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from neighborly.llm import (
    agenda_bpe,
    bpe,
    class_model,
    decontaminate,
    jaccard_join,
    main_text,
    phrases,
    quality,
    token_counts,
)
from neighborly.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def class_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a class-based language model fitted on four fifths of them."""
    return class_model.score_held_out(read_table(spark, folder, "documents"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def contaminated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that the document repeats."""
    return decontaminate.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).drop("text_hash")


def near_duplicate_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def bpe_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return bpe.roundtrip_digests(read_table(spark, folder, "documents"), tokenizer_file())


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality and toxicity of every document, and whether to keep it."""
    judged = quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "verdict.*")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file())


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.mine_collocations(read_table(spark, folder, "documents"))


def piece_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to; digests of both."""
    return agenda_bpe.piece_digests(read_table(spark, folder, "documents"), tokenizer_file(name=PIECE_MODEL))
