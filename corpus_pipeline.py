"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm import benchmark_overlap, language_id, piece_tokens, quality_lines, similar_documents
from linesmith.llm.work_tables import written

#: A text for which no language is more probable than all others together is in none of those learned.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no known language; languages are learned from the labelled documents."""
    found = language_id.with_language(docs, language_id.fit_languages(docs), language_column="_lang", score_column="_score")
    return found.where((F.col("_lang") != language_id.UNDETERMINED) & (F.col("_score") >= LEAST_SCORE)).drop("_lang", "_score")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that lose too much or are too short or repetitive."""
    return quality_lines.cleaned_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similar_documents.one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return benchmark_overlap.without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's piece ids."""
    return piece_tokens.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", clean_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written to the work folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
