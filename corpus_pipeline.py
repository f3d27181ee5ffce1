"""Corpus preparation: documents in, token ids of a clean corpus out.

Toxic documents, exact copies, near copies and documents with benchmark items
are dropped in turn, and what remains is cut into pieces. Each stage is a function of
``(spark, docs, data_dir)``; its result is saved as Parquet and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, dedup, simhash, toxicity
from eventlens.llm.queries import segmented, tokenizer_file
from eventlens.llm.tables import free_name, load, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.train(docs, load(spark, data_dir, "labels", "doc_id", "toxic"))
    score = free_name(docs, "score")
    return toxicity.score(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return simhash.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no window of a benchmark item occurs."""
    return decontaminate.without_contaminated(docs, load(spark, data_dir, "benchmark", "item_id", "text"))


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The two best segmentations of each document into pieces."""
    return segmented(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
