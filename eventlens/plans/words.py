"""Word-count jobs over the document collection (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import text as TX
from eventlens.sources.tables import load


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over all documents."""
    return TX.word_count(load(spark, data_dir, "documents", ["text"]))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word occurrence with the word's running total."""
    return TX.running_word_count(load(spark, data_dir, "documents", ["doc_id", "text"]))
