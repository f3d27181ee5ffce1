"""Ready jobs over the document tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read ``documents``, ``pages``, ``labels`` and ``benchmark`` whole. Tokenizer files are
looked up in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontaminate, dedup, phrases, pieces, quality, sharding, simhash, site_style, token_counts, token_files, token_stream, toxicity,
)
from eventlens.llm.tables import load
from eventlens.session import run_dir

SHARDS = 8
TOKEN_LIMIT = 512


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def id_remainder(doc_id: Column, n: int) -> Column:
    """CRC-32 of the id as text, modulo ``n``: splits documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = load(spark, data_dir, "pages", "page_id", "url", "html")
    texts = site_style.main_text(pages, "text")
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def piece_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, its two best segmentations by weight, and whether decoding gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return segmented(load(spark, data_dir, "documents", "doc_id", "text"), model)


def segmented(docs: DataFrame, model: str) -> DataFrame:
    """The ids the model gives each document, its two best segmentations by weight, and whether decoding the first gives the text back."""
    best = pieces.segment(docs.select("doc_id", "text"), model, "best", n_best=2)

    def path(i: int, field: str) -> Column:
        return F.get("best.paths", F.lit(i))[field]

    return best.select(
        "doc_id", F.size("best.ids").cast("bigint").alias("n_tokens"), F.col("best.ids").alias("ids"),
        path(0, "ids").alias("best_ids"), path(0, "score").alias("best_score"),
        path(1, "ids").alias("second_ids"), path(1, "score").alias("second_score"), F.col("best.round_trip").alias("round_trip"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and exact token count of every document, and whether it exceeds the token limit."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    counted = token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), "n_tokens")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return dedup.exact_groups(load(spark, data_dir, "documents", "doc_id", "text"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(load(spark, data_dir, "documents", "doc_id", "text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    found = decontaminate.find_items(docs, load(spark, data_dir, "benchmark", "item_id", "text"), "hits")
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
        decontaminate.items_digest(F.col("hits.items")).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents to token files and return what the files hold: place, size and checksum of each."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    manifest = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), run_dir(spark, "token-files"), end_id)
    return token_files.read_token_files(spark, manifest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(load(spark, data_dir, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    docs, labels = load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "labels", "doc_id", "quality")
    model = quality.train(docs, labels.where(id_remainder(F.col("doc_id"), 3) != 1))
    scored = quality.score(docs, model, "score")
    return _verdicts(scored, F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels, and the sentences to blame."""
    docs, labels = load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "labels", "doc_id", "toxic")
    model = toxicity.train(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    scored = toxicity.locate(toxicity.score(docs, model, "score"), model, "sentences")
    return _verdicts(scored, F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False)), "sentences")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    ids = token_stream.encoded(load(spark, data_dir, "documents", "doc_id", "text"), tokenizer, "ids").select("doc_id", "ids")
    both = token_stream.decoded(ids, tokenizer, "text")
    return both.select("doc_id", token_stream.n_ids(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that exceed chance most."""
    return phrases.collocations(load(spark, data_dir, "documents", "lang", "text"))


def _verdicts(scored: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *more)
