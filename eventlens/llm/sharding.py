"""Reproducible shuffling into shards of near-equal row counts.

Rows are numbered globally in the order of their ids. A keyed Feistel network,
with cycle walking to stay below the row count, permutes those numbers. A row's
permuted number ``p`` gives shard ``p mod shards`` and slot ``p div shards``, so
shard sizes differ by one at most, slots have no gaps, and anyone who knows the
row count and the seed can compute where a row lies (:func:`permute`) or which
row lies in a slot (:func:`unpermute`) without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import saved

ROUNDS = 6


def _round_value(half: np.ndarray, seed: int, r: int, mask: np.uint64) -> np.ndarray:
    """A pseudo-random function of half a number: multiply and xor-shift steps."""
    x = half + np.uint64((seed * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(29))) & mask


def _network(x: np.ndarray, bits: int, seed: int, inverse: bool) -> np.ndarray:
    """One pass through the Feistel network over numbers of ``2 * bits`` bits."""
    shift, mask = np.uint64(bits), np.uint64(2**bits - 1)
    left, right = x >> shift, x & mask
    for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        if inverse:
            left, right = right ^ _round_value(left, seed, r, mask), left
        else:
            left, right = right, left ^ _round_value(right, seed, r, mask)
    return (left << shift) | right


def _walk(numbers: np.ndarray, n: int, seed: int, inverse: bool) -> np.ndarray:
    bits = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers, np.uint64), bits, seed, inverse)
    while (outside := out >= np.uint64(n)).any():
        out[outside] = _network(out[outside], bits, seed, inverse)
    return out.astype(np.int64)


def permute(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The permuted place, in ``[0, n)``, of each row number in ``[0, n)``."""
    return _walk(numbers, n, seed, inverse=False)


def unpermute(places: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The row number that :func:`permute` sends to each place."""
    return _walk(places, n, seed, inverse=True)


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` with a gapless global ``row_number`` from 0 in the given order, and their count.

    Rows are sorted by range partitions; only one count per partition is summed
    in one place. Rows equal in ``order`` are spread over partitions by their
    place in the input, so a repeated key cannot fill one partition.
    """
    tie = F.monotonically_increasing_id()
    keyed = saved(rows.withColumn("tie", tie), "unnumbered")
    ordered = keyed.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
    placed = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned("place", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, n = [], 0
    for p, size in counts:
        starts.append((p, n))
        n += size
    offsets = rows.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    numbered = placed.withColumn("part", part).join(F.broadcast(offsets), "part")
    within = F.col("place").bitwiseAND(F.lit(2**33 - 1))
    return numbered.withColumn("row_number", F.col("start") + within).drop("part", "start", "place"), n


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text counts as
    empty. Null ids are numbered first. Rows that share an id are ordered by
    size and checksum, and may swap places only if these are equal too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows, n = number_rows(narrow, "doc_id", "size", "text_crc32")

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return rows.withColumn("place", place("row_number")).select(
        "doc_id", "size", "text_crc32",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )
