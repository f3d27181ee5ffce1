"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import saved


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, class_bytes: int, id_col: str = "doc_id", text_col: str = "text",
) -> tuple[list[str], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``per_class`` labelled ids and ``class_bytes`` of UTF-8 of each class.

    Ids are picked by their hash, so every run over the same tables takes the
    same ones. If their texts exceed ``class_bytes``, the longest are left out first. So are null labels and texts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= class_bytes)
    rows = saved(texts.join(F.broadcast(picked), "id").select(F.xxhash64("id").alias("at"), "label", "text"), "labelled")
    kept, used = [], {0: 0, 1: 0}
    for size, at, value in sorted(rows.groupBy("at", "label").agg(F.sum(F.octet_length("text")).alias("size")).select("size", "at", "label").collect()):
        used[value] += size
        if used[value] <= class_bytes:
            kept.append((at, value))
    within = rows.sparkSession.createDataFrame(kept, "at bigint, label int")
    found = sorted(rows.join(F.broadcast(within), ["at", "label"]).select("at", "label", "text").collect())
    return [r.text for r in found], np.array([r.label for r in found], int)
