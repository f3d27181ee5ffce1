"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles. Two fingerprints that differ in at most ``d`` bits, cut into ``d + k`` blocks,
agree in at least ``k`` of them. So each distinct fingerprint is filed once under every
choice of ``k`` blocks, and only fingerprints filed together are compared.

Within a file, links are followed from fingerprint to fingerprint while those
already reached leave the search, so a dense group of copies costs about as much as its size
and yields one link per member instead of all pairs. Files too large for a task are
split, and their parts are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.graph import components
from eventlens.llm.tables import free_name, prepare_workers, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: More fingerprints than this under one key are split over several tasks.
FILE_LIMIT = 1_000_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), (ends[len(words) - n :] - 1).tolist())
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), ">u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def block_masks(max_bits: int, extra: int) -> list[int]:
    """The masks of every choice of ``extra`` out of ``max_bits + extra`` nearly equal blocks of 64 bits."""
    n = max_bits + extra
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _extra_blocks(n: int, max_bits: int) -> int:
    """The fewest agreeing blocks that leave a few unrelated fingerprints under a key on average."""
    extra = 1
    while extra < 4 and n > 4 << (64 * extra // (max_bits + extra)):
        extra += 1
    return extra


def _reach(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within reach: each node reached, and the node its search began at."""
    left = np.argsort(nodes, kind="stable")
    reached, origins = [], []
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= max_bits
            if near.any():
                hit = left[near]
                frontier += hit.tolist()
                reached.append(nodes[hit])
                origins.append(np.full(len(hit), nodes[root]))
                left = left[~near]
    empty = nodes[:0]
    return np.concatenate([*reached, empty]), np.concatenate([*origins, empty])


def _links_within(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys; ``keys`` holds equal rows together."""
    new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    sizes = np.diff(np.append(new, len(keys)))
    pairs = new[sizes == 2]
    close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    found = [(nodes[close], nodes[close + 1])]
    for start, size in zip(new[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        found.append(_reach(prints[start : start + size], nodes[start : start + size], max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _link_task(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], axis=1)
            held = part if held is None else np.concatenate((held, part))
            same = (held[:, :3] == held[-1, :3]).all(axis=1)
            whole = len(held) - int(same[::-1].argmin()) if not same.all() else 0
            if whole:
                yield _link_batch(held[:whole], max_bits)
                held = held[whole:]
        if held is not None and len(held):
            yield _link_batch(held, max_bits)

    return run


def _link_batch(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    a, b = _links_within(rows[:, :3], rows[:, 3].copy().view(np.uint64), rows[:, 4], max_bits)
    return pa.RecordBatch.from_pydict({"a": a, "b": b})


def _links(prints: DataFrame, n: int, max_bits: int, file_limit: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all fingerprints within ``max_bits``.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``; ``n`` is their count.
    """
    masks = block_masks(max_bits, _extra_blocks(n, max_bits))
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)]
    filed = prints.select(F.explode(F.array(*keys)).alias("k"), "fingerprint", "node").select("k.*", "fingerprint", "node")
    if n > file_limit:
        sizes = filed.groupBy("choice", "key").count().where(F.col("count") > file_limit)
        parts = sizes.select("choice", "key", F.ceil(2 * F.col("count") / file_limit).cast("int").alias("parts"))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(i, own) * F.col("parts") + F.greatest(i, own))
        split = filed.join(F.broadcast(saved(parts, "large-files")), ["choice", "key"], "left")
        filed = split.withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pair)))
    else:
        filed = filed.withColumn("pair", F.lit(0))
    order = ["choice", "key", "pair"]
    together = filed.select(*order, "fingerprint", "node").repartition(*order).sortWithinPartitions(*order)
    return together.mapInArrow(_link_task(max_bits), "a bigint, b bigint")


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, row: Column, shingle: int) -> DataFrame:
    """``doc_id``, ``row`` and ``fingerprint`` of every row, saved."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return saved(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), row.alias("row"), prints(text_col).alias("fingerprint")), "fingerprints")


def _grouped(rows: DataFrame, max_bits: int, file_limit: int) -> DataFrame:
    """``rows`` with the ``id`` and ``row`` of the first row of their group in ``first``: the smallest id, null ids last."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "row")
    nodes = saved(rows.groupBy("fingerprint").agg(F.min(place).alias("least")).withColumn("node", F.col("least.row")), "nodes")
    roots = components(_links(nodes.select("fingerprint", "node"), nodes.count(), max_bits, file_limit))
    groups = nodes.join(roots, "node", "left").select("fingerprint", "least", F.coalesce("root", "node").alias("group"))
    firsts = groups.groupBy("group").agg(F.min("least").alias("first"))
    return rows.join(saved(groups.join(firsts, "group").select("fingerprint", "first"), "near-groups"), "fingerprint")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, file_limit: int = FILE_LIMIT,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints
    at most ``max_bits`` apart, the row's own included. A null or empty text
    has fingerprint zero and links like any other. Ids must be integers; a row with a null id
    gets the smallest id of its group, or null if the whole group has none.
    """
    rows = _fingerprints(docs, id_col, text_col, F.monotonically_increasing_id(), shingle)
    return _grouped(rows, max_bits, file_limit).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, file_limit: int = FILE_LIMIT,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Null ids come last. Rows are told apart by a number saved with them, so null and repeated ids do no harm.
    """
    row = free_name(docs, "row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = _grouped(_fingerprints(numbered, id_col, text_col, F.col(row), shingle), max_bits, file_limit)
    losers = groups.where(F.col("row") != F.col("first.row")).select(F.col("row").alias(row))
    return numbered.join(saved(losers, "near-copies"), row, "left_anti").drop(row)
