"""Tables and topics kept as files in shared storage, for jobs that change what they write.

A keyed table is a folder of versions. Every change writes a whole new version
beside the old ones, and a version counts only once Spark has marked it complete.
So a job that stops half-way leaves the last complete version in force, and running
it again gives the same table. One writer at a time may change a table. Old
versions stay until the owner of the folder clears them.

A table that only grows is one folder to which each load adds the rows it lacks.

A topic is a folder of sends, each the messages of one job run.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import path_exists


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions below ``path``, and whether each is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    marker = spark._jvm.org.apache.hadoop.fs.Path
    return {int(n[1:]): fs.exists(marker(f"{path}/{n}/_SUCCESS")) for n in names if n[:1] == "v" and n[1:].isdigit()}


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` as of its last complete version; None if it has none."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/v{max(complete):08d}") if complete else None


def replace(rows: DataFrame, path: str) -> DataFrame:
    """Make ``rows`` the content of the table at ``path``. They may be derived from that table."""
    spark = rows.sparkSession
    version = f"{path}/v{max(_versions(spark, path), default=0) + 1:08d}"
    rows.write.parquet(version)
    return spark.read.schema(rows.schema).parquet(version)


def without(rows: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` do not occur in ``gone``; nulls equal each other."""
    other = gone.select(*[gone[k].alias(f"_gone_{k}") for k in keys])
    return rows.join(other, reduce(and_, [rows[k].eqNullSafe(other[f"_gone_{k}"]) for k in keys]), "left_anti")


def upsert(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Put ``rows`` into the table at ``path`` in place of those with the same ``keys``."""
    old = current(rows.sparkSession, path)
    return replace(rows if old is None else without(old, rows, keys).unionByName(rows), path)


def add_new(rows: DataFrame, path: str, key: str, by: str | None = None) -> DataFrame:
    """Add those ``rows`` whose ``key`` the table at ``path`` lacks, and return the whole table.

    With ``by`` the table is stored in one folder per value, and only folders that ``rows`` touch are searched for
    known keys. So equal keys must have equal values of ``by``. A load that stopped half-way is completed by repeating it.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path)
        if by:
            touched = [r[0] for r in rows.select(by).distinct().collect()]
            known = known.where(F.col(by).isin(touched) | F.col(by).isNull())
        new = without(rows, known, [key])
    else:
        new = rows
    # Evens out the files: small values of ``by`` share a task, and large ones are split.
    writer = new.hint("rebalance", by).write.partitionBy(by) if by else new.write
    writer.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def send(messages: DataFrame, path: str) -> DataFrame:
    """Add ``messages`` to the topic folder ``path`` and return them as stored.

    ``spark.read.parquet(path)`` gives the messages of all sends."""
    batch = f"{path}/sent={uuid.uuid4().hex}"
    messages.write.parquet(batch)
    return messages.sparkSession.read.schema(messages.schema).parquet(batch)
