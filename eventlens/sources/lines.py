"""Text and literal sources, delimited-record ingestion and the console sink.

* :func:`read_lines` / :func:`stream_lines` -- one row per line of text files
  (``value``), as a batch or as a stream of files arriving in a folder.
* :func:`from_rows` -- literal records as a table with an explicit schema.
* :func:`ingest_delimited` -- split lines on a separator and cast the fields
  by position to a schema; fields are trimmed, extra fields ignored, and a
  line that is too short or has a field that does not cast goes to the
  quarantine (or fails the job in strict mode).
* :func:`write_console` -- print a labelled preview of a batch, or attach a
  console sink to a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from eventlens.sources.ingest import MAX_EPOCH_SECONDS, Parsed, _at, fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``value``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files arriving in ``path`` as a stream: ``value``."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)


def from_rows(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """Literal records as a DataFrame with the given schema."""
    return spark.createDataFrame(rows, schema)


def _cast(text: Column, type_name: str) -> Column:
    if type_name == "timestamp":
        seconds = text.try_cast("bigint")
        return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    return text.try_cast(type_name)


def ingest_delimited(
    lines: DataFrame, schema: str | StructType, sep: str = ",", id_cols: tuple[str, ...] = (), value_col: str = "value"
) -> Parsed:
    """Typed records from delimited lines, fields cast by position.

    Timestamp fields are read as Unix epoch seconds. A line is good when it has
    at least as many fields as the schema and every non-string field casts;
    string fields are kept as trimmed text (empty fields stay empty).
    """
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    f = lines.select(*id_cols, value_col, fields(value_col, sep).alias("_f"))
    casts = [_cast(_at("_f", i), fld.dataType.simpleString()) for i, fld in enumerate(st.fields)]
    ok = F.size("_f") >= len(st.fields)
    for i, fld in enumerate(st.fields):
        if fld.dataType.simpleString() != "string":
            ok = ok & casts[i].isNotNull()
    f = f.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = f.where("_ok").select(*id_cols, *[c.alias(fld.name) for c, fld in zip(casts, st.fields)])
    bad = f.where(~F.col("_ok")).select(*id_cols, value_col)
    return Parsed(good, bad)


def write_console(df: DataFrame, label: str = ""):
    """Print ``label`` and every row of a batch, one partition at a time; for a
    stream, start a console sink query (update mode) and return it."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", 2**31 - 1).option("truncate", False).outputMode("update").queryName(label or None).start()
    if label:
        print(label)
    for row in df.toLocalIterator():
        print(*row, sep=", ")
    return None
