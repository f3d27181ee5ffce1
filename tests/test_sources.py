"""Sources and shared expressions at the edges of their ranges."""

from __future__ import annotations

import pytest

from eventlens.functions.exprs import floor_div, to_micros
from eventlens.sources.ingest import parse_sensor_lines
from eventlens.sources.lines import ingest_delimited, write_console
from eventlens.streaming.common import read_batches, run, table_stream

EXTREMES = ["-9223372036854775808", "9223372036854775807", "99999999999999999999"]


def test_numbers_out_of_range_go_to_the_quarantine(spark):
    lines = spark.createDataFrame([(i, f"s1,{n},20.0") for i, n in enumerate([*EXTREMES, "1777852800"])], "line_no bigint, value string")
    parsed = parse_sensor_lines(lines)
    assert parsed.good.count() == 1 and parsed.bad.count() == 3
    typed = ingest_delimited(lines, "id string, ts timestamp, value double")
    assert typed.good.count() == 1 and typed.bad.count() == 3


def test_console_prints_every_row(spark, capsys):
    write_console(spark.range(50), "all")
    assert len(capsys.readouterr().out.splitlines()) == 51


@pytest.mark.parametrize("text,micros", [("5 ms", 5_000), ("2 hours", 7_200_000_000), ("10s", 10_000_000)])
def test_durations(text, micros):
    assert to_micros(text) == micros


def test_floor_division_is_exact_for_large_numbers(spark):
    n = 2**62 + 1
    row = spark.createDataFrame([(n, -n)], "a bigint, b bigint").select(floor_div("a", 3).alias("a"), floor_div("b", 3).alias("b")).first()
    assert (row.a, row.b) == (n // 3, -n // 3)


def test_single_file_stream_reads_only_that_file(spark, tmp_path):
    for name, n in (("x.parquet", 3), ("x.parquet.bak", 5)):
        spark.range(n).toPandas().to_parquet(tmp_path / name)
    stream = table_stream(spark, str(tmp_path / "x.parquet"))
    run(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "checkpoint"))
    assert read_batches(spark, str(tmp_path / "absent"), "id bigint").count() == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_damaged_output_is_not_read_as_an_empty_table(spark, tmp_path):
    (tmp_path / "part.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path), "id bigint").count()
