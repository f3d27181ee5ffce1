"""Cell tables, the social feed, word counts and message-log operators on
small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from eventlens.operators import cells as C
from eventlens.operators import messaging as MS
from eventlens.operators import text as TX

H = dt.datetime(2026, 5, 4, 10, 0, 0)
LOG = "seq bigint, row_key string, family string, qualifier string, version bigint, value string, op string"


def at(sec: float) -> dt.datetime:
    return H + dt.timedelta(seconds=sec)


def test_scan_is_bytewise(spark):
    log = spark.createDataFrame(
        [(i, k, "info", "name", 1, "v", "put") for i, k in enumerate(["1001", "10010", "1002", "1003"])], LOG
    )
    got = sorted(r.row_key for r in C.scan_cells(C.apply_log(log), "1001", "1003").collect())
    assert got == ["1001", "10010", "1002"]


def test_delete_up_to_version_and_later_puts(spark):
    rows = [
        (1, "r", "info", "q", 1, "a", "put"),
        (2, "r", "info", "q", 2, "b", "put"),
        (3, "r", "info", "q", 3, "c", "put"),
        (4, "r", "info", "q", 2, None, "delete"),
        (5, "r", "info", "q", 1, "late", "put"),
        (6, "r", "stats", "x", 5, "s", "put"),
        (7, "r", "stats", None, None, None, "delete"),
        (8, "r", "stats", "y", 1, "t", "put"),
        (9, "r", "info", "q", 3, "c2", "put"),
        (10, "r", "info", "q", 9, None, "PUT"),
    ]
    cells = C.apply_log(spark.createDataFrame(rows, LOG), max_versions=3)
    got = sorted((r.family, r.qualifier, r.version, r.value) for r in cells.collect())
    assert got == [("info", "q", 1, "late"), ("info", "q", 3, "c2"), ("stats", "y", 1, "t")]


def test_get_filter_and_copy(spark):
    rows = [(1, "1", "info", "name", 5, "x", "put"), (2, "11", "info", "name", 6, "y", "put"),
            (3, "1", "stats", "views", 7, "9", "put"), (4, "1", "info", "name", 8, "z", "put")]
    cells = C.apply_log(spark.createDataFrame(rows, LOG), max_versions=3)
    got = sorted((r.qualifier, r.version) for r in C.get_cells(cells, ["1", "1"], versions=2).collect())
    assert got == [("name", 5), ("name", 8), ("views", 7)]
    assert sorted(r.row_key for r in C.filter_row_keys(cells, "1").collect()) == ["1", "1", "11"]
    assert sorted((r.row_key, r.value) for r in C.copy_column(cells).collect()) == [("1", "z"), ("11", "y")]


POSTS = "post_key string, author string, ts timestamp, content string"
ACTS = "follower string, followee string, action string, ts timestamp"


def test_word_count_sample(spark):
    text = "holle flink\nholle WordCount\nhelle 123\n123 kjdfa\nshow flink\nflink spark"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    got = {r.word: r.cnt for r in TX.word_count(docs).collect()}
    assert got == {"flink": 3, "holle": 2, "123": 2, "WordCount": 1, "helle": 1, "kjdfa": 1, "show": 1, "spark": 1}
    run = TX.running_word_count(docs).collect()
    assert len(run) == 12
    assert max(r.cnt for r in run if r.word == "flink") == 3


def test_running_word_count_over_many_documents(spark):
    texts = [(None, "a"), (5, None), (6, ""), *((i, f"a b\n a w{i % 7}  a") for i in range(0, 5000, 250)), (250, "b a"), (250, "b a")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = [(i, n, p, w) for i, text in texts for n, line in enumerate((text or "").split("\n"), 1) for p, w in enumerate(filter(None, line.split(" ")), 1)]
    seen, expected = Counter(), []
    for place in sorted(found, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:])):
        seen[place[3]] += 1
        expected.append((*place, seen[place[3]]))
    assert Counter(map(tuple, TX.running_word_count(docs).collect())) == Counter(expected)


def test_running_word_count_shuffles_texts_not_words(spark):
    docs = spark.createDataFrame([(1, "a b a")], "doc_id bigint, text string")
    plan = TX.running_word_count(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
    rows = plan[: next(i for i, line in enumerate(plan) if "Generate" in line)]
    assert not [line for line in rows if "Exchange" in line]


def test_words_keep_tabs_and_case(spark):
    docs = spark.createDataFrame([(1, "a  A\ta\r\n\na")], "doc_id bigint, text string")
    assert Counter(r.word for r in TX.words(docs).collect()) == Counter({"a": 2, "A\ta\r": 1})


def test_stamp_route_and_summary(spark):
    send = spark.createDataFrame(
        [("t", 0, 5, None, "v1", at(0), None), ("t", 1, None, "k", "v2", at(1), "boom")],
        "topic string, partition int, offset bigint, key string, value string, ts timestamp, error string",
    )
    fixed = dt.datetime(2026, 5, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
    stamped = sorted(r.value for r in MS.stamp_messages(send, fixed).collect())
    assert stamped == ["1777852800000,v1", "1777852800000,v2"]
    s = MS.delivery_summary(send).collect()[0]
    assert (s.success, s.error) == (1, 1)
    routed = MS.route_messages(MS.delivered(send), explicit=0).collect()
    assert [(r.topic, r.partition) for r in routed] == [("first", 0)]
    assert [r.partition for r in MS.route_messages(MS.delivered(send)).collect()] == [1]


def test_put_delete_retain_on_existing_table(spark):
    cells = spark.createDataFrame(
        [("r", "info", "q", 1, "a"), ("r", "info", "q", 2, "b"), ("r", "stats", "x", 5, "s")],
        "row_key string, family string, qualifier string, version bigint, value string",
    )
    puts = spark.createDataFrame([("r", "info", "q", 2, "B"), ("r", "info", "q", 3, "c")], cells.schema)
    after = C.put_cells(cells, puts, max_versions=2)
    assert sorted((r.version, r.value) for r in after.where("family = 'info'").collect()) == [(2, "B"), (3, "c")]
    dels = spark.createDataFrame([("r", "info", "q", 2), ("r", "stats", None, None)],
                                 "row_key string, family string, qualifier string, version bigint")
    left = C.delete_cells(after, dels)
    assert [(r.family, r.version) for r in left.collect()] == [("info", 3)]
    assert C.retain_versions(cells, 1).count() == 2


def test_delimited_ingestion_and_lines(spark, tmp_path):
    from eventlens.sources.lines import from_rows, ingest_delimited, read_lines

    p = tmp_path / "in.txt"
    p.write_text("sensor_1, 1547718199, 35.8\nbad line\nsensor_2,x,1\n")
    lines = read_lines(spark, str(p))
    assert lines.count() == 3
    parsed = ingest_delimited(lines, "id string, ts timestamp, temperature double")
    good = parsed.good.collect()
    assert [(r.id, r.temperature) for r in good] == [("sensor_1", 35.8)]
    assert parsed.bad.count() == 2
    assert from_rows(spark, [(1, "a")], "k int, v string").count() == 1


def test_observed_delivery_counts_and_union(spark):
    from eventlens.operators.sets import label_and_merge, union_streams

    send = spark.createDataFrame(
        [("t", 0, 5, None, "v1"), ("t", 1, None, "k", "v2"), ("t", 1, 6, "k", "v3")],
        "topic string, partition int, offset bigint, key string, value string",
    )
    observed, obs = MS.observe_delivery(send)
    observed.write.format("noop").mode("overwrite").save()
    assert (obs.get["success"], obs.get["error"]) == (2, 1)
    assert union_streams(send, send).count() == 6
    merged = label_and_merge({"a": send.where("offset is null"), "b": send.where("offset is not null")}, ["value"])
    assert sorted(map(tuple, merged.collect())) == [("v1", "b"), ("v2", "a"), ("v3", "b")]
