"""Topic jobs against plain-Python statements over the recorded topics."""

import datetime
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linesmith.operators import topics as ops
from linesmith.plans import topics
from tests import plain
from tests.conftest import data_dir


def _records(folder):
    return pq.read_table(f"{data_dir(folder)}/topic_records.parquet").to_pylist()


def _by_partition(records):
    parts = {}
    for r in records:
        parts.setdefault((r["topic"], r["partition"]), []).append(r)
    return {k: sorted(v, key=lambda r: r["offset"]) for k, v in parts.items()}


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_late_records_any_chunking(spark, chunk):
    recs = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet")
    got = sorted(tuple(r) for r in ops.late_records(recs, chunk).collect())
    expected = []
    for (topic, part), rows in _by_partition(_records("odd")).items():
        best = None
        for r in rows:
            if best is not None and r["timestamp"] < best:
                expected.append((topic, part, r["offset"], (best - r["timestamp"]) // datetime.timedelta(milliseconds=1)))
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    assert got == sorted(expected)


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_resent_records_any_chunking(spark, chunk):
    recs = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet")
    got = sorted(tuple(r) for r in ops.resent_records(recs, chunk).collect())
    expected = []
    for (topic, part), rows in _by_partition(_records("odd")).items():
        for prev, r in zip(rows, rows[1:]):
            if prev["key"] == r["key"] and prev["value"] == r["value"]:
                expected.append((topic, part, r["offset"], prev["offset"]))
    assert got == sorted(expected)


def test_bounded_read_and_resume(spark):
    d = data_dir("sf0.001")
    rows = sorted((r for r in _records("sf0.001") if r["topic"] == "request_feed"),
                  key=lambda r: (r["offset"], r["partition"]))
    got = topics.topic_bounded_read(spark, d, n=100).collect()
    assert [(r.partition, r.offset) for r in got] == [(r["partition"], r["offset"]) for r in rows[:100]]
    assert [r.value for r in got] == [plain.decode(r["value"]) for r in rows[:100]]
    both = topics.export_topic_resume(spark, d, n=100).collect()
    assert sorted((r.offset, r.partition) for r in both) == [(r["offset"], r["partition"]) for r in rows[:200]]
    assert Counter(r.run for r in both) == {1: 100, 2: 100}
    first_run = {(r.partition, r.offset) for r in both if r.run == 1}
    assert first_run == {(r["partition"], r["offset"]) for r in rows[:100]}


def test_export_writes_header_then_values(spark, tmp_dir):
    d = data_dir("sf0.001")
    out = f"{tmp_dir}/export.csv"
    rows = topics.export_topic_to_file(spark, d, n=50, output=out).collect()
    text = Path(out).read_text(encoding="utf-8").split("\n")
    assert text[0] == "name,results" and len(text) == 52
    assert sorted(text[1:-1]) == sorted(r.value for r in rows)


def test_decode_and_quarantine(spark):
    d = data_dir("odd")
    recs = _records("odd")
    got = {(r.topic, r.partition, r.offset): r for r in topics.decode_topic_values(spark, d).collect()}
    for r in recs:
        g = got[(r["topic"], r["partition"], r["offset"])]
        assert g.value == plain.decode(r["value"]) and g.key == plain.decode(r["key"])
        valid = r["value"] is not None and plain.decode(r["value"]).encode("utf-8") == r["value"]
        assert g.valid == valid
    quarantined = {(r.partition, r.offset): r.reason for r in topics.quarantine_malformed_records(spark, d).collect()}
    expected = {}
    for r in recs:
        if r["topic"] != "request_feed":
            continue
        text = plain.decode(r["value"])
        if text is None:
            expected[(r["partition"], r["offset"])] = "null_value"
        elif text == "":
            expected[(r["partition"], r["offset"])] = "empty"
        elif len(plain.java_split(text)) < 2:
            expected[(r["partition"], r["offset"])] = "one_field"
    assert quarantined == expected


def test_reconcile_sides(spark):
    d = data_dir("sf0.001")
    got = {r.line: (r.side, r.occurrences) for r in topics_reconcile(spark, d)}
    lines = pq.read_table(f"{d}/request_lines.parquet").to_pylist()
    files = Counter(plain.clean(r["line"], r["line_no"]) for r in lines)
    files.pop("name,query", None)
    topic = Counter(plain.decode(r["value"]) for r in _records("sf0.001")
                    if r["topic"] == "request_feed" and r["value"] is not None)
    expected = {k: ("files", v) for k, v in files.items() if k not in topic}
    expected.update({k: ("topic", v) for k, v in topic.items() if k not in files})
    assert got == expected


def topics_reconcile(spark, d):
    from linesmith.plans.requests import requests_topic_reconcile

    return requests_topic_reconcile(spark, d).collect()
