"""Bounded topic reads: plans from positions, options for the broker, daily exports."""

import glob
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linesmith.plans import topics
from linesmith.sources.offsets import planned_ends, source_options
from linesmith.sources.topics import TopicStore, read_topic
from tests import plain
from tests.conftest import data_dir


def test_planned_range_holds_the_first_records():
    rng = random.Random(1)
    for _ in range(300):
        following = {p: rng.randrange(12) for p in range(rng.randrange(1, 5))}
        start = {p: rng.randrange(o + 1) for p, o in following.items() if rng.random() < 0.7}
        n = rng.randrange(25)
        end = planned_ends(start, following, n)
        offsets = sorted((o, p) for p, last in following.items() for o in range(start.get(p, 0), last))
        taken = {(o, p) for o, p in offsets if o < end[p]}
        assert set(offsets[:n]) <= taken
        assert len(taken) < n + len(following) or not n
        assert all(start.get(p, 0) <= end[p] <= following[p] for p in following)
    assert planned_ends({}, {}, 5) == {}


def test_broker_options():
    assert source_options("t") == {"subscribe": "t", "startingOffsets": "earliest", "endingOffsets": "latest"}
    options = source_options("t", {0: 5, 2: 7}, {0: 9, 1: 4})
    assert {k: json.loads(v) for k, v in options.items()} == {
        "assign": {"t": [0, 1, 2]}, "startingOffsets": {"t": {"0": 5, "1": -2, "2": 7}}, "endingOffsets": {"t": {"0": 9, "1": 4, "2": -1}},
    }


@pytest.mark.parametrize("n", [1, 40, 10**6])
def test_first_records_across_gaps(spark, n):
    store = TopicStore(f"{data_dir('odd')}/topic_records.parquet", layout="table")
    rows = [r for r in pq.read_table(store.path).to_pylist() if r["topic"] == "request_feed"]
    start = {0: min(r["offset"] for r in rows if r["partition"] == 0) + 3}
    left = sorted((r["offset"], r["partition"]) for r in rows if r["offset"] >= start.get(r["partition"], 0))
    got = topics.read_first(spark, store, "request_feed", n, start).collect()
    assert sorted((r.offset, r.partition) for r in got) == left[:n]


def test_daily_export(spark, tmp_dir):
    rows = [r for r in pq.read_table(f"{data_dir('odd')}/topic_records.parquet").to_pylist() if r["topic"] == "request_feed"]
    latest, wanted, files = {}, set(), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        p = r["partition"]
        latest[p] = max(latest.get(p, r["timestamp"].date()), r["timestamp"].date())
        wanted.add((latest[p], p, r["offset"], plain.decode(r["value"]) or ""))
        files[str(latest[p])].append(plain.decode(r["value"]) or "")
    out = f"{tmp_dir}/export"
    got = topics.export_topic_daily(spark, data_dir("odd"), output=out).collect()
    assert len(got) == len({(r["partition"], r["offset"]) for r in rows})
    assert {tuple(r) for r in got} == wanted
    for day, values in files.items():
        (file,) = glob.glob(f"{out}/days/day={day}/part-*")
        with open(file, encoding="utf-8", newline="") as f:
            assert f.read() == "\n".join(["name,results", *values, ""])
    # A day that is run again from its saved offsets gives the same records.
    positions = spark.read.parquet(f"{out}/positions").collect()
    day = max(files)
    runs = {r.partition: (r.start, r.end) for r in positions if str(r.day) == day}
    store = TopicStore(f"{data_dir('odd')}/topic_records.parquet", layout="table")
    again = read_topic(spark, store, "request_feed", {p: s for p, (s, _) in runs.items()}, {p: e for p, (_, e) in runs.items()}).collect()
    assert {(r.partition, r.offset) for r in again} == {(p, o) for d, p, o, _ in wanted if str(d) == day}
