"""Topics into files and replays: restarts neither lose nor repeat records."""

import json
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq

from linesmith.plans import enrichment, streams
from tests import plain
from tests.conftest import data_dir


def _feed(folder):
    records = pq.read_table(f"{data_dir(folder)}/topic_records.parquet").to_pylist()
    return [r for r in records if r["topic"] == "request_feed"]


def test_appended_records_are_the_topic(spark):
    got = streams.append_topic_to_files(spark, data_dir("odd")).collect()
    assert Counter(map(tuple, got)) == Counter((r["partition"], r["offset"], plain.decode(r["value"]) or "") for r in _feed("odd"))


def test_hourly_requests(spark, tmp_dir):
    hours = {}
    for r in _feed("odd"):
        fields = plain.java_split(plain.decode(r["value"])) if r["value"] is not None else []
        if len(fields) >= 2:
            hour = hours.setdefault(r["timestamp"].replace(minute=0, second=0, microsecond=0), [])
            hour.append((fields[0], fields[1]))
    want = {(int(h.timestamp()), len(rows), len({n for n, _ in rows}), len({q for _, q in rows})) for h, rows in hours.items()}
    table = streams.aggregate_topic_to_file(spark, data_dir("odd"), output=f"{tmp_dir}/hours.csv")
    assert {tuple(r) for r in table.selectExpr("unix_seconds(hour)", "requests", "requesters", "queries").collect()} == want
    with open(f"{tmp_dir}/hours.csv") as file:
        header, *lines = file.read().splitlines()
    text = lambda seconds: datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    assert header == "hour,requests,requesters,queries"
    assert sorted(lines) == sorted(f"{text(h)},{a},{b},{c}" for h, a, b, c in want)


def test_replay_reads_each_partition_from_its_start(spark, tmp_dir):
    since = sorted(r["timestamp"] for r in _feed("odd"))[len(_feed("odd")) // 2]
    start = {}
    for r in _feed("odd"):
        if r["timestamp"] >= since:
            start[r["partition"]] = min(r["offset"], start.get(r["partition"], r["offset"]))
    want = Counter()
    for r in _feed("odd"):
        if r["offset"] >= start.get(r["partition"], 1 << 62) and r["value"] is not None:
            fields = plain.java_split(plain.decode(r["value"]))
            if len(fields) >= 2:
                want[r["partition"], r["offset"], fields[0]] += 1
    got = enrichment.replay_topic_enrichment(spark, data_dir("odd"), since=since.isoformat(), work_dir=f"{tmp_dir}/one")
    assert Counter((r.partition, r.offset, r.name) for r in got.collect()) == want
    with open(f"{tmp_dir}/one/positions.json") as file:
        saved = {int(p): o for p, o in json.load(file).items()}
    assert enrichment.replay_topic_enrichment(spark, data_dir("odd"), start=saved, work_dir=f"{tmp_dir}/two").count() == 0
