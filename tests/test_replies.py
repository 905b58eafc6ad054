"""Jobs over the reply log and query completions, against plain Python on the odd tables and small made-up rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow.parquet as pq

from linesmith.plans import replies, requests
from tests import plain
from tests.conftest import data_dir, write_tables


def _kept(folder):
    for r in pq.read_table(f"{data_dir(folder)}/request_lines.parquet").to_pylist():
        text = plain.clean(r["line"], r["line_no"])
        fields = plain.java_split(text)
        if text != "name,query" and len(fields) >= 2:
            yield r["file"], fields[0], fields[1]


def _log(folder):
    log = defaultdict(list)
    for r in pq.read_table(f"{data_dir(folder)}/reply_log.parquet").to_pylist():
        log[r["query"]].append((r["replied_at"], r["reply_id"], r["status"], r["body"]))
    return {q: sorted(found, key=lambda r: r[:2]) for q, found in log.items()}


def _micros(time):
    return None if time is None else (time - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def test_cache_keeps_the_newest_good_answer(spark, tmp_dir):
    log, now = _log("odd"), datetime(2026, 12, 10, tzinfo=timezone.utc)
    want = set()
    for query in {q for _, _, q in _kept("odd")}:
        known = [r for r in log.get(query, []) if r[0] <= now]
        good = [i for i, r in enumerate(known) if r[2] == 200]
        answer = known[good[-1]] if good else (None, None, None, None)
        failures = len(known) - 1 - good[-1] if good else len(known)
        due = not good or now - answer[0] > timedelta(days=30)
        want.add((query, plain.results(answer[2], answer[3]), _micros(answer[0]), failures, due))
    cache = replies.refresh_lookup_cache(spark, data_dir("odd"), as_of="2026-12-10 00:00:00+00:00", output_dir=tmp_dir)
    got = cache.selectExpr("query", "results", "unix_micros(answered_at)", "failures", "due").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.query for r in spark.read.parquet(f"{tmp_dir}/due").collect()} == {w[0] for w in want if w[4]}


def test_past_results_use_the_reply_in_force(spark, tmp_dir):
    log, landed = _log("odd"), {}
    for r in pq.read_table(f"{data_dir('odd')}/request_lines.parquet").to_pylist():
        landed[r["file"]] = min(r["landed_at"], landed.get(r["file"], r["landed_at"]))
    want = set()
    for file, name, query in set(_kept("odd")):
        known = [r for r in log.get(query, []) if r[0] <= landed[file]]
        want.add((file, name, query, plain.results(*known[-1][2:]) if known else None, _micros(known[-1][0]) if known else None))
    rows = replies.rebuild_past_results(spark, data_dir("odd"), output_dir=tmp_dir)
    got = rows.selectExpr("file", "name", "query", "results", "unix_micros(replied_at)").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(w[3] for w in want) and any(w[4] is None for w in want)
    written = spark.read.option("lineSep", "\n").text(f"{tmp_dir}/files").selectExpr("file", "value", "_metadata.file_path path").collect()
    assert len({r.path for r in written}) == len(landed)
    assert Counter((r.file, r.value) for r in written) == Counter(
        [(f, "name,results") for f in landed] + [(w[0], f"{w[1]},{w[3] or ''}") for w in want]
    )
    for path in {r.path for r in written}:
        with open(unquote(urlparse(path).path), encoding="utf-8") as file:
            assert file.readline() == "name,results\n"


def test_reply_in_force_on_the_day_and_from_days_before(spark):
    moments = spark.sql("select 'q' query, timestamp '2026-01-05 12:00:00+00:00' landed_at union all "
                        "select 'q', timestamp '2026-01-09 00:00:00+00:00' union all select 'q', timestamp '2026-01-01 00:00:00+00:00'")
    log = spark.sql("select 2L reply_id, 'q' query, 200 status, 'old' body, timestamp '2026-01-03 10:00:00+00:00' replied_at union all "
                    "select 3L, 'q', 200, 'same instant', timestamp '2026-01-05 12:00:00+00:00' union all "
                    "select 4L, 'q', 200, 'later', timestamp '2026-01-05 12:00:01+00:00'")
    got = replies.replies_in_force(moments, log).selectExpr("day(landed_at)", "reply.body").collect()
    assert {tuple(r) for r in got} == {(1, None), (5, "same instant"), (9, "later")}


def _landings_and_log(spark):
    """Made-up landings (two on one day, one at midnight) and replies around them, some without a time or a query."""
    start = datetime(2026, 1, 5)
    landings = [start, start + timedelta(hours=8), start + timedelta(hours=16), start + timedelta(days=4, hours=1)]
    times = [None, None] + [start + timedelta(hours=h) for h in (-30, -1, 0, 7, 8, 8, 9, 15, 17, 18, 40, 97, 98)]
    log = [(i, "often", 200, f"body {i}", at) for i, at in enumerate(times)] + [(90, "untimed", 404, None, None), (91, None, 200, "x", start)]
    log += [(92, "late", 200, "late", start + timedelta(hours=12)), (93, "null body", 200, None, start)]
    asked = [(q, at) for q in ("often", "untimed", "late", "null body", "never") for at in landings] * 2
    return asked, log, (
        spark.createDataFrame(asked, "query string, landed_at timestamp"),
        spark.createDataFrame(log, "reply_id long, query string, status int, body string, replied_at timestamp"),
    )


def test_last_reply_before_each_landing(spark):
    asked, log, (moments, replies_log) = _landings_and_log(spark)
    want = {}
    for query, at in asked:
        known = [(t or datetime.min, i) for i, q, _, _, t in log if q == query and (t is None or t <= at)]
        want[query, at] = max(known)[1] if known else None
    for landings in (None, moments.select("landed_at")):
        got = replies.replies_in_force(moments, replies_log, landings).select("query", "landed_at", "reply.reply_id").collect()
        assert len(got) == len(want) and {(r.query, r.landed_at): r.reply_id for r in got} == want


def test_reply_lookup_shuffles_moments_twice(spark):
    _, _, (moments, log) = _landings_and_log(spark)
    plan = replies.replies_in_force(moments, log, moments)._jdf.queryExecution().executedPlan().toString()
    # Days of the landings, distinct moments, replies by landing, and both together by query.
    assert plan.count("Exchange hashpartitioning") <= 4


def test_files_without_a_landing_time_have_only_a_header(spark, tmp_dir):
    rows = [("a", 2, "n,q", None), ("b", 2, "n,q", datetime(2026, 1, 2)), ("b", 3, "n,q", None), ("b", 4, "n,other", None), (None, 2, "n,q", datetime(2026, 1, 2))]
    log = [(1, "q", 200, "first", datetime(2026, 1, 1)), (2, "q", 200, "later", datetime(2026, 1, 3))]
    write_tables(
        spark, tmp_dir, request_lines=spark.createDataFrame(rows, "file string, line_no long, line string, landed_at timestamp"),
        reply_log=spark.createDataFrame(log, "reply_id long, query string, status int, body string, replied_at timestamp"),
    )
    got = replies.rebuild_past_results(spark, tmp_dir, output_dir=f"{tmp_dir}/out").select("file", "name", "query", "results").collect()
    assert sorted(map(tuple, got), key=str) == [("b", "n", "other", None), ("b", "n", "q", "first")]
    written = spark.read.text(f"{tmp_dir}/out/files").where("file = 'a'").collect()
    assert [r.value for r in written] == ["name,results"]


def test_completions(spark, tmp_dir):
    asked = ["red", "RED car", "red car", " red  car ", "red car wash", "redcar", "blue sky", "", "red bus", "red bus "]
    rows = [("f", i + 2, f"n,{q}", datetime(2026, 1, 1)) for i, q in enumerate(asked)]
    write_tables(spark, tmp_dir, request_lines=spark.createDataFrame(rows, "file string, line_no long, line string, landed_at timestamp"))
    got = {r.query: (r.results, r.completions) for r in requests.query_completions(spark, tmp_dir, k=2).collect()}
    assert got == {
        "red": ("red bus ; red car", 4), "red car": ("red car wash", 1), "red  car": ("", 0), "red car wash": ("", 0),
        "redcar": ("", 0), "blue sky": ("", 0), "red bus": ("", 0),
    }


def test_completions_do_not_depend_on_how_queries_are_dealt_out(spark, tmp_dir):
    # Made-up queries: a tab sorts before a space, and beginnings are shared by queries of several tasks.
    asked = [f"red{c}{w}" for c in (" ", "\t", "  ", "-") for w in ("car", "car wash", "car wash now", "é", "\U0001f697 car")] * 2
    asked += ["red", "red", "red car wash now or later", "é", "é a", "\U0001f697", "\U0001f697 x", "\U0001f697 x y"]
    rows = [("f", i + 2, f"n,{q}", datetime(2026, 1, 1)) for i, q in enumerate(asked)] + [("f", 1, None, datetime(2026, 1, 1))]
    write_tables(spark, tmp_dir, request_lines=spark.createDataFrame(rows, "file string, line_no long, line string, landed_at timestamp"))
    counts, want = Counter(asked), {}
    for query in counts:
        found = sorted((-n, q) for q, n in counts.items() if q.startswith(f"{query} "))
        want[query] = (" ; ".join(q for _, q in found[:3]), len(found))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        completions = requests.query_completions(spark, tmp_dir, k=3)
        got = [(r.query, (r.results, r.completions)) for r in completions.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(want) and dict(got) == want
    assert not any("request_lines" in file for file in completions.inputFiles())  # the lines are read and counted once


def test_only_queries_are_offered_completions():
    asked = ["a b c", "a b c d", "a b x", "a c", "b", "b a", "b a c"]
    batches = [pd.DataFrame({"query": asked[:3]}), pd.DataFrame({"query": asked[3:]})]
    found = [[*starts] for batch in requests.beginnings_asked(iter(batches)) for starts in batch["starts"]]
    assert found == [[1, 3], [1, 3, 5], [1, 3], [1], [], [1], [1, 3]]
