import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linesmith.operators import requests as req
from linesmith.plans import enrichment, requests
from tests.conftest import write_tables

T0 = datetime.datetime(2026, 11, 1, 8, 0, 0)
# Request lines made up for the test, covering the header and splitting rules.
LINES = [
    "name,query", "Ann Lee,red fox", "Ann Lee,red fox", "Ann Lee,blue", "Bo,ab,x", "Bo,ab,y", "Cy,,z", ",abc",
    '"Di,Ed",hi', "Ed,hi", "name,query", "Name,Query", "solo", "solo,", "", " sp ace , q ",
]


@pytest.fixture
def tables_dir(spark, tmp_dir):
    rows = [("landing/requests/2026-11-01/requests-1.csv", i + 1, line, T0) for i, line in enumerate(LINES)]
    rows.append(("landing/requests/2026-11-01/requests-2.csv", 1, "\ufeffname,query\r", T0))
    rows.append(("landing/requests/2026-11-01/requests-2.csv", 2, "Ann Lee,red fox\r", T0))
    lines = spark.createDataFrame(rows, "file string, line_no long, line string, landed_at timestamp")
    replies = spark.createDataFrame(
        [("blue", 404, "nope", T0, 5), ("hi", 200, "x\r\ny\n", T0, 5)],
        "query string, status int, body string, replied_at timestamp, latency_ms int",
    )
    return write_tables(spark, tmp_dir, request_lines=lines, service_replies=replies)


def test_parse_drops_headers_anywhere_and_keeps_differing_first_lines(spark, tables_dir):
    rows = requests.parse_requests(spark, tables_dir).collect()
    pairs = [(r.name, r.query) for r in rows]
    assert ("name", "query") not in pairs
    assert ("Name", "Query") in pairs
    assert ('"Di', 'Ed"') in pairs
    assert ("Cy", "") in pairs and ("", "abc") in pairs
    assert (" sp ace ", " q ") in pairs
    assert {r.extra_fields for r in rows if r.name == "Bo"} == {1}
    assert pairs.count(("Ann Lee", "red fox")) == 3


def test_fail_mode_stops_the_job(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/request_lines.parquet")
    with pytest.raises(Exception, match="malformed request line"):
        req.parse_requests(lines, "fail").collect()


def test_quarantine_reasons(spark, tables_dir):
    got = {(r.line, r.reason) for r in requests.quarantine_malformed_requests(spark, tables_dir).collect()}
    assert got == {("solo", "one_field"), ("solo,", "one_field"), ("", "empty")}
    assert len(got) == 3


def test_lines_of_commas_have_no_fields(spark):
    lines = spark.createDataFrame([("f", 2, ",,,"), ("f", 3, "solo,,"), ("f", 4, "")], "file string, line_no long, line string")
    want = {2: "no_fields", 3: "one_field", 4: "empty"}
    assert {r.line_no: r.reason for r in req.quarantine_requests(lines).collect()} == want
    assert {r.line_no: r.reason for r in req.route_requests(lines).collect()} == want


def test_quarantine_writes_both_outputs(spark, tables_dir, tmp_dir):
    requests.quarantine_malformed_requests(spark, tables_dir, output_dir=f"{tmp_dir}/routed")
    quarantined = spark.read.parquet(f"{tmp_dir}/routed/kind=quarantined")
    assert sorted((r.line, r.reason) for r in quarantined.collect()) == [("", "empty"), ("solo", "one_field"),
                                                                        ("solo,", "one_field")]
    parsed = spark.read.parquet(f"{tmp_dir}/routed/kind=parsed").select("file", "line_no", "name", "query",
                                                                         "extra_fields")
    assert sorted(parsed.collect()) == sorted(requests.parse_requests(spark, tables_dir).collect())


def test_dedup_enrich_file_rows(spark, tables_dir):
    got = sorted((r.name, r.results) for r in enrichment.dedup_enrich_file(spark, tables_dir).collect())
    assert ("Ann Lee", "xof der") in got and got.count(("Ann Lee", "xof der")) == 1
    assert ("Ann Lee", "") in got  # 404 keeps its row
    assert ("Bo", "ba") in got and got.count(("Bo", "ba")) == 1
    assert ("Cy", "") in got and ("", "cba") in got
    assert ('"Di', '"dE') in got  # quotes are ordinary characters
    assert ("Ed", "xy") in got  # body cleaned of CR and LF


def test_enrich_written_file_has_header_first(spark, tables_dir, tmp_dir):
    out = f"{tmp_dir}/results.csv"
    enrichment.dedup_enrich_file(spark, tables_dir, output=out, single_file=True)
    text = Path(out).read_text(encoding="utf-8").split("\n")
    assert text[0] == "name,results"
    assert "name,results" not in text[1:-1]
    assert sorted(text[1:-1]) == sorted(
        f"{r.name},{r.results}" for r in enrichment.dedup_enrich_file(spark, tables_dir).collect()
    )


def test_normalized_pairs_fold_case_space_and_unicode(spark, tmp_dir):
    rows = [("f", i + 1, line, T0) for i, line in enumerate(
        ["Ann,Café", "ann, café ", "ANN,  CAFÉ", "Ann,cafe"]
    )]
    d = write_tables(spark, tmp_dir, request_lines=spark.createDataFrame(
        rows, "file string, line_no long, line string, landed_at timestamp"))
    got = {(r.name, r.query): (r.lines, r.variants) for r in requests.normalized_distinct_requests(spark, d).collect()}
    assert got == {("ann", "café"): (3, 3), ("ann", "cafe"): (1, 1)}


def test_sample_is_reproducible_and_sized(spark, tables_dir):
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    a = requests.sample_requests(spark, d, 0.1, seed=7)
    b = requests.sample_requests(spark, d, 0.1, seed=7)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    n = requests.parse_requests(spark, d).count()
    sd = (n * 0.1 * 0.9) ** 0.5
    assert abs(len(rows_a) - 0.1 * n) <= 5 * sd
    assert len({(r.file, r.line_no) for r in rows_a}) == len(rows_a)


def test_incremental_new_requests_rerun_adds_nothing(spark, tables_dir, tmp_dir):
    store = f"{tmp_dir}/seen"
    first = requests.incremental_new_requests(spark, tables_dir, seen_dir=store).count()
    again = requests.incremental_new_requests(spark, tables_dir, seen_dir=store)
    assert again.count() == first
    assert again.groupBy("name", "query").count().where(F.col("count") > 1).count() == 0
