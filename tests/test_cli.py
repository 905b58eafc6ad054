"""The command-line pipelines over real files."""

import gzip
import os
from pathlib import Path

from linesmith import cli
from linesmith.schemas import ORDER_HEADER


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_incremental_dedup_over_gzip_files(spark, tmp_dir):
    # Order files made up for the test; the baseline is split over two files.
    _write_gz(f"{tmp_dir}/in/a.baseline.csv.gz", [ORDER_HEADER, "b1,1,100,2.50,2.50,ad1,t1"])
    _write_gz(f"{tmp_dir}/in/b.baseline.csv.gz", ["b2,9,900,1.00,9.00,ad9,t1"])
    _write_gz(f"{tmp_dir}/in/c.candidate.csv.gz", [
        ORDER_HEADER, "c1,1,100,2.50,2.50,ad1,t2", "c3,2,200,3.00,6.00,ad2,t3", "c2,2,200,3.00,6.00,ad2,t2",
        "c4,1,100,2.5,2.50,ad1,t2", "c5,1,100,2.50,2.50,ad1,",
    ])
    out = f"{tmp_dir}/new.csv.gz"
    counts = cli.run(spark, ["incremental-dedup", "--baseline", f"{tmp_dir}/in/*.baseline.csv.gz",
                             "--candidate", f"{tmp_dir}/in/*.candidate.csv.gz", "--output", out])
    assert counts == {"candidate_rows": 5, "output_rows": 3}
    with gzip.open(out, "rt", encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert lines[0] == ORDER_HEADER
    assert sorted(lines[1:-1]) == ["c2,2,200,3.00,6.00,ad2,t2", "c4,1,100,2.5,2.50,ad1,t2", "c5,1,100,2.50,2.50,ad1"]


def test_dedup_enrich_over_text_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/req")
    # Request files made up for the test: CRLF endings, a byte-order mark, a repeated header.
    with open(f"{tmp_dir}/req/r1.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffname,query\r\nAnn Lee,red fox\r\nAnn Lee,red fox\r\nname,query\r\nBo,ab,x\r\n")
    with open(f"{tmp_dir}/req/r2.csv", "w", encoding="utf-8", newline="") as f:
        f.write("Bo,ab,y\nCy,,z\n")
    spark.createDataFrame([("ab", 500, "")], "query string, status int, body string").write.parquet(
        f"{tmp_dir}/replies")
    out = f"{tmp_dir}/out.csv"
    cli.run(spark, ["dedup-enrich", "--input", f"{tmp_dir}/req", "--output", out, "--replies", f"{tmp_dir}/replies",
                    "--single-file"])
    lines = Path(out).read_text(encoding="utf-8").split("\n")
    assert lines[0] == "name,results"
    assert sorted(lines[1:-1]) == ["Ann Lee,xof der", "Bo,", "Cy,"]


def test_topic_round_trip(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/req")
    with open(f"{tmp_dir}/req/r1.csv", "w", encoding="utf-8") as f:
        f.write("name,query\nAnn,fox\nAnn,fox\nBo,cab\n")
    store = ["--topic-store", f"{tmp_dir}/topics"]
    cli.run(spark, ["file-to-topic", "--input", f"{tmp_dir}/req", "--topic", "demo", *store])
    cli.run(spark, ["enrich-topic", "--in-topic", "demo", "--out-topic", "demo_enriched", "--checkpoint",
                    f"{tmp_dir}/ck", "--available-now", "--replies", _empty_replies(spark, tmp_dir), *store])
    report = cli.run(spark, ["export-topic", "--topic", "demo_enriched", "--output", f"{tmp_dir}/x.csv", *store])
    lines = Path(f"{tmp_dir}/x.csv").read_text(encoding="utf-8").split("\n")
    assert lines[0] == "name,results" and sorted(lines[1:-1]) == ["Ann,xof", "Bo,bac"]
    assert report["next_offsets"]


def _empty_replies(spark, tmp_dir):
    path = f"{tmp_dir}/no-replies"
    spark.createDataFrame([], "query string, status int, body string").write.parquet(path)
    return path


def test_follow_a_landing_folder(spark, tmp_dir):
    folder = ["--landing", f"{tmp_dir}/in", "--output", f"{tmp_dir}/out", "--checkpoint", f"{tmp_dir}/ck", "--available-now"]
    service = ["--replies", _empty_replies(spark, tmp_dir)]
    os.makedirs(f"{tmp_dir}/in")
    for name, text in (("a", "Ann,fox\n"), ("b", "Bo,cab\nAnn,fox\n")):
        Path(f"{tmp_dir}/in/{name}.csv").write_text(text, encoding="utf-8")
        cli.run(spark, ["enrich-folder", *folder, *service])
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/out").collect()) == ["Ann,xof", "Ann,xof", "Bo,bac"]
