"""Command-line entry points for the file and topic pipelines.

Run with ``spark-submit`` or ``python -m linesmith <command> ...``:

* ``generate``            - write n reproducible ``name,query`` rows
* ``dedup-enrich``        - request files -> distinct pairs -> lookup -> ``name,results``
* ``incremental-dedup``   - candidate order files minus baseline keys -> gzip CSV, with counts
* ``file-to-topic``       - distinct request lines -> topic
* ``export-topic``        - first n records of a topic -> headed file, with next offsets
* ``enrich-topic``        - stream: topic -> lookup -> topic
* ``word-count``          - stream: topic -> running word totals changelog

Topics use Kafka when ``--bootstrap`` is given, else a file-backed store at
``--topic-store``. Lookups go to ``--service-url`` (HTTP) or are answered from
recorded replies in ``--replies`` (parquet).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linesmith.operators import enrich as en
from linesmith.operators import generate as gen
from linesmith.operators import requests as req
from linesmith.plans.orders import run_incremental_dedup
from linesmith.plans.topics import export_topic, read_first
from linesmith.schemas import REQUEST_HEADER, RESULT_HEADER
from linesmith.sinks.text import write_lines
from linesmith.sinks.topics import publish
from linesmith.sources.text_files import read_numbered_lines
from linesmith.sources.topics import TopicStore
from linesmith.streaming import jobs


def _store(args) -> TopicStore:
    if getattr(args, "bootstrap", None):
        return TopicStore(format="kafka", options={"kafka.bootstrap.servers": args.bootstrap})
    return TopicStore(path=args.topic_store)


def _service(spark: SparkSession, args):
    if args.service_url:
        return en.HttpService(args.service_url, timeout=args.timeout, retries=args.retries)
    return en.RecordedService(spark.read.parquet(args.replies))


def _add_topics(p: argparse.ArgumentParser) -> None:
    p.add_argument("--bootstrap", help="Kafka bootstrap servers")
    p.add_argument("--topic-store", help="folder of a file-backed topic store")


def _add_service(p: argparse.ArgumentParser) -> None:
    p.add_argument("--service-url", help="lookup service base URL")
    p.add_argument("--replies", help="parquet of recorded replies (query, status, body)")
    p.add_argument("--timeout", type=float, default=10.0)
    p.add_argument("--retries", type=int, default=0, help="how often a transient failure is asked again")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="linesmith")
    sub = top.add_subparsers(dest="command", required=True)

    p = sub.add_parser("generate")
    p.add_argument("--names", required=True, help="parquet with pos, name")
    p.add_argument("--words", required=True, help="parquet with pos, word")
    p.add_argument("--n", type=int, default=10000)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--output", required=True)
    p.add_argument("--single-file", action="store_true")

    p = sub.add_parser("dedup-enrich")
    p.add_argument("--input", required=True, help="request file, folder or glob")
    p.add_argument("--output", required=True)
    p.add_argument("--mode", choices=req.MODES, default="fail")
    p.add_argument("--once-per", choices=("pair", "query"), default="pair")
    p.add_argument("--single-file", action="store_true")
    _add_service(p)

    p = sub.add_parser("incremental-dedup")
    p.add_argument("--baseline", required=True, help="baseline order files (glob of .csv.gz)")
    p.add_argument("--candidate", required=True, help="candidate order files (glob of .csv.gz)")
    p.add_argument("--output", required=True)
    p.add_argument("--mode", choices=req.MODES, default="fail")
    p.add_argument("--sharded", action="store_true", help="write a folder of shards instead of one file")

    p = sub.add_parser("file-to-topic")
    p.add_argument("--input", required=True)
    p.add_argument("--topic", default="request_feed")
    _add_topics(p)

    p = sub.add_parser("export-topic")
    p.add_argument("--topic", default="request_feed")
    p.add_argument("--n", type=int, default=10000)
    p.add_argument("--header", default=RESULT_HEADER)
    p.add_argument("--output", required=True)
    p.add_argument("--start", help="JSON object of partition -> starting offset")
    _add_topics(p)

    p = sub.add_parser("enrich-folder", help="follow a landing folder and append enriched lines")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true", help="enrich what is there and stop")
    p.add_argument("--mode", choices=req.MODES, default="fail")
    _add_service(p)

    for name in ("enrich-topic", "word-count"):
        p = sub.add_parser(name)
        p.add_argument("--in-topic", default="request_feed")
        p.add_argument("--out-topic", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--available-now", action="store_true", help="drain what is there and stop")
        _add_topics(p)
        if name == "enrich-topic":
            p.add_argument("--mode", choices=req.MODES, default="fail")
            p.add_argument("--quarantine", help="folder for records that cannot be parsed")
            _add_service(p)
    return top


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one command; returns what it reports (counts, positions)."""
    args = parser().parse_args(argv)
    if args.command == "generate":
        names = gen.indexed_vocabulary(spark.read.parquet(args.names), "name")
        words = gen.indexed_vocabulary(spark.read.parquet(args.words), "word")
        rows = gen.generate_requests(spark.range(0, args.n), names, words, args.seed)
        write_lines(rows.select(F.concat_ws(",", "name", "query").alias("line")), args.output, REQUEST_HEADER,
                    single_file=args.single_file)
        return {}
    if args.command == "dedup-enrich":
        pairs = req.parse_requests(read_numbered_lines(spark, args.input), args.mode).select("name", "query").distinct()
        out = en.enrich_pairs(pairs, _service(spark, args), once_per=args.once_per)
        write_lines(out.select(F.concat_ws(",", "name", "results").alias("line")), args.output, RESULT_HEADER,
                    single_file=args.single_file)
        return {}
    if args.command == "incremental-dedup":
        return run_incremental_dedup(
            spark, args.baseline, args.candidate, args.output, mode=args.mode, single_file=not args.sharded
        )
    if args.command == "file-to-topic":
        values = req.request_texts(read_numbered_lines(spark, args.input)).distinct()
        publish(values, _store(args), args.topic)
        return {}
    if args.command == "export-topic":
        start = {int(k): int(v) for k, v in json.loads(args.start).items()} if args.start else None
        _, positions = export_topic(spark, read_first(spark, _store(args), args.topic, args.n, start), args.n, args.output,
                                    header=args.header, start=start)
        return {"next_offsets": positions}
    once = args.available_now
    if args.command == "enrich-folder":
        q = jobs.enrich_file_stream(spark, args.landing, args.output, _service(spark, args), args.checkpoint, mode=args.mode, once=once)
    elif args.command == "enrich-topic":
        q = jobs.enrich_topic(spark, _store(args), _store(args), _service(spark, args), args.checkpoint,
                              in_topic=args.in_topic, out_topic=args.out_topic, mode=args.mode,
                              quarantine_dir=args.quarantine, once=once)
    else:
        q = jobs.word_count(spark, _store(args), _store(args), args.checkpoint, in_topic=args.in_topic,
                            out_topic=args.out_topic, once=once)
    if not once:
        q.awaitTermination()
    return {}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    parser().parse_args(argv)
    spark = SparkSession.builder.appName("linesmith").getOrCreate()
    report = run(spark, argv)
    if report:
        print(json.dumps(report))


__all__ = ["main", "parser", "run"]
