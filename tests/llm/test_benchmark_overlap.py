import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linesmith.llm.benchmark_overlap import (
    benchmark_index,
    covered_words,
    document_contamination,
    shard_matches,
    with_benchmark_matches,
    with_matched_items,
    without_benchmark_passages,
)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, width):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(width, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), len(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["a", "B", "c", "ça", "d1"]) for _ in range(n))
    items = [(str(i), draw(rng.choice([0, 1, 3, 5, 7, 9]))) for i in range(12) if i != 5] + [("none", None), ("5", "a B c ça")]
    docs = [(i, draw(rng.randrange(40)) + rng.choice(["", ".", "\n"])) for i in range(120)] + [(200, None), (201, "")]
    found, sets = with_benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), width=5, block_bytes=block_bytes
    )
    found = with_matched_items(found.withColumn("n_hit", covered_words("benchmark_matches")), sets, {"all_items": F.col("items")})
    got = {r.doc_id: (r.n_words, r.n_hit, set(r.all_items or [])) for r in found.collect()}
    assert got == {i: brute_force(t, items, 5) for i, t in docs}


def test_longest_match_and_place(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero ONE, two three four five 7. five six one two three")], "doc_id long, text string")
    (row,) = with_benchmark_matches(docs, benchmark, width=3)[0].collect()
    places = defaultdict(list)
    for m in row.benchmark_matches:
        places[m.item_id].append((m.start, m.length))
    assert sorted(places["1"]) == [(1, 5), (9, 3)]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(None, "plain line of text"), (2, None)], "item_id long, text string")
    clean = without_benchmark_passages(odd_docs, benchmark, width=4)
    assert clean.columns == odd_docs.columns
    assert clean.count() == odd_docs.count() - 2
    assert without_benchmark_passages(no_docs, benchmark).count() == 0
    assert without_benchmark_passages(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    renamed = odd_docs.withColumn("n_words", F.lit("clash"))
    assert dict(with_benchmark_matches(renamed, benchmark)[0].dtypes)["n_words"] == "bigint"


def test_matches_are_the_longest_of_any_item():
    rng = random.Random(8)
    for _ in range(60):
        draw = lambda n: [rng.choice("abc") for _ in range(n)]
        items = [draw(rng.randrange(25)) for _ in range(4)]
        own, width = draw(40), 3
        inside = lambda a, b: any(own[a:b] == i[k : k + b - a] for i in items for k in range(len(i) - (b - a) + 1))
        spans = [(a, b) for a in range(40) for b in range(a + width, 41) if inside(a, b)]
        longest = {(a, b - a) for a, b in spans if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans)}
        index = benchmark_index([(str(n), " ".join(i)) for n, i in enumerate(items) if len(i) >= width], width)
        _, (found,), _ = shard_matches(pa.array([" ".join(own)]), index, width)
        assert sorted((m["start"], m["length"]) for m in found) == sorted(longest)
        for m in found:
            assert " ".join(own[m["start"] :][: m["length"]]) in " ".join(items[int(m["item_id"])])


def test_a_prompt_shared_by_all_is_matched_once_per_document():
    prompt = " ".join(f"w{i}" for i in range(30))
    index = benchmark_index([(str(i), f"{prompt} question {i}") for i in range(2000)], 10)
    _, found, sets = shard_matches(pa.array([f"see {prompt} {'x' * i}" for i in range(500)]), index, 10)
    assert {len(f) for f in found} == {len(s) for s in sets} == {1}


def test_report_of_tables_equals_brute_force(spark, tmp_dir):
    prompt = "Answer each of the questions below in one word or two please "
    items = [(f"q{i}", prompt + f"what is {i}") for i in range(12)] + [("short", "Only FOUR words here"), (None, None)]
    docs = [(1, f"Exam: {prompt} what is 3"), (2, "only four, words here"), (3, None), (4, ""), (5, "clean words"), (5, "clean words")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    expected = []
    for i, text in docs:
        n_words, n_hit, found = brute_force(text, items, 10)
        expected.append((i, n_words, n_hit, len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), n_hit > 0))
    assert sorted(map(tuple, document_contamination(spark, str(tmp_dir)).collect())) == expected
