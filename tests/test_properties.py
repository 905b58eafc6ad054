"""Property tests: splitting and tokenizing agree with plain Python on any
text, and deduplication does not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linesmith.functions import split_fields, split_tokens
from linesmith.operators import orders as ops
from tests import plain

TEXT = st.text(alphabet=st.sampled_from(list("ab ,,!_9é\r\"'")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_split_and_tokens_agree_with_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", split_fields("t").alias("f"), split_tokens("t").alias("k")).collect()
    for r in rows:
        assert r.f == plain.java_split(r.t)
        assert r.k == plain.tokens(r.t)


ORDER = st.lists(st.sampled_from(["1", "2", "2.5", "2.50", "", "ad1", "x"]), min_size=1, max_size=8).map(",".join)


@settings(max_examples=4, deadline=None)
@given(st.lists(ORDER, max_size=30), st.lists(ORDER, min_size=1, max_size=40), st.integers(1, 7))
def test_new_orders_do_not_depend_on_partitioning(spark, base, cand, parts):
    rows = [("x.baseline.csv.gz", line) for line in base] + [("y.candidate.csv.gz", line) for line in cand]
    lines = spark.createDataFrame(rows, "file string, line string")
    keyed = ops.keyed_orders(lines, "drop")
    one = ops.new_orders(keyed.where(F.col("role") == "baseline"), keyed.where(F.col("role") == "candidate"))
    spread = keyed.repartition(parts)
    many = ops.new_orders(spread.where(F.col("role") == "baseline"), spread.where(F.col("role") == "candidate"))
    got = sorted(one.collect())
    assert got == sorted(many.collect())
    base_keys = {ops_key(line) for line in base if len(plain.java_split(line)) >= 2}
    expected = {}
    for line in cand:
        f = plain.java_split(line)
        if len(f) < 2 or ops_key(line) in base_keys:
            continue
        k = ops_key(line)
        expected[k] = min(expected.get(k, f), f)
    assert {r.order_key: r.line for r in got} == {k: ",".join(f) for k, f in expected.items()}


def ops_key(line):
    f = plain.java_split(line)
    return ",".join(f[1:-1])
