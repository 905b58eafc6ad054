import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linesmith.llm.components import connected_components
from linesmith.llm.similar_documents import _possible, one_per_class, set_profile, similar_documents


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def brute_force(docs, n, num, den):
    sets = {i: shingles(t, n) for i, t in docs}
    least = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sets, 2) if (x := len(sets[a] & sets[b])) and den * x >= num * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def texts(seed):
    """Families of near copies around the threshold, exact copies, passages shared by unlike texts, and short texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    common = [rng.choice(words) for _ in range(25)]
    out = ["", "W1", "w1", "w1 w2", "w1 w2 w3 w4", "w1  w2\nw3 w4"]
    for _ in range(4):
        base = [rng.choice(words) for _ in range(rng.randrange(20, 90))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
    out += [" ".join(common + [rng.choice(words) for _ in range(rng.randrange(12))]) for _ in range(25)]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize(("seed", "n", "similarity"), [(1, 4, (85, 100)), (2, 5, (80, 100))])
def test_components_equal_brute_force(spark, seed, n, similarity):
    docs = texts(seed)
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), n_words=n, similarity=similarity).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, n, *similarity)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    got = similar_documents(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {(r.id, r.component_id) for r in got if r.n_shingles == 0} == {(2, 2), (3, 3), (4, 4), (None, None)}
    kept = one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 1  # the repeated row
    assert similar_documents(no_docs).count() == one_per_class(no_docs).count() == 0


def test_one_of_each_class_stays(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(9, base), (3, base), (5, base + " end"), (4, "quite another text"), (None, "a text without id")]
    kept = one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept} == {3, 4, None}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (50, 40), (40, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), 40: 40, 50: 40}


def test_profiles_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000, 200_000):
        pool = np.unique(rng.integers(0, 1 << 63, size + size // 5 + 1).astype(np.uint64))
        for apart in {0, size // 20, size // 11, size // 10, size // 9, size // 5}:
            a, b = pool[: len(pool) - apart], pool[apart:]
            both, union = len(pool) - 2 * apart, len(pool)
            columns = [[1], [2], [len(a) + len(b)], [set_profile(a)], [set_profile(b)]]
            batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "sizes", "profile_a", "profile_b"])
            (kept,) = _possible(80, 100)([batch])
            assert kept.num_rows or 100 * both < 80 * union
