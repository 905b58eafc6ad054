import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linesmith.llm.components import connected_components
from linesmith.llm.simhash_groups import covering_masks, document_fingerprint_groups, fingerprint_groups, fingerprint_links, spanning_links


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest id reachable by links between all pairs."""
    least = {i: i for i in prints}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def near_copies(seed):
    """Made-up families of near copies, exact copies, short and empty texts."""
    rng = random.Random(seed)
    words = [f"W{i}é" for i in range(300)]
    out = ["", None, " \n", "one", "One", "one two three", "one\ttwo  three", "a\x1cb a\x85b c d e"]
    for _ in range(5):
        base = [rng.choice(words) for _ in range(rng.randrange(60, 300))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    rng.shuffle(out)
    return list(enumerate(out, 10))


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_every_pair_within_the_radius_shares_a_mask_value(radius):
    masks = covering_masks(radius)
    rng = random.Random(radius)
    apart = [sum(1 << b for b in rng.sample(range(64), radius)) for _ in range(20_000)]
    assert all(any(not m & bits for m in masks) for bits in apart)
    assert min(m.bit_count() for m in masks) >= 30


def test_spanning_links_connect_the_same_as_all_links():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 12, 300)
    links = spanning_links(values, 1)
    least = plain_components(dict(enumerate(values.tolist())), 1)
    assert len(links) == len(values) - len(set(least.values()))
    assert {b: a for a, b in links} == {i: c for i, c in least.items() if i != c}


@pytest.mark.parametrize("group_limit", [4096, 3])
def test_groups_equal_brute_force(spark, group_limit):
    docs = near_copies(4)
    got = fingerprint_groups(spark.createDataFrame(docs, "doc_id long, text string"), n_words=4, group_limit=group_limit).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t in docs}
    assert {r.id: r.fingerprint % (1 << 64) for r in got} == prints
    wanted = plain_components(prints, 4)
    assert {r.id: r.component_id for r in got} == wanted
    assert 5 < len(set(wanted.values())) < len(docs) / 2


def test_midpoints_find_links_of_random_values(spark):
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(30)})
    prints = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fingerprint long, id long")
    for limit in (1, 10, 4096):
        found = {tuple(r) for r in fingerprint_links(prints, group_limit=limit).collect()}
        least = {i: i for i in range(len(values))}
        for _ in values:
            for a, b in found:
                least[a] = least[b] = min(least[a], least[b])
        assert least == plain_components(dict(enumerate(values)), 4)


@pytest.fixture
def small_broadcasts(spark):
    """A join that broadcasts more than 32 MB fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "32m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_masked_fingerprints_are_not_broadcast(spark, tmp_dir, small_broadcasts):
    spark.range(30_000).selectExpr("xxhash64(id div 2) ^ (id % 2) AS fingerprint", "id").write.parquet(f"{tmp_dir}/prints")
    links = fingerprint_links(spark.read.parquet(f"{tmp_dir}/prints"))
    assert links.where("least(a, b) % 2 = 0 AND abs(a - b) = 1").count() == links.count() == 15_000


def test_edges_are_not_broadcast(spark, small_broadcasts):
    found = connected_components(spark.range(1_000_000).selectExpr("id AS a", "0L AS b"))
    assert found.where("component = 0").count() == found.count() == 1_000_000


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    got = fingerprint_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    blank = [(r.id, r.component_id) for r in got if r.fingerprint == 0]
    assert sorted(blank, key=str) == [(2, 2), (3, 2), (4, 2), (None, 2)]
    assert [r.component_id for r in got if r.id is None and r.fingerprint] == [None]
    assert fingerprint_groups(no_docs).count() == 0


def test_columns_of_the_documents_table(spark, tmp_dir):
    text = "A short line of words"
    spark.createDataFrame([(7, text), (5, text.upper()), (9, "")], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = sorted(tuple(r) for r in document_fingerprint_groups(spark, tmp_dir).collect())
    print_ = f"{plain_fingerprint(text, 4):016x}"
    assert rows == [(5, print_, 5), (7, print_, 5), (9, "0" * 16, 9)]
