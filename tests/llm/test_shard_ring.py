from collections import Counter

from linesmith.llm.shard_ring import sharded


def test_shards_are_even_and_slots_gapless(spark, odd_docs, no_docs):
    hot = spark.range(400).selectExpr("id as doc_id", "if(id < 150, 'the same text', concat('text ', id)) as text")
    for docs, n in ((hot, 7), (odd_docs, 3), (odd_docs, 24)):
        rows = sharded(docs, n).collect()
        assert len(rows) == docs.count()
        sizes = Counter(r.shard for r in rows)
        assert max(sizes.values()) - min(sizes[s] for s in range(n)) <= 1
        assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(n) for k in range(sizes[s])]
    assert sharded(no_docs, 5).count() == 0


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text")
    before, after = ({r.doc_id: r.shard for r in sharded(docs, n).collect()} for n in (12, 13))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)
