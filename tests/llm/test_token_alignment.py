import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linesmith.llm.token_alignment import STORED, alignment_report, document_token_alignment, packed, shared_cuts, unpacked, with_aligned_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [
    " ", "  ", "   ", "\n", " \n ", "\t", "a", "The", "harbour", "antidisestablishment", "é", "漢字", "\U0001f600", ".", "!!", "1234", "'s", "▁", "\x00",
    "\x1c", "\x85", "<s>", "<|endoftext|>", "<0x0A>", "²", "=======", "aaaaaaaaaaa",
]


def plain_alignment(text, byte_level, pieces):
    """Groups of ids between the byte offsets where tokens of both tokenizers end."""
    if not text:
        return []
    whole = " " + text
    a = byte_level.encode(whole, add_special_tokens=False).ids
    size = lambda i: len(byte_level.id_to_token(i))  # a character per byte
    b = pieces.encode(text)
    surface = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if b"".join(surface) != whole.encode():
        return []
    assert sum(map(size, a)) == len(whole.encode())
    ends_a, ends_b = np.cumsum([size(i) for i in a]).tolist(), np.cumsum([len(s) for s in surface]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def plain_report(texts):
    byte_level = Tokenizer.from_file(BYTES)
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=PIECES)
    groups = {i: plain_alignment(t, byte_level, pieces) for i, t in texts}
    links = {i: [(a, b) for x, y in g for a in x for b in y] for i, g in groups.items()}
    n_docs = Counter(p for pairs in links.values() for p in set(pairs))
    highest = defaultdict(int)
    for (a, _), n in n_docs.items():
        highest[a] = max(highest[a], n)
    out = {}
    for i, g in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        out[i] = (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[i]), sum(n_docs[p] == highest[p[0]] for p in links[i]),
            sum(n_docs[p] for p in links[i]), sha256(text.encode()).hexdigest() if g else "",
        )
    return out


@pytest.mark.parametrize("step", [2, 5, 40])
def test_cuts_are_all_shared_ends(step):
    rng = np.random.default_rng(step)
    for _ in range(200):
        a, b = (np.cumsum(rng.integers(1, step, rng.integers(1, 60))) for _ in range(2))
        low = np.sort(rng.integers(0, len(a) + 1, 3))
        wanted = np.isin(a, b) & (np.arange(len(a)) >= low[0]) & (np.arange(len(a)) < low[2])
        assert (shared_cuts(a, b, low[:2], low[1:]) == wanted).all()


@pytest.mark.parametrize("block_pairs", [2_000_000, 300])
def test_report_equals_plain_python(spark, block_pairs):
    rng = random.Random(21)
    texts = [None, "", " ", "a" * 3000, "▁", "x <|endoftext|> y"] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(1500)]
    texts = list(enumerate(texts))
    rows = alignment_report(spark.createDataFrame(texts, "doc_id long, text string"), BYTES, PIECES, block_pairs=block_pairs).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == plain_report(texts)


@pytest.mark.parametrize("kind", [np.uint16, np.uint32])
def test_stored_alignments_come_back(kind):
    rng = random.Random(3)
    sizes = [[[rng.randrange(1, 4) for _ in range(n)] for n in counts] for counts in [[0, 3, 0, 8, 1, 40, 0]] * 2]
    ids = [[[rng.randrange(60_000) for _ in range(sum(s))] for s in side] for side in sizes]
    lists = [pa.array(x, pa.list_(pa.int32())) for x in (*ids, *sizes)]
    stored = pa.RecordBatch.from_arrays(packed(lists, kind), STORED)
    for part in (slice(0, 7), slice(1, 5), slice(2, 3)):
        got = unpacked(stored.slice(part.start, part.stop - part.start))
        assert [c.to_pylist() for c in got.columns] == [x[part] for x in (*ids, *sizes)]


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    found = with_aligned_tokens(odd_docs, BYTES, PIECES)
    assert found.columns == [*odd_docs.columns, "a_ids", "b_ids", "a_sizes", "b_sizes"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert all(bool(r.a_ids) == bool(r.text) and len(r.a_sizes) == len(r.b_sizes) for r in rows)
    assert all((sum(r.a_sizes), sum(r.b_sizes)) == (len(r.a_ids), len(r.b_ids)) for r in rows if r.text)
    assert alignment_report(odd_docs, BYTES, PIECES).count() == odd_docs.count()
    assert alignment_report(no_docs, BYTES, PIECES).count() == 0


def test_columns_of_the_documents_table(spark, tmp_dir):
    texts = [(1, "Two boats left."), (2, "two boats"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = document_token_alignment(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_report(texts)
