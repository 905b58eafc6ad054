import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linesmith.llm.piece_tokens import PieceCodec, with_pieces
from linesmith.llm.token_attribution import attribute, section_tokens
from linesmith.llm.token_files import read_token_files, write_token_files
from linesmith.llm.word_tokens import ByteEncoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "    ", "\n", "\t", "a", "The", "é", "漢", ".", "!!", "12", "'s", "▁", "\x00", "\x0b", "\x1c", "\x85", "<s>", "<|endoftext|>", "<0x0A>", "²"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) for _ in range(8000)]


def test_byte_encoder_equals_library(texts):
    with open(BYTES, encoding="utf-8") as f:
        encode = ByteEncoder(f.read())
    wanted = [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert encode(pa.array(texts)).to_pylist() == wanted
    size = encode.token_bytes()
    assert [int(size[ids].sum()) for ids in wanted] == [len(t.encode()) for t in texts]


def test_piece_codec_equals_library(texts):
    with open(PIECES, "rb") as f:
        codec = PieceCodec(f.read())
    library = SentencePieceProcessor(model_file=PIECES)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids) == [library.decode(i) for i in ids.to_pylist()]
    rng = random.Random(2)
    free = [[rng.choice([rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(6)] for _ in range(3000)]
    assert codec.decode(pa.array(free, pa.list_(pa.int32()))) == [library.decode(i) for i in free]


def test_pieces_of_odd_rows(odd_docs, no_docs):
    rows = with_pieces(odd_docs, PIECES).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.decoded == (r.text or "") and bool(r.piece_ids) == bool(r.text) for r in rows)
    assert with_pieces(no_docs, PIECES).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_dir):
    write_token_files(odd_docs, f"{tmp_dir}/tokens", BYTES, end_id=0)
    rows = sorted(read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(BYTES)
    wanted = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in rows) == wanted
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) for r in rows])[:-1]]
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    write_token_files(no_docs, f"{tmp_dir}/none", BYTES)
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_token_files_allow_selective_reads(spark, tmp_dir):
    import glob

    import pyarrow.parquet as pq

    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text number ', id) as text")
    write_token_files(docs, f"{tmp_dir}/tokens", BYTES)
    for file in glob.glob(f"{tmp_dir}/tokens/part-*"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert columns["ids.list.element"].has_dictionary_page


def test_attribution_rule():
    starts, ends = np.array([0, 3, 6, 9]), np.array([3, 6, 9, 12])
    assert list(attribute(starts, ends, np.array([0, 5, 7, 8]))) == [0, 0, 1, 3]  # 2:1 goes left, 1:1:1 to the earliest


def test_section_counts_add_up(odd_docs, no_docs):
    library = Tokenizer.from_file(BYTES)
    rows = section_tokens(odd_docs, BYTES).collect()
    wanted = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect())
    assert sum(r.n_tokens for r in rows) == wanted
    assert [(r.section, r.start, r.n_chars, r.n_tokens) for r in rows if r.id == 3] == [(0, 0, 0, 0)]
    assert [(r.section, r.start, r.n_chars) for r in sorted(rows, key=lambda r: r.section) if r.id == 6] == [(0, 0, 19), (1, 19, 10)]
    assert section_tokens(no_docs, BYTES).count() == 0


def test_checksums_are_of_little_endian_ids(spark, tmp_dir):
    from linesmith.llm.token_files import document_token_files

    spark.createDataFrame([(1, "two words")], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    (row,) = document_token_files(spark, tmp_dir).collect()
    ids = Tokenizer.from_file(BYTES).encode("two words", add_special_tokens=False).ids + [0]
    assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
