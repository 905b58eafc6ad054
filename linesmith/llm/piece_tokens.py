"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Each distinct word of an Arrow batch is merged once, with an agenda of adjacent
symbol pairs ordered by score. The sentencepiece library encodes the same words
in one call, and any difference stops the task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, texts_of
from linesmith.llm.word_tokens import ragged, strings, token_lists

SPACE = "▁"
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the characters of ``text`` into pieces: always the best-scored adjacent pair, the leftmost of equals."""
    symbols: list[str] = list(text)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    agenda = [(-scores[pair], i, pair) for i in range(len(symbols) - 1) if (pair := symbols[i] + symbols[i + 1]) in scores]
    heapify(agenda)
    while agenda:
        _, i, pair = heappop(agenda)
        j = after[i]
        if not symbols[i] or j >= len(symbols) or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair, ""
        after[i] = after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
            if (right := pair + symbols[after[i]]) in scores:
                heappush(agenda, (-scores[right], i, right))
        if before[i] >= 0 and (left := symbols[before[i]] + pair) in scores:
            heappush(agenda, (-scores[left], before[i], left))
    return [s for s in symbols if s]


class PieceCodec:
    """Encoder and decoder for a model whose pieces hold spaces only in front.

    The model must leave the text as it is but for a space put before it, and
    fall back to bytes for unknown characters.
    """

    def __init__(self, model: bytes, checked: bool = True):
        from sentencepiece import SentencePieceProcessor

        sp = self.library = SentencePieceProcessor(model_proto=model)
        self.checked = checked
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("pieces with a space inside are not supported")
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        surface = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        surface[sp.unk_id()] = " ⁇ ".encode()
        self.led = np.array([sp.id_to_piece(i).startswith(SPACE) for i in ids])
        self.surface = pa.array([surface.get(i, b"") for i in ids], pa.binary())

    def _word(self, word: str) -> list[int]:
        out: list[int] = []
        for piece in merged(word, self.scores):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return out

    def _encode(self, distinct: pa.StringArray, first: bool) -> pa.ListArray:
        words = strings(distinct)
        ids = [self._word((SPACE + w).replace(" ", SPACE)) for w in words]
        if self.checked and ids != self.library.encode(words, num_threads=1):
            # An empty word stands for a lone space here, but for an empty text there.
            wrong = [w for w, own, other in zip(words, ids, self.library.encode(words, num_threads=1), strict=True) if w and own != other]
            if wrong:
                raise ValueError(f"encoded differently from the sentencepiece library: {wrong[:3]!r}")
        return ragged(ids)

    @staticmethod
    def _split(text: str) -> list[str]:
        return [w[1:] for w in re.findall(" *[^ ]+| +", " " + text.replace(SPACE, " "))] if text else []

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        odd = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, SPACE))
        odd = pc.or_(odd, pc.or_(pc.starts_with(texts, " "), pc.equal(texts, "")))
        return token_lists(texts, odd, self._split, self._encode)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Texts of id lists, without the space that encoding puts in front; bytes that form no character become U+FFFD."""
        flat = ids.flatten()
        parts = self.surface.take(flat)
        data, ends = parts.buffers()[2], np.asarray(pa.Array.from_buffers(pa.int32(), len(parts) + 1, [None, parts.buffers()[1]]))
        data = data.to_pybytes() if data is not None else b""
        offsets = np.asarray(ids.offsets)
        offsets = offsets - offsets[0]
        begin, end = ends[offsets[:-1]], ends[offsets[1:]]
        full = np.diff(offsets) > 0
        begin[full] += self.led[np.asarray(flat)[offsets[:-1][full]]]
        return [data[a:b].decode("utf-8", "each-byte") for a, b in zip(begin, end, strict=True)]


def with_pieces(
    docs: DataFrame, model_file: str, *, text_column: str = "text", ids_column: str = "piece_ids", decoded_column: str = "decoded", checked: bool = True
) -> DataFrame:
    """Add the piece ids of every whole text and the text that they decode to.

    No begin or end ids. A null text counts as empty and has no ids. With
    ``checked``, every distinct word of a batch is also encoded by the
    sentencepiece library and must agree. Other columns stay; those with the
    two new names are replaced. No row is shuffled.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    out = docs.drop(ids_column, decoded_column)
    schema = out.withColumns({ids_column: F.lit(None).cast("array<int>"), decoded_column: F.lit(None).cast("string")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value, checked)
        for batch in bounded_batches(batches, text_column):
            ids = codec.encode(texts_of(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(codec.decode(ids), pa.string())], schema.names)

    return out.mapInArrow(run, schema)


def document_pieces(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids and decoded text of every row of ``documents``, as counts and digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_pieces(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
