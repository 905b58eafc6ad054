"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both token lists cover the same bytes. Where a token of each ends at the same
byte, the text can be cut; the tokens between two cuts form a group. Cuts are
found by divide and conquer: in each interval the shared end nearest the
middle is located by bisection, and both halves are searched in turn. An
interval without a shared end is a group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, texts_of
from linesmith.llm.piece_tokens import SPACE, PieceCodec
from linesmith.llm.word_tokens import ByteEncoder, WordStore, ragged, shared_encoder, spaces_in_white_runs, strings, token_lists
from linesmith.llm.work_tables import written

#: Token pairs that are sent to the tasks at once (24 bytes each).
BLOCK_PAIRS = 2_000_000
#: Stored bytes of a ids whose links are listed at once.
PIECE_BYTES = 1 << 19
#: Words whose ids a task remembers for each tokenizer.
REMEMBERED = 100_000
ALIGNED = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
STORED = ["n_a", "a_ids", "a_ends", "n_b", "b_ids", "b_ends"]
REPORT = StructType([StructField(n, LongType()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]).add("groups_sha256", "string")


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mark the values of ``ends_a`` in the intervals ``[low, high)`` that also occur in ``ends_b``.

    Both arrays ascend. All open intervals are searched at once, each outwards
    from its middle until a shared end is found; what has been looked at
    belongs to neither half.
    """
    cut = np.zeros(len(ends_a), bool)
    while len(low := low[(some := low < high)]):
        high = high[some]
        middle = (low + high) // 2
        left, right = middle.copy(), middle.copy()  # [left, right) has no shared end
        pending, step = np.arange(len(low)), 0
        while len(pending):
            ahead = (right[pending] < high[pending]) & ((step % 2 == 0) | (left[pending] <= low[pending]))
            at = np.where(ahead, right[pending], left[pending] - 1)
            near = np.minimum(np.searchsorted(ends_b, ends_a[at]), len(ends_b) - 1)
            found = ends_b[near] == ends_a[at]
            cut[at[found]] = True
            right[pending[ahead]] += 1
            left[pending[~ahead]] -= 1
            pending = pending[~found]
            pending = pending[(left[pending] > low[pending]) | (right[pending] < high[pending])]
            step += 1
        # In ascending order, neighbouring lookups touch the same memory.
        low, high = np.stack([low, right], axis=1).ravel(), np.stack([left, high], axis=1).ravel()
    return cut


class SpacedByteEncoder(ByteEncoder):
    """Ids of a byte-level tokenizer for texts with a space put before them; special tokens' strings are plain text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        self.spaced.limit = REMEMBERED
        # Byte-level vocabularies write a byte as its own character if that is printable, else as the next free one from 256.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        tokens = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.surface = pa.array([t.encode() if t in special else bytes(byte_of[c] for c in t) for t, _ in tokens], pa.binary())

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        odd, white = spaces_in_white_runs(texts)
        for begin in ("  ", " \t"):
            odd = pc.or_(odd, pc.starts_with(white, begin))
        odd = pc.or_(odd, pc.equal(texts, " "))
        return token_lists(texts, odd, lambda text: [w[1:] for w in re.split(r"(?<=\S)(?= )", " " + text)], lambda words, _: self.spaced(words))


class LibraryPieces(PieceCodec):
    """Piece ids as the sentencepiece library finds them for each distinct word."""

    def __init__(self, model: bytes):
        super().__init__(model, checked=False)
        self.store = WordStore(self._encode_new, REMEMBERED)

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        lone_space = [self.ids[SPACE]]
        return ragged([ids or lone_space for ids in self.library.encode(strings(words), num_threads=1)])

    def _encode(self, distinct: pa.StringArray, first: bool) -> pa.ListArray:
        return self.store(distinct)


def _token_ends(ids: pa.ListArray, surface: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """The joined bytes of all tokens, and where each token ends (0 first)."""
    parts = pa.concat_arrays([surface.take(ids.values), pa.array([], pa.binary())])
    _, ends, data = parts.buffers()
    return data.to_pybytes() if data is not None else b"", np.frombuffer(ends, np.int32, len(parts) + 1).astype(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def aligned_tokens(texts: pa.StringArray, encode_a: SpacedByteEncoder, encode_b: LibraryPieces) -> list[pa.ListArray]:
    """Ids of both tokenizers, and how many tokens of each every group holds."""
    ids, data, ends, offsets = [], [], [], []
    for encode, surface in ((encode_a, encode_a.surface), (encode_b.encode, encode_b.surface)):
        found = encode(texts)
        joined, end = _token_ends(found, surface)
        ids.append(np.asarray(found.values))
        offsets.append(np.asarray(found.offsets).astype(np.int64))
        data.append(joined)
        ends.append(end)
    borders = [e[o].tolist() for e, o in zip(ends, offsets, strict=True)]
    whole = np.array(
        [
            bool(t) and data[0][a:b] == data[1][c:d] == b" " + t.encode()
            for t, a, b, c, d in zip(texts.to_pylist(), borders[0], borders[0][1:], borders[1], borders[1][1:], strict=False)
        ],
        bool,
    )
    n = [np.where(whole, np.diff(o), 0) for o in offsets]
    kept = [np.repeat(whole, np.diff(o)) for o in offsets]
    ids = [i[k] for i, k in zip(ids, kept, strict=True)]
    end_a, end_b = (np.cumsum(np.diff(e)[k]) for e, k in zip(ends, kept, strict=True))
    last = np.cumsum(n[0])
    cut = shared_cuts(end_a, end_b, last - n[0], last - 1)
    cut[last[whole] - 1] = True
    group_a = np.flatnonzero(cut)
    group_b = np.searchsorted(end_b, end_a[group_a])
    text = np.repeat(np.arange(len(texts)), n[0])[group_a]
    n_groups = np.bincount(text, minlength=len(texts))
    return [_lists(ids[0], n[0]), _lists(ids[1], n[1]), _lists(np.diff(group_a, prepend=-1), n_groups), _lists(np.diff(group_b, prepend=-1), n_groups)]


def with_aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, *, text_column: str = "text") -> DataFrame:
    """Add the tokens of a byte-level tokenizer (a) and a SentencePiece model (b), and their alignment.

    New columns: ``a_ids`` and ``b_ids``, and ``a_sizes`` and ``b_sizes`` with one
    value per group: how many of the tokens belong to it.
    Both encode the text with a space before it, without special tokens. Null
    and empty texts have no tokens, nor have texts that one of the two
    tokenizers doesn't reproduce byte for byte. All rows and other columns are
    kept, those with the new names are replaced. No row is shuffled.
    """
    out = docs.drop(*ALIGNED)
    schema = out.withColumns({n: F.lit(None).cast("array<int>") for n in ALIGNED}).schema
    return out.mapInArrow(_aligner(docs.sparkSession, tokenizer_file, model_file, text_column, lambda batch, found, _: [*batch.columns, *found], schema.names), schema)


def _aligner(spark, tokenizer_file: str, model_file: str, text_column: str, columns: Callable[[pa.RecordBatch, list[pa.ListArray], type], list[pa.Array]], names: list[str]):
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as m:
        files = spark.sparkContext.broadcast((f.read(), m.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = files.value
        encode_a, encode_b = shared_encoder(SpacedByteEncoder, definition), shared_encoder(LibraryPieces, model)
        kind = np.uint16 if max(len(encode_a.surface), len(encode_b.surface)) <= 1 << 16 else np.uint32
        for batch in bounded_batches(batches, text_column, 1 << 20):
            found = aligned_tokens(texts_of(batch.column(text_column)), encode_a, encode_b)
            yield pa.RecordBatch.from_arrays(columns(batch, found, kind), names)
        for store in (encode_a.spaced, encode_b.store):  # the steps that follow need the memory
            store.clear()
        pa.default_memory_pool().release_unused()

    return run


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Consecutive parts of ``values``, of ``sizes`` bytes each."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def _bytes(column: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]


def _bit_places(n: np.ndarray) -> np.ndarray:
    """Where the bit of each token is if every text begins with a new byte."""
    whole = 8 * -(-n // 8)
    return np.arange(n.sum()) + np.repeat(np.cumsum(whole - n) - (whole - n), n)


def packed(found: list[pa.ListArray], kind: type) -> list[pa.Array]:
    """Alignments as the columns ``STORED``: ids as numbers of one ``kind``, and a bit per token that ends a group.

    Lists of numbers would take Spark several times the memory to read.
    """
    out = []
    for ids, sizes in ((found[0], found[2]), (found[1], found[3])):
        n = np.asarray(pc.list_value_length(ids)).astype(np.int64)
        ends = np.zeros(8 * int((-(-n // 8)).sum()), np.uint8)
        ends[_bit_places(n)[np.cumsum(np.asarray(sizes.values)) - 1]] = 1
        out += [pa.array(n), _binary(np.asarray(ids.values).astype(kind), np.dtype(kind).itemsize * n), _binary(np.packbits(ends), -(-n // 8))]
    return out


def unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The lists of ids and group sizes that ``packed`` stored."""
    made = {}
    for side in "ab":
        n = np.asarray(batch.column(f"n_{side}"))
        ends = np.flatnonzero(np.unpackbits(_bytes(batch.column(f"{side}_ends")))[_bit_places(n)])
        data = _bytes(batch.column(f"{side}_ids"))
        kind = np.uint16 if len(data) == 2 * n.sum() else np.uint32
        n_groups = np.diff(np.searchsorted(ends, np.append(0, np.cumsum(n))))
        made[f"{side}_ids"] = _lists(data.view(kind).astype(np.int32), n)
        made[f"{side}_sizes"] = _lists(np.diff(ends, prepend=-1), n_groups)
    return pa.RecordBatch.from_arrays([made[c] for c in ALIGNED], ALIGNED)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Cut batches of stored alignments to a bounded size; the second of each pair has the lists unpacked."""
    for piece in bounded_batches(batches, "a_ids", PIECE_BYTES):
        yield piece, unpacked(piece)


def _distinct_in_long_groups(group: np.ndarray, ids: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens as ``(group, id, times)`` in order of groups; those of ``long`` groups with each distinct id once."""
    some = long[group]
    keys, times = np.unique(group[some] << 32 | ids[some], return_counts=True)
    group = np.concatenate([group[~some], keys >> 32])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([ids[~some], keys & 0xFFFFFFFF])[order]
    return group[order], ids, np.concatenate([np.ones(np.count_nonzero(~some), np.int64), times])[order]


def linked_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token pairs of each row that share a group: ``(row, a << 32 | b, how often)``, each row and pair once."""
    n_groups = np.asarray(pc.list_value_length(batch.column("a_sizes"))).astype(np.int64)
    row = np.repeat(np.arange(len(batch)), n_groups)
    sizes, ids = ([np.asarray(batch.column(f"{side}_{name}").flatten()).astype(np.int64) for side in "ab"] for name in ("sizes", "ids"))
    long = sizes[0] * sizes[1] > 64
    sides = [_distinct_in_long_groups(np.repeat(np.arange(len(row)), n), i, long) for n, i in zip(sizes, ids, strict=True)]
    n_a, n_b = (np.bincount(g, minlength=len(row)) for g, _, _ in sides)
    n = n_a * n_b
    group = np.repeat(np.arange(len(row)), n)
    place = np.arange(len(group)) - (np.cumsum(n) - n)[group]
    a = (np.cumsum(n_a) - n_a)[group] + place // n_b[group]
    b = (np.cumsum(n_b) - n_b)[group] + place % n_b[group]
    times = sides[0][2][a] * sides[1][2][b]
    base = int(ids[1].max(initial=0)) + 1
    per_row = (int(ids[0].max(initial=0)) + 1) * base
    keys, n = np.unique(row[group] * per_row + sides[0][1][a] * base + sides[1][1][b], return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, n, times)
    pair = keys % per_row
    return keys // per_row, (pair // base) << 32 | pair % base, total


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, lists in _pieces(batches):
        keys, n = np.unique(linked_pairs(lists)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys >> 32, pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32()), pa.array(n)], ["a_id", "b_id", "n_docs"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many rows of packed alignments link each pair of ids in at least one group: ``a_id, b_id, n_docs``.

    Pairs are counted per batch before the shuffle.
    """
    slim = aligned.select(STORED)
    return slim.mapInArrow(_pair_rows, "a_id int, b_id int, n_docs long").groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))


def _scored(block, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs, best = block.value
        for batch, lists in _pieces(batches):
            row, key, times = linked_pairs(lists)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            here = times * (keys[at] == key)
            made = dict(zip(batch.schema.names, batch.columns, strict=True))
            for name, value in (("n_best", here * best[at]), ("count_sum", here * n_docs[at])):
                total = np.asarray(made[name]).copy()
                np.add.at(total, row, value)
                made[name] = pa.array(total)
            links = np.zeros(len(batch), np.int64)
            np.add.at(links, row, times)
            made["n_links"] = pa.array(links)
            yield pa.RecordBatch.from_arrays([made[n] for n in names], names)

    return run


def with_pair_scores(aligned: DataFrame, counts: DataFrame, *, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Add the number of links of each row of packed alignments, and how well they agree with all others: ``n_links, n_best, count_sum``.

    A link is an occurrence of an a token and one of a b token in one group.
    ``count_sum`` adds up the counts of all links' pairs. ``n_best`` counts the
    links whose pair is the most frequent of its a id, ties included. The
    counts are sent to the tasks in blocks of about ``block_pairs``, with one
    pass over the rows each, so their number is not limited and no frequent
    pair is gathered in one task.
    """
    spark = aligned.sparkSession
    top = F.max("n_docs").over(Window.partitionBy("a_id"))  # at most one row per b id
    ranked = written(counts.select("a_id", "b_id", "n_docs", (F.col("n_docs") == top).alias("best")), "pair-counts")
    blocks = -(-ranked.count() // block_pairs)
    out = aligned.withColumns({n: F.lit(0).cast("long") for n in ("n_links", "n_best", "count_sum")})
    for i in range(blocks):
        part = ranked.where(F.pmod(F.xxhash64("a_id", "b_id"), F.lit(blocks)) == i).toArrow()
        a, b, n_docs, best = (c.to_numpy() for c in part.columns)
        keys = a.astype(np.int64) << 32 | b
        order = np.argsort(keys)
        block = spark.sparkContext.broadcast((keys[order], n_docs[order], best[order]))
        out = out.mapInArrow(_scored(block, out.columns), out.schema)
    return out


def group_texts(batch: pa.RecordBatch) -> pa.StringArray:
    """Groups in writing: ``a1,a2|b1;a3|b2,b3`` for the groups (a1 a2, b1) and (a3, b2 b3)."""
    ends = np.append(0, np.cumsum(np.asarray(pc.list_value_length(batch.column("a_sizes")))))
    sides = []
    for side in "ab":
        borders = np.append(0, np.cumsum(np.asarray(batch.column(f"{side}_sizes").flatten())))
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), batch.column(f"{side}_ids").flatten().cast(pa.string())), ","))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.binary_join_element_wise(*sides, "|")), ";")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, lists in _pieces(batches):
        digests = [sha256(t.encode()).hexdigest() if t else "" for t in strings(group_texts(lists))]
        made = {"n_groups": pc.list_value_length(lists.column("a_sizes")).cast(pa.int64()), "groups_sha256": pa.array(digests, pa.string())}
        made |= {n: batch.column(n) for n in REPORT.names if n not in made}
        yield pa.RecordBatch.from_arrays([made[n] for n in REPORT.names], REPORT.names)


def alignment_report(docs: DataFrame, tokenizer_file: str, model_file: str, **options) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): sizes, scores and a digest of its alignment, empty without tokens."""
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = "doc_id long, n_a long, a_ids binary, a_ends binary, n_b long, b_ids binary, b_ends binary"
    store = _aligner(docs.sparkSession, tokenizer_file, model_file, "text", lambda batch, found, kind: [batch.column("doc_id"), *packed(found, kind)], ["doc_id", *STORED])
    aligned = written(slim.mapInArrow(store, kinds), "aligned-tokens")
    return with_pair_scores(aligned, pair_counts(aligned), **options).mapInArrow(_reported, REPORT)


def document_token_alignment(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over the whole ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return alignment_report(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
