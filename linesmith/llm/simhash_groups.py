"""Near duplicates by SimHash fingerprints, found with covering locality-sensitive hashing.

Texts get a 64-bit fingerprint from the hashes of their word shingles. Two
fingerprints link if they differ in few bits. Bit masks built from a linear
code see to it that each such pair is equal under at least one mask, so no
link is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linesmith.config import ship_package
from linesmith.llm.arrow_text import SPACES, bounded_batches, fold, lower_ascii_and_blank, split_words, texts_of
from linesmith.llm.components import connected_components
from linesmith.llm.work_tables import written

FOLD = lower_ascii_and_blank(SPACES)
BITS = 64
SEED = 42
#: Shingle hashes whose bits are counted at once.
SLICE = 1 << 18
#: Fingerprints under one mask value that are compared with each other in one task.
GROUP_LIMIT = 4096


def covering_masks(radius: int) -> list[int]:
    """Masks under at least one of which any two values that differ in ``radius`` bits or fewer are equal.

    Every bit position has a nonzero vector of ``radius + 1`` bits, and every
    nonzero vector v yields the mask of the positions whose vectors have an odd
    number of bits in common with v. The vectors of ``radius`` positions don't
    span the space, so some v is orthogonal to all of them, and its mask leaves
    these positions out. Each mask holds about half of the positions.
    """
    vectors = range(1, 1 << (radius + 1))
    own = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(own) if (m & v).bit_count() % 2) for v in vectors]


def fingerprints(texts: pa.StringArray, n_words: int) -> np.ndarray:
    """A fingerprint per text: bit b is 1 if more than half of the shingles' hashes have it.

    Repeated shingles count each time. A text with fewer than ``n_words``
    words is one shingle, one without words has fingerprint 0.
    """
    words, start = split_words(fold(texts, FOLD))
    n = np.diff(start)
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().encode()
    ends = np.cumsum(np.asarray(pc.binary_length(words)).astype(np.int64) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    n_shingles = np.where(n > 0, np.maximum(n - n_words + 1, 1), 0)
    doc = np.repeat(np.arange(len(n)), n_shingles)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + start[:-1][doc]
    last = np.minimum(first + n_words, start[1:][doc]) - 1
    counts = np.zeros((len(n), BITS), np.int64)
    for i in range(0, len(doc), SLICE):
        part = slice(i, i + SLICE)
        hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in zip(begins[first[part]].tolist(), ends[last[part]].tolist(), strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at = np.flatnonzero(np.diff(doc[part], prepend=-1))
        counts[doc[part][at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > n_shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


def _fingerprinted(n_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", 8 << 20):
            found = fingerprints(texts_of(batch.column("text")), n_words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    return run


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of indexes that connect whatever is connected by links between ``values``; at most one pair per value."""
    values = values.view(np.uint64)  # of a negative number, numpy would count the bits of its absolute value
    links, rest = [], np.arange(len(values))
    while len(rest) > 1:
        root, rest, queue = int(rest[0]), rest[1:], [int(rest[0])]
        while queue and len(rest):
            near = np.bitwise_count(values[rest] ^ values[queue.pop()]) <= radius
            found = rest[near].tolist()
            rest = rest[~near]
            queue += found
            links += [(root, i) for i in found]
    return links


def _linked(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends, flat = np.asarray(members.offsets), members.values
            values, ids = (np.asarray(flat.field(i)) for i in (0, 1))
            links = [(s + i, s + j) for s, e in zip(ends.tolist(), ends[1:].tolist(), strict=False) for i, j in spanning_links(values[s:e], radius)]
            at = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])

    return run


def _midpoints(reach: int):
    """All values that differ from a fingerprint in at most ``reach`` bits."""
    flips = np.array([sum(1 << b for b in c) for k in range(reach + 1) for c in combinations(range(BITS), k)], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                values = np.asarray(part.column("fingerprint"))[:, None] ^ flips
                at = pa.array(np.repeat(np.arange(len(part)), len(flips)))
                yield pa.RecordBatch.from_arrays([pa.array(values.ravel()), *(part.column(n).take(at) for n in ("fingerprint", "id"))], ["value", "fingerprint", "id"])

    return run


def fingerprint_links(prints: DataFrame, *, radius: int = 4, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints (``fingerprint long, id long``).

    They connect exactly what is connected by pairs that differ in ``radius``
    bits or fewer, without listing every such pair; a link may stand for a
    chain of pairs. Fingerprints that are equal
    under a mask are compared within one task, up to ``group_limit`` of them.

    Those in larger groups meet at midpoints instead: each names all values
    within half the radius. Whoever is within the radius of each other shares
    one of these, and a value has no more members than a fingerprint has
    midpoints, so no group is large.
    """
    masks = F.array(*(F.lit(int(np.uint64(m).astype(np.int64))) for m in covering_masks(radius)))
    masked = prints.select("fingerprint", "id", F.posexplode(masks).alias("mask", "bits")).withColumn("value", F.col("bits").bitwiseAND(F.col("fingerprint"))).drop("bits")
    sizes = masked.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Written before it is grouped, so that a very common value can be joined by several tasks. The planner judges
    # ``masked`` by the small file below it, not by its many rows, and would broadcast it without the hint.
    sized = written(masked.hint("merge").join(sizes, ["mask", "value"]), "masked-fingerprints")
    members = F.sort_array(F.collect_list(F.struct("fingerprint", "id"))).alias("members")
    small = sized.where(F.col("n") <= group_limit).groupBy("mask", "value").agg(members)
    large = sized.where(F.col("n") > group_limit).select("fingerprint", "id").distinct()
    met = large.mapInArrow(_midpoints(-(-radius // 2)), "value long, fingerprint long, id long").groupBy("value").agg(members)
    groups = small.select("members").unionByName(met.select("members").where(F.size("members") > 1))
    return groups.mapInArrow(_linked(radius), "a long, b long").distinct()


def fingerprint_groups(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", n_words: int = 5, radius: int = 4, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Fingerprint and group of every row: ``id, fingerprint, component_id``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.
    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable by links. Null, empty and
    blank texts have fingerprint 0 and link like any other. Rows without an id
    link nothing; they get the component of rows with an equal fingerprint, or
    null. Repeated rows are returned each. Ids should be unique: fingerprints
    whose smallest id is the same count as linked. Other columns of ``docs``
    are not read.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = written(slim.mapInArrow(_fingerprinted(n_words), "id long, fingerprint long"), "fingerprints")
    prints = written(marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, radius=radius, group_limit=group_limit))
    named = prints.join(groups.hint("merge"), F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("id", "fingerprint", "component_id")


def document_fingerprint_groups(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of 4-word shingles of the whole ``documents`` table, and the groups within 4 bits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = fingerprint_groups(docs, n_words=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
