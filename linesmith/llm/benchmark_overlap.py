"""Find and remove documents that repeat passages of a benchmark, with suffix arrays.

Every shard of documents (a piece of an Arrow batch) gets a suffix array over
its words. All suffixes of the benchmark texts are looked up in it by binary
search, which yields each place where at least a window of words is repeated.
From there, a suffix array of the benchmark tells how far the longest verbatim
match goes. Which items hold a window is stored once per window, so a passage
that many documents and many items share costs their sum, not their product.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, fold, lower_ascii_and_blank, split_words, texts_of
from linesmith.llm.work_tables import written

#: Words are runs of digits, letters and non-ASCII characters.
FOLD = lower_ascii_and_blank(bytes(b for b in range(128) if not chr(b).isalnum()))
MATCHES = "array<struct<item_id:string,start:int,length:int>>"
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
#: Documents with the same matches are dealt to this many lots when they get their items.
LOTS = 32


class BenchmarkIndex(NamedTuple):
    """The suffixes of benchmark items that begin with a window of words, in order."""

    vocabulary: pa.StringArray
    codes: np.ndarray  # words of all items; a negative number ends each item
    suffixes: np.ndarray  # where in ``codes`` each suffix begins
    owners: np.ndarray  # the item of each suffix, as a place in ``item_ids``
    item_ids: pa.StringArray
    keys: np.ndarray  # distinct windows as sortable byte strings
    sizes: np.ndarray  # words per window
    begins: np.ndarray  # first suffix with each window, and the number of suffixes
    item_sets: np.ndarray  # which items hold each window, as a hash of their ids


def _suffix_keys(codes: np.ndarray, at: np.ndarray, length: np.ndarray, width: int, pad: int = 0) -> np.ndarray:
    """The words ``codes[at : at + length]`` as byte strings that sort like the word sequences."""
    columns = np.arange(width)
    inside = columns < length[:, None]
    rows = np.where(inside, codes[np.minimum(at[:, None] + columns, len(codes) - 1)] + 1, pad)
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * width}").ravel()


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``codes`` begin, in order of the suffixes; sorts by 1, 2, 4, ... numbers."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < len(codes) and rank[order[-1]] < len(codes) - 1:
        later = np.zeros(len(codes), np.int64)
        later[:-step] = rank[step:] + 1
        both = rank * (len(codes) + 1) + later
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
        step *= 2
    return order


def benchmark_index(items: list[tuple[str, str | None]], width: int) -> BenchmarkIndex:
    """Index ``(item_id, text)`` pairs. An item with fewer than ``width`` words is one window, one without words none."""
    words, start = split_words(fold(texts_of(pa.array([t for _, t in items], pa.string())), FOLD))
    coded, size = words.dictionary_encode(), np.diff(start)
    item = np.repeat(np.arange(len(items)), size)
    codes = np.empty(len(words) + len(items), np.int64)
    codes[np.arange(len(words)) + item] = np.asarray(coded.indices)
    codes[start[1:] + np.arange(len(items))] = -2 - np.arange(len(items))
    left = np.zeros(len(codes), np.int64)  # words from here to the item's end, where a window begins
    left[np.arange(len(words)) + item] = np.repeat(start[1:], size) - np.arange(len(words))
    whole = np.repeat(size, size + 1)
    suffixes = sorted_suffixes(codes)
    suffixes = suffixes[(left[suffixes] > 0) & (left[suffixes] >= np.minimum(whole[suffixes], width))]
    sizes = np.minimum(left[suffixes], width)
    keys = _suffix_keys(codes, suffixes, sizes, width)
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    begins = np.flatnonzero(new)

    ids = pa.array([i for i, _ in items], pa.string()).dictionary_encode()
    owners = np.asarray(ids.indices).astype(np.int64)[np.repeat(np.arange(len(items)), size + 1)[suffixes]]
    held = np.unique((np.cumsum(new) - 1) * len(items) + owners)  # each window with each of its items once
    digests = np.array([int.from_bytes(blake2b(i.encode(), digest_size=8).digest(), "big") for i in ids.dictionary.to_pylist()], np.uint64)
    first = np.searchsorted(held, np.arange(len(begins)) * len(items))
    item_sets = np.add.reduceat(digests[held % len(items)], first).view(np.int64) if len(begins) else np.empty(0, np.int64)
    return BenchmarkIndex(coded.dictionary, codes, suffixes, owners, ids.dictionary, keys[begins], sizes[begins], np.append(begins, len(keys)), item_sets)


def items_of_sets(index: BenchmarkIndex) -> pa.Table:
    """``item_set, item_id``: the items of each distinct set."""
    sets, window = np.unique(index.item_sets, return_index=True)
    count = index.begins[window + 1] - index.begins[window]
    suffix = np.repeat(index.begins[window] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return pa.table({"item_set": np.repeat(sets, count), "item_id": index.item_ids.take(pa.array(index.owners[suffix]))})


def shard_matches(texts: pa.StringArray, index: BenchmarkIndex, width: int) -> tuple[np.ndarray, list[list[dict]], list[list[int]]]:
    """Word count, longest verbatim matches and item sets of each text of one shard.

    Only suffixes that begin with enough words of the benchmark's vocabulary
    can match, so the suffix array leaves the others out. It is sorted by the
    first ``width`` words.
    """
    words, start = split_words(fold(texts, FOLD))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    sets: list[list[int]] = [[] for _ in range(len(texts))]
    if not len(index.keys) or not len(words):
        return np.diff(start), found, sets
    codes = np.asarray(pc.fill_null(pc.index_in(words, value_set=index.vocabulary), -1)).astype(np.int64)
    breaks = codes < 0
    breaks[start[:-1][np.diff(start) > 0]] = True
    stops = np.append(np.flatnonzero(breaks), len(codes))
    at = np.arange(len(codes))
    stop = stops[np.searchsorted(stops, at, side="right").clip(max=len(stops) - 1)]
    run = np.where(codes < 0, 0, stop - at)
    at = np.flatnonzero(run >= index.sizes.min())
    if not len(at):
        return np.diff(start), found, sets
    keys = _suffix_keys(codes, at, np.minimum(run[at], width), width)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = at[order], keys[order]
    low = np.searchsorted(keys, index.keys, side="left")
    count = np.searchsorted(keys, _last_keys(index, width), side="right") - low
    window = np.repeat(np.arange(len(count)), count)
    place = suffixes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(window))]
    doc = np.searchsorted(start, place, side="right") - 1
    for d, s in np.unique(np.column_stack([doc, index.item_sets[window]]), axis=0).tolist():
        sets[d].append(s)

    short = index.sizes[window] < width
    matches = [(p, int(index.sizes[w]), int(index.owners[index.begins[w]])) for p, w in zip(place[short].tolist(), window[short].tolist(), strict=True)]
    matches += _longest_matches(codes, stop, dict(zip(place[~short].tolist(), window[~short].tolist(), strict=True)), index, width)
    for p, n, owner in matches:
        d = int(np.searchsorted(start, p, side="right")) - 1
        found[d].append({"item_id": index.item_ids[owner].as_py(), "start": p - int(start[d]), "length": n})
    return np.diff(start), found, sets


def _longest_matches(codes: np.ndarray, stop: np.ndarray, windows: dict[int, int], index: BenchmarkIndex, width: int) -> Iterator[tuple[int, int, int]]:
    """``place, length, item`` of each match that no longer one contains, from the window that begins at each place."""

    def reach(p: int) -> tuple[int, int]:
        """Where the longest match from ``p`` ends, and a suffix of the benchmark that begins with it."""
        low, high = int(index.begins[windows[p]]), int(index.begins[windows[p] + 1])
        for end in range(p + width, int(stop[p])):
            word = lambda k, n=end - p: index.codes[index.suffixes[k] + n]
            first = bisect_left(range(high), codes[end], low, key=word)
            last = bisect_right(range(high), codes[end], first, key=word)
            if first == last:
                return end, low
            low, high = first, last
        return max(int(stop[p]), p + width), low

    places = sorted(windows)
    i = 0
    while i < len(places):
        end, suffix = reach(places[i])
        yield places[i], end - places[i], int(index.owners[suffix])
        # A later match goes beyond this one: the first that does, if the window across its end is repeated, too.
        across = bisect_left(places, end + 1 - width)
        if end + 1 - width in windows:
            i = bisect_left(range(across), True, i + 1, key=lambda k, end=end: reach(places[k])[0] > end)
        else:
            i = across


def _last_keys(index: BenchmarkIndex, width: int) -> np.ndarray:
    """For each window, the largest suffix key that begins with it."""
    raw = np.frombuffer(index.keys.tobytes(), ">u4").reshape(-1, width).copy()
    raw[np.arange(width) >= index.sizes[:, None]] = 0xFFFFFFFF
    return np.ascontiguousarray(raw).view(f"S{4 * width}").ravel()


def _matcher(index, width: int, text_column: str, made_columns: list[str], names: list[str]):
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, text_column, 8 << 20):
            n_words, *lists = shard_matches(texts_of(batch.column(text_column)), index.value, width)
            for name, new in zip(made_columns[1:], lists, strict=True):
                if name in batch.schema.names:  # from earlier parts of the benchmark
                    new[:] = [old + more for old, more in zip(batch.column(name).to_pylist(), new, strict=True)]
            made = dict(zip(made_columns, [pa.array(n_words, pa.int64()), pa.array(lists[0], kind), pa.array(lists[1], pa.list_(pa.int64()))], strict=True))
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in names], names)

    return run


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    words_column: str = "n_words",
    matches_column: str = "benchmark_matches",
    sets_column: str = "item_sets",
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Add each document's word count and its verbatim matches with the benchmark; also return the items of each set.

    A match is ``(item_id, start, length)`` in words of the document: a
    stretch that an item repeats word for word and that no longer match
    contains, at least ``width`` words, or a whole item if that is shorter.
    ``item_id`` is one item with it. All items that share a window with the
    document are those of its ``item_sets`` in the second table,
    ``item_set, item_id``; ``with_matched_items`` joins them.

    A-Z count as a-z. Null, empty and wordless texts have no words and no
    match, as have such items; an item without id has an empty one. All
    rows and columns of ``docs`` are kept; columns that bear the new names
    are replaced. No row is shuffled.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` (one
    longer item is a block of its own), with one pass over the documents each,
    so its size is not limited.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item_id"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    made = [words_column, matches_column, sets_column]
    out, sets = docs.drop(*made), spark.createDataFrame([], "item_set long, item_id string")
    types = ["long", MATCHES, "array<long>"]
    schema = out.withColumns({n: F.lit(None).cast(t) for n, t in zip(made, types, strict=True)}).schema
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        index = benchmark_index([tuple(r) for r in block.toLocalIterator()], width)
        if len(index.keys):
            sets = sets.unionByName(written(spark.createDataFrame(items_of_sets(index)), "item-sets"))
        out = out.mapInArrow(_matcher(spark.sparkContext.broadcast(index), width, text_column, made, schema.names), schema)
    return out, sets.distinct()


def with_matched_items(found: DataFrame, sets: DataFrame, made: Mapping[str, Column], *, sets_column: str = "item_sets") -> DataFrame:
    """Add columns made from ``items``, the sorted distinct ids of the items that share a window with each document.

    ``found`` and ``sets`` are the tables of ``with_benchmark_matches``. The
    columns are made once for all documents with the same sets. They are null
    for documents without a match.
    """
    matched = found.drop(*made).where(F.size(sets_column) > 0)
    groups = matched.select(F.col(sets_column).alias("_sets")).distinct()
    items = groups.select("_sets", F.explode("_sets").alias("item_set")).join(sets, "item_set")
    items = items.groupBy("_sets").agg(F.array_sort(F.collect_set("item_id")).alias("items")).select("_sets", *(c.alias(n) for n, c in made.items()))
    # Repeated per lot, so that documents with one very common passage are not joined in one task.
    items = items.withColumn("_lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LOTS - 1).cast("long"))))
    matched = matched.withColumn("_lot", F.monotonically_increasing_id() % LOTS)
    matched = matched.join(items, (F.col(sets_column) == F.col("_sets")) & (matched["_lot"] == items["_lot"])).drop("_sets", "_lot")
    return matched.unionByName(found.drop(*made).where(F.size(sets_column) == 0), allowMissingColumns=True)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark, with their columns as they are."""
    found, _ = with_benchmark_matches(docs, benchmark, words_column="_n_words", matches_column="_matches", sets_column="_sets", **options)
    return found.where(F.size("_matches") == 0).drop("_n_words", "_matches", "_sets")


def covered_words(matches: str) -> F.Column:
    """How many words of a document lie in at least one of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    step = lambda s, x: F.struct(  # the part of the span beyond what is covered
        (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["upto"]), F.lit(0))).alias("n"), F.greatest(s["upto"], x["b"]).alias("upto")
    )
    return F.aggregate(spans, zero, step, lambda s: s["n"])


def document_contamination(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of ten words of the ``benchmark`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found, sets = with_benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = written(found.select("doc_id", "n_words", covered_words("benchmark_matches").alias("n_hit"), "item_sets"), "benchmark-hits")
    items = F.col("items")
    found = with_matched_items(found, sets, {"n_items": F.size(items).cast("long"), "items_sha256": F.sha2(F.concat_ws(",", items), 256)})
    return found.select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
