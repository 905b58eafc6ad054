"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join never compares all documents of a frequent shingle with each other.
It builds a token-group matrix: similar documents are first put into groups,
each group stores the union of its members' tokens (here of the tokens that a
match must use, with the best overlap any member can still reach), and a
document is compared with the members of a foreign group only where the stored
bound says that a match is possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import (
    SPACES,
    bounded_batches,
    fold,
    lower_ascii_and_blank,
    mixed,
    split_words,
    texts_of,
    word_hashes,
)
from linesmith.llm.components import connected_components
from linesmith.llm.work_tables import written

FOLD = lower_ascii_and_blank(SPACES)
#: Counters of the shingle frequency sketch (2 ** SKETCH_BITS). They only order the shingles; any order is exact.
SKETCH_BITS = 18
#: Parts into which the members of a class are dealt when they get its id.
LOTS = 32
#: Size (as a power of two) of the bitmap that tells which sets are needed whole. It only saves work.
MARK_BITS = 22
#: Counters of a set's profile, one byte each. They only save work; see ``_possible``.
PROFILE = 256


def shingle_sets(texts: pa.StringArray, n_words: int) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its ``n_words``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle,
    one without words has none.
    """
    words, start = split_words(fold(texts, FOLD))
    h = word_hashes(words)
    count = np.diff(start)
    rolled = np.zeros(max(len(h) - n_words + 1, 0), np.uint64)
    for i in range(n_words):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for s, n in zip(start, count, strict=False):
        if n >= n_words:
            sets.append(np.unique(rolled[s : s + n - n_words + 1]))
        elif n:
            whole = np.uint64(n)
            for x in h[s : s + n]:
                whole = mixed(np.atleast_1d(whole) + x)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(tokens: np.ndarray) -> int:
    """One signed 64-bit key for a token set; equal sets, equal keys."""
    return int(mixed(np.atleast_1d(mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))))[0].astype(np.int64))


def set_profile(tokens: np.ndarray) -> bytes:
    """How many tokens of a set fall into each of ``PROFILE`` buckets, modulo 256."""
    return np.bincount((tokens % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE).astype(np.uint8).tobytes()


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


KEYED = ["id", "set_key", "n_shingles", "profile", "counts"]


def _keyed(n_words: int, id_column: str, text_column: str):
    """Per document its set key, size and profile, and per task one row with its shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in bounded_batches(batches, text_column):
            sets = shingle_sets(texts_of(batch.column(text_column)), n_words)
            counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_column).cast(pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_profile(s) if len(s) else None for s in sets], pa.binary()),
                    pa.nulls(len(sets), pa.binary()),
                ],
                KEYED,
            )
        yield _counts_row(counts)

    return run


def _counts_row(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.nulls(1, pa.binary()), pa.array([counts.astype("<i8").tobytes()])], KEYED
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for row in batch.column("counts"):
            total += np.frombuffer(row.as_buffer(), "<i8")
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])


def _sketch(task_counts: DataFrame) -> np.ndarray:
    """Sum the tasks' counters; at most 16 arrays of fixed size reach the driver."""
    parts = task_counts.repartition(16).mapInArrow(_summed, "counts binary").collect()
    return sum((np.frombuffer(r.counts, "<i8") for r in parts), np.zeros(1 << SKETCH_BITS, np.int64))


def _prefixes(n_words: int, num: int, den: int, text_column: str, frequency):
    """The tokens at which a match can first show, per distinct set of a batch.

    Tokens are ordered by (frequency, hash). Two sets that overlap enough
    share a token among the first ``size - ceil(num / den * size) + 1`` of
    each. ``rest`` counts the tokens from that one on: the most that can
    still be shared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order_by = np.minimum(frequency.value, (1 << 32) - 1).astype(np.uint64)
        for batch in bounded_batches(batches, text_column):
            tokens, keys, sizes, rests = [], [], [], []
            seen = set()
            for s in shingle_sets(texts_of(batch.column(text_column)), n_words):
                if not len(s) or (key := set_key(s)) in seen:
                    continue
                seen.add(key)
                first = len(s) - -(-num * len(s) // den) + 1
                rank = (order_by[_bucket(s)] << np.uint64(32)) | (s >> np.uint64(32))
                tokens.append(s[np.argsort(rank, kind="stable")[:first]])
                keys.append(np.full(first, key, np.int64))
                sizes.append(np.full(first, len(s), np.int64))
                rests.append(len(s) - np.arange(first, dtype=np.int64))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (keys, sizes, rests))],
                    ["token", "set_key", "size", "rest"],
                )

    return run


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(1 << MARK_BITS, bool)
    for batch in batches:
        marks[_mark(batch.column("set_key").to_numpy(zero_copy_only=False))] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks).tobytes()])], ["marks"])


def _mark(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << MARK_BITS) - 1)


def _packed_sets(n_words: int, text_column: str, marks):
    """Whole token sets of the documents whose key may be wanted, each as one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(marks.value, np.uint8))
        for batch in bounded_batches(batches, text_column):
            sets = {}
            for s in shingle_sets(texts_of(batch.column(text_column)), n_words):
                if len(s) and wanted[_mark(key := set_key(s))]:
                    sets[key] = s.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array(list(sets.values()), pa.binary())], ["set_key", "tokens"]
            )

    return run


def _possible(num: int, den: int):
    """Drop the pairs whose profiles prove them too different.

    Two counters of a bucket can't differ by more than the tokens that only
    one of the sets has there; counting modulo 256 can only lessen the
    difference. So the sum over all buckets never exceeds the number of tokens
    that the sets don't share, and no similar pair is lost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PROFILE) for c in ("profile_a", "profile_b"))
            apart = np.abs((x - y).view(np.int8).astype(np.int64)).sum(axis=1)
            sizes = batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((num + den) * (sizes - apart) >= 2 * num * sizes))

    return run


def _linked(num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("tokens_a"), batch.column("tokens_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(den * both >= num * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, n_words: int, num: int, den: int) -> DataFrame:
    """Keep the pairs ``(a, b)`` of set keys whose whole token sets are similar enough.

    Small profiles of the sets rule out most pairs. For the others, the sets
    are built from the texts again, only where a bitmap of fixed size marks
    their key as possibly wanted, so the texts themselves are never shuffled.
    """
    side_a, side_b = (profiles.toDF(c, f"n_{c}", f"profile_{c}") for c in "ab")
    compared = pairs.join(side_a, "a").join(side_b, "b").selectExpr("a", "b", "n_a + n_b AS sizes", "profile_a", "profile_b")
    pairs = written(compared.mapInArrow(_possible(num, den), "a long, b long"), "pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), "wanted")
    parts = wanted.coalesce(16).mapInArrow(_marked, "marks binary").collect()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for part in parts:
        marks |= np.frombuffer(part.marks, np.uint8)
    marks = texts.sparkSession.sparkContext.broadcast(marks.tobytes())
    sets = texts.mapInArrow(_packed_sets(n_words, "text", marks), "set_key long, tokens binary")
    sets = written(sets.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")
    return written(
        pairs.join(sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("tokens_a")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("tokens_b")), "b")
        .mapInArrow(_linked(num, den), "a long, b long"),
        "links",
    )


def similar_documents(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", n_words: int = 5, similarity: tuple[int, int] = (80, 100)
) -> DataFrame:
    """Classes of documents linked by ``den * intersection >= num * union`` of their shingle sets.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Returns
    one row per row of ``docs``: ``id, n_shingles, set_key, class_key,
    component_id``. ``component_id`` is the smallest id reachable by links;
    ``class_key`` names the same class and is also set where ids are null.
    Documents without words (null, empty or blank text) link with nothing:
    their keys are null and their own id is their component. Repeated rows
    and equal texts share a class. Other columns of ``docs`` are not read.

    Ids should be unique; set keys are 64-bit hashes, so two different sets
    among a billion share one with a probability of about 3%.
    """
    num, den = similarity
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = slim.select("text")
    scanned = written(slim.mapInArrow(_keyed(n_words, "id", "text"), "id long, set_key long, n_shingles long, profile binary, counts binary"), "set-keys")
    keys = scanned.where("counts is null").select("id", "set_key", "n_shingles")
    profiles = scanned.where("set_key is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("profile").alias("profile"))
    profiles = written(profiles, "profiles")
    frequency = spark.sparkContext.broadcast(_sketch(scanned.where("counts is not null").select("counts")))
    prefixes = written(
        texts.mapInArrow(_prefixes(n_words, num, den, "text", frequency), "token long, set_key long, size long, rest long"),
        "prefixes",
    )
    shared = prefixes.groupBy("token").agg(F.min("set_key").alias("lo"), F.max("set_key").alias("hi")).where("lo < hi").select("token")
    rows = written(prefixes.join(shared, "token").dropDuplicates(["token", "set_key"]), "shared-prefixes")

    def reachable(x: str, y: str) -> str:
        """Both can still share as many tokens as sets of their sizes must."""
        return f"least({x}.rest, {y}.rest) * {num + den} >= {num} * ({x}.size + {y}.size)"

    ordered = [F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")]

    # Groups: under each shared token, every set is compared with the one set that has the fewest rarer tokens.
    centre = rows.groupBy("token").agg(F.min(F.struct((F.col("size") - F.col("rest")).alias("rarer"), "set_key", "size", "rest")).alias("c"))
    centre = centre.select("token", "c.set_key", "c.size", "c.rest")
    stars = rows.alias("x").join(centre.alias("y"), "token").where(f"x.set_key != y.set_key and {reachable('x', 'y')}")
    links = _verified(stars.select(*ordered).distinct(), profiles, texts, n_words, num, den)
    groups = connected_components(links)

    # Matrix: per token and group, the best any member can reach. Sets open only foreign groups within that bound.
    member = written(
        rows.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("grp", F.coalesce("component", "set_key")).drop("component"),
        "members",
    )
    matrix = member.groupBy("token", "grp").agg(F.max("rest").alias("rest"), F.min("size").alias("size"))
    mixed_tokens = matrix.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    open_member, open_matrix = member.join(mixed_tokens, "token", "left_semi"), matrix.join(mixed_tokens, "token", "left_semi")
    opened = (
        open_member.alias("x")
        .join(open_matrix.alias("y"), "token")
        .where(f"x.grp < y.grp and {reachable('x', 'y')}")
        .select("token", "x.set_key", "x.size", "x.rest", F.col("y.grp").alias("grp"))
    )
    across = opened.alias("x").join(open_member.alias("y"), ["token", "grp"]).where(reachable("x", "y")).select(*ordered).distinct()
    links = links.unionByName(_verified(across, profiles, texts, n_words, num, den))

    classes = connected_components(links).withColumnRenamed("node", "set_key").withColumnRenamed("component", "class_key")
    per_set = keys.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("least_id"))
    per_set = per_set.join(classes, "set_key", "left").select(
        "set_key", "least_id", F.coalesce("class_key", "set_key").alias("class_key"), F.col("class_key").isNotNull().alias("linked"),
        F.pmod(F.xxhash64("set_key"), F.lit(LOTS)).alias("lot"),
    )
    # Every class of several sets is repeated per lot, so that one with very many members is not joined in one task.
    per_class = per_set.where("linked").groupBy("class_key").agg(F.min("least_id").alias("component_id"))
    per_class = per_class.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LOTS - 1).cast("long"))))
    named = per_set.join(per_class, ["class_key", "lot"], "left").select("set_key", "class_key", F.coalesce("component_id", "least_id").alias("component_id"))
    return keys.join(named, "set_key", "left").select(
        "id", "n_shingles", "set_key", "class_key", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_per_class(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Keep of every class of similar documents the one with the smallest id; columns stay as they are.

    Documents without words and rows without an id are all kept, but of rows
    that repeat both id and text one stays.
    """
    found = similar_documents(docs, id_column=id_column, text_column=text_column, **options)
    keep = found.where("set_key is null or id = component_id").select(F.col("id").alias("_kept_id")).distinct()
    kept = docs.join(keep, docs[id_column] == F.col("_kept_id"), "left_semi").unionByName(docs.where(docs[id_column].isNull()))
    return kept.dropDuplicates([id_column, text_column])


def document_components(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table: 4-word shingles, Jaccard similarity 0.85."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = similar_documents(docs, n_words=4, similarity=(85, 100))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
