"""Token ids of documents in Parquet files that can be read selectively.

Rows lie in ascending id order. Ids are a list column with dictionary
encoding, the columns about them are delta-encoded, and row groups and pages
are kept small, so the page indexes lead a reader to the documents it wants
and counts can be read without any ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.config import run_dir, ship_package
from linesmith.llm.arrow_text import bounded_batches, texts_of
from linesmith.llm.word_tokens import ByteEncoder, shared_encoder

SCHEMA = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
#: Row groups of 32 MB, pages of 64 KB or 1000 rows; numbers about documents as deltas.
LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_offset": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def _encoder(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offset = shared_encoder(ByteEncoder, definition.value), 0
        shard = TaskContext.get().partitionId()
        for batch in bounded_batches(batches, "text", 4 << 20):
            ids = encode(texts_of(batch.column("text")))
            ends = np.asarray(ids.offsets).astype(np.int64)
            n = len(ids)
            values = np.insert(np.asarray(ids.values), ends[1:], end_id)
            ends = ends + np.arange(n + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(n, shard, np.int32)),
                    pa.array(offset + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32))),
                ],
                ["doc_id", "shard", "shard_offset", "n_tokens", "ids"],
            )
            offset += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text with a tokenizer definition and write the ids to ``path``.

    ``end_id`` closes each document. A null text is an empty one and has only
    that id; rows without an id come first; of equal ids each row is written.
    Other columns are not. ``shard`` numbers the ranges of ids in order,
    ``shard_offset`` counts the ids before a document in its shard.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoder(definition, end_id), SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before.

    Only the totals per shard are added up in one place. They are one row per
    task that wrote, so they are sent to all readers and no ids are shuffled.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("shard_offset")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of the whole ``documents`` table and return what they hold, with a checksum of each document's ids."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
