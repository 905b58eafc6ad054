"""Deal rows into shards with a consistent-hash ring and bounded loads.

Each shard has many virtual nodes on a ring of hash values. A row belongs to the
next node clockwise from its key's hash. Shards take no more than their
capacity: what overflows a full one continues clockwise to the next with room.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.work_tables import written


class Ring(NamedTuple):
    positions: np.ndarray  # of the virtual nodes, ascending
    shards: np.ndarray  # that they belong to


class Placement(NamedTuple):
    """Stretches of rows in ring order: each goes whole to one shard."""

    starts: np.ndarray
    shards: np.ndarray
    slots: np.ndarray  # slot of each stretch's first row


def ring(n_shards: int, nodes: int = 64) -> Ring:
    """``nodes`` virtual nodes per shard. A shard's nodes don't depend on how many other shards there are."""
    at = [(int.from_bytes(hashlib.sha256(f"{s}/{k}".encode()).digest()[:8], "big", signed=True), s) for s in range(n_shards) for k in range(nodes)]
    positions, shards = zip(*sorted(at), strict=True)
    return Ring(np.array(positions), np.array(shards))


def placed(counts: np.ndarray, owners: np.ndarray, n_shards: int) -> Placement:
    """Deal out rows, of which ``counts[i]`` lie before node ``i`` on the ring.

    Capacities differ by one at most and add up to all rows; shards with more
    rows of their own get the larger ones. Shards first take their own rows.
    The rest of each arc goes to the next shards clockwise that have room. The
    work depends on the number of nodes alone.
    """
    total = int(counts.sum())
    own = np.bincount(owners, counts, n_shards)
    room = np.full(n_shards, total // n_shards)
    room[np.argsort(-own, kind="stable")[: total % n_shards]] += 1
    pieces: list[list[tuple[int, int]]] = []
    for n, s in zip(counts, owners, strict=True):
        taken = int(min(n, room[s]))
        room[s] -= taken
        pieces.append([(taken, int(s))])
    for i, n in enumerate(counts):
        left, k = int(n) - pieces[i][0][0], i
        while left:
            k = (k + 1) % len(owners)
            s = int(owners[k])
            if taken := int(min(left, room[s])):
                room[s] -= taken
                left -= taken
                pieces[i].append((taken, s))
    flat = [p for piece in pieces for p in piece if p[0]]
    sizes, shards = np.array([n for n, _ in flat], np.int64), np.array([s for _, s in flat], np.int64)
    slots = np.zeros(len(flat), np.int64)
    for s in range(n_shards):
        mine = shards == s
        slots[mine] = np.cumsum(sizes[mine]) - sizes[mine]
    return Placement(np.cumsum(sizes) - sizes, shards, slots)


def sharded(docs: DataFrame, n_shards: int, *, key_column: str = "text", id_column: str = "doc_id", nodes: int = 64) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless within a shard, from 0) to every row.

    Row counts of the shards differ by one at most. Rows with equal keys lie
    side by side on the ring and share a shard unless it is full. With one more
    shard, most rows stay where they are. Null keys are a key like any other,
    repeated rows are dealt out each; other columns stay, those with the two
    new names are replaced.

    The rows are sorted in ring order by ranges of (hash, id), so one key with
    very many rows spreads over many tasks, and written to the work folder.
    The driver sees one count per virtual node and per task.
    """
    ship_package(docs.sparkSession)
    circle = ring(n_shards, nodes)
    owners = np.append(circle.shards, circle.shards[0])  # rows beyond the last node belong to the first
    node_of = F.pandas_udf(lambda h: pd.Series(np.searchsorted(circle.positions, h)), "long")
    hashed = docs.drop("shard", "slot").withColumn("_hash", F.xxhash64(F.col(key_column)))
    rows = hashed.repartitionByRange("_hash", id_column).sortWithinPartitions("_hash", id_column)
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "ring-order")
    arcs = rows.select(node_of("_hash").alias("node")).groupBy("node").count().toPandas()
    counts = np.bincount(arcs["node"], arcs["count"], len(owners)).astype(np.int64)
    placement = placed(counts, owners, n_shards)
    tasks = rows.groupBy(F.shiftright("_row", 33).alias("task")).count().toPandas().sort_values("task")
    before = pd.Series((tasks["count"].cumsum() - tasks["count"]).to_numpy(), tasks["task"].to_numpy())

    def place(row: pd.Series) -> pd.DataFrame:
        rank = before.reindex(row.to_numpy() >> 33).to_numpy() + (row.to_numpy() & ((1 << 33) - 1))
        i = np.searchsorted(placement.starts, rank, side="right") - 1
        return pd.DataFrame({"shard": placement.shards[i], "slot": placement.slots[i] + rank - placement.starts[i]})

    at = F.pandas_udf(place, "shard int, slot long")
    return rows.withColumn("_at", at("_row")).select(*(F.col(c) for c in hashed.columns if c != "_hash"), "_at.shard", "_at.slot")


def document_shards(spark, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """All ``documents`` dealt into shards of equal row counts, equal texts together where they fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharded(docs, n_shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
