"""Reproducible synthetic requests drawn from name and word vocabularies.

A draw for row ``id``, column ``c`` and position ``p`` takes the first eight
hex digits of ``md5("seed:id:c:p")`` as an unsigned number, modulo the
vocabulary length, as a 0-based index into the vocabulary in list order. It
depends only on its inputs, never on partitioning or the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw_index(seed: int, column: str, position: int, length: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(column), F.lit(str(position)))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, length)


def indexed_vocabulary(vocab: DataFrame, value_col: str) -> DataFrame:
    """``idx, value``: 0-based position in list order (ordered by ``pos``).

    Vocabularies are fixed-size lists, so ranking them in one window is cheap.
    """
    return vocab.select(
        (F.row_number().over(Window.orderBy("pos")) - 1).alias("idx"), F.col(value_col).alias("value")
    )


def generate_requests(ids: DataFrame, names: DataFrame, words: DataFrame, seed: int = 42) -> DataFrame:
    """``id, name, query``: two drawn names and six drawn words per id.

    Draws are resolved with equi-joins against the indexed vocabularies, which
    are small and fixed-size, so each join is a broadcast hash join.
    """
    n_names = names.agg(F.count("*")).scalar()
    n_words = words.agg(F.count("*")).scalar()
    draws = [("name", p, n_names, names) for p in range(2)] + [("query", p, n_words, words) for p in range(6)]
    df = ids.select("id")
    picked = []
    for column, p, length, vocab in draws:
        alias = f"{column}_{p}"
        df = df.withColumn(f"_i_{alias}", draw_index(seed, column, p, length))
        v = F.broadcast(vocab.select(F.col("idx").alias(f"_i_{alias}"), F.col("value").alias(alias)))
        df = df.join(v, f"_i_{alias}", "left")
        picked.append(alias)
    return df.select(
        "id",
        F.concat_ws(" ", "name_0", "name_1").alias("name"),
        F.concat_ws(" ", *[f"query_{p}" for p in range(6)]).alias("query"),
    )
