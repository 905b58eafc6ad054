"""Periodic runs of words: stretches in which the same few words repeat over and over.

A word that equals the one ``period`` words earlier lies on the diagonal of
that lag. Going through a text, each word extends the diagonal of an earlier
occurrence; a diagonal that ends after enough matches is a run.

Counting every earlier occurrence would take the square of a frequent word's
count. Only the latest one in the same context can have the smallest period of
a run, if the context is at least as long as the period. So contexts of 1, 2,
4, 8, ... words each extend a single diagonal per word, and a context length k
is responsible for periods above k / 2. Contexts that occur once are left out
of the longer ones, which leaves little of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import SPACES, bounded_batches, fold, split_words, texts_of

FOLD = bytes(32 if b in SPACES else b for b in range(256))
RUNS = "array<struct<start:long,length:long,period:long>>"


def _ended_diagonals(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and lag of each stretch of neighbouring words on one diagonal."""
    if not len(at):
        return at, at, lag
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
    return at[first], at[last], lag[first]


def word_runs(codes: np.ndarray, start: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """Runs as rows ``(first word, length, period)``, ordered by the first two keys ``first word, period``.

    ``codes`` numbers the words of several texts; text i has the words
    ``start[i]`` up to ``start[i + 1]``. A run has at least ``least_length``
    words and ``least_periods`` times its smallest period, which must be 3 or
    more, and can't be extended on either side.
    """
    if least_periods < 3:
        raise ValueError("runs must hold their period at least three times")
    n = np.diff(start)
    text = np.repeat(np.arange(len(n)), n)
    at, name, k, found = np.arange(len(codes)), text * (codes.max(initial=0) + 1) + codes, 1, []
    while len(at):
        order = np.argsort(name, kind="stable")
        again = np.flatnonzero(np.diff(name[order]) == 0)  # places in the order whose successor has the same context
        lag = np.zeros(len(at), np.int64)
        lag[order[again + 1]] = at[order[again + 1]] - at[order[again]]
        own = (2 * lag > k) & (lag <= k)
        first, last, period = _ended_diagonals(at[own], lag[own])
        begin = first - k + 1 - period
        length = last + 1 - begin
        enough = length >= np.maximum(least_length, least_periods * period)
        found.append(np.stack([begin, length, period], axis=1)[enough])

        repeated = np.zeros(len(at), bool)
        repeated[order[again]] = repeated[order[again + 1]] = True
        repeated &= n[text[at]] >= least_periods * (k + 1)  # shorter texts hold no run of a longer period
        at, name = at[repeated], np.unique(name[repeated], return_inverse=True)[1]
        if len(at):
            before = np.minimum(np.searchsorted(at, at - k), len(at) - 1)
            whole = (at[before] == at - k) & (text[at[before]] == text[at])
            at, name = at[whole], (name[before] * (name.max() + 1) + name)[whole]
        k *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_word_runs(
    docs: DataFrame,
    *,
    text_column: str = "text",
    runs_column: str = "word_runs",
    collapsed_column: str = "collapsed",
    least_length: int = 6,
    least_periods: int = 4,
) -> DataFrame:
    """Add each text's periodic runs and the text without their repetitions.

    Words are runs of anything but ASCII white space and are compared as they
    are. A run is ``(start, length, period)`` in words from 0, in order of
    start and period. The collapsed text joins by single spaces all words but
    those that some run holds after its first period. Null, empty and blank
    texts have no run and an empty collapsed text. All rows and columns are
    kept; columns that bear the two new names are replaced. No row is
    shuffled.
    """
    ship_package(docs.sparkSession)
    out = docs.drop(runs_column, collapsed_column)
    schema = out.withColumns({runs_column: F.lit(None).cast(RUNS), collapsed_column: F.lit(None).cast("string")}).schema
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, text_column, 8 << 20):
            words, start = split_words(fold(texts_of(batch.column(text_column)), FOLD))
            runs = word_runs(np.asarray(words.dictionary_encode().indices).astype(np.int64), start, least_length, least_periods)
            begin, length, period = runs.T
            text = np.searchsorted(start, begin, side="right") - 1
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, begin + period, 1)
            np.add.at(inside, begin + length, -1)
            kept = np.cumsum(inside)[:-1] == 0
            ends = np.append(0, np.cumsum(kept))[start]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")
            columns = [pa.array(c) for c in (begin - start[text], length, period)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(start))), pa.int32()), pa.StructArray.from_arrays(columns, names))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, collapsed], schema.names)

    return out.mapInArrow(run, schema)


def run_report(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one that repeats most, and digests of the runs and the collapsed text.

    The run with the greatest ``length / period`` is reported, of equals the
    one with the smallest start, then period; without runs its columns are null.
    """
    slim = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = with_word_runs(slim).drop("text")
    ranked = F.transform("word_runs", lambda r: F.struct(-(r["length"] / r["period"]), r["start"], r["period"], r["length"]))
    found = found.withColumn("best", F.array_min(ranked))
    lines = F.transform("word_runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("word_runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
