"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over the byte embeddings of a window, each filter keeps its strongest response
(max pooling), and a softmax over those names the language. A text's language
is the one with the highest mean probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, fold, lower_ascii_and_blank, texts_of

WINDOW = 256
WIDTHS = (2, 3, 4)
PER_WIDTH = 12
EMBEDDING = 8
UNDETERMINED = "und"
FOLD = lower_ascii_and_blank(b"")


class ByteNetwork(NamedTuple):
    languages: list[str]
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # max(WIDTHS) * EMBEDDING x number of filters; zero beyond a filter's width
    bias: np.ndarray
    weights: np.ndarray  # filters x languages
    offset: np.ndarray


def _windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows of bytes that begin at ``start``; bytes from ``end`` on are 0."""
    at = start[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0)


def _responses(net: ByteNetwork, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All filter inputs (window x position x bytes) and the filters' responses to them."""
    x = net.embedding[windows].reshape(len(windows), -1)
    x = np.lib.stride_tricks.sliding_window_view(x, max(WIDTHS) * EMBEDDING, axis=1)[:, ::EMBEDDING]
    x = np.ascontiguousarray(x)
    return x, (x.reshape(-1, x.shape[2]) @ net.filters).reshape(len(windows), WINDOW, -1)


def _softmax(pooled: np.ndarray, net: ByteNetwork) -> np.ndarray:
    z = pooled @ net.weights + net.offset
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def probabilities(net: ByteNetwork, windows: np.ndarray, batch: int = 256) -> np.ndarray:
    parts = [np.maximum(_responses(net, windows[i : i + batch])[1].max(axis=1) + net.bias, 0) for i in range(0, len(windows), batch)]
    return _softmax(np.concatenate(parts), net)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on labelled windows. The same input gives the same network."""
    rng = np.random.default_rng(seed)
    wide, n = max(WIDTHS), PER_WIDTH * len(WIDTHS)
    inside = np.repeat(np.arange(wide)[:, None] < np.repeat(WIDTHS, PER_WIDTH), EMBEDDING, axis=0)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(languages, draw(256, EMBEDDING), draw(wide * EMBEDDING, n) * inside, np.zeros(n, np.float32), draw(n, len(languages)), np.zeros(len(languages), np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net[1:]]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            x, response = _responses(net, windows[rows])
            best = response.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(response, best[:, None], axis=1)[:, 0] + net.bias, 0)
            error = _softmax(pooled, net)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            chosen = x[np.arange(len(rows))[:, None], best]  # rows x filters x bytes: only the strongest position learns
            to_filters = np.einsum("bf,bfk->kf", back, chosen) * inside
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(rows), n, wide, EMBEDDING)
            to_embedding = np.zeros_like(net.embedding)
            np.add.at(to_embedding, windows[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(wide)], to_bytes)
            step += 1
            for p, (m, v), g in zip(net[1:], moments, (to_embedding, to_filters, back.sum(0), pooled.T @ error, error.sum(0)), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, *, text_column: str = "text", label_column: str = "lang", per_language: int = 300) -> ByteNetwork | None:
    """Train on a sample of labelled rows: at most ``per_language`` texts of each label.

    From each text two windows are learned, from its start and its middle. The
    sample is fixed by a hash of the texts. Rows without a label or text are
    left out; without any labelled text there is no network (None).
    """
    text, label = F.col(text_column), F.col(label_column)
    excerpt = F.array(F.substring(text, 1, WINDOW), F.substring(text, (F.length(text) / 2).cast("int") + 1, F.lit(WINDOW)))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("drawn", "excerpts"))
    rows = (
        labelled.where(label.isNotNull() & text.rlike(r"\p{L}"))
        .select(label.alias("label"), F.xxhash64(text).alias("drawn"), excerpt.alias("excerpts"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= per_language)
        .orderBy("label", "rank")
        .collect()
    )
    if not rows:
        return None
    languages = sorted({r.label for r in rows})
    pieces = [(piece, languages.index(r.label)) for r in rows for piece in r.excerpts if piece]
    texts = fold(pa.array([p for p, _ in pieces]), FOLD)
    ends = np.asarray(texts.buffers()[1]).view(np.int32)[: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return train(_windows(data, ends[:-1], ends[1:]), np.array([k for _, k in pieces]), languages)


def predict(net: ByteNetwork, texts: pa.StringArray) -> tuple[list[str], np.ndarray]:
    """Language and score (mean probability) of each text, from all its windows."""
    folded = fold(texts, FOLD)
    named = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    ends = np.frombuffer(folded.buffers()[1], np.int32)[: len(texts) + 1].astype(np.int64)
    count = np.where(named, -(-np.diff(ends) // WINDOW), 0)
    total = np.zeros((len(texts), len(net.languages)))
    if count.sum():
        data = np.frombuffer(folded.buffers()[2], np.uint8)
        doc = np.repeat(np.arange(len(texts)), count)
        start = ends[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
        for i in range(0, len(doc), 4096):
            part = slice(i, i + 4096)
            np.add.at(total, doc[part], probabilities(net, _windows(data, start[part], ends[doc[part] + 1])))
    score = np.where(named, total.max(axis=1) / np.maximum(count, 1), 0.0).clip(0, 1)
    return [net.languages[k] if n else UNDETERMINED for k, n in zip(total.argmax(axis=1), named, strict=True)], score


def with_language(docs: DataFrame, net: ByteNetwork | None, *, text_column: str = "text", language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row; only the text is looked at.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text without a network. Other columns stay; those with the two new names
    are replaced. No row is shuffled.
    """
    ship_package(docs.sparkSession)
    out = docs.drop(language_column, score_column)
    added = out.withColumns({language_column: F.lit(UNDETERMINED), score_column: F.lit(0.0)})
    if net is None:
        return added

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, text_column):
            languages, score = predict(net, texts_of(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score)], [*batch.schema.names, language_column, score_column])

    return out.mapInArrow(run, added.schema)


def held_out(id_column: str) -> Column:
    """A fixed fifth of the rows, by their id, that no network learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id"))
    net = fit_languages(docs.where("not held_out"))
    return with_language(docs.drop("lang"), net).select("doc_id", "held_out", "lang_pred", "score")
