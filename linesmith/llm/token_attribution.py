"""Token counts per section of a document.

A document is encoded once, as a whole, because tokens at a section's border
depend on both sides. The tokens' character spans are then joined to the
sections' spans.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, texts_of
from linesmith.llm.word_tokens import ByteEncoder


def line_sections(text: str) -> list[int]:
    """Where sections begin if each line with its line break is one."""
    return [0, *(m.end() for m in re.finditer("\n", text) if m.end() < len(text))]


def attribute(span_start: np.ndarray, span_end: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The section of each token, from character spans ``[start, end)`` in text order.

    A token that crosses a border goes to the section that holds most of its
    characters, the earliest of equals.
    """
    section = np.searchsorted(begins, span_start, side="right") - 1
    last = np.searchsorted(begins, span_end - 1, side="right") - 1
    for t in np.flatnonzero(last > section):
        borders = np.clip(np.append(begins[section[t] : last[t] + 1], span_end[t]), span_start[t], span_end[t])
        section[t] += int(np.argmax(np.diff(borders)))
    return section


def _character_spans(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of consecutive tokens of ``sizes`` bytes; a token with part of a character spans it whole."""
    ends = np.cumsum(sizes)
    if text.isascii():
        return ends - sizes, ends
    begun = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # characters begun up to each byte
    return begun[ends - sizes] - 1, begun[ends - 1]


def section_tokens(
    docs: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text", sections: Callable[[str], list[int]] = line_sections
) -> DataFrame:
    """Count the tokens of every section: ``id, section, start, n_chars, n_tokens``, one row per section.

    ``sections`` returns the ascending characters at which sections begin, 0
    first; they cover the text, so a document's counts add up to all its
    tokens. A null or empty text is one section without characters or tokens.
    Repeated rows are counted each. Other columns are not returned.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(definition.value)
        size_of = encode.token_bytes()
        for batch in bounded_batches(batches, "text"):
            texts = texts_of(batch.column("text"))
            ids = encode(texts)
            sizes, ends = size_of[np.asarray(ids.values)], np.asarray(ids.offsets)
            begins, counts = [], []
            for text, a, b in zip(texts.to_pylist(), ends, ends[1:], strict=False):
                at = np.array([*sections(text), len(text)], np.int64)
                begins.append(at)
                counts.append(np.bincount(attribute(*_character_spans(text, sizes[a:b]), at[:-1]), minlength=len(at) - 1) if b > a else np.zeros(len(at) - 1, np.int64))
            n = np.array([len(c) for c in counts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(len(n)), n))),
                    pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in n])),
                    pa.array(np.concatenate([at[:-1] for at in begins])),
                    pa.array(np.concatenate([np.diff(at) for at in begins])),
                    pa.array(np.concatenate(counts).astype(np.int64)),
                ],
                ["id", "section", "start", "n_chars", "n_tokens"],
            )

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return slim.mapInArrow(run, "id long, section int, start long, n_chars long, n_tokens long")


def document_section_tokens(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per line of every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return section_tokens(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")
