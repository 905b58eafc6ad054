"""Tokenizing and counting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import split_tokens


def token_array(text: Column | str, *, lower: bool) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return split_tokens(F.lower(t) if lower else t)


def explode_tokens(df: DataFrame, text_col: str, *, lower: bool, keep: list[str] | None = None,
                   token_col: str = "token") -> DataFrame:
    """One row per token occurrence of ``text_col``, with ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(token_array(text_col, lower=lower)).alias(token_col))
