"""Request files: cleaning, header removal, splitting and parsing.

A request line is ``name,query`` with no quoting. Lines equal to the header
are dropped wherever they occur; a first line that differs (``Name,Query``)
is data. Lines of fewer than two fields are malformed: ``mode="fail"`` stops
the job, ``mode="drop"`` skips them (see :func:`quarantine_requests` for
keeping them aside with a reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import clean_line, field, split_fields
from linesmith.schemas import REQUEST_HEADER

MODES = ("fail", "drop")


def with_fields(lines: DataFrame, *, strip_bom: bool = True, text_col: str = "text") -> DataFrame:
    """Add the cleaned ``text``, its split ``fields`` and ``n_fields``.

    The text is the line with one trailing CR removed and, when ``strip_bom``,
    a leading U+FEFF removed from line 1 of its file.
    """
    text = clean_line("line", "line_no" if strip_bom else None)
    return (
        lines.withColumn(text_col, text)
        .withColumn("fields", split_fields(text_col))
        .withColumn("n_fields", F.size("fields"))
    )


def enforce_mode(df: DataFrame, malformed, mode: str, what: str) -> DataFrame:
    """Drop malformed rows, or make the job fail on the first one."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "drop":
        return df.where(~malformed)
    return df.where(
        F.when(malformed, F.raise_error(F.lit(f"malformed {what}: fewer than two fields"))).otherwise(F.lit(True))
    )


def parse_requests(lines: DataFrame, mode: str = "fail", *, header: str | None = REQUEST_HEADER) -> DataFrame:
    """Parse request lines into ``name``, ``query`` and ``extra_fields``.

    ``lines`` has ``file``, ``line_no`` and ``line``; other columns pass
    through. Header lines are dropped when ``header`` is given.
    """
    df = with_fields(lines)
    if header is not None:
        df = df.where(F.col("text") != header)
    df = enforce_mode(df, F.col("n_fields") < 2, mode, "request line")
    return df.withColumn("name", field("fields", 1)).withColumn("query", field("fields", 2)).withColumn(
        "extra_fields", F.greatest(F.col("n_fields") - 2, F.lit(0)).cast("int")
    ).drop("fields", "n_fields", "text")


def malformed_reason(text: str = "text", n_fields: str = "n_fields") -> Column:
    """Why a line has fewer than two fields: ``empty``, ``no_fields`` (only
    commas) or ``one_field`` (a name alone or followed only by commas)."""
    return (
        F.when(F.col(text) == "", F.lit("empty"))
        .when(F.col(n_fields) == 0, F.lit("no_fields"))
        .when(F.col(n_fields) == 1, F.lit("one_field"))
    )


def quarantine_requests(lines: DataFrame, *, header: str = REQUEST_HEADER) -> DataFrame:
    """Lines that cannot be parsed into name and query, with the reason (see
    :func:`malformed_reason`). Headers are never quarantined."""
    df = with_fields(lines)
    return df.where((F.col("text") != header) & (F.col("n_fields") < 2)).select(
        "file", "line_no", F.col("text").alias("line"), malformed_reason().alias("reason")
    )


def route_requests(lines: DataFrame, *, header: str = REQUEST_HEADER) -> DataFrame:
    """Every non-header line once, with ``kind`` ``parsed`` (name, query,
    extra_fields set) or ``quarantined`` (reason set)."""
    df = with_fields(lines).where(F.col("text") != header)
    bad = F.col("n_fields") < 2
    return df.select(
        "file",
        "line_no",
        F.col("text").alias("line"),
        F.when(~bad, field("fields", 1)).alias("name"),
        F.when(~bad, field("fields", 2)).alias("query"),
        F.when(~bad, F.greatest(F.col("n_fields") - 2, F.lit(0))).cast("int").alias("extra_fields"),
        malformed_reason().alias("reason"),
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("parsed")).alias("kind"),
    )


def request_texts(lines: DataFrame, *, header: str = REQUEST_HEADER) -> DataFrame:
    """Cleaned non-header line texts, unparsed, one row per line (``value``)."""
    text = clean_line("line", "line_no")
    return lines.select(text.alias("value")).where(F.col("value") != header)
