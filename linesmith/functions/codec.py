"""Encoding and decoding of topic keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_valid_utf8(raw: Column | str) -> Column:
    """True when the bytes are non-null, well-formed UTF-8."""
    return F.coalesce(F.is_valid_utf8(_col(raw).cast("string")), F.lit(False))


def text_to_bytes(text: Column | str) -> Column:
    """Text to its UTF-8 bytes, null stays null."""
    return F.encode(_col(text), "UTF-8")


def long_to_bytes(n: Column | str) -> Column:
    """A long as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("long")), 16, "0"))


def long_from_bytes(raw: Column | str) -> Column:
    """8 big-endian bytes back to a signed long."""
    return F.conv(F.hex(_col(raw)), 16, -10).cast("long")
