"""Text expressions with the exact semantics of the line-oriented jobs.

Every function maps ``Column -> Column`` and stays inside the JVM, so the
expressions fuse into whole-stage code generation and run unchanged on
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate word tokens: everything but ASCII letters, digits
# and underscore (Java's non-Unicode \W).
TOKEN_DELIMITER = "[^A-Za-z0-9_]+"



def _no_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    t = _col(line)
    return F.when(t.endswith("\r"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    t = _col(line)
    return F.when(t.startswith("\ufeff"), F.substring(t, F.lit(2), F.length(t))).otherwise(t)


def clean_line(line: Column | str, line_no: Column | str | None = None) -> Column:
    """One trailing CR removed; on line 1 of a file also a leading U+FEFF."""
    text = drop_trailing_cr(line)
    if line_no is None:
        return text
    return F.when(_col(line_no) == 1, strip_bom(text)).otherwise(text)


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` like Java's ``String.split``.

    No quoting or trimming. Trailing empty fields are dropped, inner and
    leading empty fields stay, an empty text gives ``[""]`` and a text made
    only of separators gives ``[]``. Null stays null.
    """
    t = _col(text)
    rest = F.rtrim(t, F.lit(sep))
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(rest == "", _no_strings())
        .otherwise(F.split(rest, _regex_literal(sep), -1))
    )


def split_tokens(text: Column | str) -> Column:
    """Split at runs of non-word characters, dropping trailing empty tokens.

    An empty text gives one empty token, a leading delimiter a leading empty
    token, a text of only delimiters no token, and null no token.

    One regex split does the work: delimiter runs are merged, so the split
    ends in at most one empty token, or is ``["", ""]`` for a text made only
    of delimiters; both are trimmed by slicing. The split is bound once as a
    lambda variable so it is not evaluated again for each reference.
    """
    t = _col(text)

    def trim(parts: Column) -> Column:
        n = F.size(parts)
        return (
            F.when(F.element_at(parts, -1) != "", parts)
            .when((n == 2) & (F.element_at(parts, 1) == ""), _no_strings())
            .otherwise(F.slice(parts, 1, n - 1))
        )

    return (
        F.when(t.isNull(), _no_strings())
        .when(t == "", F.array(F.lit("")))
        .otherwise(F.element_at(F.transform(F.array(F.split(t, TOKEN_DELIMITER, -1)), trim), 1))
    )


def field(fields: Column | str, n: int) -> Column:
    """1-based field ``n`` of a split row, null where the row is shorter."""
    return F.get(_col(fields), n - 1)


def reverse_text(text: Column | str) -> Column:
    """Reverse a string by code points."""
    return F.reverse(_col(text))


def form_url_encode(text: Column | str) -> Column:
    """HTML form encoding of UTF-8 text: space as ``+``, ``.-*_`` and
    alphanumerics kept, every other byte as ``%XX``."""
    return F.url_encode(_col(text))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
