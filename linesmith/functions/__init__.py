"""Column expressions shared by batch and streaming jobs."""

from linesmith.functions.codec import (
    decode_utf8,
    is_valid_utf8,
    long_from_bytes,
    long_to_bytes,
    text_to_bytes,
)
from linesmith.functions.text import (
    clean_line,
    drop_trailing_cr,
    field,
    form_url_encode,
    reverse_text,
    split_fields,
    split_tokens,
    strip_bom,
)

__all__ = [
    "clean_line",
    "decode_utf8",
    "drop_trailing_cr",
    "field",
    "form_url_encode",
    "is_valid_utf8",
    "long_from_bytes",
    "long_to_bytes",
    "reverse_text",
    "split_fields",
    "split_tokens",
    "strip_bom",
    "text_to_bytes",
]
