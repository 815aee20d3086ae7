"""Reusable column expressions."""

from reelspark.functions.text import (
    ASCII_BLANKS,
    parse_finite_double,
    parse_int32,
    split_fields,
    split_tokens,
    strip_trailing,
    trim_blanks,
    words,
)

__all__ = [
    "ASCII_BLANKS",
    "parse_finite_double",
    "parse_int32",
    "split_fields",
    "split_tokens",
    "strip_trailing",
    "trim_blanks",
    "words",
]
