"""Column expressions for parsing delimited text and splitting words.

Every helper returns a Spark ``Column`` built from built-in functions, so the
parsers stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 (control characters and the space) that the
# loaders trim from both ends of a text field.
ASCII_BLANKS = "".join(chr(code) for code in range(0x21))

# Any character that the loaders don't trim.
VISIBLE_TEXT = r"[^\x00-\x20]"

# An optional sign followed by ASCII digits and nothing else (no white space).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# An optional sign, digits with an optional fraction, and an optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def trim_blanks(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; tabs and carriage returns included."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(ASCII_BLANKS))


def strip_trailing(col: Column | str, delimiter: str) -> Column:
    """Remove every trailing copy of a one-character delimiter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith(delimiter), F.rtrim(c, F.lit(delimiter))).otherwise(c)


def split_fields(col: Column | str, delimiter: str) -> Column:
    """Split on a literal one-character delimiter, keeping empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _regex_escape(delimiter), -1)


def parse_int32(text: Column) -> Column:
    """Parse untrimmed signed ASCII digits into INT; null when invalid or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_finite_double(text: Column) -> Column:
    """Parse a trimmed decimal number; null for other text, such as NaN, and for overflow."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def words(col: Column | str) -> Column:
    """Lower-cased words of a text as an array; an empty array for null text.

    Letters map one to one. ``lower`` alone would split the dotted capital I in
    two and write a final sigma in its own form.
    """
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract_all(F.lower(F.translate(c, "İΣ", "iσ")), F.lit(WORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def split_tokens(col: Column | str, delimiter: str = "|") -> Column:
    """Split a multi-value field, trim each token and drop empty ones."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), _regex_escape(delimiter), -1)
    return F.filter(F.transform(parts, trim_blanks), lambda t: t != F.lit(""))


def _regex_escape(ch: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}-" else c for c in ch)
