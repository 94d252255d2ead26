"""Text column expressions: stripping, null markers, cleaning and counting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.config import NULL_MARKERS, WHITESPACE_CHARS

# A word of the clean text: a maximal run of the letters a-z.
WORD_PATTERN = "[a-z]+"
# A label field: an optionally signed decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit("".join(WHITESPACE_CHARS)))


def is_blank(c: Column | str) -> Column:
    """True for null text and text that is empty after stripping."""
    c = _col(c)
    return c.isNull() | (F.length(strip_text(c)) == 0)


def null_if_marker(c: Column | str) -> Column:
    """Null for the CSV missing-value markers, the field otherwise."""
    c = _col(c)
    return F.when(c.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(c)


def parse_label(c: Column | str) -> Column:
    """Label text to int: trim spaces, read a decimal number, truncate toward 0.

    Gives null when the field is not a number; the caller decides whether that
    is a missing label or a violation.
    """
    t = F.trim(_col(c))
    value = F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when(F.abs(truncated) < 2**31, truncated.cast("int"))


def word_tokens(c: Column | str, stop_words: Sequence[str]) -> Column:
    """Words of the clean text, in order and with repeats.

    Lowercase (full Unicode mapping), take maximal ``[a-z]`` runs, drop stop
    words.  Null input gives an empty array.
    """
    stop = sorted({w for w in stop_words if re.fullmatch(WORD_PATTERN, w)})
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
    kept = F.filter(runs, lambda w: ~w.isin(*stop)) if stop else runs
    return F.coalesce(kept, F.array().cast("array<string>"))


def clean_text(c: Column | str, stop_words: Sequence[str]) -> Column:
    """The clean text: ``word_tokens`` joined by single spaces; never null."""
    return F.array_join(word_tokens(c, stop_words), " ")


def token_count(tokens: Column | str) -> Column:
    """Number of words of a token array (0 for the empty text)."""
    return F.size(_col(tokens)).cast("int")


def decode_label(c: Column | str, classes: dict[int, str]) -> Column:
    """Class index to class name; null outside the dictionary."""
    c = _col(c)
    expr = F.lit(None).cast("string")
    for idx in sorted(classes, reverse=True):
        expr = F.when(c == idx, F.lit(classes[idx])).otherwise(expr)
    return expr


def as_percent(c: Column | str) -> Column:
    """``ROUND(x * 100, 2)`` of a 4-place decimal, halves away from zero."""
    return F.round(_col(c) * F.lit(100), 2).cast("decimal(9,2)")
