"""Text expressions. Lengths and positions are measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exists,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sequence,
    substr,
    substring,
    trim,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def normalize_text(text: str | Column) -> Column:
    """Lowercase text and trim surrounding spaces. Accents and other whitespace are preserved."""
    return lower(trim(text))


def normalize_for_collation(text: str | Column) -> Column:
    """Normalize text to emulate a case-insensitive PAD SPACE collation, keeping leading spaces."""
    return lower(rtrim(text))


def is_blank(text: str | Column) -> Column:
    """Return true if the text is empty or contains only spaces, and null if it is null."""
    return trim(text) == ""


def words(text: str | Column) -> Column:
    """Extract lowercase words, in order, from text in any Unicode script."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def is_one_edit_apart(left: str | Column, right: str | Column) -> Column:
    """Return true if the strings differ by exactly one insertion, deletion or substitution."""
    return levenshtein(left, right, 1) == 1


def is_one_typo_apart(left: Column, right: Column) -> Column:
    """Return true if the strings differ by one edit or one adjacent transposition."""

    def is_transposed_at(pos: Column) -> Column:
        suffix = (
            substring(left, pos + 1, 1),
            substring(left, pos, 1),
            substr(left, pos + 2),
        )
        return concat(F.left(left, pos - 1), *suffix) == right

    is_transposed = exists(sequence(lit(1), length(left)), is_transposed_at)
    return is_one_edit_apart(left, right) | (
        (levenshtein(left, right, 2) == 2) & is_transposed
    )
