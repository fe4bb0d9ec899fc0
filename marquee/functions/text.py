"""Field splitting and strict number parsing as JVM-side column expressions.

All of these build Catalyst expressions, so they run inside whole-stage
codegen and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"
CATEGORY_SEPARATOR = r"\|"

# Characters trimmed from every field: U+0000 to U+0020 (controls, tab, CR, space).
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

# A decimal integer with an optional sign; range is checked by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def trim_blank(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.btrim(col, F.lit(BLANK_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only characters up to U+0020."""
    return col.isNull() | (F.length(trim_blank(col)) == 0)


def split_trimmed(col: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split on the separator (keeping empty fields) and trim every field."""
    return F.transform(F.split(col, separator), trim_blank)


def count_without_trailing_empty(fields: Column) -> Column:
    """Number of fields left once trailing empty fields are removed."""
    last_filled_from_end = F.array_position(
        F.reverse(F.transform(fields, lambda x: x != F.lit(""))), True)
    return F.when(last_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(fields) - last_filled_from_end + 1).cast("int")


def field(fields: Column, index: int) -> Column:
    """Field at a 0-based index, null when absent (never raises)."""
    return F.get(fields, index)


def parse_long(text: Column) -> Column:
    """A decimal integer that fits 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """A plain decimal number read as FLOAT, else null (NaN is rejected)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def category_set(text: Column) -> Column:
    """Split a bar-separated category list into a sorted, distinct set.

    Names are trimmed, empty names dropped and case kept; the set is null when
    nothing remains. Sorting is by code point (UTF-8 byte order).
    """
    names = F.filter(F.transform(F.split(text, CATEGORY_SEPARATOR), trim_blank),
                     lambda x: x != F.lit(""))
    names = F.array_sort(F.array_distinct(names))
    return F.when(F.size(names) > 0, names)


def category_text(categories: Column) -> Column:
    """A category set as bar-separated text, the form deliveries use; null stays null."""
    return F.array_join(categories, "|")
