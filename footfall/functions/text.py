"""Parsing of delimited text fields with the rules the sensor log files follow.

Fields are split like Java's ``String.split``: trailing empty fields are
dropped, an empty line is one empty field, and a line made only of separators
has no fields.  Integers are an optional sign and ASCII digits; Spark's own
cast would also accept surrounding white space, so a pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: U+0000 to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_INTEGER = "^[+-]?[0-9]+\\z"
# A decimal number as Double.parseDouble reads it, after trimming.
_DECIMAL = (
    "^[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\z"
)


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split ``text`` on a one-character separator, dropping trailing empties.

    ``sep`` is a literal character; the result is ``array<string>``.
    """
    quoted = "\\t" if sep == "\t" else "\\" + sep if not sep.isalnum() else sep
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` of a split line, null when the line is shorter."""
    return F.get(fields, i)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits (any length)."""
    return F.coalesce(text.rlike(_INTEGER), F.lit(False))


def parse_int(text: Column, bits: int = 32) -> Column:
    """Strict integer parse: sign and ASCII digits within range, else null."""
    kind = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def java_trim(text: Column) -> Column:
    """Remove every character up to U+0020 from both ends, as Java's trim."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def parse_decimal(text: Column) -> Column:
    """Strict double parse: a decimal number, exponent allowed, NaN and
    Infinity accepted, surrounding white space ignored; otherwise null."""
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def canonical_int_text(text: Column) -> Column:
    """``text`` read as a 32-bit id only when written without a leading zero."""
    return F.when(text.rlike("^(0|[1-9][0-9]*)\\z"), text.try_cast("int"))
