"""Column expressions that normalise region codes and names.

All functions return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits with an optional sign, point and exponent.  A cast alone would also take texts such as 3201D.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric_text(c: Column | str) -> Column:
    """Trimmed text of a number, null for any other text."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER), text)


def _number(c: Column | str) -> Column:
    """Trimmed text or number read as a finite double; null when unreadable."""
    d = _numeric_text(c).try_cast("double")
    return F.when(F.abs(d) < float("inf"), d)


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Text or number as an integer: exact where it is written as one, else cut toward zero; null when unreadable or too large."""
    return F.coalesce(_numeric_text(c).try_cast(type_name), _number(c).try_cast(type_name))


def normalize_code(c: Column | str) -> Column:
    """Region code as text: read as a number, truncated toward zero, zero-padded to 4.

    ``'3201'``, ``3201``, ``'3201.0'`` and ``' 3201'`` all give ``'3201'``; ``7`` gives
    ``'0007'``; a longer code is never shortened, however many digits it has.  Null input and
    text that isn't a number, such as ``'3201D'``, give null.
    """
    n = whole_number(c)
    long = F.nullif(F.regexp_extract(_numeric_text(c), r"^\+?0*([1-9][0-9]{18,})(\.[0-9]*)?$", 1), F.lit(""))
    return F.when(n.isNotNull(), F.format_string("%04d", n)).otherwise(long)


def dotted_code(c: Column | str) -> Column:
    """Dotted province.regency code to region code: ``32.05`` gives ``'3205'``.

    The value is scaled by 100 and rounded half-to-even before truncation, so binary
    noise such as 3204.9999 cannot turn one region into its neighbour.
    """
    n = F.bround(_number(c) * 100, 0).try_cast("bigint")
    return F.when(n.isNotNull(), F.format_string("%04d", n))


def pad_code(c: Column | str) -> Column:
    """Text code left-padded with zeros to at least 4 characters, never shortened."""
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(4)), "0")


def slugify(c: Column | str) -> Column:
    """Lower-cased name with spaces and slashes turned into underscores."""
    return F.translate(F.lower(_col(c)), " /", "__")


def province_of(code: Column | str) -> Column:
    """Two-digit province prefix of a region code."""
    return F.substring(_col(code), 1, 2)


def display_name(c: Column | str) -> Column:
    """Feature column name as a spaced, title-cased label for reports."""
    return F.initcap(F.translate(_col(c), "_", " "))
