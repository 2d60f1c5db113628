"""Column expressions for positional delimited text.

The rules follow classic line-oriented batch jobs: a line is split at every separator
with no trimming and no quote handling, trailing empty fields are dropped (as Java's
``String.split`` does), and numeric fields are read strictly, so ``" 7"``, ``"0x1F"``,
``"1e400"`` or a field with a byte-order mark or carriage return do not read as numbers.
Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits; the value must also fit the target type.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A finite decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep``; trailing empty fields are dropped.

    ``"a,b,,"`` gives ``["a", "b"]`` and ``",,"`` gives ``[]``. Callers decide what an
    empty line means before splitting.
    """
    sep_re = re.escape(sep)
    stripped = F.rtrim(_col(line), F.lit(sep))
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep_re, -1)
    )


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def reads_as_integer(text: Column, sql_type: str = "bigint") -> Column:
    """True where ``text`` is an optional '-' and digits that fit ``sql_type``."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast(sql_type).isNotNull(), F.lit(False))


def read_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Strictly read an integer field; anything else (spaces, '+', overflow) is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def reads_as_double(text: Column) -> Column:
    """True where ``text`` is a finite decimal number or exactly 'NaN'."""
    value = text.try_cast("double")
    finite = (value.isNotNull()) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce((text == F.lit("NaN")) | (text.rlike(DECIMAL_PATTERN) & finite), F.lit(False))


def read_double(text: Column) -> Column:
    """Strictly read a double field: a finite decimal number or 'NaN', else NULL."""
    return F.when(reads_as_double(text), text.try_cast("double"))


def read_text(text: Column) -> Column:
    """A text field as stored; an empty field is NULL."""
    return F.when(text != F.lit(""), text)


def format_value(c: Column | str) -> Column:
    """A value as text for a delimited line: NULL becomes the empty field.

    Doubles print in Java style (``7.0``, ``1.0E7``, ``NaN``, ``-0.0``), which reads
    back to the identical value.
    """
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def delimited_line(cols: list[Column | str], sep: str = ",") -> Column:
    """Join columns into one unquoted line; NULLs become empty fields."""
    return F.concat_ws(sep, *[format_value(c) for c in cols])


def tuple_line(cols: list[Column | str]) -> Column:
    """Format columns as ``(a,b,...)``, the way tuples print in Scala."""
    return F.concat(F.lit("("), delimited_line(cols, ","), F.lit(")"))
