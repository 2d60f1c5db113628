"""Positional delimited text: typed parsing, validation, readers and writers.

A layout is an ordered list of ``(column, type)`` pairs with types ``int``, ``bigint``,
``double`` or ``string``. Parsing is lenient (a missing or unreadable field is NULL,
extra fields are ignored); validation is strict (exact field count, every numeric field
reads). Both are plain column expressions over a ``line`` column, so the same code
serves ``spark.read.text`` folders and tables of already-split lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import (
    delimited_line,
    field,
    read_double,
    read_integer,
    read_text,
    reads_as_double,
    reads_as_integer,
    split_fields,
)

Layout = list[tuple[str, str]]

INTEGER_TYPES = ("int", "bigint")


def parse_schema(schema: str) -> Layout:
    """``"key int, value double"`` -> ``[("key", "int"), ("value", "double")]``."""
    layout = []
    for part in schema.split(","):
        name, sql_type = part.strip().split()
        layout.append((name, sql_type.lower()))
    return layout


def read_field(text: Column, sql_type: str) -> Column:
    """Read one text field as ``sql_type``; unreadable values are NULL."""
    if sql_type in INTEGER_TYPES:
        return read_integer(text, sql_type)
    if sql_type == "double":
        return read_double(text)
    if sql_type == "string":
        return read_text(text)
    raise ValueError(f"unsupported field type {sql_type!r}")


def field_reads(text: Column, sql_type: str) -> Column:
    """True where ``text`` is a valid value of ``sql_type`` (text always is)."""
    if sql_type in INTEGER_TYPES:
        return reads_as_integer(text, sql_type)
    if sql_type == "double":
        return reads_as_double(text)
    return F.lit(True)


def parsed_columns(fields: Column, layout: Layout) -> list[Column]:
    """Typed columns for ``layout``, taken by position from a split line."""
    return [read_field(field(fields, i + 1), t).alias(name) for i, (name, t) in enumerate(layout)]


def layout_is_valid(line: Column, fields: Column, layout: Layout) -> Column:
    """Non-empty line with exactly the layout's field count, every numeric field readable."""
    ok = (line != F.lit("")) & (F.size(fields) == F.lit(len(layout)))
    for i, (_, t) in enumerate(layout):
        if t != "string":
            ok = ok & field_reads(field(fields, i + 1), t)
    return F.coalesce(ok, F.lit(False))


def parse_lines(lines: DataFrame, layout: Layout, line_col: str = "line", sep: str = ",",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``layout`` to every non-empty line: one row per line, bad fields NULL."""
    fields = split_fields(F.col(line_col), sep)
    return (lines.where(F.col(line_col) != F.lit(""))
            .select(*[F.col(k) for k in keep], *parsed_columns(fields, layout)))


def read_delimited(spark: SparkSession, path: str, schema: str | Layout, sep: str = ",",
                   strict: bool = False) -> DataFrame:
    """Typed positional scan of a folder (or glob) of delimited text files.

    The schema is fixed by the caller and never inferred. In lenient mode bad fields are
    NULL; in strict mode the first invalid line (by file, then text) raises an error.
    """
    layout = parse_schema(schema) if isinstance(schema, str) else schema
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    if strict:
        fields = split_fields(F.col("line"), sep)
        bad = (lines.withColumn("_file", F.col("_metadata.file_path"))
               .where(~layout_is_valid(F.col("line"), fields, layout) & (F.col("line") != F.lit("")))
               .orderBy("_file", "line").select("_file", "line").take(1))
        if bad:
            raise ValueError(f"invalid line in {bad[0]['_file']}: {bad[0]['line']!r}")
    return parse_lines(lines, layout, sep=sep)


def write_lines(df: DataFrame, path: str, line: Column | str, mode: str = "errorifexists") -> None:
    """Write one text line per row (``line`` is a string column or expression)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write all columns as unquoted ``sep``-joined lines, NULL as an empty field."""
    write_lines(df, path, delimited_line([F.col(c) for c in df.columns], sep), mode)
