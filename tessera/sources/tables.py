"""Named delimited text tables in the session catalog.

The job pattern is: drop the table if it exists, declare it over comma-delimited text,
load a file into it with overwrite, then query it by name with SQL. Loading twice
replaces the contents rather than appending, so re-running a job never doubles rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources.delimited import parse_lines
from tessera.sources.raw_lines import plain_lines
from tessera.sources.storage import require_absent

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Text-table options: values keep their white space and are quoted only where they need it.
TEXT_TABLE_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "mode": "PERMISSIVE",
}

#: How texts are written so that a row stays on its line and an empty text differs from NULL.
#: Reading undoes these in order, the backslash last.
ESCAPES = (("\n", r"\n"), ("\r", r"\r"), ("\\", r"\b"))
EMPTY = r"\e"


def _sql_text(text: str) -> str:
    """A SQL expression for ``text`` that needs no quoting rules."""
    return "concat(" + ", ".join(f"char({ord(c)})" for c in text) + ")"


def _read_back(column: str) -> str:
    value = f"`{column}`"
    for text, written in ESCAPES:
        value = f"replace({value}, {_sql_text(written)}, {_sql_text(text)})"
    return f"if(`{column}` = {_sql_text(EMPTY)}, '', {value}) AS `{column}`"


def _as_written(column: str) -> Column:
    value = F.col(column)
    for text, written in reversed(ESCAPES):
        value = F.replace(value, F.lit(text), F.lit(written))
    return F.when(F.col(column) == "", EMPTY).otherwise(value).alias(column)


def text_table(name: str) -> str:
    """The table of lines below the view ``name``."""
    return f"{name}_lines"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop ``name``; a missing table is not an error."""
    spark.sql(f"DROP VIEW IF EXISTS {_check_name(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {text_table(name)}")


def create_delimited_table(spark: SparkSession, name: str, schema: str, location: str,
                           sep: str = ",") -> None:
    """Declare ``name`` over delimited text files at a new ``location`` with a fixed schema.

    The location must not exist yet, so later overwriting loads only ever replace rows
    that loads of this table wrote. ``name`` is a view that gives every text as it was loaded, line
    ends, backslashes and empty texts included; the files keep one row per line, so Spark can split them.
    """
    require_absent(spark, location)
    written = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    opts = ", ".join(f"'{k}' '{written(v)}'" for k, v in dict(TEXT_TABLE_OPTIONS, sep=sep).items())
    lines = text_table(_check_name(name))
    spark.sql(f"CREATE TABLE {lines} ({schema}) USING csv OPTIONS ({opts}) LOCATION '{written(location)}'")
    columns = [_read_back(f.name) if f.dataType == StringType() else f"`{f.name}`" for f in spark.table(lines).schema]
    spark.sql(f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM {lines}")


def load_table(spark: SparkSession, name: str, rows: DataFrame, overwrite: bool = True) -> None:
    """Load ``rows`` into table ``name`` by position; ``overwrite`` replaces its contents."""
    fields = spark.table(_check_name(name)).schema.fields
    if len(fields) != len(rows.columns):
        raise ValueError(f"{name} has {len(fields)} columns, the input has {len(rows.columns)}")
    named = rows.toDF(*[f.name for f in fields])
    (named.select(*[_as_written(f.name) if f.dataType == StringType() else f"`{f.name}`" for f in fields])
     .write.insertInto(text_table(name), overwrite=overwrite))


def load_files(spark: SparkSession, name: str, path: str, sep: str = ",", overwrite: bool = True) -> None:
    """Load text files into table ``name``: fields by position, NULL where one is missing or doesn't read."""
    layout = [(f.name, f.dataType.simpleString()) for f in spark.table(_check_name(name)).schema]
    load_table(spark, name, parse_lines(plain_lines(spark, path), layout, sep=sep), overwrite)


def replace_table(spark: SparkSession, name: str, schema: str, location: str, rows: DataFrame,
                  sep: str = ",", loads: int = 1) -> DataFrame:
    """Drop, declare and load ``name`` (``loads`` times, each with overwrite); return it."""
    drop_table(spark, name)
    create_delimited_table(spark, name, schema, location, sep)
    for _ in range(loads):
        load_table(spark, name, rows, overwrite=True)
    return spark.table(name)
