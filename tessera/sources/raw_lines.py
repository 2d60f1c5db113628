"""Validation and typed parsing of raw text lines grouped by record kind.

Input is a DataFrame of lines (``path``, ``line_no``, ``line``), as produced by
``lines_of_files`` or stored in a lines table. The record kind is the first folder of
the path (``points/part-0.txt`` -> ``points``); each kind has a fixed positional layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import field, read_integer, reads_as_integer, split_fields
from tessera.sources.delimited import Layout, layout_is_valid, parse_lines, read_field
from tessera.sources.storage import exists

# Fixed positional layouts of the record kinds; adjacency lines are an id followed by
# any number of neighbour ids and are handled separately.
LAYOUTS: dict[str, Layout] = {
    "points": [("x", "double"), ("y", "double")],
    "centroids": [("x", "double"), ("y", "double")],
    "edges": [("src", "bigint"), ("dst", "bigint")],
    "readings": [("key", "int"), ("value", "double")],
    "employees": [("name", "string"), ("dno", "int"), ("address", "string")],
    "departments": [("name", "string"), ("dno", "int")],
}
ADJACENCY = "adjacency"
KINDS = sorted([*LAYOUTS, ADJACENCY])


def kind_of(path: Column | str = "path") -> Column:
    """The record kind: the first folder of the path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines whose path starts with ``{kind}/``."""
    return lines.where(F.col("path").startswith(f"{kind}/"))


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``path, block_start, row, line`` with each line's file order.

    A distributed scan has no line numbers, but every line knows its file, the start of
    the file split it came from, and an id that increases in read order within that
    split; ``(path, block_start, row)`` therefore sorts the lines in file order.
    """
    return (spark.read.text(path, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("row"),
                    F.col("value").alias("line")))


FILE_ORDER = ("path", "block_start", "row")


def plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """``lines_of_files`` without the carriage return that ends lines in files of some systems."""
    return lines_of_files(spark, path).withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency text files ``id,n1,n2,...`` as ``path, block_start, row, id, adjacent``."""
    return parse_adjacency(lines_of_files(spark, path), keep=FILE_ORDER)


def adjacency_is_valid(line: Column, fields: Column) -> Column:
    """At least one field and every field an integer id."""
    ok = (line != F.lit("")) & (F.size(fields) >= F.lit(1)) & F.forall(
        fields, lambda f: reads_as_integer(f, "bigint"))
    return F.coalesce(ok, F.lit(False))


def adjacency_columns(fields: Column) -> tuple[Column, Column]:
    """``id`` and ``adjacent`` from the fields of one adjacency line."""
    neighbours = F.when(
        F.size(fields) > F.lit(1),
        F.transform(F.slice(fields, 2, F.size(fields) - F.lit(1)), lambda f: read_integer(f, "bigint")),
    ).otherwise(F.array().cast("array<bigint>"))
    return read_integer(field(fields, 1), "bigint"), neighbours


def parse_adjacency(lines: DataFrame, line_col: str = "line", sep: str = ",",
                    keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Variable-length lines ``id,n1,n2,...`` -> ``id bigint, adjacent array<bigint>``.

    Tokens that do not read give NULL (as id or as list element); a line holding only an
    id gives an empty list; empty lines give no row.
    """
    ident, neighbours = adjacency_columns(split_fields(F.col(line_col), sep))
    return (lines.where(F.col(line_col) != F.lit(""))
            .select(*[F.col(k) for k in keep], ident.alias("id"), neighbours.alias("adjacent")))


def parse_kind(lines: DataFrame, kind: str, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Lenient typed parse of the lines of one kind (bad fields NULL, one row per line)."""
    rows = lines_of_kind(lines, kind)
    if kind == ADJACENCY:
        return parse_adjacency(rows, keep=keep)
    return parse_lines(rows, LAYOUTS[kind], keep=keep)


def with_validity(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and ``valid`` (the line matches its kind's layout exactly)."""
    fields = split_fields(F.col("line"))
    kind = kind_of("path")
    valid = F.lit(False)
    for name, layout in LAYOUTS.items():
        valid = F.when(kind == F.lit(name), layout_is_valid(F.col("line"), fields, layout)).otherwise(valid)
    valid = F.when(kind == F.lit(ADJACENCY), adjacency_is_valid(F.col("line"), fields)).otherwise(valid)
    return lines.withColumn("kind", kind).withColumn("valid", valid)


def valid_records(checked: DataFrame, kind: str, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Typed records of one kind from lines already marked by ``with_validity``."""
    return parse_kind(checked.where(F.col("valid") & (F.col("kind") == F.lit(kind))), kind, keep=keep)


def invalid_lines(checked: DataFrame) -> DataFrame:
    """Lines that fail their layout: ``path, line_no, line, kind``."""
    return checked.where(~F.col("valid")).select("path", "line_no", "line", "kind")


def first_invalid(checked: DataFrame) -> tuple[str, int, str] | None:
    """The first invalid line in (path, line_no) order, or None."""
    rows = invalid_lines(checked).orderBy("path", "line_no").take(1)
    return (rows[0]["path"], rows[0]["line_no"], rows[0]["line"]) if rows else None


def record_columns() -> dict[str, list[str]]:
    """The typed columns of every kind, in layout order."""
    cols = {kind: [name for name, _ in layout] for kind, layout in LAYOUTS.items()}
    cols[ADJACENCY] = ["id", "adjacent"]
    return cols


def validated_rows(checked: DataFrame) -> DataFrame:
    """One row per line with every kind's typed columns side by side (NULL where unused).

    Valid lines carry their typed fields; invalid lines carry the line text. Partitioned
    by ``valid`` and ``kind``, this is a typed table per kind plus a quarantine, written in
    one pass over the input.
    """
    fields = split_fields(F.col("line"))
    kind, valid = F.col("kind"), F.col("valid")
    typed: dict[str, Column] = {}
    for name_kind, layout in LAYOUTS.items():
        for i, (name, t) in enumerate(layout):
            value = F.when(kind == F.lit(name_kind), read_field(field(fields, i + 1), t))
            typed[name] = value if name not in typed else F.coalesce(typed[name], value)
    ident, neighbours = adjacency_columns(fields)
    typed["id"] = F.when(kind == F.lit(ADJACENCY), ident)
    typed["adjacent"] = F.when(kind == F.lit(ADJACENCY), neighbours)
    return checked.select("path", "line_no", F.when(~valid, F.col("line")).alias("line"),
                          *[F.when(valid, c).alias(n) for n, c in typed.items()], "valid", "kind")


def write_validated(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Validate every line and write typed records and quarantine in one pass.

    Layout of ``out_dir``: ``valid=true/kind={kind}`` holds each kind's records (read them
    with ``stored_records``) and ``valid=false`` the quarantined lines with ``path,
    line_no, line, kind``. In strict mode nothing is written if any line is invalid; the
    error names the first one. Returns the quarantine as read back from storage.
    """
    checked = with_validity(lines)
    if strict:
        bad = first_invalid(checked)
        if bad is not None:
            raise ValueError(f"invalid line {bad[0]}:{bad[1]}: {bad[2]!r}")
    validated_rows(checked).write.partitionBy("valid", "kind").mode("errorifexists").parquet(out_dir)
    return stored_quarantine(lines.sparkSession, out_dir)


_COLUMN_TYPES = {name: t for layout in LAYOUTS.values() for name, t in layout}
_COLUMN_TYPES.update({"id": "bigint", "adjacent": "array<bigint>"})


def record_schema(kind: str) -> str:
    """The columns of a kind's typed table: ``path, line_no, *fields``."""
    return ", ".join(["path string", "line_no bigint", *[f"{c} {_COLUMN_TYPES[c]}" for c in record_columns()[kind]]])


def stored_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Typed records of one kind from a validated folder: ``path, line_no, *fields``."""
    schema = record_schema(kind)
    folder = f"{out_dir.rstrip('/')}/valid=true/kind={kind}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def stored_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines of a validated folder: ``path, line_no, line, kind``."""
    folder = f"{out_dir.rstrip('/')}/valid=false"
    if not exists(spark, folder):
        return spark.createDataFrame([], "path string, line_no bigint, line string, kind string")
    return (spark.read.option("basePath", out_dir).parquet(folder)
            .select("path", "line_no", "line", F.col("kind").cast("string")))


def kind_counts(checked: DataFrame) -> DataFrame:
    """Per kind: valid and bad line counts."""
    return checked.groupBy("kind").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("bad_lines"),
    )
