"""Fixed schemas of the input tables; every job reads its tables through ``load``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import read_table

SCHEMAS = {
    "edge_list": "src bigint, dst bigint, seen_at timestamp",
    "adjacency": "id bigint, adjacent array<bigint>, block int, line_no bigint",
    "points": "point_id bigint, source string, x double, y double, taken_at timestamp",
    "centroid_sets": "set_name string, cid int, cx double, cy double",
    "employees": "name string, dno int, address string",
    "departments": "name string, dno int",
    "readings": "key int, value double",
    "raw_lines": "path string, line_no bigint, line string",
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema (never inferred)."""
    return read_table(spark, tables_dir, name, SCHEMAS[name])
