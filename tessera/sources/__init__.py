"""Text readers and writers, named tables and raw-line validation."""

from tessera.sources.centroids import centroid_lines, centroid_set, read_centroids
from tessera.sources.delimited import (
    parse_lines,
    parse_schema,
    read_delimited,
    write_delimited,
    write_lines,
)
from tessera.sources.raw_lines import (
    KINDS,
    LAYOUTS,
    invalid_lines,
    kind_counts,
    lines_of_files,
    lines_of_kind,
    parse_adjacency,
    parse_kind,
    read_adjacency,
    with_validity,
    write_validated,
)
from tessera.sources.tables import create_delimited_table, drop_table, load_table, replace_table

__all__ = [
    "KINDS",
    "LAYOUTS",
    "centroid_lines",
    "centroid_set",
    "create_delimited_table",
    "drop_table",
    "invalid_lines",
    "kind_counts",
    "lines_of_files",
    "lines_of_kind",
    "load_table",
    "parse_adjacency",
    "parse_kind",
    "parse_lines",
    "parse_schema",
    "read_adjacency",
    "read_centroids",
    "read_delimited",
    "replace_table",
    "with_validity",
    "write_delimited",
    "write_lines",
    "write_validated",
]
